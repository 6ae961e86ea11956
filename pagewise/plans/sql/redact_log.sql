-- Planned requests with secret-looking header values masked and long bodies cut.
SELECT request_id,
       map_from_entries(list_transform(map_entries(headers), lambda e: {'key': e.key, 'value':
           CASE WHEN regexp_matches(lower(e.key), 'authorization|token|key|secret|password|credential')
                THEN CASE WHEN e.value IS NULL OR length(e.value) <= 8 THEN '***'
                          ELSE substr(e.value, 1, 4) || repeat('*', least(length(e.value) - 8, 10)) || right(e.value, 4) END
                ELSE e.value END})) AS headers,
       CASE WHEN length(body) > 10000
            THEN substr(body, 1, 10000) || chr(10) || '... [TRUNCATED - Original size: ' || CAST(length(body) AS VARCHAR)
                 || ' characters]'
            ELSE body END AS body
FROM planned_requests
