-- Whether each landed response may be reused, its lifetime, and until when.
WITH p AS (SELECT DISTINCT ON (page_id) * FROM api_pages),
     h AS (SELECT p.*,
                  lower(coalesce(array_to_string(flatten(list_transform(
                      list_filter(map_entries(response_headers), lambda e: lower(e.key) = 'cache-control'),
                      lambda e: coalesce(e.value, []))), ', '), '')) AS cc,
                  lower(coalesce(array_to_string(flatten(list_transform(
                      list_filter(map_entries(response_headers), lambda e: lower(e.key) = 'pragma'),
                      lambda e: coalesce(e.value, []))), ', '), '')) AS pragma
           FROM p),
     r AS (SELECT *, NOT (status IS NULL OR status >= 400 OR contains(cc, 'no-cache') OR contains(cc, 'no-store')
                          OR contains(cc, 'private') OR contains(pragma, 'no-cache')
                          OR coalesce(length(body) > 1048576, false)) AS reusable,
                  coalesce(TRY_CAST(nullif(regexp_extract(cc, 'max-age\s*=\s*([0-9]+)', 1), '') AS BIGINT), 3600) AS lifetime_s
           FROM h)
SELECT page_id, reusable, lifetime_s,
       CASE WHEN reusable THEN (fetched_at + to_seconds(lifetime_s)) AT TIME ZONE 'UTC' END AS expires_at
FROM r
