-- Per endpoint and UTC day: volume, error rate, nearest-rank p95 latency and the two service targets.
WITH calls AS (SELECT DISTINCT ON (request_id) * FROM call_log),
     g AS (SELECT api_id, (ts AT TIME ZONE 'UTC')::DATE AS day, count(*) AS requests,
                  count(*) FILTER (WHERE NOT success) AS failed,
                  list_sort(list(duration_ms) FILTER (WHERE duration_ms IS NOT NULL)) AS d
           FROM calls GROUP BY ALL)
SELECT api_id, day, requests, failed / requests AS error_rate,
       CASE WHEN len(d) > 0 THEN d[CAST(ceil(0.95 * len(d)) AS BIGINT)] END AS p95_ms,
       CASE WHEN len(d) > 0 THEN d[CAST(ceil(0.95 * len(d)) AS BIGINT)] < 5000 END AS latency_ok,
       failed / requests < 0.001 AS errors_ok,
       coalesce(CASE WHEN len(d) > 0 THEN d[CAST(ceil(0.95 * len(d)) AS BIGINT)] < 5000 END AND failed / requests < 0.001,
                false) AS meets
FROM g
