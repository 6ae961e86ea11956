-- Per endpoint and overall: requests, successes, failures, success %, latency and last success.
WITH calls AS (SELECT DISTINCT ON (request_id) * FROM call_log)
SELECT api_id,
       count(*) AS total,
       count(*) FILTER (WHERE success) AS succeeded,
       count(*) FILTER (WHERE NOT success) AS failed,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE success) / count(*) ELSE 0 END AS success_pct,
       avg(duration_ms) AS avg_ms,
       min(duration_ms) AS min_ms,
       max(duration_ms) AS max_ms,
       (max(ts) FILTER (WHERE success)) AT TIME ZONE 'UTC' AS last_success
FROM calls
GROUP BY ROLLUP (api_id)
