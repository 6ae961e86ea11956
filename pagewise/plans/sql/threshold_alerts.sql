-- Alerts raised after each call: error rate over 10 % or mean latency over 5,000 ms (warnings),
-- more than five consecutive failures (critical).
WITH calls AS (SELECT DISTINCT ON (request_id) * FROM call_log),
     o AS (SELECT *,
                  row_number() OVER w AS calls_so_far,
                  sum(CASE WHEN success THEN 1 ELSE 0 END) OVER w AS successes,
                  sum(coalesce(duration_ms, 0)) OVER w AS dur
           FROM calls WINDOW w AS (PARTITION BY api_id ORDER BY ts, request_id ROWS UNBOUNDED PRECEDING)),
     s AS (SELECT request_id, api_id, ts,
                  sum(CASE WHEN success THEN 0 ELSE 1 END) OVER (PARTITION BY api_id, successes ORDER BY ts, request_id
                                                               ROWS UNBOUNDED PRECEDING) AS streak,
                  1 - successes / calls_so_far AS error_rate,
                  floor(dur / calls_so_far) AS mean_ms
           FROM o)
SELECT request_id, api_id, ts AT TIME ZONE 'UTC' AS ts, 'HIGH_ERROR_RATE' AS alert_type, 'WARNING' AS severity
FROM s WHERE error_rate > 0.10
UNION ALL
SELECT request_id, api_id, ts AT TIME ZONE 'UTC', 'HIGH_RESPONSE_TIME', 'WARNING' FROM s WHERE mean_ms > 5000
UNION ALL
SELECT request_id, api_id, ts AT TIME ZONE 'UTC', 'CONSECUTIVE_FAILURES', 'CRITICAL' FROM s WHERE streak > 5
