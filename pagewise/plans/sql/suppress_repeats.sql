-- Alerts emitted after quiet periods: per endpoint and alert type, an alert at least 15 minutes after the
-- last emitted one is emitted; suppressed alerts do not move that time.
WITH RECURSIVE
     calls AS (SELECT DISTINCT ON (request_id) * FROM call_log),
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
           FROM o),
     a AS (SELECT request_id, api_id, ts, 'HIGH_ERROR_RATE' AS alert_type, 'WARNING' AS severity FROM s WHERE error_rate > 0.10
           UNION ALL SELECT request_id, api_id, ts, 'HIGH_RESPONSE_TIME', 'WARNING' FROM s WHERE mean_ms > 5000
           UNION ALL SELECT request_id, api_id, ts, 'CONSECUTIVE_FAILURES', 'CRITICAL' FROM s WHERE streak > 5),
     q AS (SELECT *, epoch_us(ts) AS us, row_number() OVER (PARTITION BY api_id, alert_type ORDER BY ts, request_id) AS i FROM a),
     r AS (SELECT api_id, alert_type, i, request_id, severity, ts, us AS last_us, true AS emitted FROM q WHERE i = 1
           UNION ALL
           SELECT n.api_id, n.alert_type, n.i, n.request_id, n.severity, n.ts,
                  CASE WHEN n.us - r.last_us >= 900000000 THEN n.us ELSE r.last_us END,
                  n.us - r.last_us >= 900000000
           FROM r JOIN q n ON n.api_id = r.api_id AND n.alert_type = r.alert_type AND n.i = r.i + 1)
SELECT request_id, api_id, alert_type, severity, ts AT TIME ZONE 'UTC' AS ts FROM r WHERE emitted
