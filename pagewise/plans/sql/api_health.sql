-- Health verdict per configured endpoint at 2026-12-01T00:00:00Z: DOWN while its breaker episode is
-- open, UNKNOWN without calls, UP at 95 % success, DEGRADED at 85 %, else DOWN.
WITH RECURSIVE
     calls AS (SELECT DISTINCT ON (request_id) * FROM call_log WHERE ts < TIMESTAMPTZ '2026-12-01 00:00:00+00'),
     c AS (SELECT *, lower(coalesce(error_message, '')) AS m, coalesce(error_type, '') AS t,
                  status IS NOT NULL AND NOT (status BETWEEN 200 AND 299) AS bad FROM calls),
     k AS (SELECT *,
                  CASE WHEN bad AND status IN (401, 403) THEN 'AUTHENTICATION'
                       WHEN bad AND status = 429 THEN 'RATE_LIMIT'
                       WHEN bad AND status BETWEEN 400 AND 499 THEN 'CLIENT_ERROR'
                       WHEN bad AND status >= 500 THEN 'TRANSIENT'
                       WHEN t IN ('java.net.ConnectException', 'java.net.SocketTimeoutException', 'java.net.UnknownHostException')
                            OR contains(m, 'connection') OR contains(m, 'timeout') THEN 'TRANSIENT'
                       WHEN contains(m, 'json') OR contains(m, 'parse') OR contains(m, 'format') THEN 'DATA_FORMAT'
                       WHEN t IN ('java.lang.IllegalArgumentException', 'java.lang.IllegalStateException')
                            OR contains(m, 'config') OR contains(m, 'invalid') THEN 'CONFIGURATION'
                       ELSE 'UNKNOWN' END AS category
           FROM c),
     v AS (SELECT * FROM (VALUES ('breaker', 5, 30000000)) AS v(variant, threshold, recovery)),
     o AS (SELECT k.api_id, k.request_id, k.success, epoch_us(k.ts) AS us, v.variant, v.threshold, v.recovery,
                  CASE WHEN v.variant = 'breaker' THEN NOT k.success AND k.category IN ('TRANSIENT', 'RATE_LIMIT')
                       ELSE NOT k.success END AS counted,
                  row_number() OVER (PARTITION BY k.api_id, v.variant ORDER BY k.ts, k.request_id) AS i,
                  count(*) OVER (PARTITION BY k.api_id, v.variant) AS n
           FROM k CROSS JOIN v),
     r AS (SELECT api_id, variant, i, n,
                  CASE WHEN counted THEN 1 ELSE 0 END AS cnt,
                  counted AND threshold <= 1 AS is_open,
                  CASE WHEN counted AND threshold <= 1 THEN us END AS start_us,
                  CASE WHEN counted AND threshold <= 1 THEN us END AS last_us,
                  CASE WHEN counted AND threshold <= 1 THEN 1 ELSE 0 END AS fails,
                  false AS closed_now, CAST(NULL AS BIGINT) AS ep_start, CAST(NULL AS BIGINT) AS ep_end,
                  CAST(NULL AS BIGINT) AS ep_fails
           FROM o WHERE i = 1
           UNION ALL
           SELECT x.api_id, x.variant, x.i, x.n,
                  CASE WHEN NOT r.is_open AND x.counted THEN r.cnt + 1
                       WHEN r.is_open AND NOT x.counted AND x.success AND x.us - r.last_us > x.recovery THEN 0
                       ELSE r.cnt END,
                  CASE WHEN NOT r.is_open THEN x.counted AND r.cnt + 1 >= x.threshold
                       ELSE NOT (NOT x.counted AND x.success AND x.us - r.last_us > x.recovery) END,
                  CASE WHEN NOT r.is_open AND x.counted AND r.cnt + 1 >= x.threshold THEN x.us ELSE r.start_us END,
                  CASE WHEN NOT r.is_open AND x.counted AND r.cnt + 1 >= x.threshold THEN x.us
                       WHEN r.is_open AND x.counted THEN x.us ELSE r.last_us END,
                  CASE WHEN NOT r.is_open AND x.counted AND r.cnt + 1 >= x.threshold THEN 1
                       WHEN r.is_open AND x.counted THEN r.fails + 1
                       WHEN r.is_open AND x.success AND x.us - r.last_us > x.recovery THEN 0
                       ELSE r.fails END,
                  r.is_open AND NOT x.counted AND x.success AND x.us - r.last_us > x.recovery,
                  r.start_us, x.us, r.fails
           FROM r JOIN o x ON x.api_id = r.api_id AND x.variant = r.variant AND x.i = r.i + 1),
     open_now AS (SELECT DISTINCT api_id FROM r WHERE i = n AND is_open),
     stats AS (SELECT api_id, count(*) AS requests, count(*) FILTER (WHERE success) AS ok FROM calls GROUP BY api_id)
SELECT e.api_id, coalesce(s.requests, 0) AS requests,
       CASE WHEN coalesce(s.requests, 0) > 0 THEN 100.0 * s.ok / s.requests ELSE 0 END AS success_pct,
       o.api_id IS NOT NULL AS breaker_open,
       CASE WHEN o.api_id IS NOT NULL THEN 'DOWN'
            WHEN coalesce(s.requests, 0) = 0 THEN 'UNKNOWN'
            WHEN 100.0 * s.ok / s.requests >= 95 THEN 'UP'
            WHEN 100.0 * s.ok / s.requests >= 85 THEN 'DEGRADED'
            ELSE 'DOWN' END AS status
FROM api_endpoints e LEFT JOIN stats s ON e.api_id = s.api_id LEFT JOIN open_now o ON e.api_id = o.api_id
