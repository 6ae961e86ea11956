-- Failed calls by category and by type, per endpoint and overall, with error rate and age of the last error.
WITH calls AS (SELECT DISTINCT ON (request_id) * FROM call_log),
     c AS (SELECT *, lower(coalesce(error_message, '')) AS m, coalesce(error_type, '') AS t,
                  status IS NOT NULL AND NOT (status BETWEEN 200 AND 299) AS bad FROM calls WHERE NOT success),
     f AS (SELECT api_id, ts,
                  CASE WHEN bad AND status IN (401, 403) THEN 'AUTHENTICATION'
                       WHEN bad AND status = 429 THEN 'RATE_LIMIT'
                       WHEN bad AND status BETWEEN 400 AND 499 THEN 'CLIENT_ERROR'
                       WHEN bad AND status >= 500 THEN 'TRANSIENT'
                       WHEN t IN ('java.net.ConnectException', 'java.net.SocketTimeoutException', 'java.net.UnknownHostException')
                            OR contains(m, 'connection') OR contains(m, 'timeout') THEN 'TRANSIENT'
                       WHEN contains(m, 'json') OR contains(m, 'parse') OR contains(m, 'format') THEN 'DATA_FORMAT'
                       WHEN t IN ('java.lang.IllegalArgumentException', 'java.lang.IllegalStateException')
                            OR contains(m, 'config') OR contains(m, 'invalid') THEN 'CONFIGURATION'
                       ELSE 'UNKNOWN' END AS category,
                  coalesce(error_type, 'HTTP_' || CAST(status AS VARCHAR)) AS type
           FROM c),
     g AS (SELECT api_id, category, type, count(*) AS errors, max(ts) AS last_error, grouping(api_id) AS ga
           FROM f GROUP BY GROUPING SETS ((api_id, category), (api_id, type), (api_id), ())),
     per_api AS (SELECT api_id, count(*) AS n FROM calls GROUP BY api_id),
     total AS (SELECT count(*) AS n FROM calls)
SELECT g.api_id, category, type, errors,
       errors / CASE WHEN ga = 0 THEN per_api.n ELSE total.n END AS error_rate,
       last_error AT TIME ZONE 'UTC' AS last_error,
       CAST(floor((epoch_us(TIMESTAMPTZ '2026-12-01 00:00:00+00') - epoch_us(last_error)) / 1000000) AS BIGINT)
           AS since_last_error_s
FROM g LEFT JOIN per_api ON g.api_id = per_api.api_id CROSS JOIN total
