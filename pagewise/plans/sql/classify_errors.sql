-- Error category of each failed call, the first test that holds in a fixed order.
WITH calls AS (SELECT DISTINCT ON (request_id) * FROM call_log WHERE NOT success),
     c AS (SELECT *, lower(coalesce(error_message, '')) AS m, coalesce(error_type, '') AS t,
                  status IS NOT NULL AND NOT (status BETWEEN 200 AND 299) AS bad FROM calls)
SELECT request_id, api_id,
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
FROM c
