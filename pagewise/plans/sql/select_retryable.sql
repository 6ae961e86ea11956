-- Failed calls worth sending again: always-retry statuses, the endpoint's status ranges, or I/O errors.
WITH calls AS (SELECT DISTINCT ON (request_id) * FROM call_log WHERE NOT success),
     c AS (SELECT calls.*, e.retry_codes FROM calls LEFT JOIN api_endpoints e ON calls.api_id = e.api_id),
     r AS (SELECT *, list_transform(string_split(CASE WHEN retry_codes IS NULL OR trim(retry_codes) = '' THEN '400-'
                                                      ELSE retry_codes END, ','), lambda p: trim(p)) AS parts
           FROM c)
SELECT request_id, api_id, status, error_type
FROM r
WHERE CASE WHEN status IS NOT NULL AND NOT (status BETWEEN 200 AND 299)
           THEN status IN (401, 408, 429, 502, 503, 504)
                OR len(list_filter(parts, lambda p:
                       (regexp_full_match(p, '[0-9]+') AND status = TRY_CAST(p AS BIGINT))
                       OR (regexp_full_match(p, '[0-9]+-') AND status >= TRY_CAST(rtrim(p, '-') AS BIGINT))
                       OR (regexp_full_match(p, '[0-9]+-[0-9]+') AND status BETWEEN TRY_CAST(split_part(p, '-', 1) AS BIGINT)
                                                                        AND TRY_CAST(split_part(p, '-', 2) AS BIGINT)))) > 0
           ELSE coalesce(error_type, '') IN ('java.io.IOException', 'java.net.SocketTimeoutException',
                                             'java.net.ConnectException', 'java.net.UnknownHostException',
                                             'javax.net.ssl.SSLHandshakeException',
                                             'com.fasterxml.jackson.core.JsonParseException') END
