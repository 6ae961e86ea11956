-- Connection diagnosis and severity of each failed call.
WITH calls AS (SELECT DISTINCT ON (request_id) * FROM call_log WHERE NOT success),
     c AS (SELECT *, lower(coalesce(error_message, '')) AS m, coalesce(error_type, '') AS t FROM calls)
SELECT request_id,
       CASE WHEN t IN ('javax.net.ssl.SSLException', 'javax.net.ssl.SSLHandshakeException',
                       'java.security.cert.CertificateException')
                 OR contains(t, 'SSL') OR contains(m, 'ssl') OR contains(m, 'tls') OR contains(m, 'certificate')
                 OR contains(m, 'handshake') THEN 'SSL_TLS_ERROR'
            WHEN t = 'java.net.ConnectException'
                 OR (contains(m, 'connection') AND (contains(m, 'closed') OR contains(m, 'refused'))) THEN 'CONNECTION_ERROR'
            WHEN t = 'java.net.SocketTimeoutException' OR contains(m, 'timeout') OR contains(m, 'timed out') THEN 'TIMEOUT_ERROR'
            WHEN t = 'java.net.UnknownHostException' OR contains(m, 'unknown host') OR contains(m, 'name resolution') THEN 'DNS_ERROR'
            WHEN contains(m, 'unauthorized') OR contains(m, 'authentication') OR contains(m, '401') OR contains(m, '403')
                 THEN 'AUTHENTICATION_ERROR'
            ELSE 'GENERIC_ERROR' END AS diagnosis,
       CASE WHEN t IN ('javax.net.ssl.SSLException', 'javax.net.ssl.SSLHandshakeException',
                       'java.security.cert.CertificateException', 'java.net.UnknownHostException')
            THEN 'HIGH' ELSE 'MEDIUM' END AS severity
FROM c
