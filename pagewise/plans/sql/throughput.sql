-- Requests, records and bytes per endpoint per epoch-aligned UTC hour, and per second of the hour.
WITH calls AS (SELECT DISTINCT ON (request_id) * FROM call_log)
SELECT api_id,
       date_trunc('hour', ts AT TIME ZONE 'UTC') AS window_start,
       count(*) AS requests, sum(records) AS records, sum(bytes) AS bytes,
       count(*) / 3600.0 AS requests_per_s, sum(records) / 3600.0 AS records_per_s, sum(bytes) / 3600.0 AS bytes_per_s
FROM calls
GROUP BY api_id, date_trunc('hour', ts AT TIME ZONE 'UTC')
