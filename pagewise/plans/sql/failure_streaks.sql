-- Running failure streak, call count, error rate and mean latency after each call of an endpoint.
WITH calls AS (SELECT DISTINCT ON (request_id) * FROM call_log),
     o AS (SELECT *,
                  row_number() OVER w AS calls_so_far,
                  sum(CASE WHEN success THEN 1 ELSE 0 END) OVER w AS successes,
                  sum(coalesce(duration_ms, 0)) OVER w AS dur,
                  sum(CASE WHEN success THEN 1 ELSE 0 END) OVER w AS grp
           FROM calls WINDOW w AS (PARTITION BY api_id ORDER BY ts, request_id ROWS UNBOUNDED PRECEDING))
SELECT request_id, api_id, ts AT TIME ZONE 'UTC' AS ts,
       sum(CASE WHEN success THEN 0 ELSE 1 END) OVER (PARTITION BY api_id, grp ORDER BY ts, request_id
                                                    ROWS UNBOUNDED PRECEDING) AS streak,
       calls_so_far AS calls,
       1 - successes / calls_so_far AS error_rate,
       floor(dur / calls_so_far)::BIGINT AS mean_ms
FROM o
