-- Two-bucket sliding-window throttle: a(w) = min(n(w), limit - a(w - 1)); the first a(w) events of a bucket pass.
WITH RECURSIVE
     ev AS (SELECT DISTINCT ON (event_id) a.*, t.max_events, t.window_s
            FROM user_activity a JOIN rate_tiers t ON a.tier = t.tier WHERE t.algorithm = 'SLIDING_WINDOW'),
     e AS (SELECT *, CAST(floor(epoch_us(ts) / (window_s * 1000000)) AS BIGINT) AS bucket,
                  row_number() OVER (PARTITION BY user_key, CAST(floor(epoch_us(ts) / (window_s * 1000000)) AS BIGINT)
                                     ORDER BY ts, event_id) AS rk
           FROM ev),
     b AS (SELECT user_key, bucket, count(*) AS n, max(max_events) AS lim,
                  row_number() OVER (PARTITION BY user_key ORDER BY bucket) AS i
           FROM e GROUP BY user_key, bucket),
     solved AS (SELECT user_key, bucket, i, least(n, lim) AS a FROM b WHERE i = 1
                UNION ALL
                SELECT b.user_key, b.bucket, b.i,
                       least(b.n, greatest(b.lim - CASE WHEN b.bucket = s.bucket + 1 THEN s.a ELSE 0 END, 0))
                FROM solved s JOIN b ON b.user_key = s.user_key AND b.i = s.i + 1)
SELECT e.event_id, e.user_key, make_timestamp(e.bucket * e.window_s * 1000000) AS bucket_start, e.rk <= s.a AS allowed
FROM e JOIN solved s ON e.user_key = s.user_key AND e.bucket = s.bucket
