-- Fixed-window throttle: the first max_events events of each epoch-aligned window per user pass.
WITH ev AS (SELECT DISTINCT ON (event_id) a.*, t.max_events, t.window_s
            FROM user_activity a JOIN rate_tiers t ON a.tier = t.tier WHERE t.algorithm = 'FIXED_WINDOW'),
     b AS (SELECT *, epoch_us(ts) AS us, (floor(epoch_us(ts) / (window_s * 1000000)) * window_s * 1000000)::BIGINT AS start_us
           FROM ev),
     r AS (SELECT *, row_number() OVER (PARTITION BY user_key, start_us ORDER BY ts, event_id) AS rk FROM b)
SELECT event_id, user_key, make_timestamp(start_us) AS window_start, rk <= max_events AS allowed,
       CASE WHEN rk > max_events THEN floor((start_us + window_s * 1000000 - us) / 1000)::BIGINT END AS wait_ms
FROM r
