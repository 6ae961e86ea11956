-- Leaky bucket per user: starts empty, drains whole units (the clock moves only then), admits below capacity.
WITH RECURSIVE
     ev AS (SELECT DISTINCT ON (event_id) a.*, t.capacity, t.refill_per_s
            FROM user_activity a JOIN rate_tiers t ON a.tier = t.tier WHERE t.algorithm = 'LEAKY_BUCKET'),
     o AS (SELECT *, epoch_us(ts) AS us, row_number() OVER (PARTITION BY user_key ORDER BY ts, event_id) AS i FROM ev),
     r AS (SELECT user_key, i, event_id, us AS clock, 0 < capacity AS allowed,
                  CASE WHEN 0 < capacity THEN 1 ELSE 0 END AS level
           FROM o WHERE i = 1
           UNION ALL
           SELECT n.user_key, n.i, n.event_id,
                  CASE WHEN floor((n.us - r.clock) * n.refill_per_s / 1000000) > 0 THEN n.us ELSE r.clock END,
                  (CASE WHEN floor((n.us - r.clock) * n.refill_per_s / 1000000) > 0
                        THEN greatest(0, r.level - floor((n.us - r.clock) * n.refill_per_s / 1000000))
                        ELSE r.level END) < n.capacity,
                  (CASE WHEN floor((n.us - r.clock) * n.refill_per_s / 1000000) > 0
                        THEN greatest(0, r.level - floor((n.us - r.clock) * n.refill_per_s / 1000000))
                        ELSE r.level END)
                  + CASE WHEN (CASE WHEN floor((n.us - r.clock) * n.refill_per_s / 1000000) > 0
                                    THEN greatest(0, r.level - floor((n.us - r.clock) * n.refill_per_s / 1000000))
                                    ELSE r.level END) < n.capacity THEN 1 ELSE 0 END
           FROM r JOIN o n ON n.user_key = r.user_key AND n.i = r.i + 1)
SELECT event_id, user_key, allowed, CAST(level AS BIGINT) AS level_after FROM r
