-- Token bucket per user: starts full, refills whole tokens (the clock moves only then), an admission
-- costs one token and an admitted 429 five more.
WITH RECURSIVE
     ev AS (SELECT DISTINCT ON (event_id) a.*, t.capacity, t.refill_per_s
            FROM user_activity a JOIN rate_tiers t ON a.tier = t.tier WHERE t.algorithm = 'TOKEN_BUCKET'),
     o AS (SELECT *, epoch_us(ts) AS us, row_number() OVER (PARTITION BY user_key ORDER BY ts, event_id) AS i FROM ev),
     r AS (SELECT user_key, i, event_id, us AS clock, capacity > 0 AS allowed,
                  CASE WHEN capacity > 0 AND status = 429 THEN greatest(0, capacity - 6)
                       WHEN capacity > 0 THEN capacity - 1 ELSE capacity END AS tokens
           FROM o WHERE i = 1
           UNION ALL
           SELECT n.user_key, n.i, n.event_id,
                  CASE WHEN floor((n.us - r.clock) * n.refill_per_s / 1000000) > 0 THEN n.us ELSE r.clock END,
                  (CASE WHEN floor((n.us - r.clock) * n.refill_per_s / 1000000) > 0
                        THEN least(n.capacity, r.tokens + floor((n.us - r.clock) * n.refill_per_s / 1000000))
                        ELSE r.tokens END) > 0,
                  CASE WHEN (CASE WHEN floor((n.us - r.clock) * n.refill_per_s / 1000000) > 0
                                  THEN least(n.capacity, r.tokens + floor((n.us - r.clock) * n.refill_per_s / 1000000))
                                  ELSE r.tokens END) > 0
                       THEN CASE WHEN n.status = 429
                                 THEN greatest(0, (CASE WHEN floor((n.us - r.clock) * n.refill_per_s / 1000000) > 0
                                                        THEN least(n.capacity, r.tokens + floor((n.us - r.clock) * n.refill_per_s / 1000000))
                                                        ELSE r.tokens END) - 6)
                                 ELSE (CASE WHEN floor((n.us - r.clock) * n.refill_per_s / 1000000) > 0
                                            THEN least(n.capacity, r.tokens + floor((n.us - r.clock) * n.refill_per_s / 1000000))
                                            ELSE r.tokens END) - 1 END
                       ELSE r.tokens END
           FROM r JOIN o n ON n.user_key = r.user_key AND n.i = r.i + 1)
SELECT event_id, user_key, allowed, CAST(tokens AS BIGINT) AS tokens_after FROM r
