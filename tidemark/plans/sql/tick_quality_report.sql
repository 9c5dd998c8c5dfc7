-- Per coin data-quality counts of the landed ticks.
WITH base AS (
    SELECT coin_id, count(*) AS n_rows,
           count(CASE WHEN price IS NULL OR isnan(price) THEN 1 END) AS n_null_price,
           count(CASE WHEN price = 0 THEN 1 END) AS n_zero_price,
           count(CASE WHEN landed_at > make_timestamp(ts * 1000) + INTERVAL 24 HOUR THEN 1 END) AS n_late,
           make_timestamp(min(ts) * 1000) AS first_time, make_timestamp(max(ts) * 1000) AS last_time
    FROM ticks GROUP BY coin_id
), rep AS (
    SELECT coin_id, sum(n - 1) AS r FROM (
        SELECT coin_id, count(*) AS n FROM ticks GROUP BY coin_id, ts, price, market_cap, total_volume, landed_at
    ) GROUP BY coin_id
), con AS (
    SELECT coin_id, count(*) FILTER (WHERE k >= 2) AS c FROM (
        SELECT coin_id, ts, count(DISTINCT price) AS k FROM ticks WHERE price IS NOT NULL GROUP BY coin_id, ts
    ) GROUP BY coin_id
)
SELECT base.coin_id, n_rows, coalesce(rep.r, 0)::BIGINT AS n_exact_repeats, coalesce(con.c, 0)::BIGINT AS n_conflicts,
       n_null_price, n_zero_price, n_late, first_time, last_time
FROM base LEFT JOIN rep ON base.coin_id = rep.coin_id LEFT JOIN con ON base.coin_id = con.coin_id
