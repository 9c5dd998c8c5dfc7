-- Fifty equal-width bins of each coin's daily log returns, empty bins kept.
WITH lr AS (
    WITH d AS (SELECT DISTINCT coin_id, ts, price, market_cap, total_volume FROM ticks),
    dm AS (
        SELECT coin_id, CAST(make_timestamp(ts * 1000) AS DATE) AS day,
               avg(CASE WHEN price IS NOT NULL AND NOT isnan(price) THEN price END) AS price
        FROM d GROUP BY 1, 2
    ),
    s AS (SELECT coin_id, day, price, row_number() OVER (PARTITION BY coin_id ORDER BY day) AS t FROM dm WHERE price IS NOT NULL),
    l AS (SELECT coin_id, day, price, t, lag(price) OVER (PARTITION BY coin_id ORDER BY day) AS prev FROM s)
    SELECT coin_id, day, price, CASE WHEN price > 0 AND prev > 0 THEN ln(price) - ln(prev) END AS log_ret
    FROM l WHERE t > 1
), v AS (SELECT coin_id, log_ret FROM lr WHERE log_ret IS NOT NULL),
rng AS (SELECT coin_id, min(log_ret) AS lo, max(log_ret) AS hi FROM v GROUP BY coin_id),
c AS (
    SELECT v.coin_id,
           CASE WHEN rng.hi > rng.lo THEN least(CAST(floor((v.log_ret - rng.lo) / ((rng.hi - rng.lo) / 50)) AS INTEGER) + 1, 50)
                ELSE 1 END AS bin,
           count(*) AS n
    FROM v JOIN rng ON v.coin_id = rng.coin_id GROUP BY 1, 2
), grid AS (SELECT coin_id, lo, hi, CAST(unnest(range(1, 51)) AS INTEGER) AS bin FROM rng)
SELECT grid.coin_id, grid.bin, grid.lo + (grid.bin - 1) * ((grid.hi - grid.lo) / 50) AS lower,
       grid.lo + grid.bin * ((grid.hi - grid.lo) / 50) AS upper, coalesce(c.n, 0) AS count
FROM grid LEFT JOIN c ON grid.coin_id = c.coin_id AND grid.bin = c.bin
