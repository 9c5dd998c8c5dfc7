-- Gaussian kernel density of each coin's daily log returns on a 100-point grid.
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
st AS (
    SELECT coin_id, count(*) AS n, stddev_samp(log_ret) AS s, min(log_ret) AS lo, max(log_ret) AS hi,
           stddev_samp(log_ret) * power(count(*), -0.2) AS h
    FROM v GROUP BY coin_id HAVING count(*) >= 2 AND stddev_samp(log_ret) > 0
), grid AS (
    SELECT coin_id, n, h, CAST(p AS INTEGER) AS point,
           (lo - 3 * h) + p * ((hi - lo + 6 * h) / 99) AS x
    FROM st, range(0, 100) t(p)
)
SELECT grid.coin_id, grid.point, grid.x,
       sum(exp(-0.5 * power((grid.x - v.log_ret) / grid.h, 2)) / sqrt(2 * pi())) / (grid.n * grid.h) AS density
FROM grid JOIN v ON grid.coin_id = v.coin_id
GROUP BY grid.coin_id, grid.point, grid.x, grid.n, grid.h
