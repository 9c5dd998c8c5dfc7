-- Log return against the previous day of the daily series, first row dropped.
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
