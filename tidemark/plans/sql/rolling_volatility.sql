-- Thirty-row sample deviation of simple returns of the forward-filled daily series.
WITH d AS (SELECT DISTINCT coin_id, ts, price, market_cap, total_volume FROM ticks),
dm AS (
    SELECT coin_id, CAST(make_timestamp(ts * 1000) AS DATE) AS day,
           avg(CASE WHEN price IS NOT NULL AND NOT isnan(price) THEN price END) AS price
    FROM d GROUP BY 1, 2
),
f AS (SELECT coin_id, day, last_value(price IGNORE NULLS) OVER (PARTITION BY coin_id ORDER BY day
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS price FROM dm),
l AS (SELECT coin_id, day, price, lag(price) OVER (PARTITION BY coin_id ORDER BY day) AS prev_price FROM f),
r AS (SELECT coin_id, day, CASE WHEN prev_price <> 0 THEN price / prev_price - 1 END AS ret FROM l)
SELECT coin_id, day,
       CASE WHEN count(ret) OVER w = 30 THEN stddev_samp(ret) OVER w END AS volatility_30
FROM r
WINDOW w AS (PARTITION BY coin_id ORDER BY day ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
