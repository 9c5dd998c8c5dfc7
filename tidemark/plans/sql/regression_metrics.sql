-- Persistence-forecast errors per coin: previous day's price against this day's price.
WITH d AS (SELECT DISTINCT coin_id, ts, price, market_cap, total_volume FROM ticks),
dm AS (
    SELECT coin_id, CAST(make_timestamp(ts * 1000) AS DATE) AS day,
           avg(CASE WHEN price IS NOT NULL AND NOT isnan(price) THEN price END) AS price
    FROM d GROUP BY 1, 2
),
s AS (SELECT coin_id, day, price, row_number() OVER (PARTITION BY coin_id ORDER BY day) AS t FROM dm WHERE price IS NOT NULL),
l AS (SELECT coin_id, price AS actual, lag(price) OVER (PARTITION BY coin_id ORDER BY day) AS predicted FROM s),
p AS (SELECT * FROM l WHERE predicted IS NOT NULL)
SELECT coin_id, count(*) AS n, avg((actual - predicted) * (actual - predicted)) AS mse,
       sqrt(avg((actual - predicted) * (actual - predicted))) AS rmse, avg(abs(actual - predicted)) AS mae,
       100 * avg(CASE WHEN actual <> 0 THEN abs(actual - predicted) / abs(actual) END) AS mape
FROM p GROUP BY coin_id
