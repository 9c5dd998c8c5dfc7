-- Trailing moving averages of the daily price over eleven window sizes.
WITH d AS (SELECT DISTINCT coin_id, ts, price, market_cap, total_volume FROM ticks),
dm AS (
    SELECT coin_id, CAST(make_timestamp(ts * 1000) AS DATE) AS day,
           avg(CASE WHEN price IS NOT NULL AND NOT isnan(price) THEN price END) AS price
    FROM d GROUP BY 1, 2
),
s AS (SELECT coin_id, day, price, row_number() OVER (PARTITION BY coin_id ORDER BY day) AS t FROM dm WHERE price IS NOT NULL)
SELECT coin_id, day,
       CASE WHEN t >= 3 THEN avg(price) OVER (PARTITION BY coin_id ORDER BY day ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS ma_3,
       CASE WHEN t >= 7 THEN avg(price) OVER (PARTITION BY coin_id ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS ma_7,
       CASE WHEN t >= 30 THEN avg(price) OVER (PARTITION BY coin_id ORDER BY day ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS ma_30,
       CASE WHEN t >= 45 THEN avg(price) OVER (PARTITION BY coin_id ORDER BY day ROWS BETWEEN 44 PRECEDING AND CURRENT ROW) END AS ma_45,
       CASE WHEN t >= 60 THEN avg(price) OVER (PARTITION BY coin_id ORDER BY day ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) END AS ma_60,
       CASE WHEN t >= 75 THEN avg(price) OVER (PARTITION BY coin_id ORDER BY day ROWS BETWEEN 74 PRECEDING AND CURRENT ROW) END AS ma_75,
       CASE WHEN t >= 90 THEN avg(price) OVER (PARTITION BY coin_id ORDER BY day ROWS BETWEEN 89 PRECEDING AND CURRENT ROW) END AS ma_90,
       CASE WHEN t >= 120 THEN avg(price) OVER (PARTITION BY coin_id ORDER BY day ROWS BETWEEN 119 PRECEDING AND CURRENT ROW) END AS ma_120,
       CASE WHEN t >= 365 THEN avg(price) OVER (PARTITION BY coin_id ORDER BY day ROWS BETWEEN 364 PRECEDING AND CURRENT ROW) END AS ma_365,
       CASE WHEN t >= 730 THEN avg(price) OVER (PARTITION BY coin_id ORDER BY day ROWS BETWEEN 729 PRECEDING AND CURRENT ROW) END AS ma_730,
       CASE WHEN t >= 1095 THEN avg(price) OVER (PARTITION BY coin_id ORDER BY day ROWS BETWEEN 1094 PRECEDING AND CURRENT ROW) END AS ma_1095
FROM s
