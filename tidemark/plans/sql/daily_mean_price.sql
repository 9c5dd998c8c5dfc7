-- Mean usable price per coin and UTC day over distinct ticks.
WITH d AS (SELECT DISTINCT coin_id, ts, price, market_cap, total_volume FROM ticks)
SELECT coin_id,
       CAST(make_timestamp(ts * 1000) AS DATE) AS day,
       avg(CASE WHEN price IS NOT NULL AND NOT isnan(price) THEN price END) AS price,
       count(CASE WHEN price IS NOT NULL AND NOT isnan(price) THEN 1 END) AS n_ticks
FROM d
GROUP BY 1, 2
