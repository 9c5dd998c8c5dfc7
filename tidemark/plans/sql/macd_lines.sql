-- MACD line, signal and histogram (spans 12, 26, 9), by recursive exponential means.
WITH RECURSIVE d AS (SELECT DISTINCT coin_id, ts, price, market_cap, total_volume FROM ticks),
dm AS (
    SELECT coin_id, CAST(make_timestamp(ts * 1000) AS DATE) AS day,
           avg(CASE WHEN price IS NOT NULL AND NOT isnan(price) THEN price END) AS price
    FROM d GROUP BY 1, 2
),
s AS (SELECT coin_id, day, price, row_number() OVER (PARTITION BY coin_id ORDER BY day) AS t FROM dm WHERE price IS NOT NULL),
r AS (
    SELECT coin_id, day, t, price AS e12, price AS e26, CAST(NULL AS DOUBLE) AS sig FROM s WHERE t = 1
    UNION ALL
    SELECT s.coin_id, s.day, s.t,
           s.price * 2.0 / 13.0 + r.e12 * 11.0 / 13.0,
           s.price * 2.0 / 27.0 + r.e26 * 25.0 / 27.0,
           CASE WHEN s.t = 26 THEN (s.price * 2.0 / 13.0 + r.e12 * 11.0 / 13.0) - (s.price * 2.0 / 27.0 + r.e26 * 25.0 / 27.0)
                WHEN s.t > 26 THEN 0.2 * ((s.price * 2.0 / 13.0 + r.e12 * 11.0 / 13.0) - (s.price * 2.0 / 27.0 + r.e26 * 25.0 / 27.0)) + 0.8 * r.sig
           END
    FROM r JOIN s ON s.coin_id = r.coin_id AND s.t = r.t + 1
)
SELECT coin_id, day,
       CASE WHEN t >= 26 THEN e12 - e26 END AS macd,
       CASE WHEN t >= 34 THEN sig END AS macd_signal,
       CASE WHEN t >= 34 THEN e12 - e26 - sig END AS macd_hist
FROM r
