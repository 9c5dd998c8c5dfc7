-- Fourteen-period RSI with Wilder smoothing, by a recursive running mean.
WITH RECURSIVE d AS (SELECT DISTINCT coin_id, ts, price, market_cap, total_volume FROM ticks),
dm AS (
    SELECT coin_id, CAST(make_timestamp(ts * 1000) AS DATE) AS day,
           avg(CASE WHEN price IS NOT NULL AND NOT isnan(price) THEN price END) AS price
    FROM d GROUP BY 1, 2
),
s AS (SELECT coin_id, day, price, row_number() OVER (PARTITION BY coin_id ORDER BY day) AS t FROM dm WHERE price IS NOT NULL),
g AS (
    SELECT coin_id, day, t,
           coalesce(greatest(price - lag(price) OVER (PARTITION BY coin_id ORDER BY day), 0), 0) AS gain,
           coalesce(greatest(lag(price) OVER (PARTITION BY coin_id ORDER BY day) - price, 0), 0) AS loss
    FROM s
),
r AS (
    SELECT coin_id, day, t, gain AS ag, loss AS al FROM g WHERE t = 1
    UNION ALL
    SELECT g.coin_id, g.day, g.t, g.gain / 14.0 + r.ag * 13.0 / 14.0, g.loss / 14.0 + r.al * 13.0 / 14.0
    FROM r JOIN g ON g.coin_id = r.coin_id AND g.t = r.t + 1
)
SELECT coin_id, day,
       CASE WHEN t < 14 THEN NULL
            WHEN al = 0 THEN CASE WHEN ag = 0 THEN 50.0 ELSE 100.0 END
            ELSE 100.0 - 100.0 / (1.0 + ag / al) END AS rsi_14
FROM r
