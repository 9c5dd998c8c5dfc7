-- Additive decomposition with a centred 7-row trend and zero-sum phase indices.
WITH d AS (SELECT DISTINCT coin_id, ts, price, market_cap, total_volume FROM ticks),
dm AS (
    SELECT coin_id, CAST(make_timestamp(ts * 1000) AS DATE) AS day,
           avg(CASE WHEN price IS NOT NULL AND NOT isnan(price) THEN price END) AS price
    FROM d GROUP BY 1, 2
),
s AS (SELECT coin_id, day, price, row_number() OVER (PARTITION BY coin_id ORDER BY day) AS t FROM dm WHERE price IS NOT NULL),
n AS (SELECT coin_id, count(*) AS n FROM s GROUP BY coin_id),
tr AS (
    SELECT s.coin_id, s.day, s.price, s.t - 1 AS t0,
           CASE WHEN count(*) OVER w = 7 THEN avg(s.price) OVER w END AS trend
    FROM s JOIN n ON s.coin_id = n.coin_id WHERE n.n >= 14
    WINDOW w AS (PARTITION BY s.coin_id ORDER BY s.day ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
),
ph AS (SELECT coin_id, t0 % 7 AS phase, avg(price - trend) AS idx FROM tr GROUP BY 1, 2),
si AS (SELECT coin_id, phase, idx - avg(idx) OVER (PARTITION BY coin_id) AS seasonal FROM ph)
SELECT tr.coin_id, tr.day, tr.trend, si.seasonal, tr.price - tr.trend - si.seasonal AS resid
FROM tr JOIN si ON tr.coin_id = si.coin_id AND tr.t0 % 7 = si.phase
