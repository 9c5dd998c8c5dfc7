-- Earliest usable tick per coin and UTC day; the smallest price among equal times.
WITH u AS (
    SELECT coin_id, ts, price, CAST(make_timestamp(ts * 1000) AS DATE) AS day
    FROM ticks WHERE price IS NOT NULL AND NOT isnan(price)
), f AS (SELECT coin_id, day, min(ts) AS first_ts FROM u GROUP BY 1, 2)
SELECT f.coin_id, f.day, f.first_ts, min(u.price) AS price
FROM f JOIN u ON u.coin_id = f.coin_id AND u.day = f.day AND u.ts = f.first_ts
GROUP BY 1, 2, 3
