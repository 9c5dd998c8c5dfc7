-- Newest usable tick price per requested coin, 0.0 when none.
WITH r AS (SELECT DISTINCT coin_id FROM price_payloads),
b AS (
    SELECT coin_id, ts, price,
           row_number() OVER (PARTITION BY coin_id ORDER BY ts DESC, landed_at DESC, price DESC) AS rn
    FROM ticks WHERE price IS NOT NULL AND NOT isnan(price)
)
SELECT r.coin_id, b.ts, coalesce(b.price, 0.0) AS price
FROM r LEFT JOIN b ON r.coin_id = b.coin_id AND b.rn = 1
