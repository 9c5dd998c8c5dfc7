-- Incoming usd payload days after each coin's last history day and before 2025-02-10.
WITH d AS (SELECT DISTINCT coin_id, ts, price, market_cap, total_volume FROM ticks),
hist AS (
    SELECT coin_id, CAST(make_timestamp(ts * 1000) AS DATE) AS day,
           avg(CASE WHEN price IS NOT NULL AND NOT isnan(price) THEN price END) AS price
    FROM d GROUP BY 1, 2
), last AS (SELECT coin_id, max(day) AS last_day FROM hist WHERE price IS NOT NULL GROUP BY coin_id),
ok AS (
    SELECT coin_id, CAST(json_extract(body, '$.prices') AS JSON[]) AS pr
    FROM price_payloads
    WHERE body IS NOT NULL AND http_status = 200 AND json_valid(body) AND vs_currency = 'usd'
      AND json_type(body) = 'OBJECT' AND json_type(body, '$.prices') = 'ARRAY'
), e AS (SELECT coin_id, unnest(pr) AS pair FROM ok),
t AS (
    SELECT DISTINCT coin_id, CAST(CAST(pair ->> 0 AS DOUBLE) AS BIGINT) AS ts, CAST(pair ->> 1 AS DOUBLE) AS price
    FROM e
), inc AS (
    SELECT coin_id, CAST(make_timestamp(ts * 1000) AS DATE) AS day, avg(price) AS price
    FROM t WHERE price IS NOT NULL GROUP BY 1, 2
)
SELECT inc.coin_id, inc.day, inc.price, 'incoming' AS source
FROM inc LEFT JOIN last ON inc.coin_id = last.coin_id
WHERE inc.day < DATE '2025-02-10' AND (last.last_day IS NULL OR inc.day > last.last_day)
