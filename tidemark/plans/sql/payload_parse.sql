-- One row per [ms, price] pair of every usable price payload.
WITH ok AS (
    SELECT payload_id, coin_id, vs_currency, CAST(json_extract(body, '$.prices') AS JSON[]) AS pr
    FROM price_payloads
    WHERE body IS NOT NULL AND http_status = 200 AND json_valid(body)
      AND json_type(body) = 'OBJECT' AND json_type(body, '$.prices') = 'ARRAY'
), e AS (
    SELECT payload_id, coin_id, vs_currency, unnest(pr) AS pair, unnest(range(len(pr))) AS pos FROM ok
), v AS (
    SELECT payload_id, CAST(pos AS INTEGER) AS pos, coin_id, vs_currency,
           CAST(CAST(pair ->> 0 AS DOUBLE) AS BIGINT) AS ts, CAST(pair ->> 1 AS DOUBLE) AS price
    FROM e
)
SELECT payload_id, pos, coin_id, vs_currency, ts, make_timestamp(ts * 1000) AS tick_time,
       CAST(make_timestamp(ts * 1000) AS DATE) AS tick_date, price
FROM v
