-- First and last tick time, landed rows and distinct ticks per coin.
WITH g AS (
    SELECT coin_id, ts, count(*) AS n FROM ticks GROUP BY coin_id, ts, price, market_cap, total_volume
)
SELECT coin_id, make_timestamp(min(ts) * 1000) AS first_time, make_timestamp(max(ts) * 1000) AS last_time,
       sum(n)::BIGINT AS n_rows, count(*) AS n_distinct
FROM g GROUP BY coin_id
