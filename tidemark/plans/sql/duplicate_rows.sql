-- Every member of each group of two or more identical tick rows.
WITH g AS (
    SELECT coin_id, ts, price, market_cap, total_volume, landed_at, count(*) AS group_size
    FROM ticks GROUP BY ALL HAVING count(*) > 1
)
SELECT t.coin_id, t.ts, t.price, t.market_cap, t.total_volume, t.landed_at, g.group_size
FROM ticks t JOIN g
  ON t.coin_id IS NOT DISTINCT FROM g.coin_id AND t.ts IS NOT DISTINCT FROM g.ts
 AND t.price IS NOT DISTINCT FROM g.price AND t.market_cap IS NOT DISTINCT FROM g.market_cap
 AND t.total_volume IS NOT DISTINCT FROM g.total_volume AND t.landed_at IS NOT DISTINCT FROM g.landed_at
