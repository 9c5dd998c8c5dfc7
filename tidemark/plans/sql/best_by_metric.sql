-- Lag-k persistence forecast (k = 1..7) with the lowest RMSE per coin; smaller k wins ties.
WITH d AS (SELECT DISTINCT coin_id, ts, price, market_cap, total_volume FROM ticks),
dm AS (
    SELECT coin_id, CAST(make_timestamp(ts * 1000) AS DATE) AS day,
           avg(CASE WHEN price IS NOT NULL AND NOT isnan(price) THEN price END) AS price
    FROM d GROUP BY 1, 2
),
s AS (SELECT coin_id, day, price, row_number() OVER (PARTITION BY coin_id ORDER BY day) AS t FROM dm WHERE price IS NOT NULL),
n AS (SELECT coin_id, count(*) AS n FROM s GROUP BY coin_id),
lg AS (
    SELECT s.coin_id, s.price,
           lag(price, 1) OVER w AS l1,
           lag(price, 2) OVER w AS l2,
           lag(price, 3) OVER w AS l3,
           lag(price, 4) OVER w AS l4,
           lag(price, 5) OVER w AS l5,
           lag(price, 6) OVER w AS l6,
           lag(price, 7) OVER w AS l7
    FROM s JOIN n ON s.coin_id = n.coin_id WHERE n.n >= 8
    WINDOW w AS (PARTITION BY s.coin_id ORDER BY s.day)
), c AS (
    SELECT coin_id, 1 AS k, price, l1 AS f FROM lg
    UNION ALL SELECT coin_id, 2 AS k, price, l2 AS f FROM lg
    UNION ALL SELECT coin_id, 3 AS k, price, l3 AS f FROM lg
    UNION ALL SELECT coin_id, 4 AS k, price, l4 AS f FROM lg
    UNION ALL SELECT coin_id, 5 AS k, price, l5 AS f FROM lg
    UNION ALL SELECT coin_id, 6 AS k, price, l6 AS f FROM lg
    UNION ALL SELECT coin_id, 7 AS k, price, l7 AS f FROM lg
), r AS (SELECT coin_id, k, sqrt(avg((price - f) * (price - f))) AS rmse FROM c WHERE f IS NOT NULL GROUP BY 1, 2)
SELECT coin_id, CAST(arg_min(k, (rmse, k)) AS INTEGER) AS best_k, min(rmse) AS rmse FROM r GROUP BY coin_id
