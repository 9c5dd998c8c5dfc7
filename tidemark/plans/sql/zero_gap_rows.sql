-- Distinct ticks less than 24 hours after the previous distinct tick of the coin.
WITH d AS (SELECT DISTINCT coin_id, ts FROM ticks),
l AS (SELECT coin_id, ts, lag(ts) OVER (PARTITION BY coin_id ORDER BY ts) AS prev_ts FROM d)
SELECT coin_id, ts, prev_ts, ts - prev_ts AS gap_ms FROM l WHERE ts - prev_ts < 86400000
