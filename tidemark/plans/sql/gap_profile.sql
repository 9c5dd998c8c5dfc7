-- Whole-day gaps between consecutive distinct tick times per coin.
WITH d AS (SELECT DISTINCT coin_id, ts FROM ticks),
l AS (SELECT coin_id, ts, lag(ts) OVER (PARTITION BY coin_id ORDER BY ts) AS prev FROM d)
SELECT coin_id, CAST(floor((ts - prev) / 86400000.0) AS BIGINT) AS gap_days, count(*) AS n
FROM l WHERE prev IS NOT NULL GROUP BY 1, 2
