-- One row per distinct tick with its earliest landing.
SELECT coin_id, ts, make_timestamp(ts * 1000) AS tick_time, price, market_cap, total_volume,
       min(landed_at) AS first_landed_at
FROM ticks
GROUP BY coin_id, ts, price, market_cap, total_volume
