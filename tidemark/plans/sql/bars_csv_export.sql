-- Rows written per ticker and interval by the merged CSV export.
SELECT ticker, interval, ticker || '_' || interval || '_2025-01-02_historical_data.csv' AS out_name,
       count(*) AS n_rows, 6 AS n_columns
FROM (SELECT DISTINCT ticker, interval, bar_time FROM price_bars)
GROUP BY ticker, interval
