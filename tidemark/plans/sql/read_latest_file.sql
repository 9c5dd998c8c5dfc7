-- Rows of the newest download file per ticker and interval.
WITH b AS (
    SELECT *, CAST(try_strptime(regexp_extract(file_name, '^[^_]*_[^_]*_([^_]*)_', 1), '%Y-%m-%d') AS DATE) AS dl
    FROM price_bars
),
nb AS (SELECT ticker, interval, max(dl) AS dl FROM b GROUP BY 1, 2),
latest AS (SELECT b.* FROM b JOIN nb ON b.ticker = nb.ticker AND b.interval = nb.interval AND b.dl = nb.dl)
SELECT file_name, ticker, interval, bar_time, open, high, low, close, volume FROM latest
