-- Newest daily series per ticker filled forward, then backward.
WITH b AS (
    SELECT *, CAST(try_strptime(regexp_extract(file_name, '^[^_]*_[^_]*_([^_]*)_', 1), '%Y-%m-%d') AS DATE) AS dl
    FROM price_bars
),
nb AS (SELECT ticker, interval, max(dl) AS dl FROM b GROUP BY 1, 2),
latest AS (SELECT b.* FROM b JOIN nb ON b.ticker = nb.ticker AND b.interval = nb.interval AND b.dl = nb.dl),
raw AS (SELECT ticker, bar_time, open, high, low, close, volume FROM latest WHERE interval = '1d'),
ff AS (
    SELECT ticker, bar_time,
           coalesce(last_value(open IGNORE NULLS) OVER fw, first_value(open IGNORE NULLS) OVER bw) AS open,
           coalesce(last_value(high IGNORE NULLS) OVER fw, first_value(high IGNORE NULLS) OVER bw) AS high,
           coalesce(last_value(low IGNORE NULLS) OVER fw, first_value(low IGNORE NULLS) OVER bw) AS low,
           coalesce(last_value(close IGNORE NULLS) OVER fw, first_value(close IGNORE NULLS) OVER bw) AS close,
           coalesce(last_value(volume IGNORE NULLS) OVER fw, first_value(volume IGNORE NULLS) OVER bw) AS volume
    FROM raw
    WINDOW fw AS (PARTITION BY ticker ORDER BY bar_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           bw AS (PARTITION BY ticker ORDER BY bar_time ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
filled AS (
    SELECT * FROM ff
    WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
)
SELECT ticker, bar_time, open, high, low, close, volume FROM filled
