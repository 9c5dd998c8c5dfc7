-- First and last five bars of each ticker's latest daily series.
WITH b AS (
    SELECT *, CAST(try_strptime(regexp_extract(file_name, '^[^_]*_[^_]*_([^_]*)_', 1), '%Y-%m-%d') AS DATE) AS dl
    FROM price_bars
),
nb AS (SELECT ticker, interval, max(dl) AS dl FROM b GROUP BY 1, 2),
latest AS (SELECT b.* FROM b JOIN nb ON b.ticker = nb.ticker AND b.interval = nb.interval AND b.dl = nb.dl),
raw AS (
    SELECT ticker, bar_time, close,
           row_number() OVER (PARTITION BY ticker ORDER BY bar_time) AS a,
           row_number() OVER (PARTITION BY ticker ORDER BY bar_time DESC) AS d
    FROM latest WHERE interval = '1d'
)
SELECT ticker, 'head' AS "end", CAST(a AS INTEGER) AS pos, bar_time, close FROM raw WHERE a <= 5
UNION ALL
SELECT ticker, 'tail' AS "end", CAST(d AS INTEGER) AS pos, bar_time, close FROM raw WHERE d <= 5
