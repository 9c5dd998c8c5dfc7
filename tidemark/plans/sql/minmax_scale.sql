-- Min-max scaling per ticker fitted on training rows.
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
),
sp AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY bar_time) AS row_no,
           count(*) OVER (PARTITION BY ticker) AS n
    FROM filled
),
split AS (SELECT *, CASE WHEN n = 1 OR row_no <= floor(0.8 * n) THEN 'train' ELSE 'valid' END AS split FROM sp),
st AS (
    SELECT ticker,
           min(open) AS o0, max(open) AS o1, min(high) AS h0, max(high) AS h1, min(low) AS l0, max(low) AS l1,
           min(close) AS c0, max(close) AS c1, min(volume)::DOUBLE AS v0, max(volume)::DOUBLE AS v1
    FROM split WHERE split = 'train' GROUP BY ticker
)
SELECT s.ticker, s.bar_time, s.split,
       CASE WHEN st.o1 <> st.o0 THEN (s.open - st.o0) / (st.o1 - st.o0) ELSE 0.0 END AS open_s,
       CASE WHEN st.h1 <> st.h0 THEN (s.high - st.h0) / (st.h1 - st.h0) ELSE 0.0 END AS high_s,
       CASE WHEN st.l1 <> st.l0 THEN (s.low - st.l0) / (st.l1 - st.l0) ELSE 0.0 END AS low_s,
       CASE WHEN st.c1 <> st.c0 THEN (s.close - st.c0) / (st.c1 - st.c0) ELSE 0.0 END AS close_s,
       CASE WHEN st.v1 <> st.v0 THEN (s.volume - st.v0) / (st.v1 - st.v0) ELSE 0.0 END AS volume_s
FROM split s JOIN st ON s.ticker = st.ticker
