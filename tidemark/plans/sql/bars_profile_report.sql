-- Profile of daily bar columns per ticker.
WITH long AS (
    UNPIVOT (SELECT ticker, file_name, bar_time, CAST(open AS DOUBLE) AS open, CAST(high AS DOUBLE) AS high,
                    CAST(low AS DOUBLE) AS low, CAST(close AS DOUBLE) AS close, CAST(volume AS DOUBLE) AS volume
             FROM price_bars WHERE interval = '1d')
    ON open, high, low, close, volume INTO NAME "column" VALUE value
),
allrows AS (
    SELECT p.ticker, c."column", count(*) AS n_rows FROM price_bars p
    CROSS JOIN (VALUES ('open'), ('high'), ('low'), ('close'), ('volume')) c("column")
    WHERE p.interval = '1d' GROUP BY 1, 2
),
st AS (
    SELECT ticker, "column", count(value) AS cnt, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS mn,
           quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
           max(value) AS mx
    FROM long GROUP BY 1, 2
),
mom AS (
    SELECT l.ticker, l."column", avg(power(l.value - st.mean, 2)) AS m2, avg(power(l.value - st.mean, 3)) AS m3,
           avg(power(l.value - st.mean, 4)) AS m4,
           count(*) FILTER (WHERE st.std > 0 AND abs(l.value - st.mean) / st.std > 3) AS n_out,
           min(l.value) FILTER (WHERE l.value >= st.q1 - 1.5 * (st.q3 - st.q1)) AS lw,
           max(l.value) FILTER (WHERE l.value <= st.q3 + 1.5 * (st.q3 - st.q1)) AS uw,
           count(*) FILTER (WHERE l.value < st.q1 - 1.5 * (st.q3 - st.q1) OR l.value > st.q3 + 1.5 * (st.q3 - st.q1)) AS n_box
    FROM long l JOIN st ON l.ticker = st.ticker AND l."column" = st."column"
    GROUP BY 1, 2
)
SELECT a.ticker, a."column", a.n_rows, a.n_rows - st.cnt AS n_null, 100.0 * (a.n_rows - st.cnt) / a.n_rows AS pct_null,
       st.mean, st.std, st.mn AS "min", st.q1, st.median, st.q3, st.mx AS "max",
       CASE WHEN st.cnt >= 3 AND mom.m2 > 0 THEN mom.m3 / power(mom.m2, 1.5) * sqrt(st.cnt * (st.cnt - 1)) / (st.cnt - 2) END AS skew,
       CASE WHEN st.cnt >= 4 AND mom.m2 > 0 THEN ((st.cnt + 1) * (mom.m4 / (mom.m2 * mom.m2) - 3) + 6) * (st.cnt - 1) / ((st.cnt - 2) * (st.cnt - 3)) END AS kurt,
       coalesce(mom.n_out, 0) AS n_outliers
FROM allrows a JOIN st ON a.ticker = st.ticker AND a."column" = st."column"
LEFT JOIN mom ON a.ticker = mom.ticker AND a."column" = mom."column"
