-- Summary statistics of daily bar columns per ticker, plus file-name mode.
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
),
f AS (SELECT ticker, file_name, count(*) AS c FROM price_bars WHERE interval = '1d' GROUP BY 1, 2),
fm AS (
    SELECT ticker, sum(c)::BIGINT AS cnt, count(*) AS nd, arg_min(file_name, (-c, file_name)) AS mode, max(c) AS mf
    FROM f GROUP BY ticker
)
SELECT ticker, "column", cnt AS "count", mean, std, mn AS "min", q1, median, q3, mx AS "max",
       CAST(NULL AS BIGINT) AS n_distinct, CAST(NULL AS VARCHAR) AS mode, CAST(NULL AS BIGINT) AS mode_freq
FROM st
UNION ALL
SELECT ticker, 'file_name', cnt, NULL, NULL, NULL, NULL, NULL, NULL, NULL, nd, mode, mf FROM fm
