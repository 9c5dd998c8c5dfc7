"""Ordered-series operators over long tables ``(keys..., order, value)``.

Every function works on many series at once: windows are partitioned by the
series keys and ordered by the series order, frames count rows.  Recurrences
(exponential means) are evaluated in closed form with window sums, so they
stay inside the JVM and need no Python per series.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

ROLLING_WINDOWS = (3, 7, 30, 45, 60, 75, 90, 120, 365, 730, 1095)


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def series_window(keys: list[str], order: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(order)


def with_row_number(df: DataFrame, keys: list[str], order: str, name: str = "t") -> DataFrame:
    return df.withColumn(name, F.row_number().over(series_window(keys, order)))


def lag_value(x, w: WindowSpec, n: int = 1) -> Column:
    return F.lag(_c(x), n).over(w)


def forward_fill(x, w: WindowSpec) -> Column:
    """Last non-null value up to this row."""
    return F.last(_c(x), ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))


def backward_fill(x, w: WindowSpec) -> Column:
    """First non-null value from this row on."""
    return F.first(_c(x), ignorenulls=True).over(w.rowsBetween(0, Window.unboundedFollowing))


def simple_return(x, prev) -> Column:
    """``x / prev - 1``; null when either is null or ``prev`` is 0."""
    x, prev = _c(x), _c(prev)
    return F.when(prev != 0, x / prev - 1)


def log_return(x, prev) -> Column:
    """``ln x - ln prev``; null when either is 0 or below."""
    x, prev = _c(x), _c(prev)
    return F.when((x > 0) & (prev > 0), F.log(x) - F.log(prev))


def rolling_mean(x, w: WindowSpec, t, n: int) -> Column:
    """Mean of this row and the ``n - 1`` before it; null until ``n`` rows exist.

    Short windows use a sliding frame; long ones subtract running sums so the
    cost does not grow with the window length.
    """
    x, t = _c(x), _c(t)
    if n <= 64:
        frame = w.rowsBetween(-(n - 1), 0)
        return F.when(F.count(x).over(frame) == n, F.avg(x).over(frame))
    cs = F.sum(x).over(w.rowsBetween(Window.unboundedPreceding, 0))
    return F.when(t > n, (cs - F.lag(cs, n).over(w)) / n).when(t == n, cs / n)


def rolling_std(x, w: WindowSpec, n: int) -> Column:
    """Sample deviation of this row and the ``n - 1`` before it; null unless all ``n`` are present."""
    x = _c(x)
    frame = w.rowsBetween(-(n - 1), 0)
    return F.when(F.count(x).over(frame) == n, F.stddev_samp(x).over(frame))


def spread_series(df: DataFrame, keys: list[str]) -> DataFrame:
    """Hash-partition bounded per-key series on ``keys`` into the session's shuffle partition count.

    Daily series are few rows per byte but feed many window passes, so they
    are spread over every task explicitly rather than coalesced by size; the
    later per-key windows reuse this partitioning without another shuffle.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *keys)


def add_ema(df: DataFrame, keys: list[str], t: str, x: str, alpha: float, out: str, start: int = 1,
            horizon: float = 40.0) -> DataFrame:
    """Add ``out``: the exponential mean ``e[t] = alpha*x[t] + (1-alpha)*e[t-1]`` with ``e[start] = x[start]``.

    ``t`` numbers the rows of each series from 1; rows before ``start`` get
    null and ``x`` must be non-null from ``start`` on.  Closed form:
    ``e[t] = alpha * sum_j r^(t-j) x'[j]`` with ``r = 1 - alpha`` and
    ``x'[start] = x[start]/alpha``.  Rows are cut into blocks of ``P`` rows
    with ``r^P = e^-horizon``; each term is scaled relative to its block start,
    so a running sum inside the block never overflows, and one total for each
    earlier block carries the whole history.  Every window is a running
    (unbounded-preceding) frame.
    """
    u = F.col(t) - start
    if alpha >= 1.0:
        return df.withColumn(out, F.when(u >= 0, F.col(x)))
    lnr = math.log1p(-alpha)
    p = max(1, int(math.ceil(horizon / -lnr)))
    q = F.floor(u / p)
    m = u - q * p
    scaled = F.when(u >= 0, F.when(u == 0, F.col(x) / alpha).otherwise(F.col(x)) * F.exp(-m * lnr))
    d = df.withColumn("_q", q).withColumn("_m", m).withColumn("_xs", scaled)
    in_block = Window.partitionBy(*keys, "_q").orderBy(t).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_c", F.sum("_xs").over(in_block))
    before = Window.partitionBy(*keys).orderBy(t).rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("_m") == p - 1
    d = d.withColumn("_ends", F.collect_list(F.when(end, F.col("_c"))).over(before))
    decay = math.exp(p * lnr)
    total = F.col("_c") + decay * F.aggregate("_ends", F.lit(0.0), lambda held, c: held * decay + c)
    e = F.when(u >= 0, alpha * F.exp(F.col("_m") * lnr) * total)
    return d.withColumn(out, e).drop("_q", "_m", "_xs", "_c", "_ends")


def add_rsi(df: DataFrame, keys: list[str], order: str, price: str = "price", n: int = 14, out: str = "rsi_14") -> DataFrame:
    """Wilder RSI: gains/losses smoothed with alpha 1/n from row 1; 100 when no loss, 50 when flat; null before row n."""
    w = series_window(keys, order)
    d = df.withColumn("_t", F.row_number().over(w))
    diff = F.col(price) - F.lag(price).over(w)
    d = d.withColumn("_gain", F.coalesce(F.greatest(diff, F.lit(0.0)), F.lit(0.0))).withColumn(
        "_loss", F.coalesce(F.greatest(-diff, F.lit(0.0)), F.lit(0.0))
    )
    d = add_ema(d, keys, "_t", "_gain", 1.0 / n, "_ag")
    d = add_ema(d, keys, "_t", "_loss", 1.0 / n, "_al")
    rsi = (
        F.when(F.col("_t") < n, F.lit(None).cast("double"))
        .when(F.col("_al") == 0, F.when(F.col("_ag") == 0, F.lit(50.0)).otherwise(F.lit(100.0)))
        .otherwise(100.0 - 100.0 / (1.0 + F.col("_ag") / F.col("_al")))
    )
    return d.withColumn(out, rsi).drop("_t", "_gain", "_loss", "_ag", "_al")


def add_macd(df: DataFrame, keys: list[str], order: str, price: str = "price", fast: int = 12, slow: int = 26, signal: int = 9) -> DataFrame:
    """MACD line from row ``slow``, its signal (seeded at row ``slow``) from row ``slow + signal - 1``, and histogram."""
    w = series_window(keys, order)
    d = df.withColumn("_t", F.row_number().over(w))
    d = add_ema(d, keys, "_t", price, 2.0 / (fast + 1), "_ef")
    d = add_ema(d, keys, "_t", price, 2.0 / (slow + 1), "_es")
    d = d.withColumn("macd", F.when(F.col("_t") >= slow, F.col("_ef") - F.col("_es")))
    d = add_ema(d, keys, "_t", "macd", 2.0 / (signal + 1), "_sig", start=slow)
    d = d.withColumn("macd_signal", F.when(F.col("_t") >= slow + signal - 1, F.col("_sig")))
    return d.withColumn("macd_hist", F.col("macd") - F.col("macd_signal")).drop("_t", "_ef", "_es", "_sig")


def crossing(diff: Column, w: WindowSpec) -> Column:
    """'up' when ``diff`` turns from <= 0 on the previous row to > 0, 'down' for the reverse."""
    prev = F.lag(diff).over(w)
    return F.when((prev <= 0) & (diff > 0), "up").when((prev > 0) & (diff <= 0), "down")


def add_decomposition(df: DataFrame, keys: list[str], order: str, value: str = "price", period: int = 7, min_rows: int = 14) -> DataFrame:
    """Additive decomposition: centred moving-average trend, zero-sum seasonal index per phase, residual."""
    w = series_window(keys, order)
    half = period // 2
    d = df.withColumn("_t", F.row_number().over(w) - 1).withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    d = d.where(F.col("_n") >= min_rows)
    if period % 2:
        frame = w.rowsBetween(-half, half)
        trend = F.when(F.count(value).over(frame) == period, F.avg(value).over(frame))
    else:
        frame = w.rowsBetween(-half, half)
        ends = F.first(value).over(frame) + F.last(value).over(frame)
        trend = F.when(F.count(value).over(frame) == period + 1, (F.sum(value).over(frame) - ends / 2) / period)
    d = d.withColumn("trend", trend).withColumn("_phase", F.pmod(F.col("_t"), F.lit(period)))
    idx = d.groupBy(*keys, "_phase").agg(F.avg(F.col(value) - F.col("trend")).alias("_idx"))
    idx = idx.withColumn("seasonal", F.col("_idx") - F.avg("_idx").over(Window.partitionBy(*keys)))
    d = d.join(idx.select(*keys, "_phase", "seasonal"), [*keys, "_phase"], "left")
    return d.withColumn("resid", F.col(value) - F.col("trend") - F.col("seasonal")).drop("_t", "_n", "_phase")


def add_windows(df: DataFrame, keys: list[str], order: str, values, look_back: int, out: str = "window",
                drop_last: bool = False) -> DataFrame:
    """Previous ``look_back`` rows (oldest first) of ``values`` per row; rows with fewer earlier rows are dropped.

    ``values`` is one column (a window of scalars) or a list (a window of rows).
    With ``drop_last`` the final sample of each series is dropped as well.
    """
    w = series_window(keys, order)
    item = F.col(values) if isinstance(values, str) else F.array(*[F.col(c).cast("double") for c in values])
    frame = w.rowsBetween(-look_back, -1)
    d = df.withColumn(out, F.collect_list(item).over(frame)).where(F.size(out) == look_back)
    if drop_last:
        d = d.withColumn("_last", F.lead(F.lit(1)).over(w)).where(F.col("_last").isNotNull()).drop("_last")
    return d


def fill_forward_backward(df: DataFrame, keys: list[str], order: str, cols: list[str]) -> DataFrame:
    """Fill nulls from the last earlier value, then leading nulls from the first later one; drop rows still null."""
    w = series_window(keys, order)
    for c in cols:
        df = df.withColumn(c, F.coalesce(forward_fill(c, w), backward_fill(c, w)))
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.where(cond)


def chronological_split(df: DataFrame, keys: list[str], order: str, train: float = 0.8) -> DataFrame:
    """``row_no`` from 1 and ``split``: the first floor(train*n) rows 'train', the rest 'valid'; a lone row trains."""
    w = series_window(keys, order)
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    d = df.withColumn("row_no", F.row_number().over(w).cast("bigint")).withColumn("_n", n)
    cut = F.floor(F.col("_n") * train)
    split = F.when((F.col("_n") == 1) | (F.col("row_no") <= cut), "train").otherwise("valid")
    return d.withColumn("split", split).drop("_n")
