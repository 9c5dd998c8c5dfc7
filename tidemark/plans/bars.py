"""Daily bar jobs: newest download per ticker, gap filling, splits, scaling, windows, profiles, exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import profile as PR
from tidemark.operators import series as S
from tidemark.operators.scaling import apply_minmax, fit_minmax, invert_minmax
from tidemark.plans.common import output_dir
from tidemark.sources.bars import BAR_COLUMNS, FEATURES, latest_download, merge_downloads
from tidemark.sources.sinks import overwrite_table, write_csv, write_table
from tidemark.sources.tables import load_table

KEYS = ["ticker"]
ORDER = "bar_time"


def _bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "price_bars")


def read_latest_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker and interval, every row of the file with the newest download date in its name."""
    return latest_download(_bars(spark, data_dir)).select(*BAR_COLUMNS)


def latest_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series B before filling: daily rows of each ticker's newest download."""
    bars = _bars(spark, data_dir).where(F.col("interval") == "1d")
    return S.spread_series(latest_download(bars).select("ticker", "bar_time", *FEATURES), KEYS)


def filled_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series B: newest daily download per ticker, filled forward then backward, unfillable rows dropped."""
    return S.fill_forward_backward(latest_daily(spark, data_dir), KEYS, ORDER, FEATURES)


def fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars of each ticker's latest daily series with missing values filled forward, then backward."""
    return filled_daily(spark, data_dir).select("ticker", "bar_time", *FEATURES)


def split_daily(spark: SparkSession, data_dir: str, train: float = 0.8) -> DataFrame:
    return S.chronological_split(filled_daily(spark, data_dir), KEYS, ORDER, train)


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chronological 80/20 train/validation split of each ticker's filled daily series."""
    return split_daily(spark, data_dir).select("ticker", "bar_time", "row_no", "split")


def _scaled(spark: SparkSession, data_dir: str):
    d = split_daily(spark, data_dir)
    state = fit_minmax(d, KEYS, FEATURES, fit_on=F.col("split") == "train")
    return d, state


def minmax_scale(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Scale each feature to [0, 1] with per-ticker min and max of training rows; the state is written."""
    d, state = _scaled(spark, data_dir)
    write_table(state, output_dir(spark, data_dir, "bar_scaler_state", out_dir))
    out = apply_minmax(d, state, KEYS, FEATURES)
    return out.select("ticker", "bar_time", "split", *[c + "_s" for c in FEATURES])


def minmax_inverse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled closes returned to price units with the fitted state; equals the filled close up to rounding."""
    d, state = _scaled(spark, data_dir)
    scaled = apply_minmax(d, state, KEYS, ["close"])
    out = invert_minmax(scaled, state, KEYS, "close_s", "close", "close_restored")
    return out.select("ticker", "bar_time", "close", "close_restored")


def make_sequences(spark: SparkSession, data_dir: str, look_back: int = 30) -> DataFrame:
    """Previous ``look_back`` closes (oldest first) as input and this close as target, whole filled series."""
    d = S.add_windows(filled_daily(spark, data_dir), KEYS, ORDER, "close", look_back)
    return d.select("ticker", "bar_time", "window", F.col("close").alias("target"))


def sequence_table(spark: SparkSession, data_dir: str, look_back: int = 60):
    """(sequences, state): scaled 5-feature windows within each split and the train-fitted scaler state."""
    d, state = _scaled(spark, data_dir)
    scaled = apply_minmax(d, state, KEYS, FEATURES)
    cols = [c + "_s" for c in FEATURES]
    seq = S.add_windows(scaled, ["ticker", "split"], ORDER, cols, look_back, out="features")
    return seq.select("ticker", "bar_time", "split", "features", F.col("close_s").alias("target")), state


def bars_sequence_prep(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sequence-model input: 60-row scaled windows per split; scaler state and sequences are written."""
    seq, state = sequence_table(spark, data_dir)
    write_table(state, output_dir(spark, data_dir, "sequence_scaler_state", out_dir))
    return overwrite_table(seq, output_dir(spark, data_dir, "sequences", out_dir), ["split"], cluster=False)


def linear_window_model(look_back: int = 60, n_features: int = 5, feature: int = 3):
    """Weights of the persistence model: predict the previous row's value of ``feature`` (close)."""
    weights = [0.0] * (look_back * n_features)
    weights[(look_back - 1) * n_features + feature] = 1.0
    return 0.0, weights


def score_linear(seq: DataFrame, bias: float, weights: list[float], out: str = "pred_s") -> DataFrame:
    """Apply a linear model to flattened windows (oldest row first, features in order) as a JVM expression."""
    flat = F.flatten("features")
    w = F.array(*[F.lit(float(x)) for x in weights])
    dot = F.aggregate(F.zip_with(flat, w, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)
    return seq.withColumn(out, dot + F.lit(float(bias)))


def score_sequences(spark: SparkSession, data_dir: str, model=None) -> DataFrame:
    """Apply a trained window model to every prepared window and restore price units.

    ``model`` is ``(bias, weights)`` of a linear model over the flattened
    window; by default the persistence model (previous close).
    """
    bias, weights = model if model is not None else linear_window_model()
    seq, state = sequence_table(spark, data_dir)
    scored = score_linear(seq, bias, weights)
    scored = invert_minmax(scored, state, KEYS, "pred_s", "close", "prediction")
    scored = invert_minmax(scored, state, KEYS, "target", "close", "actual")
    return scored.select("ticker", "bar_time", "split", "actual", "prediction")


def head_tail(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """First and last ``n`` bars of each ticker's latest daily series."""
    d = latest_daily(spark, data_dir)
    asc = F.row_number().over(S.series_window(KEYS, ORDER))
    desc = F.row_number().over(S.Window.partitionBy(*KEYS).orderBy(F.col(ORDER).desc()))
    d = d.withColumn("_a", asc).withColumn("_d", desc)
    head = d.where(F.col("_a") <= n).select("ticker", F.lit("head").alias("end"), F.col("_a").cast("int").alias("pos"),
                                            "bar_time", "close")
    tail = d.where(F.col("_d") <= n).select("ticker", F.lit("tail").alias("end"), F.col("_d").cast("int").alias("pos"),
                                            "bar_time", "close")
    return head.unionByName(tail)


def _daily_long(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = _bars(spark, data_dir).where(F.col("interval") == "1d")
    return PR.to_long(daily, ["ticker", "file_name", "bar_time"], FEATURES)


def bars_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker and bar column: nulls, summary statistics, shape and z-score outlier count."""
    long = _daily_long(spark, data_dir)
    keys = ["ticker", "column"]
    st = PR.second_pass(long, PR.first_pass(long, keys), keys)
    return st.select(
        "ticker", "column", "n_rows", "n_null", (100.0 * F.col("n_null") / F.col("n_rows")).alias("pct_null"),
        "mean", "std", "min", "q1", "median", "q3", "max", PR.skew_expr().alias("skew"), PR.kurt_expr().alias("kurt"),
        F.coalesce("n_outliers", F.lit(0)).cast("bigint").alias("n_outliers"),
    )


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of bar columns per ticker, plus distinct count and mode of the file name."""
    long = _daily_long(spark, data_dir)
    num = PR.first_pass(long, ["ticker", "column"]).select(
        "ticker", "column", F.col("count").cast("bigint").alias("count"), "mean", "std", "min", "q1", "median", "q3",
        "max", F.lit(None).cast("bigint").alias("n_distinct"), F.lit(None).cast("string").alias("mode"),
        F.lit(None).cast("bigint").alias("mode_freq"),
    )
    daily = _bars(spark, data_dir).where(F.col("interval") == "1d")
    txt = PR.text_mode(daily, ["ticker"], "file_name")
    tickers = daily.select("ticker").distinct()
    txt = tickers.join(txt, "ticker", "left").select(
        "ticker", F.lit("file_name").alias("column"), F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        *[F.lit(None).cast("double").alias(c) for c in ("mean", "std", "min", "q1", "median", "q3", "max")],
        "n_distinct", "mode", "mode_freq",
    )
    return num.unionByName(txt)


def zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored daily bar values more than three sample deviations from the ticker's column mean."""
    long = _daily_long(spark, data_dir)
    keys = ["ticker", "column"]
    rows = PR.zscore_rows(long, keys, PR.first_pass(long, keys))
    return rows.select("ticker", "column", "file_name", "bar_time", "value", "z")


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers at the last values within 1.5 IQR and outlier count per ticker and column."""
    long = _daily_long(spark, data_dir)
    keys = ["ticker", "column"]
    st = PR.second_pass(long, PR.first_pass(long, keys), keys).where(F.col("count") > 0)
    return st.select("ticker", "column", "q1", "median", "q3", "lower_whisker", "upper_whisker",
                     F.col("n_box_outliers").cast("bigint").alias("n_outliers"))


def shape_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bias-corrected skewness and excess kurtosis of daily bar columns per ticker."""
    long = _daily_long(spark, data_dir)
    keys = ["ticker", "column"]
    st = PR.second_pass(long, PR.first_pass(long, keys), keys)
    return st.select("ticker", "column", F.col("count").cast("bigint").alias("n"), PR.skew_expr().alias("skew"),
                     PR.kurt_expr().alias("kurt"))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of bar columns per ticker, over rows with both present."""
    daily = _bars(spark, data_dir).where(F.col("interval") == "1d")
    return PR.pair_correlations(daily, ["ticker"], FEATURES)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, null count and null percentage of every column of the landed bars and ticks."""
    return PR.null_profile(_bars(spark, data_dir), "price_bars").unionByName(
        PR.null_profile(load_table(spark, data_dir, "ticks"), "ticks")
    )


def bars_csv_export(spark: SparkSession, data_dir: str, as_of: str = "2025-01-02", out_dir: str | None = None) -> DataFrame:
    """Merged bar history written as CSV with a header, one folder per ticker and interval; counts returned."""
    merged = merge_downloads(_bars(spark, data_dir))
    out = merged.select(
        "ticker", "interval", F.col("bar_time").alias("Date"), F.col("open").alias("Open"), F.col("high").alias("High"),
        F.col("low").alias("Low"), F.col("close").alias("Close"), F.col("volume").alias("Volume"),
    )
    path = output_dir(spark, data_dir, "bars_csv", out_dir)
    write_csv(out.repartition("ticker", "interval").sortWithinPartitions("ticker", "interval", "Date"), path,
              ["ticker", "interval"])
    stamp = F.date_format(F.to_date(F.lit(as_of)), "yyyy-MM-dd")
    counts = merged.groupBy("ticker", "interval").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.select(
        "ticker", "interval",
        F.concat_ws("_", "ticker", "interval", stamp, F.lit("historical_data.csv")).alias("out_name"),
        "n_rows", F.lit(6).alias("n_columns"),
    )
