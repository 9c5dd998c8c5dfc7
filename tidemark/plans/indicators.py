"""Daily price series jobs: returns, moving averages, volatility, RSI, MACD, signals and diagnostics.

All start from the daily series: the mean usable tick price per coin and UTC
day.  A daily series holds at most one row per calendar day, so per-coin
windows stay small however many ticks land; all windows share one
partitioning by coin.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import diagnostics as D
from tidemark.operators import series as S
from tidemark.operators.ticks import daily_mean
from tidemark.plans.common import output_dir
from tidemark.sources.sinks import overwrite_table
from tidemark.sources.tables import load_table

KEYS = ["coin_id"]
ORDER = "day"


def daily_series(spark: SparkSession, data_dir: str, drop_null: bool = True) -> DataFrame:
    """Series D: (coin_id, day, price), null-price days dropped unless ``drop_null`` is False."""
    d = daily_mean(load_table(spark, data_dir, "ticks")).select("coin_id", "day", "price")
    d = d.where(F.col("price").isNotNull()) if drop_null else d
    return S.spread_series(d, KEYS)


def simple_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-filled daily price, previous price and simple return per coin."""
    w = S.series_window(KEYS, ORDER)
    d = daily_series(spark, data_dir, drop_null=False).withColumn("price", S.forward_fill("price", w))
    d = d.withColumn("prev_price", S.lag_value("price", w))
    return d.select("coin_id", "day", "price", "prev_price", S.simple_return("price", "prev_price").alias("ret"))


def log_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log return against the previous day of the series; first row of each coin dropped."""
    w = S.series_window(KEYS, ORDER)
    d = daily_series(spark, data_dir).withColumn("_prev", S.lag_value("price", w)).withColumn(
        "_t", F.row_number().over(w)
    )
    return d.where(F.col("_t") > 1).select("coin_id", "day", "price", S.log_return("price", "_prev").alias("log_ret"))


def rolling_means(spark: SparkSession, data_dir: str, windows=S.ROLLING_WINDOWS) -> DataFrame:
    """Trailing means of the daily price over each window size (rows, not days)."""
    w = S.series_window(KEYS, ORDER)
    d = daily_series(spark, data_dir).withColumn("_t", F.row_number().over(w))
    return d.select("coin_id", "day", *[S.rolling_mean("price", w, "_t", n).alias(f"ma_{n}") for n in windows])


def rolling_volatility(spark: SparkSession, data_dir: str, n: int = 30) -> DataFrame:
    """Sample deviation of the last ``n`` simple returns (as in simple_returns); not annualised."""
    w = S.series_window(KEYS, ORDER)
    r = simple_returns(spark, data_dir)
    return r.select("coin_id", "day", S.rolling_std("ret", w, n).alias(f"volatility_{n}"))


def rsi_wilder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fourteen-period RSI with Wilder smoothing."""
    return S.add_rsi(daily_series(spark, data_dir), KEYS, ORDER).select("coin_id", "day", "rsi_14")


def macd_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """MACD line, signal and histogram with spans 12, 26 and 9."""
    return S.add_macd(daily_series(spark, data_dir), KEYS, ORDER).select(
        "coin_id", "day", "macd", "macd_signal", "macd_hist"
    )


def indicators(series: DataFrame) -> DataFrame:
    """Price, return, 7/30 averages, 30-row volatility, RSI and MACD per coin and day."""
    w = S.series_window(KEYS, ORDER)
    d = series.withColumn("_t", F.row_number().over(w))
    d = d.withColumn("ret", S.simple_return("price", S.lag_value("price", w)))
    d = d.withColumn("sma_7", S.rolling_mean("price", w, "_t", 7)).withColumn(
        "sma_30", S.rolling_mean("price", w, "_t", 30)
    )
    d = d.withColumn("volatility_30", S.rolling_std("ret", w, 30)).drop("_t")
    d = S.add_macd(S.add_rsi(d, KEYS, ORDER), KEYS, ORDER)
    return d.select("coin_id", "day", "price", "ret", "sma_7", "sma_30", "volatility_30", "rsi_14", "macd",
                    "macd_signal", "macd_hist")


def price_indicator_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily indicator table per coin for the price app; overwrites the stored table partitioned by coin."""
    table = indicators(daily_series(spark, data_dir))
    return overwrite_table(table, output_dir(spark, data_dir, "price_indicators", out_dir), ["coin_id"])


def indicator_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days where an average crossing, a MACD crossing or an RSI threshold fires."""
    w = S.series_window(KEYS, ORDER)
    t = indicators(daily_series(spark, data_dir))
    d = t.select(
        "coin_id", "day",
        S.crossing(F.col("sma_7") - F.col("sma_30"), w).alias("ma_cross"),
        S.crossing(F.col("macd") - F.col("macd_signal"), w).alias("macd_cross"),
        F.when(F.col("rsi_14") > 70, "overbought").when(F.col("rsi_14") < 30, "oversold").alias("rsi_zone"),
    )
    return d.where(F.col("ma_cross").isNotNull() | F.col("macd_cross").isNotNull() | F.col("rsi_zone").isNotNull())


def seasonal_decompose(spark: SparkSession, data_dir: str, period: int = 7) -> DataFrame:
    """Additive trend, seasonal and residual parts of each coin's daily price (period 7 rows)."""
    d = S.add_decomposition(daily_series(spark, data_dir), KEYS, ORDER, "price", period=period, min_rows=2 * period)
    return d.select("coin_id", "day", "trend", "seasonal", "resid")


def autocorrelation(spark: SparkSession, data_dir: str, max_lag: int = 40) -> DataFrame:
    """ACF of each coin's daily price for lags 0..40 with 95% Bartlett bands."""
    return D.autocorrelation(daily_series(spark, data_dir), KEYS, ORDER, "price", max_lag)


def partial_autocorrelation(spark: SparkSession, data_dir: str, max_lag: int = 40) -> DataFrame:
    """Yule-Walker PACF of each coin's daily price for lags 0..40."""
    return D.partial_autocorrelation(autocorrelation(spark, data_dir, max_lag), KEYS)


def adf_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Augmented Dickey-Fuller test per coin's daily price (AIC lag choice, MacKinnon p-values)."""
    return D.adf_test(daily_series(spark, data_dir), KEYS, ORDER, "price")


def histogram_bins(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram of each coin's daily log returns, empty bins kept."""
    from tidemark.operators.profile import histogram

    lr = log_returns(spark, data_dir).where(F.col("log_ret").isNotNull())
    return histogram(lr, KEYS, "log_ret", bins).select("coin_id", F.col("bin").cast("int").alias("bin"), "lower",
                                                        "upper", "count")


def kernel_density(spark: SparkSession, data_dir: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density of each coin's daily log returns on a 100-point grid."""
    from tidemark.operators.profile import kernel_density as kde

    lr = log_returns(spark, data_dir).where(F.col("log_ret").isNotNull())
    return kde(lr, KEYS, "log_ret", points)


def describe_approx(spark: SparkSession, data_dir: str, accuracy: int = 1000) -> DataFrame:
    """Exact count, mean, min and max with approximate quartiles of usable tick prices per coin.

    Quartiles come from a mergeable quantile sketch (``percentile_approx``)
    whose rank error is at most ``1/accuracy`` of the count, so very large
    coins never gather their values in one place.
    """
    from tidemark.functions.numbers import usable

    t = load_table(spark, data_dir, "ticks").where(usable("price"))
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    return t.groupBy("coin_id").agg(
        F.count("price").alias("count"), F.avg("price").alias("mean"), F.min("price").alias("min"), q.alias("_q"),
        F.max("price").alias("max"),
    ).select("coin_id", "count", "mean", "min", F.get("_q", 0).alias("q1"), F.get("_q", 1).alias("median"),
             F.get("_q", 2).alias("q3"), "max")
