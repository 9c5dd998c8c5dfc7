"""Reports on the whole coin market: shares by capitalisation, and a backtest of trading signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators import series as S
from tidemark.plans.indicators import KEYS, ORDER, daily_series, indicators
from tidemark.sources.tables import load_table


def dominance(ticks: DataFrame) -> DataFrame:
    """Capitalisation, share of the market and rank of every coin on every day from its first one.

    A value holds until the coin's next day with a tick, or until the last day
    of any coin; each one is stretched over those days by itself.
    """
    usable = ticks.where(F.col("market_cap").isNotNull() & ~F.isnan("market_cap"))
    day = F.to_date(F.timestamp_millis("ts")).alias("day")
    daily = usable.groupBy("coin_id", day).agg(F.max_by("market_cap", F.struct("ts", "market_cap")).alias("market_cap"))
    following = F.lead("day").over(Window.partitionBy("coin_id").orderBy("day"))
    last = daily.agg(F.max("day").alias("last"))
    held = daily.withColumn("next", following).join(F.broadcast(last), F.lit(True))
    days = F.explode(F.sequence("day", F.coalesce(F.date_sub("next", 1), "last")))
    filled = held.select("coin_id", F.col("day").alias("seen"), days.alias("day"), "market_cap")
    on_day = Window.partitionBy("day")
    total = F.sum("market_cap").over(on_day)
    return filled.select(
        "coin_id", "day", "market_cap", (F.col("day") != F.col("seen")).alias("carried"),
        F.when(total != 0, F.col("market_cap") / total).alias("share"),
        F.row_number().over(on_day.orderBy(F.desc("market_cap"), "coin_id")).alias("rank"),
    )


def backtest(signals: DataFrame) -> DataFrame:
    """Growth by holding each coin from an 'up' crossing to the next 'down', against holding it all the time.

    ``signals`` has ``coin_id``, ``day``, ``price`` and ``ma_cross``.  A signal
    acts from the next row on.  A price of 0 is no quote.
    """
    order = S.series_window(KEYS, ORDER)
    earlier, so_far = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(Window.unboundedPreceding, 0)
    quote = F.when(F.col("price") != 0, F.col("price"))
    growth = F.coalesce(quote / F.last(quote, ignorenulls=True).over(earlier), F.lit(1.0))
    held = F.coalesce(F.last("ma_cross", ignorenulls=True).over(earlier) == "up", F.lit(False))
    rows = signals.withColumn("g", growth).withColumn("held", held)
    rows = rows.withColumn("value", F.product(F.when(F.col("held"), F.col("g")).otherwise(1.0)).over(so_far))
    rows = rows.withColumn("fall", 1 - F.col("value") / F.greatest(F.max("value").over(so_far), F.lit(1.0)))
    return rows.groupBy("coin_id").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.count_if("held").alias("n_held"),
        F.count_if(F.col("ma_cross") == "up").alias("n_buys"),
        F.max_by("value", ORDER).alias("growth_strategy"),
        F.product("g").alias("growth_hold"),
        F.max("fall").alias("max_drawdown"),
    )


def market_dominance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every coin's capitalisation, share and rank by day."""
    return dominance(load_table(spark, data_dir, "ticks"))


def signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The moving-average crossings of every coin against simply holding it."""
    table = indicators(daily_series(spark, data_dir))
    cross = S.crossing(F.col("sma_7") - F.col("sma_30"), S.series_window(KEYS, ORDER))
    return backtest(table.select("coin_id", "day", "price", cross.alias("ma_cross")))
