"""Tick-level operators: merging re-landed batches, repeats, gaps and quality counts.

Tick tables are large and skewed (one coin can hold a big share of all rows),
so nothing here orders a whole coin in one task: aggregates are partial
(map-side) and "previous tick" lookups work inside (coin, day) buckets with a
small per-day carry table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.numbers import millis_to_timestamp, usable

TICK_KEY = ["coin_id", "ts", "price", "market_cap", "total_volume"]
TICK_COLUMNS = TICK_KEY + ["landed_at"]
DAY_MS = 86_400_000


def merge_ticks(ticks: DataFrame) -> DataFrame:
    """One row per distinct tick (coin_id, ts, price, market_cap, total_volume), earliest landing kept.

    Null equals null and NaN equals NaN in the grouping; nothing else is filtered.
    """
    merged = ticks.groupBy(*TICK_KEY).agg(F.min("landed_at").alias("first_landed_at"))
    return merged.select(
        "coin_id", "ts", millis_to_timestamp("ts").alias("tick_time"), "price", "market_cap", "total_volume",
        "first_landed_at",
    )


def distinct_ticks(ticks: DataFrame) -> DataFrame:
    return ticks.select(*TICK_KEY).distinct()


def daily_mean(ticks: DataFrame) -> DataFrame:
    """Mean usable price per coin and UTC day over distinct ticks; days without usable prices give null, 0."""
    d = distinct_ticks(ticks).withColumn("day", F.to_date(millis_to_timestamp("ts")))
    ok = usable("price")
    return d.groupBy("coin_id", "day").agg(
        F.avg(F.when(ok, F.col("price"))).alias("price"),
        F.count(F.when(ok, F.lit(1))).alias("n_ticks"),
    )


def daily_first(ticks: DataFrame) -> DataFrame:
    """Earliest usable tick per coin and UTC day; among equal times the smallest price."""
    d = ticks.where(usable("price")).select(
        "coin_id", "ts", "price", F.to_date(millis_to_timestamp("ts")).alias("day")
    )
    return d.groupBy("coin_id", "day").agg(
        F.min("ts").alias("first_ts"),
        F.min_by("price", F.struct("ts", "price")).alias("price"),
    )


def time_bounds(ticks: DataFrame) -> DataFrame:
    """Per coin: first and last tick time, landed rows and distinct (ts, price, market_cap, total_volume)."""
    groups = ticks.groupBy(*TICK_KEY).agg(F.count(F.lit(1)).alias("n"))
    return groups.groupBy("coin_id").agg(
        millis_to_timestamp(F.min("ts")).alias("first_time"),
        millis_to_timestamp(F.max("ts")).alias("last_time"),
        F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
    )


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with null equal to null (and NaN to NaN), keeping one copy of each key."""
    r = right.select(*[F.col(c).alias(f"__r_{c}") for c in keys], *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(r[f"__r_{c}"]) for c in keys])
    return left.join(r, cond, how).drop(*[f"__r_{c}" for c in keys])


def duplicate_rows(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Every member of each group of two or more identical rows, once per occurrence, with ``group_size``.

    Group sizes are counted with a partial aggregate and joined back, so a huge
    group of copies is never sorted in one task (AQE splits a skewed join side).
    """
    cols = cols or df.columns
    sizes = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("group_size")).where("group_size > 1")
    return null_safe_join(df, sizes, cols).select(*df.columns, "group_size")


def previous_distinct_ts(ticks: DataFrame, key: str = "coin_id", ts: str = "ts") -> DataFrame:
    """Distinct (key, ts) with ``prev_ts``, the previous distinct ts of the same key (null for the first).

    Rows are bucketed by UTC day so one busy key spreads over many tasks; the
    first tick of a bucket takes the last tick of the key's previous non-empty
    day from a small per-(key, day) table.
    """
    d = ticks.select(key, ts).distinct().withColumn("_bucket", F.floor(F.col(ts) / DAY_MS))
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(ts)
    d = d.withColumn("_prev", F.lag(ts).over(in_bucket))
    ends = d.groupBy(key, "_bucket").agg(F.max(ts).alias("_end"))
    carry = ends.withColumn("_carry", F.lag("_end").over(Window.partitionBy(key).orderBy("_bucket"))).select(
        key, "_bucket", "_carry"
    )
    out = d.join(carry, [key, "_bucket"], "left")
    return out.select(key, ts, F.coalesce("_prev", "_carry").alias("prev_ts"))


def gap_profile(ticks: DataFrame) -> DataFrame:
    """Per coin, how many gaps between consecutive distinct tick times span each number of whole days."""
    p = previous_distinct_ts(ticks).where(F.col("prev_ts").isNotNull())
    gap = F.floor((F.col("ts") - F.col("prev_ts")) / DAY_MS).cast("bigint")
    return p.groupBy("coin_id", gap.alias("gap_days")).agg(F.count(F.lit(1)).alias("n"))


def zero_gap_rows(ticks: DataFrame, limit_ms: int = DAY_MS) -> DataFrame:
    """Distinct ticks less than ``limit_ms`` after the coin's previous distinct tick (even across midnight)."""
    p = previous_distinct_ts(ticks)
    gap = F.col("ts") - F.col("prev_ts")
    return p.where(gap < limit_ms).select("coin_id", "ts", "prev_ts", gap.alias("gap_ms"))


def latest_usable(ticks: DataFrame, requested: DataFrame, default: float = 0.0) -> DataFrame:
    """Newest usable tick price per requested coin (ties: later landing, then higher price); else ``default``."""
    best = (
        ticks.where(usable("price"))
        .groupBy("coin_id")
        .agg(F.max_by(F.struct("ts", "price"), F.struct("ts", "landed_at", "price")).alias("b"))
    )
    out = requested.select("coin_id").distinct().join(best, "coin_id", "left")
    return out.select(
        "coin_id", F.col("b.ts").alias("ts"), F.coalesce(F.col("b.price"), F.lit(default)).alias("price")
    )


def quality_report(ticks: DataFrame, late_ms: int = DAY_MS) -> DataFrame:
    """Per coin: rows, exact repeats, conflicting prices, missing and zero prices, late landings, span."""
    tick_time = millis_to_timestamp("ts")
    late = F.col("landed_at") > F.timestamp_add("MILLISECOND", F.lit(late_ms), tick_time)
    per_coin = ticks.groupBy("coin_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(~usable("price"), F.lit(1))).alias("n_null_price"),
        F.count(F.when(F.col("price") == 0, F.lit(1))).alias("n_zero_price"),
        F.count(F.when(late, F.lit(1))).alias("n_late"),
        millis_to_timestamp(F.min("ts")).alias("first_time"),
        millis_to_timestamp(F.max("ts")).alias("last_time"),
    )
    repeats = (
        ticks.groupBy(*TICK_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("coin_id")
        .agg(F.sum(F.col("n") - 1).alias("n_exact_repeats"))
    )
    conflicts = (
        ticks.where(F.col("price").isNotNull())
        .groupBy("coin_id", "ts")
        .agg(F.countDistinct("price").alias("k"))
        .groupBy("coin_id")
        .agg(F.count(F.when(F.col("k") >= 2, F.lit(1))).alias("n_conflicts"))
    )
    out = per_coin.join(repeats, "coin_id", "left").join(conflicts, "coin_id", "left")
    return out.select(
        "coin_id", "n_rows", F.coalesce("n_exact_repeats", F.lit(0)).cast("bigint").alias("n_exact_repeats"),
        F.coalesce("n_conflicts", F.lit(0)).cast("bigint").alias("n_conflicts"), "n_null_price", "n_zero_price",
        "n_late", "first_time", "last_time",
    )
