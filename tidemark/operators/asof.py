"""The latest earlier value of another table, for any number of keys and dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of(asked: DataFrame, values: DataFrame, key: str, day: str, value: str) -> DataFrame:
    """The distinct ``key`` and ``day`` of ``asked`` with the latest non-null ``value`` on or before that day.

    ``values`` has ``key``, ``value`` and ``day``, a date or timestamp.  Rows
    are compared within one month of a key at a time; one row for each month
    carries the last value on, so no task gathers the history of a key.
    """
    month = F.trunc(F.to_date(day), "month")
    known = values.where(F.col(value).isNotNull()).select(key, month.alias("_m"), F.to_date(day).alias("_d"), F.col(day).cast("timestamp").alias("_at"), value)
    wanted = asked.select(key, day).distinct().select(key, month.alias("_m"), F.col(day).alias("_d"))
    last = known.groupBy(key, "_m").agg(F.max_by(value, F.struct("_at", value)).alias("_last"))
    months = last.join(wanted.select(key, "_m").distinct(), [key, "_m"], "full")
    before = Window.partitionBy(key).orderBy("_m").rowsBetween(Window.unboundedPreceding, -1)
    carried = months.select(key, "_m", F.last("_last", ignorenulls=True).over(before).alias("_carried"))
    rows = known.withColumn("_asked", F.lit(False)).unionByName(wanted.withColumn("_asked", F.lit(True)), allowMissingColumns=True)
    within = Window.partitionBy(key, "_m").orderBy("_d", "_asked", "_at", value).rowsBetween(Window.unboundedPreceding, 0)
    found = rows.select(key, "_m", "_d", "_asked", F.last(value, ignorenulls=True).over(within).alias("_found")).where("_asked")
    return found.join(carried, [key, "_m"], "left").select(key, F.col("_d").alias(day), F.coalesce("_found", "_carried").alias(value))
