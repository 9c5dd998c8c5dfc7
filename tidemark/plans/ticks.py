"""Coin tick jobs: merged history, daily prices, repeats, gaps, current price and quality."""

from __future__ import annotations

import os
import uuid

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.numbers import millis_to_timestamp
from tidemark.operators import ticks as T
from tidemark.plans.common import output_dir
from tidemark.sources.payloads import TICK_ROW_COLUMNS, parse_payloads
from tidemark.sources.sinks import overwrite_table, write_table
from tidemark.sources.tables import load_table
from tidemark.session import written_once


def _ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "ticks")


def tick_backfill_merge(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge overlapping landed tick batches into one tick per distinct value set; overwrite the merged table."""
    merged = T.merge_ticks(_ticks(spark, data_dir))
    return overwrite_table(merged, output_dir(spark, data_dir, "ticks_merged", out_dir))


def daily_mean_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean usable tick price per coin and UTC day, over distinct ticks."""
    return T.daily_mean(_ticks(spark, data_dir)).select("coin_id", "day", "price", "n_ticks")


def daily_first_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """First usable tick price per coin and UTC day."""
    return T.daily_first(_ticks(spark, data_dir)).select("coin_id", "day", "first_ts", "price")


def series_time_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last tick time, landed rows and distinct ticks per coin."""
    return T.time_bounds(_ticks(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every member of each group of identical landed tick rows, with the group size."""
    return T.duplicate_rows(_ticks(spark, data_dir), T.TICK_COLUMNS)


def gap_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of whole-day gaps between consecutive distinct tick times per coin."""
    return T.gap_profile(_ticks(spark, data_dir))


def zero_gap_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks less than 24 hours after the previous distinct tick of the same coin."""
    return T.zero_gap_rows(_ticks(spark, data_dir))


def latest_price(spark: SparkSession, data_dir: str, default: float = 0.0) -> DataFrame:
    """Current price of every coin requested in the payload table: newest usable tick, else ``default``."""
    requested = load_table(spark, data_dir, "price_payloads").select("coin_id")
    return T.latest_usable(_ticks(spark, data_dir), requested, default)


def tick_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per coin data-quality counts of the landed ticks."""
    return T.quality_report(_ticks(spark, data_dir))


def _append_new_payloads(spark: SparkSession, df: DataFrame, path: str) -> None:
    """Append rows whose payload_id is not yet in the table at ``path`` (so reruns add nothing)."""
    if os.path.exists(path) or _exists(spark, path):
        seen = spark.read.parquet(path).select("payload_id").distinct()
        df = df.join(seen, "payload_id", "left_anti")
    df.write.mode("append").parquet(path)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def payload_parse(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse price payloads into tick rows; rejects go to a quarantine table with a reason.

    Parsed ticks are appended to the parsed-tick table and rejects to the
    quarantine table, each payload once.  Returns the parsed tick rows.
    """
    payloads = load_table(spark, data_dir, "price_payloads")
    ticks, rejects = parse_payloads(payloads)
    _append_new_payloads(spark, rejects, output_dir(spark, data_dir, "payload_rejects", out_dir))
    _append_new_payloads(spark, ticks, output_dir(spark, data_dir, "payload_ticks", out_dir))
    return ticks.select(*TICK_ROW_COLUMNS)


def incoming_daily(payload_ticks: DataFrame, currency: str = "usd") -> DataFrame:
    """Daily mean price per coin from parsed payload ticks of one currency (distinct (coin, ts, price) first)."""
    d = (
        payload_ticks.where((F.col("vs_currency") == currency) & F.col("price").isNotNull())
        .select("coin_id", "ts", "price")
        .distinct()
    )
    day = F.to_date(millis_to_timestamp("ts")).alias("day")
    return d.groupBy("coin_id", day).agg(F.avg("price").alias("price"))


def append_new_days(history: DataFrame, incoming: DataFrame, as_of: str) -> DataFrame:
    """Incoming (coin, day, price) rows strictly after the coin's last history day and before ``as_of``."""
    last = history.groupBy("coin_id").agg(F.max("day").alias("_last"))
    cand = incoming.where(F.col("day") < F.to_date(F.lit(as_of))).join(last, "coin_id", "left")
    new = cand.where(F.col("_last").isNull() | (F.col("day") > F.col("_last")))
    return new.select("coin_id", "day", "price", F.lit("incoming").alias("source"))


def extend_history(spark: SparkSession, path: str, incoming: DataFrame, as_of: str) -> DataFrame:
    """Append to the history stored at ``path`` what :func:`append_new_days` finds new; returns the added rows.

    A second call with the same rows adds nothing, and earlier rows stay.
    """
    added = written_once(append_new_days(spark.read.parquet(path), incoming, as_of), "history-days")
    added.write.mode("append").parquet(path)
    return added


def daily_history_refresh(spark: SparkSession, data_dir: str, as_of: str = "2025-02-10", out_dir: str | None = None) -> DataFrame:
    """Build a daily price history from the landed ticks and extend it with new days from the price payloads.

    Each call starts a history of its own, so that its result can be repeated;
    use :func:`extend_history` to keep one current.  Returns the added rows.
    """
    path = os.path.join(output_dir(spark, data_dir, "daily_history", out_dir), uuid.uuid4().hex)
    base = T.daily_mean(_ticks(spark, data_dir)).where(F.col("price").isNotNull())
    base.select("coin_id", "day", "price", F.lit("history").alias("source")).write.parquet(path)
    ticks, _ = parse_payloads(load_table(spark, data_dir, "price_payloads"))
    return extend_history(spark, path, incoming_daily(ticks), as_of)
