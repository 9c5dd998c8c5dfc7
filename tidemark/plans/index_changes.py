"""How indexes change between consecutive reports: turnover, and what each constituent added to the move."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.asof import as_of
from tidemark.operators.series import simple_return
from tidemark.plans.holdings import parsed_reports
from tidemark.sources.bars import merge_downloads
from tidemark.sources.tables import load_table


def compositions(rows: DataFrame) -> DataFrame:
    """Weight of each code on each report date of an index; lines and reports landed twice count once."""
    code = F.regexp_replace("Codigo", r"^\s+|\s+$", "").alias("code")
    dated = rows.where(F.col("Data").isNotNull()).select("index_code", F.to_date("Data").alias("report_date"), code, "Part")
    return dated.groupBy("index_code", "report_date", "code").agg(F.max("Part").alias("weight"))


def report_pairs(holdings: DataFrame) -> DataFrame:
    """Each report date of an index with the one before it."""
    dates = holdings.select("index_code", "report_date").distinct()
    previous = F.lag("report_date").over(Window.partitionBy("index_code").orderBy("report_date"))
    return dates.withColumn("previous_date", previous).where(F.col("previous_date").isNotNull())


def turnover(holdings: DataFrame) -> DataFrame:
    """Codes added and removed, and the share of weight that moved, for each report but an index's first."""
    pairs = report_pairs(holdings)
    weight = F.coalesce("weight", F.lit(0.0))
    now = holdings.join(pairs, ["index_code", "report_date"]).select("index_code", "report_date", "code", weight.alias("now"))
    earlier = holdings.withColumnRenamed("report_date", "previous_date").join(pairs, ["index_code", "previous_date"])
    both = now.join(earlier.select("index_code", "report_date", "code", weight.alias("before")), ["index_code", "report_date", "code"], "full")
    moved = F.sum(F.abs(F.coalesce("now", F.lit(0.0)) - F.coalesce("before", F.lit(0.0)))) / 2
    changes = both.groupBy("index_code", "report_date").agg(
        F.count("now").alias("n_codes"),
        F.count_if(F.col("before").isNull()).alias("n_added"),
        F.count_if(F.col("now").isNull()).alias("n_removed"),
        moved.alias("turnover"),
    )
    return changes.join(pairs, ["index_code", "report_date"]).select(
        "index_code", "report_date", "previous_date", "n_codes", "n_added", "n_removed", "turnover"
    )


def attribution(holdings: DataFrame, closes: DataFrame) -> DataFrame:
    """Starting weight times price return of each code held on the report before.

    ``closes`` has ``code``, ``day`` and ``close``.  Codes without a price at
    either end keep their row, with a null return.
    """
    pairs = report_pairs(holdings).toDF("index_code", "to_date", "from_date")
    held = holdings.withColumnRenamed("report_date", "from_date").join(pairs, ["index_code", "from_date"])
    asked = held.select("code", F.col("from_date").alias("day")).union(held.select("code", "to_date"))
    prices = as_of(asked, closes, "code", "day", "close")
    for end in ("from", "to"):
        held = held.join(prices.toDF("code", f"{end}_date", f"price_{end}"), ["code", f"{end}_date"], "left")
    held = held.withColumn("ret", simple_return("price_to", "price_from"))
    return held.select(
        "index_code", "from_date", "to_date", "code", "weight", "price_from", "price_to", "ret", (F.col("weight") / 100 * F.col("ret")).alias("contribution")
    )


def index_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turnover of every index between consecutive reports."""
    return turnover(compositions(parsed_reports(spark, data_dir)))


def index_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each constituent added to its index's move between consecutive reports, by daily closes."""
    bars = merge_downloads(load_table(spark, data_dir, "price_bars").where(F.col("interval") == "1d"))
    closes = bars.select(F.col("ticker").alias("code"), F.col("bar_time").alias("day"), "close")
    return attribution(compositions(parsed_reports(spark, data_dir)), closes)
