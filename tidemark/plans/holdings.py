"""Index-report jobs: land parsed reports by date and summarise holdings per ticker."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidemark.functions.numbers import date_stamp, days_since, tier
from tidemark.plans.common import output_dir
from tidemark.sources.reports import REPORT_COLUMNS, parse_reports
from tidemark.sources.sinks import read_written, register_table, write_partitioned
from tidemark.sources.tables import load_table

RAW_VIEW = "index_report_rows"
SUMMARY_VIEW = "holdings_summary"


def parsed_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Constituent rows of every landed report file, duplicates and retries kept."""
    return parse_reports(load_table(spark, data_dir, "index_reports").select("path", "content"))


def with_date_partition(rows: DataFrame) -> DataFrame:
    return rows.withColumn("date", date_stamp("Data"))


def report_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse every landed report and land the rows as Parquet partitioned by ``date=yyyyMMdd``.

    A rerun replaces only the report dates it writes.  The raw table is
    registered for SQL as ``index_report_rows``.  Returns the parsed rows.
    """
    rows = parsed_reports(spark, data_dir)
    path = output_dir(spark, data_dir, "raw/index_reports", out_dir)
    write_partitioned(with_date_partition(rows), path, ["date"])
    register_table(spark, path, RAW_VIEW)
    return rows.select(*REPORT_COLUMNS)


def summarise_holdings(rows: DataFrame, as_of: str) -> DataFrame:
    """Per ticker code: total quantity, mean weight, last date, rows, weight tier, days since, run stamp.

    The mean weight is the exact decimal sum of the 3-decimal weights divided
    by their count, so it does not depend on summation order.  One shuffle;
    partial aggregation absorbs hot tickers.
    """
    agg = rows.groupBy("Codigo").agg(
        F.sum("Qtde_Teorica").alias("Total_Qtde_Teorica"),
        F.sum(F.col("Part").cast("decimal(20,3)")).alias("_part_sum"),
        F.count("Part").alias("_part_n"),
        F.count(F.lit(1)).alias("Frequencia_Transacoes"),
        F.max("Data").alias("Ultima_Data"),
    )
    mean = F.when(F.col("_part_n") > 0, F.col("_part_sum").cast("double") / F.col("_part_n"))
    return agg.select(
        "Codigo",
        "Total_Qtde_Teorica",
        mean.alias("Media_Part"),
        "Frequencia_Transacoes",
        tier(mean).alias("Nivel_Participacao"),
        "Ultima_Data",
        days_since("Ultima_Data", as_of).alias("Dias_Desde_Ultima_Transacao"),
        date_stamp(F.to_date(F.lit(as_of))).alias("Data_Processamento"),
    )


def holdings_summary(spark: SparkSession, data_dir: str, as_of: str = "2025-01-02", out_dir: str | None = None) -> DataFrame:
    """Summary of all parsed report rows per ticker code for the run date ``as_of``.

    Written as Parquet partitioned by ``Data_Processamento`` (the run's
    partition is replaced) and registered for SQL as ``holdings_summary``.
    """
    summary = summarise_holdings(parsed_reports(spark, data_dir), as_of)
    path = output_dir(spark, data_dir, "refined/holdings_summary", out_dir)
    write_partitioned(summary, path, ["Data_Processamento"], cluster=False)
    register_table(spark, path, SUMMARY_VIEW)
    run = date_stamp(F.to_date(F.lit(as_of)))
    return read_written(summary, path).where(F.col("Data_Processamento") == run)


def latest_partition_value(spark: SparkSession, path: str, column: str = "date", fmt: str = "yyyyMMdd"):
    """Newest partition value of ``column`` that is a valid date in ``fmt``; others are ignored."""
    schema = StructType([StructField(column, StringType())])
    values = spark.read.schema(schema).parquet(path).select(column).distinct()
    valid = values.where(F.col(column).rlike(r"^\d{8}$") & F.try_to_timestamp(F.col(column), F.lit(fmt)).isNotNull())
    row = valid.agg(F.max(F.try_to_timestamp(F.col(column), F.lit(fmt))).alias("d")).first()
    return None if row is None or row["d"] is None else row["d"].strftime("%Y%m%d")


def latest_report_snapshot(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every row of the newest valid ``date=yyyyMMdd`` partition of the raw report table.

    The raw table is landed first (as ``report_ingest``); the read is then
    pruned to the single newest partition.
    """
    report_ingest(spark, data_dir, out_dir)
    path = output_dir(spark, data_dir, "raw/index_reports", out_dir)
    newest = latest_partition_value(spark, path)
    raw = spark.read.parquet(path)
    if newest is None:
        return raw.where(F.lit(False)).select(*REPORT_COLUMNS)
    return raw.where(F.col("date") == F.lit(newest).cast(raw.schema["date"].dataType)).select(*REPORT_COLUMNS)
