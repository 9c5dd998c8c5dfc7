"""Streaming jobs over landed tables: each call processes what has arrived and returns the maintained table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.common import output_dir
from tidemark.sources.payloads import TICK_ROW_COLUMNS
from tidemark.streaming import flows


def _stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream of the landed table ``name`` under ``data_dir``, a file or a folder of part files that are picked up as they land."""
    path = os.path.join(data_dir, f"{name}.parquet")
    schema = spark.read.parquet(path).schema
    if flows.is_folder(spark, path):
        return flows.file_stream(spark, path, schema)
    return flows.file_stream(spark, data_dir, schema, glob=f"{name}.parquet")


def holdings_stream_refresh(spark: SparkSession, data_dir: str, as_of: str = "2025-01-02",
                            out_dir: str | None = None) -> DataFrame:
    """Report files as a stream: raw table appended per batch, ticker summary refreshed for ``as_of``."""
    root = output_dir(spark, data_dir, "stream/holdings", out_dir)
    stream = _stream(spark, data_dir, "index_reports")
    flows.refresh_holdings(spark, stream, f"{root}/raw", f"{root}/summary", f"{root}/_checkpoint", as_of)
    stamp = as_of.replace("-", "")
    summary = spark.read.parquet(f"{root}/summary")
    return summary.where(F.col("Data_Processamento") == int(stamp) if dict(summary.dtypes)["Data_Processamento"] != "string"
                         else F.col("Data_Processamento") == stamp).select(
        "Codigo", "Total_Qtde_Teorica", "Media_Part", "Frequencia_Transacoes", "Nivel_Participacao", "Ultima_Data",
        "Dias_Desde_Ultima_Transacao", F.lit(stamp).alias("Data_Processamento"))


def payload_stream_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Price payloads as a restartable stream feeding the tick table; rejects quarantined."""
    root = output_dir(spark, data_dir, "stream/payloads", out_dir)
    flows.ingest_payloads(spark, _stream(spark, data_dir, "price_payloads"), f"{root}/ticks", f"{root}/rejects",
                          f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/ticks").select(*TICK_ROW_COLUMNS)


def tick_stream_daily_mean(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily mean prices per coin kept current while ticks land as a stream, late and repeated rows included."""
    root = output_dir(spark, data_dir, "stream/ticks", out_dir)
    flows.maintain_daily_means(spark, _stream(spark, data_dir, "ticks"), f"{root}/store", f"{root}/daily",
                               f"{root}/_checkpoint")
    daily = spark.read.parquet(f"{root}/daily")
    return daily.select("coin_id", F.col("day").cast("date").alias("day"), "price", "n_ticks")

