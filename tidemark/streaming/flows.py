"""Streaming jobs: report files to the raw table and holdings summary, payloads to ticks, ticks to daily means.

Each job reads arriving files with a checkpointed file source and handles
every micro-batch in ``foreachBatch``.  Batch handlers are idempotent: a
batch replayed after a failure finds its rows already written (by report
path, payload id or tick value) and adds nothing, so a restart neither loses
nor repeats input.  ``trigger(availableNow=True)`` processes what has landed
and stops; a scheduler can rerun it, or it can run continuously.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.functions.numbers import millis_to_timestamp, usable
from tidemark.plans.holdings import summarise_holdings, with_date_partition
from tidemark.sources.payloads import TICK_ROW_COLUMNS, parse_payloads
from tidemark.sources.reports import REPORT_COLUMNS, parse_reports
from tidemark.sources.sinks import write_partitioned


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory()


def file_stream(spark: SparkSession, source: str, schema: StructType, max_files: int | None = None,
                fmt: str = "parquet", glob: str | None = None) -> DataFrame:
    """A streaming read of files landing under the folder ``source`` (oldest first), optionally name-filtered."""
    reader = spark.readStream.format(fmt).schema(schema).option("latestFirst", "false")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.load(source)


def _run(stream: DataFrame, handler, checkpoint: str, name: str) -> None:
    q = (stream.writeStream.queryName(name).option("checkpointLocation", checkpoint)
         .foreachBatch(handler).trigger(availableNow=True).start())
    q.awaitTermination()


def refresh_holdings(spark: SparkSession, files: DataFrame, raw_path: str, summary_path: str, checkpoint: str,
                     as_of: str) -> None:
    """Parse arriving report files (path, content) into the raw table, then refresh the summary.

    Files are identified by path: rows of a path already in the raw table are
    not appended again.  Afterwards, also if no file arrived, the summary over the
    whole raw table replaces the ``as_of`` partition of the summary table.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        rows = parse_reports(batch.select("path", "content"))
        if path_exists(spark, raw_path):
            seen = spark.read.parquet(raw_path).select("path").distinct()
            rows = rows.join(seen, "path", "left_anti")
        write_partitioned(with_date_partition(rows), raw_path, ["date"], mode="append")

    _run(files, handle, checkpoint, "holdings_refresh")
    if path_exists(spark, raw_path):
        raw = spark.read.parquet(raw_path).select(*REPORT_COLUMNS)
        write_partitioned(summarise_holdings(raw, as_of), summary_path, ["Data_Processamento"], cluster=False)


def ingest_payloads(spark: SparkSession, payloads: DataFrame, ticks_path: str, rejects_path: str,
                    checkpoint: str) -> None:
    """Parse arriving price payloads; append tick rows and rejects, each payload id exactly once."""

    def handle(batch: DataFrame, epoch: int) -> None:
        ticks, rejects = parse_payloads(batch)
        for df, path in ((ticks.select(*TICK_ROW_COLUMNS), ticks_path), (rejects, rejects_path)):
            if path_exists(spark, path):
                df = df.join(spark.read.parquet(path).select("payload_id").distinct(), "payload_id", "left_anti")
            df.write.mode("append").parquet(path)

    _run(payloads, handle, checkpoint, "payload_ingest")


KEY = ["coin_id", "ts", "price", "market_cap", "total_volume"]


def maintain_daily_means(spark: SparkSession, ticks: DataFrame, store_path: str, daily_path: str,
                         checkpoint: str) -> None:
    """Keep per coin and UTC day the mean usable price over distinct ticks while ticks arrive late or twice.

    Distinct ticks are stored partitioned by month.  Each batch only touches
    the months it carries: new distinct ticks are appended to those
    partitions and the daily rows of those months are recomputed and replaced.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        b = batch.select(*KEY).distinct().withColumn("day", F.to_date(millis_to_timestamp("ts")))
        b = b.withColumn("month", F.date_format("day", "yyyy-MM"))
        months = [r[0] for r in b.select("month").distinct().collect()]
        if not months:
            return
        new = b
        if path_exists(spark, store_path):
            old = spark.read.parquet(store_path).where(F.col("month").isin(months))
            cond = reduce(lambda x, y: x & y, [b[c].eqNullSafe(old[c]) for c in KEY])
            new = b.join(old, cond, "left_anti")
        new.repartition("month").write.mode("append").partitionBy("month").parquet(store_path)
        touched = spark.read.parquet(store_path).where(F.col("month").isin(months))
        daily = touched.groupBy("coin_id", "day", "month").agg(
            F.avg(F.when(usable("price"), F.col("price"))).alias("price"),
            F.count(F.when(usable("price"), F.lit(1))).alias("n_ticks"))
        write_partitioned(daily, daily_path, ["month"])

    _run(ticks, handle, checkpoint, "tick_daily_means")
