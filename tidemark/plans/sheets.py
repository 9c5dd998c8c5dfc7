"""Yearly sheet jobs: land all cells as text by date and dataset, export sections as JSON, read by registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.common import output_dir
from tidemark.sources.sheets import LANDING_COLUMNS, default_registry, parse_sheets, section_records, with_file_info
from tidemark.sources.sinks import write_partitioned
from tidemark.sources.tables import load_table


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "sheet_files").select("path", "content")


def sheet_landing(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every sheet cell as text with its section; written as Parquet partitioned by landing date and dataset."""
    cells = parse_sheets(_files(spark, data_dir))
    write_partitioned(cells, output_dir(spark, data_dir, "sheets/landed", out_dir), ["landed", "dataset"])
    return cells


def sheet_json_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each sheet section as a JSON array of line records; one JSON document per dataset and landing."""
    recs = section_records(_files(spark, data_dir))
    path = output_dir(spark, data_dir, "sheets/json", out_dir)
    recs.repartition("landed", "dataset").write.mode("overwrite").partitionBy("landed", "dataset").json(path)
    return recs.select("dataset", "landed", "section_no", "section", "records")


def sheet_read_dataset(spark: SparkSession, data_dir: str, landing: str = "2024-10-01", datasets=None,
                       registry=None) -> DataFrame:
    """Parsed lines of each dataset from the requested landing, or the newest earlier one when it is missing.

    The registry maps dataset -> (file name, separator).  Landings are chosen
    from the file paths alone, then only the chosen files are parsed.
    """
    reg = registry or default_registry()
    known = [(name, *reg[name]) for name in datasets or reg]
    names = spark.createDataFrame(known, "dataset string, file string, sep string")
    files = _files(spark, data_dir).withColumn("file", F.regexp_extract("path", r"([^/]*)$", 1))
    landed = with_file_info(files.join(F.broadcast(names), "file")).where(F.col("landed") <= landing.replace("-", ""))
    newest = landed.groupBy("dataset").agg(F.max("landed").alias("landed"))
    cells = parse_sheets(landed.join(newest, ["dataset", "landed"]).select("path", "content", "dataset", "sep"))
    return cells.select("dataset", F.col("landed").alias("used_landed"),
                        *[c for c in LANDING_COLUMNS if c not in ("dataset", "landed")])
