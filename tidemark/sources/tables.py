"""Reading the landed Parquet tables by name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(data_dir, name))


def read_parquet(spark: SparkSession, path: str, schema=None, missing_ok: bool = False) -> DataFrame:
    """Read a Parquet file or folder; with ``missing_ok`` a missing path gives an empty typed frame."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        return reader.parquet(path)
    except Exception as exc:
        if missing_ok and schema is not None and "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], schema)
        raise
