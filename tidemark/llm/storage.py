"""Intermediate tables in the cluster's shared folder, and joins that broadcast only what is known to be small."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import work_dir

BROADCAST_ROWS = 200_000


def new_folder(spark: SparkSession, label: str) -> str:
    """The path of a folder below the shared checkpoint folder that no other call gets."""
    return work_dir(spark, f"llm/{label}-{uuid.uuid4().hex}")


def stored(df: DataFrame, label: str = "step") -> DataFrame:
    """``df`` written once as Parquet below the shared checkpoint folder and read again.

    Every call takes a folder of its own.  A lost executor rereads the table
    instead of computing what led to it.
    """
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sized(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``max_rows`` rows, else as it is.

    Meant for narrow tables that are already stored, so that counting is cheap.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def gathered(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` in one partition if it has at most ``max_rows`` rows, else as it is.

    Steps over a table that small then need no shuffle.
    """
    return df.coalesce(1) if df.count() <= max_rows else df
