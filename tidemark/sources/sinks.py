"""Writers: partitioned Parquet with per-partition replacement, CSV exports, SQL names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_partitioned(df: DataFrame, path: str, by: list[str], mode: str = "overwrite", cluster: bool = True,
                      replace_all: bool = False) -> None:
    """Write Parquet partitioned by ``by``; an overwrite replaces only the partitions written.

    With ``replace_all`` an overwrite replaces the whole table instead.  With
    ``cluster`` the rows are first hash-partitioned on ``by`` so each task
    writes whole folders (one file per partition value instead of one per
    task and value), and folders are written in parallel.  Leave it off where
    there are few values, so that a value is not written by a single task.
    """
    if cluster:
        df = df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *by)
    (
        df.write.mode(mode)
        .option("partitionOverwriteMode", "static" if replace_all else "dynamic")
        .partitionBy(*by)
        .parquet(path)
    )


def read_written(df: DataFrame, path: str) -> DataFrame:
    """The table just written from ``df`` at ``path``, read back with ``df``'s column names and types.

    Jobs that must land a table return this read instead of ``df`` itself, so
    the plan runs once and the caller's actions read the stored files.
    """
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_table(df: DataFrame, path: str) -> None:
    """Overwrite an unpartitioned Parquet table."""
    df.write.mode("overwrite").parquet(path)


def overwrite_table(df: DataFrame, path: str, by: list[str] | None = None, cluster: bool = True) -> DataFrame:
    """Replace the whole table at ``path`` with ``df`` (partitioned by ``by`` if given); return the stored rows."""
    if by:
        write_partitioned(df, path, by, cluster=cluster, replace_all=True)
    else:
        write_table(df, path)
    return read_written(df, path)


def register_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Make a written Parquet table queryable by name in SQL (a temporary view over the files)."""
    df = spark.read.parquet(path)
    df.createOrReplaceTempView(name)
    return spark.table(name)


def write_csv(df: DataFrame, path: str, by: list[str] | None = None) -> None:
    """CSV with a header row, optionally one folder per value of ``by``; nulls as empty fields."""
    writer = df.write.mode("overwrite").option("header", "true").option("nullValue", "")
    if by:
        writer = writer.partitionBy(*by)
    writer.csv(path)
