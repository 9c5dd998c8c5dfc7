"""Folders of delimited text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_delimited(spark: SparkSession, path: str, schema: str, sep: str = ",", names: str = "*", encoding: str = "UTF-8") -> DataFrame:
    """Rows of the files below ``path`` whose name matches the pattern ``names``, with each row's ``file_name``.

    Every file starts with a header line; columns take the names and types of
    ``schema`` by position.  Empty fields are null, as are values that are not
    of their column's type.
    """
    reader = spark.read.schema(schema).option("header", True).option("enforceSchema", True)
    files = reader.option("sep", sep).option("encoding", encoding).option("pathGlobFilter", names).csv(path)
    return files.select(F.col("_metadata.file_name").alias("file_name"), *[F.col(f"`{c}`") for c in files.columns])
