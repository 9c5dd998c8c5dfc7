"""Downloaded OHLCV bar files: the download date lives in the file name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.delimited import read_delimited

BAR_COLUMNS = ["file_name", "ticker", "interval", "bar_time", "open", "high", "low", "close", "volume"]
FEATURES = ["open", "high", "low", "close", "volume"]


def download_date(file_name_col="file_name") -> F.Column:
    """The ``yyyy-MM-dd`` between the second and third ``_`` of ``<TICKER>_<interval>_<date>_...``."""
    text = F.regexp_extract(F.col(file_name_col) if isinstance(file_name_col, str) else file_name_col,
                            r"^[^_]*_[^_]*_([^_]*)_", 1)
    return F.try_to_date(text, "yyyy-MM-dd")


def latest_download(bars: DataFrame, keys=("ticker", "interval")) -> DataFrame:
    """Rows of the newest download file per (ticker, interval), unchanged.

    The newest date per key comes from a partial aggregate, then a join on
    (key, date) keeps that file's rows, so a ticker with very many rows is
    never gathered in one task.
    """
    keys = list(keys)
    d = bars.withColumn("_dl", download_date())
    newest = d.groupBy(*keys).agg(F.max("_dl").alias("_dl"))
    return d.join(newest, [*keys, "_dl"], "left_semi").drop("_dl")


def merge_downloads(bars: DataFrame) -> DataFrame:
    """One bar per (ticker, interval, bar_time), values from the newest download that holds it."""
    d = bars.withColumn("_dl", download_date())
    best = d.groupBy("ticker", "interval", "bar_time").agg(
        F.max_by(F.struct(*[F.col(c) for c in FEATURES]), F.struct("_dl", "file_name")).alias("b")
    )
    return best.select("ticker", "interval", "bar_time", *[F.col(f"b.{c}").alias(c) for c in FEATURES])


FILE_SCHEMA = "bar_time timestamp_ntz, open double, high double, low double, close double, volume bigint"


def read_bar_files(spark: SparkSession, path: str, separators: dict[str, str], schema: str = FILE_SCHEMA) -> DataFrame:
    """All bars of the downloaded files at ``path``, with the ticker, interval and download date of their names.

    ``separators`` maps each interval to read to the separator of its files.
    Overlapping downloads all stay.
    """
    bars = None
    for interval, sep in separators.items():
        part = read_delimited(spark, path, schema, sep, f"*_{interval}_*")
        bars = part if bars is None else bars.unionByName(part)
    name = F.split("file_name", "_")
    columns = [c for c in bars.columns if c != "file_name"]
    return bars.select("file_name", name[0].alias("ticker"), name[1].alias("interval"), download_date().alias("download_date"), *columns)
