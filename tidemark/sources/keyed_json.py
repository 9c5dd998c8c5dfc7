"""Reads exports that are one huge JSON object, ``{"<id>": {...}, "<id>": {...}, ...}``, in parallel.

Spark cuts the text at each ``}``, so that a file of any size is read in many
splits.  Where a split starts, it is not known whether the place is inside a
string, nor how deeply it is nested.  A first scan finds what each split does
to either state; adding these up tells how each split starts.  A second scan
cuts the members out and joins those that lie across splits.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructType

from tidemark.session import ship_package, written_once

ESCAPED = re.compile(r"\\.", re.DOTALL)
WHOLE, HEAD, REST = 0, 1, -1


def _depths(text: str) -> tuple[int, int, int]:
    """Change of depth by ``text`` if it starts outside a string, if inside one, and its number of quotes."""
    parts = (ESCAPED.sub("", text) if "\\" in text else text).split('"')
    outside, inside = (
        sum(p.count("{") + p.count("[") - p.count("}") - p.count("]") for p in parts[first::2]) for first in (0, 1)
    )
    return outside, inside, len(parts) - 1


@contextmanager
def _same_splits(spark: SparkSession):
    """Let every scan cut files alike, however many executors there are."""
    name = "spark.sql.files.minPartitionNum"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "1")
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    splits: dict[tuple, list[int]] = {}
    for batch in batches:
        for path, at, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            state = splits.setdefault((path, at), [0, 0, 0])
            odd = state[2] % 2
            change = _depths(text + "}")
            state[0] += change[odd]
            state[1] += change[1 - odd]
            state[2] += change[2]
    rows = [[path, at, *state] for (path, at), state in splits.items()]
    columns = [pa.array([r[i] for r in rows], pa.string() if i == 0 else pa.int64()) for i in range(5)]
    yield pa.RecordBatch.from_arrays(columns, names=["path", "at", "outside", "inside", "quotes"])


def _split_starts(pieces: DataFrame) -> DataFrame:
    """For each split, whether it starts in a string and how deep: one row for each split of the files."""
    ends = written_once(pieces.mapInArrow(_summaries, "path string, at long, outside long, inside long, quotes long"), "split-states")
    before = Window.partitionBy("path").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    quoted = ends.withColumn("quoted", F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2)
    change = F.when(F.col("quoted") == 1, F.col("inside")).otherwise(F.col("outside"))
    return quoted.select("path", "at", "quoted", F.coalesce(F.sum(change).over(before), F.lit(0)).alias("depth"))


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Members as text; those that a split's ends cut come as a head and its rest."""
    split, quoted, depth, held, part = None, 0, 0, [], WHOLE
    for batch in batches:
        rows = []
        for path, at, text, first_quoted, first_depth in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if (path, at) != split:
                if held:
                    rows.append((*split, HEAD if part == WHOLE else part, "".join(held)))
                split, quoted, depth, held = (path, at), first_quoted, first_depth, []
                part = REST if quoted or depth > 1 else WHOLE
            held.append(text + "}")
            outside, inside, quotes = _depths(held[-1])
            depth += inside if quoted else outside
            quoted = (quoted + quotes) % 2
            if not quoted and depth <= 1:
                rows.append((path, at, part, "".join(held)[: None if depth == 1 else -1]))
                held, part = [], WHOLE
        yield _member_rows(rows)
    if held:
        yield _member_rows([(*split, HEAD if part == WHOLE else part, "".join(held))])


def _member_rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string(), pa.int64(), pa.int32(), pa.string()]
    columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
    return pa.RecordBatch.from_arrays(columns, names=["path", "at", "part", "text"])


def read_keyed_json(spark: SparkSession, path: str, schema: StructType, key: str) -> DataFrame:
    """One row for each member of the JSON objects at ``path`` (a file or folder): ``key`` and the fields of ``schema``.

    Members need not be in any order or on lines of their own.  Missing and
    null fields become null, also those of a member whose value is ``{}``, null
    or not an object.  A repeated name gives a row each time.  Fields that
    ``schema`` lacks are left out.  Only a single member has to fit in a task.
    The rows are written once to the shared work folder.
    """
    ship_package(spark)
    lines = spark.read.option("lineSep", "}").text(path)
    pieces = lines.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("at"), "value")
    with _same_splits(spark):
        starts = _split_starts(pieces)
        # One row for each split, so that this table stays under a millionth of the input.
        cut = pieces.join(F.broadcast(starts), ["path", "at"]).select("path", "at", "value", "quoted", "depth")
        found = written_once(cut.mapInArrow(_members, "path string, at long, part int, text string"), "members")
    texts = found.where(F.col("part") == WHOLE).select("text").unionByName(_joined(found.where(F.col("part") != WHOLE)))
    inner = F.regexp_replace("text", r"^[\x{FEFF}\s{,]+", "")
    members = F.from_json(F.concat(F.lit("{"), inner, F.lit("}")), MapType(StringType(), schema))
    return texts.select(F.explode(members).alias(key, "record")).select(key, "record.*")


def _joined(cut: DataFrame) -> DataFrame:
    """Whole texts of the members that lie across splits."""
    so_far = Window.partitionBy("path").orderBy("at", "part")
    begun = F.last(F.when(F.col("part") == HEAD, F.col("at")), ignorenulls=True).over(so_far)
    begins = cut.select("path", "at", "part").withColumn("begun", begun)
    pieces = F.array_sort(F.collect_list(F.struct("at", "part", "text")))
    whole = cut.join(begins, ["path", "at", "part"]).groupBy("path", "begun").agg(pieces.alias("pieces"))
    return whole.select(F.array_join(F.col("pieces.text"), "").alias("text"))
