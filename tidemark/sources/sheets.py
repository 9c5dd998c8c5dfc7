"""Yearly wine-industry sheets: delimited text with a header, one column per year, upper-case section markers.

Each landed file is one row (path, content); parsing is row-local up to the
per-file section numbering, which is a window over one file's lines (files
are small and do not grow with the data).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TAB_DATASETS = ("processing_american", "processing_table", "processing_unclassified")
DATASETS = (
    "production", "processing_vinifera", "processing_american", "processing_table", "processing_unclassified",
    "trade", "import_wine", "import_sparkling", "import_fresh", "import_raisin", "import_juice",
    "export_wine", "export_sparkling", "export_grape", "export_juice",
)


def default_registry() -> dict[str, tuple[str, str]]:
    """Dataset -> (file name, separator): tab for the three tab-separated sheets, ';' for the rest."""
    return {d: (f"{d}.csv", "\t" if d in TAB_DATASETS else ";") for d in DATASETS}


def with_file_info(files: DataFrame) -> DataFrame:
    """Add ``landed`` (the yyyyMMdd folder) and, unless there is one, ``dataset`` (file name without .csv) from the path."""
    if "dataset" not in files.columns:
        files = files.withColumn("dataset", F.regexp_extract("path", r"([^/]*)\.csv$", 1))
    return files.withColumn("landed", F.regexp_extract("path", r"/(\d{8})/[^/]*$", 1))


def sheet_lines(files: DataFrame) -> DataFrame:
    """(path, dataset, landed, header, line_no, fields) for every non-blank data line, BOM removed.

    ``files`` may name each file's ``dataset`` and separator (``sep``); else both follow from the file name.
    """
    d = with_file_info(files)
    usual = F.when(F.col("dataset").isin(*TAB_DATASETS), "\t").otherwise(";")
    sep = F.concat(F.lit(r"\Q"), F.col("sep") if "sep" in files.columns else usual, F.lit(r"\E"))
    text = F.regexp_replace(F.col("content"), "^﻿", "")
    lines = F.filter(F.transform(F.split(text, "\n"), lambda l: F.regexp_replace(l, "\r$", "")), lambda l: l != "")
    d = d.withColumn("_sep", sep).withColumn("_lines", lines)
    d = d.withColumn("header", F.split(F.get("_lines", 0), F.col("_sep"), -1)).withColumn(
        "_data", F.slice("_lines", 2, F.greatest(F.size("_lines") - 1, F.lit(0))))
    rows = d.select("path", "dataset", "landed", "header", "_sep", F.posexplode("_data").alias("_i", "line"))
    return rows.select("path", "dataset", "landed", "header", (F.col("_i") + 1).alias("line_no"),
                       F.split("line", F.col("_sep"), -1).alias("fields"))


def is_marker(c) -> F.Column:
    """Python ``str.isupper``: at least one cased letter and no lower-case or title-case letter."""
    return c.rlike(r"[\p{Lu}\p{Ll}\p{Lt}]") & ~c.rlike(r"[\p{Ll}\p{Lt}]")


def sectioned(lines: DataFrame) -> DataFrame:
    """Add section (marker text) and section_no (markers so far); lines before the first marker are dropped.

    A file with no marker keeps every line with section null and section_no 0.
    """
    ctrl_idx = F.array_position("header", "control")
    control = F.when(ctrl_idx > 0, F.element_at("fields", ctrl_idx.cast("int")))
    d = lines.withColumn("control", control).withColumn("_m", F.coalesce(is_marker(F.col("control")), F.lit(False)))
    w = Window.partitionBy("path").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("section_no", F.sum(F.col("_m").cast("int")).over(w)).withColumn(
        "section", F.last(F.when(F.col("_m"), F.col("control")), ignorenulls=True).over(w)).withColumn(
        "_any", F.max(F.col("_m").cast("int")).over(Window.partitionBy("path")))
    return d.where((F.col("_any") == 0) | (F.col("section_no") > 0)).drop("_m", "_any")


def label_of(header_col="header", fields_col="fields") -> F.Column:
    """The row label: the ``produto`` field, or ``País`` for import and export sheets."""
    pos = F.when(F.array_position(header_col, "produto") > 0, F.array_position(header_col, "produto")).otherwise(
        F.array_position(header_col, "País"))
    return F.when(pos > 0, F.element_at(fields_col, pos.cast("int")))


def year_cells(d: DataFrame) -> DataFrame:
    """One row per line and year column: year, col_no (1.. over year columns) and value ('0' when empty)."""
    idx = F.filter(F.sequence(F.lit(0), F.size("header") - 1), lambda i: F.get(F.col("header"), i).rlike(r"^\d{4}$"))
    cells = F.transform(idx, lambda i, k: F.struct(
        F.get(F.col("header"), i).alias("year"), (k + 1).alias("col_no"),
        F.coalesce(F.when(F.get(F.col("fields"), i) != "", F.get(F.col("fields"), i)), F.lit("0")).alias("value")))
    return d.select("*", F.explode(cells).alias("_c")).select("*", "_c.*").drop("_c")


LANDING_COLUMNS = ["dataset", "landed", "section", "section_no", "line_no", "label", "year", "col_no", "value"]


def parse_sheets(files: DataFrame) -> DataFrame:
    """All sheet cells as text: dataset, landed, section, section_no, line_no, label, year, col_no, value."""
    d = year_cells(sectioned(sheet_lines(files)).withColumn("label", label_of()))
    return d.select(*[F.col(c).cast("string").alias(c) for c in LANDING_COLUMNS])


def section_records(files: DataFrame) -> DataFrame:
    """One row per file and section with its lines as a JSON array of {header: text} objects in line order."""
    d = sectioned(sheet_lines(files))
    n = F.size("header")
    keep = F.filter(F.sequence(F.lit(0), n - 1), lambda i: F.get(F.col("header"), i) != "control")
    names = F.transform(keep, lambda i: F.when(
        F.array_position(F.slice(F.col("header"), 1, i), F.get(F.col("header"), i)) > 0,
        F.concat(F.get(F.col("header"), i), F.lit(".1"))).otherwise(F.get(F.col("header"), i)))
    values = F.transform(keep, lambda i: F.when(
        F.get(F.col("header"), i).rlike(r"^\d{4}$"),
        F.coalesce(F.when(F.get(F.col("fields"), i) != "", F.get(F.col("fields"), i)), F.lit("0"))
    ).otherwise(F.get(F.col("fields"), i)))
    d = d.withColumn("_rec", F.to_json(F.map_from_arrays(names, values)))
    g = d.groupBy("dataset", "landed", "section_no", "section").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "_rec"))).alias("_r"))
    records = F.concat(F.lit("["), F.array_join(F.transform("_r", lambda s: s["_rec"]), ","), F.lit("]"))
    return g.select("dataset", "landed", F.col("section_no").cast("int").alias("section_no"), "section",
                    records.alias("records"))
