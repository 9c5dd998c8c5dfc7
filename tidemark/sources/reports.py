"""Daily index composition reports: Latin-1 ``;`` files with a title, a header and two footers.

Each landed file is one row (path, content).  Parsing stays row-local: the
file's lines are decoded, blank lines removed and the title, header and footer
lines cut off with array functions before exploding, so no shuffle is needed
and files are parsed in parallel however many arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.numbers import parse_dmy2, parse_locale_number

REPORT_COLUMNS = ["path", "index_code", "Data", "Codigo", "Acao", "Tipo", "Qtde_Teorica", "Part"]


def file_name(path_col) -> F.Column:
    """Last component of a path."""
    return F.regexp_extract(path_col, r"([^/]*)$", 1)


def report_lines(files: DataFrame, encoding: str = "ISO-8859-1", skip_head: int = 2, skip_tail: int = 2) -> DataFrame:
    """One row per data line: (path, line_no, line), title/header/footers and blank lines dropped."""
    text = F.decode(F.col("content"), encoding)
    lines = F.transform(F.split(text, "\n"), lambda l: F.regexp_replace(l, "\r$", ""))
    kept = F.filter(lines, lambda l: F.trim(l) != "")
    n_data = F.size(kept) - skip_head - skip_tail
    data = F.when(n_data > 0, F.slice(kept, skip_head + 1, F.greatest(n_data, F.lit(1)))).otherwise(
        F.array().cast("array<string>")
    )
    return files.select("path", F.posexplode(data).alias("line_no", "line"))


def parse_reports(files: DataFrame) -> DataFrame:
    """Typed constituent rows from landed report files (path, content).

    Fields are kept verbatim (no trimming), quantities lose their thousands
    dots and weights their decimal comma; the index code and the report date
    come from the file name ``<INDEX>_<dd-MM-yy>.csv``.
    """
    lines = report_lines(files)
    fields = F.split(F.col("line"), ";")
    name = file_name(F.col("path"))
    return lines.select(
        "path",
        F.regexp_extract(name, r"^([^_]*)_", 1).alias("index_code"),
        parse_dmy2(F.regexp_extract(name, r"^[^_]*_([^.]*)", 1)).alias("Data"),
        F.get(fields, 0).alias("Codigo"),
        F.get(fields, 1).alias("Acao"),
        F.get(fields, 2).alias("Tipo"),
        parse_locale_number(F.get(fields, 3), thousands=".", decimal=None).alias("Qtde_Teorica"),
        parse_locale_number(F.get(fields, 4), thousands=None, decimal=",").alias("Part"),
    )
