"""Sheet parsing checked against a direct line-by-line parse of the same files."""

import json
import re

import pandas as pd

from tidemark.plans import sheets
from tidemark.sources.sheets import parse_sheets, section_records

TAB = {"processing_american", "processing_table", "processing_unclassified"}


def _isupper(s):
    return s is not None and s.isupper()


def brute_force(path, content):
    dataset = re.search(r"([^/]*)\.csv$", path).group(1)
    landed = re.search(r"/(\d{8})/[^/]*$", path).group(1)
    sep = "\t" if dataset in TAB else ";"
    text = content[1:] if content.startswith("﻿") else content
    lines = [l[:-1] if l.endswith("\r") else l for l in text.split("\n")]
    lines = [l for l in lines if l != ""]
    header = lines[0].split(sep)
    ctrl = header.index("control") if "control" in header else None
    label = header.index("produto") if "produto" in header else (header.index("País") if "País" in header else None)
    years = [i for i, h in enumerate(header) if re.fullmatch(r"\d{4}", h)]
    rows, sec, sec_no = [], None, 0
    parsed = []
    for n, line in enumerate(lines[1:], start=1):
        f = line.split(sep)
        c = f[ctrl] if ctrl is not None and ctrl < len(f) else None
        if _isupper(c):
            sec, sec_no = c, sec_no + 1
        parsed.append((n, f, sec, sec_no))
    any_marker = any(p[3] > 0 for p in parsed)
    for n, f, s, k in parsed:
        if any_marker and k == 0:
            continue
        lab = f[label] if label is not None and label < len(f) else None
        for j, i in enumerate(years, start=1):
            v = f[i] if i < len(f) else None
            rows.append((dataset, landed, s, str(k), str(n), lab, header[i], str(j), v if v else "0"))
    return rows


def test_landing_matches_direct_parse(spark, sf001):
    files = pd.read_parquet(f"{sf001}/sheet_files.parquet")
    expected = sorted((r for p, c in zip(files["path"], files["content"]) for r in brute_force(p, c)),
                      key=lambda r: tuple("" if x is None else x for x in r))
    got = sorted((tuple(r) for r in sheets.sheet_landing(spark, sf001).collect()),
                 key=lambda r: tuple("" if x is None else x for x in r))
    assert got == expected


def test_markers_sections_and_json(spark):
    # made-up sheet with a leading BOM, CRLF, rows before the first marker and a repeated section name
    content = "﻿id;control;produto;2000;2001\r\n1;x;pre;1;2\r\n2;TINTO;TINTO;3;\r\n3;Tinto seco;Seco;nd;*\r\n" \
              "4;TINTO;TINTO;5;6\r\n"
    flat = "Id;País;2000;2000\n1;Chile;;7\n"
    files = spark.createDataFrame([("landing/sheets/20240101/production.csv", content),
                                   ("landing/sheets/20240101/import_wine.csv", flat)], "path string, content string")
    cells = {(r["dataset"], r["line_no"], r["col_no"]): r for r in parse_sheets(files).collect()}
    assert ("production", "1", "1") not in cells
    assert cells[("production", "2", "2")]["value"] == "0"
    assert cells[("production", "3", "1")]["value"] == "nd" and cells[("production", "3", "1")]["section"] == "TINTO"
    assert cells[("production", "4", "1")]["section_no"] == "2"
    assert cells[("import_wine", "1", "1")]["section"] is None and cells[("import_wine", "1", "1")]["value"] == "0"
    assert cells[("import_wine", "1", "2")]["year"] == "2000"
    recs = {(r["dataset"], r["section_no"]): json.loads(r["records"]) for r in section_records(files).collect()}
    assert recs[("production", 1)][0] == {"id": "2", "produto": "TINTO", "2000": "3", "2001": "0"}
    assert recs[("import_wine", 0)] == [{"Id": "1", "País": "Chile", "2000": "0", "2000.1": "7"}]


def test_read_dataset_falls_back_to_newest_earlier_landing(spark, sf001):
    got = sheets.sheet_read_dataset(spark, sf001, landing="2024-10-01", datasets=["production", "trade"])
    used = {r[0]: r[1] for r in got.select("dataset", "used_landed").distinct().collect()}
    assert used == {"production": "20240902", "trade": "20240902"}
    exact = sheets.sheet_read_dataset(spark, sf001, landing="2024-06-03", datasets=["production"])
    assert {r[0] for r in exact.select("used_landed").distinct().collect()} == {"20240603"}
    none = sheets.sheet_read_dataset(spark, sf001, landing="2023-01-01", datasets=["production"])
    assert none.count() == 0


def test_read_dataset_takes_file_and_separator_from_the_registry(spark, out_dir):
    # Both files are made up for the test.
    text = "id;control;produto;1970\n1;WINE;WINE;5\n2;vi_red;Red|white;3\n"
    files = [("landing/sheets/20240101/wine_2024.csv", text.replace(";", "|").replace("Red|white", "Red;white")), ("landing/sheets/20240101/wine.csv", text)]
    spark.createDataFrame(files, "path string, content string").write.parquet(f"{out_dir}/sheet_files.parquet")
    registry = {"a": ("wine_2024.csv", "|"), "b": ("wine.csv", ";"), "c": ("absent.csv", ";")}
    got = sheets.sheet_read_dataset(spark, out_dir, landing="2024-02-01", registry=registry)
    assert {(r.dataset, r.label, r.value) for r in got.collect()} == {
        ("a", "WINE", "5"), ("a", "Red;white", "3"), ("b", "WINE", "5"), ("b", "Red|white", "3")
    }
