"""The hire model: saved state, scoring and persistence."""

import pytest
from tidemark.plans import model as M


def test_categories_are_the_sorted_known_values_found_in_one_pass(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    rows = [("b", None, "é"), ("a", None, "z"), (None, None, ""), ("b", None, "Z")]
    df = spark.createDataFrame(rows, "x string, y string, z string").mapInPandas(counted, "x string, y string, z string")
    assert M.fit_categories(df, ["x", "y", "z"]) == {"x": ["a", "b"], "y": [], "z": ["", "Z", "z", "é"]}
    assert read.value == len(rows)


def test_texts_are_written_only_with_the_prepared_table(spark, sf0001, out_dir, monkeypatch):
    written, write = [], M.written_once
    monkeypatch.setattr(M, "written_once", lambda df, name: written.append(df.columns) or write(df, name))
    rows = M.prepared(spark, sf0001, out_dir)
    assert written and not any("cv" in columns for columns in written)
    assert rows.columns[-4:] == ["status", "contratado", "subset", "split"]
    assert {(r["subset"], r["split"] is None) for r in rows.collect()} <= {("labelled", False), ("pending", True)}
