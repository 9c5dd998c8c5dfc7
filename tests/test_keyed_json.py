"""Reading one large JSON object in many splits.  All records are made up for the tests."""

import json
import os
import random

import pytest
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tidemark.sources.keyed_json import read_keyed_json

INNER = StructType([StructField("a", StringType()), StructField("b c", StringType())])
SCHEMA = StructType([StructField("text", StringType()), StructField("inner", INNER), StructField("list", ArrayType(INNER))])


def written(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def plain(value):
    """A record with every field of the schema, as Spark returns it."""
    inner = lambda v: None if v is None else (v.get("a"), v.get("b c"))
    items = value.get("list")
    return value.get("text"), inner(value.get("inner")), None if items is None else [inner(i) for i in items]


def rows_of(df):
    tup = lambda v: None if v is None else tuple(v)
    return sorted(((r.id, (r.text, tup(r.inner), None if r.list is None else [tuple(i) if i else None for i in r.list])) for r in df.collect()), key=repr)


@pytest.mark.parametrize("split_bytes", [150, 10_000_000])
@pytest.mark.parametrize("style", [{"separators": (",", ":")}, {"indent": 2, "ensure_ascii": False}])
def test_equals_a_plain_parser(spark, out_dir, split_bytes, style):
    rng = random.Random(split_bytes)
    bits = ['"', "\\", "{", "}", "[", "]", ",", ":", "\n", "é", "𝄞", "x", ' "1": {', "}}", "\\\\", " "]
    text = lambda: "".join(rng.choices(bits, k=rng.randrange(12)))
    members = {}
    for n in range(40):
        value = {"text": text(), "inner": {"a": text()}, "list": [{"b c": text()} for _ in range(rng.randrange(3))]}
        members[f"{n}{text()}"] = {k: v for k, v in value.items() if rng.random() < 0.8}
    members["long"] = {"text": "} \\\" {" * 60}
    path = written(out_dir, "export.json", rng.choice(["", "﻿", "\n "]) + json.dumps(members, **style) + rng.choice(["", "\n"]))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    try:
        got = rows_of(read_keyed_json(spark, path, SCHEMA, "id"))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == sorted(((k, plain(v)) for k, v in members.items()), key=repr)


@pytest.mark.parametrize("text, ids", [("{}", []), (" { } \n", []), ('{"a": {}}', ["a"]), ('{"a": null, "b": {"text": null}, "c": null}', ["a", "b", "c"])])
def test_small_objects(spark, out_dir, text, ids):
    got = read_keyed_json(spark, written(out_dir, "small.json", text), SCHEMA, "id").collect()
    assert sorted(r.id for r in got) == ids and all(r.text is None and r.inner is None for r in got)


def test_a_repeated_name_and_two_files(spark, out_dir):
    written(out_dir, "one.json", '{"a": {"text": "1"}, "a": {"text": "2"}}')
    written(out_dir, "two.json", '{"a": {"text": "3", "other": 5}}')
    assert sorted(r.text for r in read_keyed_json(spark, out_dir, SCHEMA, "id").collect()) == ["1", "2", "3"]
