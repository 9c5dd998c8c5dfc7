"""Streaming jobs: stopping and restarting as files land gives the batch result, nothing lost or repeated."""

import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from tests.oracle import assert_matches_sql
from tidemark.plans import holdings, streams, ticks
from tidemark.plans.sql import load
from tidemark.sources.payloads import TICK_ROW_COLUMNS
from tidemark.streaming import flows


def _land(pdf, folder, parts, name):
    """Write a table as several files into a landing folder, in arrival order."""
    chunk = (len(pdf) + parts - 1) // parts
    for i in range(parts):
        pdf.iloc[i * chunk:(i + 1) * chunk].to_parquet(os.path.join(folder, f"{name}-{i:03d}.parquet"), index=False)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_payload_stream_restart_equals_batch(spark, sf001):
    pdf = pd.read_parquet(f"{sf001}/price_payloads.parquet").sort_values("requested_at")
    landing, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    schema = spark.read.parquet(f"{sf001}/price_payloads.parquet").schema
    _land(pdf.iloc[: len(pdf) // 2], landing, 2, "a")
    for _ in range(2):  # a second run over the same files must add nothing
        flows.ingest_payloads(spark, flows.file_stream(spark, landing, schema, max_files=1), f"{out}/t", f"{out}/r",
                              f"{out}/cp")
    _land(pdf.iloc[len(pdf) // 2:], landing, 2, "b")
    flows.ingest_payloads(spark, flows.file_stream(spark, landing, schema, max_files=1), f"{out}/t", f"{out}/r",
                          f"{out}/cp")
    got = spark.read.parquet(f"{out}/t").select(*TICK_ROW_COLUMNS)
    assert_matches_sql(got, load("payload_parse"), sf001)
    rejects = spark.read.parquet(f"{out}/r")
    assert rejects.count() == rejects.select("payload_id").distinct().count()


def test_tick_stream_daily_means_equal_batch(spark, odd):
    pdf = pd.read_parquet(f"{odd}/ticks.parquet").sort_values("landed_at")
    landing, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    schema = spark.read.parquet(f"{odd}/ticks.parquet").schema
    _land(pdf.iloc[: len(pdf) // 2], landing, 2, "a")
    flows.maintain_daily_means(spark, flows.file_stream(spark, landing, schema, max_files=1), f"{out}/s",
                               f"{out}/d", f"{out}/cp")
    _land(pdf.iloc[len(pdf) // 2:], landing, 3, "b")
    _land(pdf.iloc[: len(pdf) // 4], landing, 1, "c")  # rows landing a second time
    flows.maintain_daily_means(spark, flows.file_stream(spark, landing, schema, max_files=2), f"{out}/s",
                               f"{out}/d", f"{out}/cp")
    got = spark.read.parquet(f"{out}/d").select("coin_id", F.col("day").cast("date").alias("day"), "price", "n_ticks")
    assert_matches_sql(got, load("daily_mean_price"), odd)


def test_holdings_stream_equals_batch_summary(spark, sf001):
    pdf = pd.read_parquet(f"{sf001}/index_reports.parquet").sort_values("modified")
    landing, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    schema = spark.read.parquet(f"{sf001}/index_reports.parquet").schema
    _land(pdf.iloc[:10], landing, 2, "a")
    flows.refresh_holdings(spark, flows.file_stream(spark, landing, schema, max_files=1), f"{out}/raw", f"{out}/sum",
                           f"{out}/cp", "2025-01-02")
    _land(pdf.iloc[10:], landing, 3, "b")
    flows.refresh_holdings(spark, flows.file_stream(spark, landing, schema, max_files=1), f"{out}/raw", f"{out}/sum",
                           f"{out}/cp", "2025-01-02")
    got = spark.read.parquet(f"{out}/sum").drop("Data_Processamento")
    want = holdings.holdings_summary(spark, sf001, out_dir=tempfile.mkdtemp()).drop("Data_Processamento")
    assert _rows(got.select(*want.columns)) == _rows(want)


def test_holdings_job_over_a_folder_of_part_files_and_a_second_run_date(spark, sf001, out_dir):
    data = tempfile.mkdtemp()
    spark.read.parquet(f"{sf001}/index_reports.parquet").repartition(3).write.parquet(f"{data}/index_reports.parquet")
    for as_of in ("2025-01-02", "2025-01-03", "2025-01-03"):
        got = streams.holdings_stream_refresh(spark, data, as_of, out_dir)
        want = holdings.holdings_summary(spark, data, as_of, f"{out_dir}/{as_of}").select(*got.columns)
        assert [r[:2] + r[3:] for r in _rows(got)] == [r[:2] + r[3:] for r in _rows(want)]


def test_history_is_extended_once(spark, out_dir):
    history = spark.sql("select 'a' coin_id, date'2025-01-01' day, 1.0D price, 'history' source")
    history.write.parquet(f"{out_dir}/history")
    incoming = spark.sql("select 'a' coin_id, explode(sequence(date'2025-01-01', date'2025-01-05')) day, 2.0D price")
    added = [ticks.extend_history(spark, f"{out_dir}/history", incoming, "2025-01-05").count() for _ in range(2)]
    assert added == [3, 0]
    assert sorted(r.price for r in spark.read.parquet(f"{out_dir}/history").collect()) == [1.0, 2.0, 2.0, 2.0]
