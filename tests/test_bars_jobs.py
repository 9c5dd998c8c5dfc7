"""Bar jobs without a SQL statement: sequence preparation, scoring, profiles and sketches."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from tidemark.operators import series as S
from tidemark.plans import bars, indicators


def test_sequence_prep_windows_and_state(spark, sf001, out_dir):
    seq = bars.bars_sequence_prep(spark, sf001, out_dir=out_dir)
    rows = seq.limit(5).collect()
    assert rows and all(len(r["features"]) == 60 and all(len(x) == 5 for x in r["features"]) for r in rows)
    scaled = bars.minmax_scale(spark, sf001, out_dir=out_dir)
    one = seq.orderBy("ticker", "bar_time").first()
    prev = (
        scaled.where((F.col("ticker") == one["ticker"]) & (F.col("bar_time") < one["bar_time"]))
        .where(F.col("split") == one["split"]).orderBy(F.col("bar_time").desc()).first()
    )
    assert abs(one["features"][-1][3] - prev["close_s"]) < 1e-12
    train = scaled.where("split = 'train'").agg(F.min("close_s"), F.max("close_s")).first()
    assert train[0] >= -1e-12 and train[1] <= 1 + 1e-12


def test_score_sequences_persistence_model(spark, sf001):
    scored = bars.score_sequences(spark, sf001)
    filled = bars.fill_gaps(spark, sf001)
    w = S.series_window(["ticker"], "bar_time")
    prev = filled.withColumn("prev_close", F.lag("close").over(w)).select("ticker", "bar_time", "close", "prev_close")
    j = scored.join(prev, ["ticker", "bar_time"])
    bad = j.where((F.abs(F.col("prediction") - F.col("prev_close")) > 1e-6 * F.abs(F.col("prev_close")) + 1e-9)
                  | (F.abs(F.col("actual") - F.col("close")) > 1e-6 * F.abs(F.col("close")) + 1e-9))
    assert j.count() == scored.count() > 0
    assert bad.count() == 0


def test_time_split_counts(spark):
    df = spark.createDataFrame([("a", i) for i in range(9)] + [("b", 0)], "ticker string, bar_time int")
    out = S.chronological_split(df, ["ticker"], "bar_time").groupBy("ticker", "split").count().collect()
    got = {(r[0], r[1]): r[2] for r in out}
    assert got == {("a", "train"): 7, ("a", "valid"): 2, ("b", "train"): 1}


def test_fill_forward_backward_example(spark):
    df = spark.createDataFrame([("a", 0, None), ("a", 1, 2.0), ("a", 2, None), ("a", 3, 5.0), ("b", 0, None)],
                               "k string, t int, x double")
    out = S.fill_forward_backward(df, ["k"], "t", ["x"]).orderBy("k", "t").collect()
    assert [r["x"] for r in out] == [2.0, 2.0, 2.0, 5.0]


def test_windows_keep_last_sample(spark):
    df = spark.createDataFrame([("a", i, float(i + 1)) for i in range(6)], "k string, t int, x double")
    out = S.add_windows(df, ["k"], "t", "x", 2).orderBy("t").collect()
    assert len(out) == 4 and out[0]["window"] == [1.0, 2.0] and out[-1]["x"] == 6.0
    assert len(S.add_windows(df, ["k"], "t", "x", 2, drop_last=True).collect()) == 3


def test_null_profile_matches_pandas(spark, sf001):
    prof = {(r["table_name"], r["column_name"]): r for r in bars.null_profile(spark, sf001).collect()}
    pdf = pd.read_parquet(f"{sf001}/price_bars.parquet")
    for c in pdf.columns:
        r = prof[("price_bars", c)]
        assert r["n_null"] == int(pdf[c].isna().sum()) and r["n_rows"] == len(pdf)
    assert prof[("ticks", "ts")]["data_type"] == "bigint"
    assert prof[("price_bars", "bar_time")]["data_type"] in ("timestamp_ntz", "timestamp")


def test_describe_approx_rank_error(spark, sf001):
    approx = {r["coin_id"]: r for r in indicators.describe_approx(spark, sf001).collect()}
    pdf = pd.read_parquet(f"{sf001}/ticks.parquet")
    pdf = pdf[pdf["price"].notna()]
    for coin, g in pdf.groupby("coin_id"):
        vals = np.sort(g["price"].to_numpy())
        n = len(vals)
        r = approx[coin]
        assert r["count"] == n and r["min"] == vals[0] and r["max"] == vals[-1]
        for q, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            ranks = np.nonzero(vals == r[name])[0]
            assert len(ranks) > 0
            exact = q * (n - 1)
            assert min(abs(ranks - exact)) <= 0.01 * n + 1


def test_kde_integrates_to_about_one(spark, sf001):
    kde = indicators.kernel_density(spark, sf001).toPandas()
    for _, g in kde.groupby("coin_id"):
        g = g.sort_values("point")
        area = np.trapezoid(g["density"], g["x"])
        assert 0.95 < area < 1.01
    assert math.isfinite(kde["density"].sum())
