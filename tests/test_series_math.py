"""Window-based series math checked against direct recursions and NumPy."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidemark.operators import diagnostics as D
from tidemark.operators import series as S


def _frame(spark, values, key="a"):
    rows = [(key, i, float(v) if v is not None else None) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "k string, d int, x double")


def test_ema_matches_recursion_over_long_series(spark):
    rng = np.random.default_rng(7)
    x = np.cumsum(rng.normal(size=2500)) + 100
    df = _frame(spark, x)
    w = S.series_window(["k"], "d")
    out = df.withColumn("t", F.row_number().over(w))
    for alpha in (1 / 14, 2 / 13, 0.2, 0.9):
        got = [r["e"] for r in S.add_ema(out, ["k"], "t", "x", alpha, "e").orderBy("d").collect()]
        e = x[0]
        for i, v in enumerate(x):
            e = v if i == 0 else alpha * v + (1 - alpha) * e
            assert abs(got[i] - e) <= 1e-9 * max(1.0, abs(e))


def test_rsi_flat_and_rising(spark):
    df = _frame(spark, [5.0] * 20 + list(range(6, 26)))
    out = [r["rsi_14"] for r in S.add_rsi(df, ["k"], "d", price="x").orderBy("d").collect()]
    assert all(v is None for v in out[:13])
    assert out[13] == 50.0 and out[19] == 50.0
    assert out[-1] == 100.0


def test_macd_starts_at_rows_26_and_34(spark):
    df = _frame(spark, [float(i % 9) for i in range(40)])
    out = S.add_macd(df, ["k"], "d", price="x").orderBy("d").collect()
    assert out[24]["macd"] is None and out[25]["macd"] is not None
    assert out[32]["macd_signal"] is None and out[33]["macd_signal"] is not None
    assert abs(out[39]["macd_hist"] - (out[39]["macd"] - out[39]["macd_signal"])) < 1e-12


def test_rolling_mean_long_window_matches_pandas(spark):
    rng = np.random.default_rng(3)
    x = rng.uniform(1, 100, size=1300)
    df = _frame(spark, x)
    w = S.series_window(["k"], "d")
    out = df.withColumn("t", F.row_number().over(w))
    got = [r["m"] for r in out.withColumn("m", S.rolling_mean("x", w, "t", 365)).orderBy("d").collect()]
    exp = pd.Series(x).rolling(365).mean().to_numpy()
    for g, e in zip(got, exp):
        assert (g is None and math.isnan(e)) or abs(g - e) < 1e-9


def test_acf_pacf_match_numpy(spark):
    rng = np.random.default_rng(11)
    x = np.zeros(300)
    for i in range(1, 300):
        x[i] = 0.6 * x[i - 1] + rng.normal()
    df = _frame(spark, x)
    acf = D.autocorrelation(df, ["k"], "d", "x", max_lag=10)
    got = {r["lag"]: r for r in acf.collect()}
    dev = x - x.mean()
    denom = (dev * dev).sum()
    for k in range(11):
        exp = (dev[: len(x) - k] * dev[k:]).sum() / denom
        assert abs(got[k]["acf"] - exp) < 1e-9
    assert got[0]["lower"] == got[0]["acf"]
    assert abs((got[1]["upper"] - got[1]["acf"]) - 1.96 / math.sqrt(300)) < 1e-12
    pacf = {r["lag"]: r["pacf"] for r in D.partial_autocorrelation(acf, ["k"]).collect()}
    r = np.array([got[k]["acf"] for k in range(11)])
    for k in range(1, 11):
        toe = np.array([[r[abs(i - j)] for j in range(k)] for i in range(k)])
        phi = np.linalg.solve(toe, r[1 : k + 1])
        assert abs(pacf[k] - phi[-1]) < 1e-9
    assert pacf[0] == 1.0


def test_adf_detects_stationarity(spark):
    rng = np.random.default_rng(5)
    noise = rng.normal(size=400)
    walk = np.cumsum(rng.normal(size=400))
    df = _frame(spark, noise, "noise").unionByName(_frame(spark, walk, "walk"))
    out = {r["k"]: r for r in D.adf_test(df, ["k"], "d", "x").collect()}
    assert out["noise"]["stationary"] and out["noise"]["p_value"] < 0.01
    assert not out["walk"]["stationary"]
    assert out["noise"]["crit_1"] < out["noise"]["crit_5"] < out["noise"]["crit_10"] < 0


def test_adf_pvalue_surface():
    assert D.adf_pvalue(3.0) == 1.0 and D.adf_pvalue(-20.0) == 0.0
    assert abs(D.adf_pvalue(-2.86154) - 0.05) < 0.01
    assert abs(D.adf_pvalue(-3.43035) - 0.01) < 0.005


def test_rsi_keeps_its_value_over_a_long_flat_end(spark):
    prices = [100.0 + (i % 7) for i in range(200)] + [103.0] * 1800
    pdf = pd.DataFrame({"k": "a", "day": range(len(prices)), "price": prices})
    got = [r.rsi_14 for r in S.add_rsi(spark.createDataFrame(pdf), ["k"], "day").orderBy("day").collect()]
    assert got[-1] == pytest.approx(got[250], rel=1e-6) and abs(got[-1] - 50) > 0.1


def test_constant_series_have_no_autocorrelation(spark):
    pdf = pd.DataFrame({"k": ["flat"] * 30 + ["moving"] * 30, "t": list(range(30)) * 2, "v": [0.1] * 30 + [float(i % 4) for i in range(30)]})
    got = D.autocorrelation(spark.createDataFrame(pdf), ["k"], "t", "v", 3)
    assert {r.k for r in got.select("k").distinct().collect()} == {"moving"}
