"""Forecasting jobs over every coin's daily series (and bar windows): fit, holdout scoring, model choice.

Series are split by row position: the first 80% of each coin's days train
and the rest are the holdout.  Fitting runs per coin in parallel through
``applyInPandas``; a failed fit drops that coin or that candidate only.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators import forecast as FC
from tidemark.operators.metrics import best_by, regression_metrics as reg_metrics
from tidemark.operators.scaling import invert_minmax
from tidemark.plans.bars import sequence_table
from tidemark.plans.indicators import daily_series
from tidemark.session import materialize, ship_package

KEYS = ["coin_id"]


def _series(spark, data_dir):
    ship_package(spark)
    return daily_series(spark, data_dir).select("coin_id", "day", "price")


def arima_forecast(spark: SparkSession, data_dir: str, p: int = 5) -> DataFrame:
    """ARIMA(5,1,0) forecast of each coin's holdout days from an OLS fit on the first 80% of rows."""

    def per_coin(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day")
        y = pdf["price"].to_numpy(dtype=float)
        n_train = FC.split_point(len(y))
        fc = FC.ar_forecast(y, n_train, p)
        if fc is None:
            return pd.DataFrame(columns=["coin_id", "day", "step", "actual", "forecast"])
        test = pdf.iloc[n_train:]
        return pd.DataFrame({"coin_id": test["coin_id"].to_numpy(), "day": test["day"].to_numpy(),
                             "step": np.arange(1, len(test) + 1, dtype="int32"), "actual": test["price"].to_numpy(),
                             "forecast": fc})

    return _series(spark, data_dir).groupBy("coin_id").applyInPandas(
        per_coin, "coin_id string, day date, step int, actual double, forecast double")


def arima_search(spark: SparkSession, data_dir: str, max_order: int = 4) -> DataFrame:
    """Every ARIMA(p,d,q) with p, d, q in 0..4 per coin; failures skipped; the lowest holdout RMSE is chosen.

    One row per coin and order tried (``status`` ok or failed) with ``best`` marking the winner.
    """
    orders = FC.arima_orders(max_order, max_order, max_order)

    def per_coin(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day")
        y = pdf["price"].to_numpy(dtype=float)
        n_train = FC.split_point(len(y))
        rows = []
        for p, d, q in orders:
            try:
                fc = FC.arima_fit_forecast(y[:n_train], len(y) - n_train, p, d, q)
            except (np.linalg.LinAlgError, ValueError, FloatingPointError):
                fc = None
            ok = fc is not None and len(y) > n_train
            rows.append({"coin_id": pdf["coin_id"].iloc[0], "p": p, "d": d, "q": q,
                         "rmse": FC.rmse(y[n_train:], fc) if ok else None, "status": "ok" if ok else "failed"})
        out = pd.DataFrame(rows)
        good = out[out["status"] == "ok"]
        out["best"] = False
        if len(good):
            out.loc[good["rmse"].idxmin(), "best"] = True
        return out.astype({"p": "int32", "d": "int32", "q": "int32"})

    return _series(spark, data_dir).groupBy("coin_id").applyInPandas(
        per_coin, "coin_id string, p int, d int, q int, rmse double, status string, best boolean")


def _seasonal(pdf: pd.DataFrame, setting: dict):
    pdf = pdf.sort_values("day")
    y = pdf["price"].to_numpy(dtype=float)
    t = (pd.to_datetime(pdf["day"]) - pd.to_datetime(pdf["day"]).min()).dt.days.to_numpy(dtype=float)
    n_train = FC.split_point(len(y))
    if n_train < 10:
        return None, pdf, n_train
    pred = FC.seasonal_fit_forecast(t[:n_train], y[:n_train], t, **setting)
    return pred, pdf, n_train


def seasonal_forecast(spark: SparkSession, data_dir: str, yearly: bool = True, weekly: bool = True,
                      daily: bool = True, prior_scale: float = 0.1) -> DataFrame:
    """Trend plus yearly, weekly and daily terms fitted per coin on the first 80% of days, over the holdout."""
    setting = dict(yearly=yearly, weekly=weekly, daily=daily, prior_scale=prior_scale)

    def per_coin(pdf: pd.DataFrame) -> pd.DataFrame:
        pred, pdf, n_train = _seasonal(pdf, setting)
        if pred is None:
            return pd.DataFrame(columns=["coin_id", "day", "step", "actual", "forecast"])
        test = pdf.iloc[n_train:]
        return pd.DataFrame({"coin_id": test["coin_id"].to_numpy(), "day": test["day"].to_numpy(),
                             "step": np.arange(1, len(test) + 1, dtype="int32"), "actual": test["price"].to_numpy(),
                             "forecast": pred[n_train:]})

    return _series(spark, data_dir).groupBy("coin_id").applyInPandas(
        per_coin, "coin_id string, day date, step int, actual double, forecast double")


def seasonal_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """24 settings (seasonality switches x prior scales 10, 1, 0.1) per coin by holdout RMSE; best flagged."""

    def per_coin(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for s in FC.SEASONAL_GRID:
            try:
                pred, srt, n_train = _seasonal(pdf, s)
            except np.linalg.LinAlgError:
                pred, srt, n_train = None, pdf, 0
            y = srt["price"].to_numpy(dtype=float)
            ok = pred is not None and len(y) > n_train
            rows.append({"coin_id": pdf["coin_id"].iloc[0], "yearly": s["yearly"], "weekly": s["weekly"],
                         "daily": s["daily"], "prior_scale": s["prior_scale"],
                         "rmse": FC.rmse(y[n_train:], pred[n_train:]) if ok else None})
        out = pd.DataFrame(rows)
        out["best"] = False
        good = out[out["rmse"].notna()]
        if len(good):
            out.loc[good["rmse"].idxmin(), "best"] = True
        return out

    return _series(spark, data_dir).groupBy("coin_id").applyInPandas(
        per_coin, "coin_id string, yearly boolean, weekly boolean, daily boolean, prior_scale double, rmse double, "
                  "best boolean")


def forecast_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per coin: holdout RMSE of ARIMA(5,1,0), trend+seasonality (multi-step) and window regression (one-step).

    Multi-step and one-step errors are not like for like, so the winner is
    chosen among the multi-step forecasters and the horizon is reported.
    """

    def per_coin(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day")
        y = pdf["price"].to_numpy(dtype=float)
        n_train = FC.split_point(len(y))
        coin = pdf["coin_id"].iloc[0]
        rows = []
        fits = {
            "arima_5_1_0": ("multi_step", lambda: FC.ar_forecast(y, n_train, 5)),
            "trend_seasonality": ("multi_step", lambda: _seasonal(pdf, dict(yearly=True, weekly=True, daily=True,
                                                                              prior_scale=0.1))[0][n_train:]),
            "window_regression": ("one_step", lambda: FC.window_regression_forecast(y, n_train)),
        }
        for name, (horizon, f) in fits.items():
            try:
                fc = f()
            except Exception:
                fc = None
            ok = fc is not None and len(y) > n_train and np.all(np.isfinite(fc))
            rows.append({"coin_id": coin, "model": name, "horizon": horizon,
                         "rmse": FC.rmse(y[n_train:], fc) if ok else None, "status": "ok" if ok else "failed"})
        out = pd.DataFrame(rows)
        multi = out[(out["horizon"] == "multi_step") & out["rmse"].notna()]
        out["winner"] = False
        if len(multi):
            out.loc[multi["rmse"].idxmin(), "winner"] = True
        return out

    return _series(spark, data_dir).groupBy("coin_id").applyInPandas(
        per_coin, "coin_id string, model string, horizon string, rmse double, status string, winner boolean")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error metrics per coin of the persistence forecast (previous day's price) against each day's price."""
    w = Window.partitionBy("coin_id").orderBy("day")
    d = _series(spark, data_dir).withColumn("predicted", F.lag("price").over(w))
    return reg_metrics(d.where(F.col("predicted").isNotNull()), KEYS, "price", "predicted")


def best_by_metric(spark: SparkSession, data_dir: str, max_k: int = 7, min_rows: int = 8) -> DataFrame:
    """Per coin, the lag-k persistence forecast (k = 1..7) with the lowest RMSE; the smaller k wins ties."""
    w = Window.partitionBy("coin_id").orderBy("day")
    d = _series(spark, data_dir).withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("coin_id")))
    d = d.where(F.col("_n") >= min_rows)
    d = d.select("coin_id", "price", *[F.lag("price", k).over(w).alias(f"_l{k}") for k in range(1, max_k + 1)])
    lags = F.array(*[F.struct(F.lit(k).alias("k"), F.col(f"_l{k}").alias("f")) for k in range(1, max_k + 1)])
    e = d.select("coin_id", "price", F.explode(lags).alias("c")).where(F.col("c.f").isNotNull())
    r = e.groupBy("coin_id", F.col("c.k").alias("best_k")).agg(
        F.sqrt(F.avg((F.col("price") - F.col("c.f")) ** 2)).alias("rmse"))
    return best_by(r, KEYS, "best_k", "rmse").select("coin_id", F.col("best_k").cast("int"), "rmse")


def _window_data(spark, data_dir):
    seq, state = sequence_table(spark, data_dir)
    seq = materialize(seq.withColumn("x", array_to_vector(F.flatten("features"))))
    return seq, state


def window_forecast(spark: SparkSession, data_dir: str, reg_param: float = 1e-4) -> DataFrame:
    """Next scaled close from a 60 x 5 window with a linear regressor fitted on training windows, in price units."""
    seq, state = _window_data(spark, data_dir)
    model = LinearRegression(featuresCol="x", labelCol="target", regParam=reg_param, elasticNetParam=0.0).fit(
        seq.where(F.col("split") == "train"))
    pred = model.transform(seq).withColumnRenamed("prediction", "pred_s")
    pred = invert_minmax(pred, state, ["ticker"], "pred_s", "close", "prediction")
    pred = invert_minmax(pred, state, ["ticker"], "target", "close", "actual")
    return pred.select("ticker", "bar_time", "split", "actual", "prediction")


def window_search(spark: SparkSession, data_dir: str, trials: int = 10, seed: int = 42) -> DataFrame:
    """Seeded random search over regressor settings by validation MSE; one row per trial."""
    seq, _ = _window_data(spark, data_dir)
    train, valid = seq.where(F.col("split") == "train"), seq.where(F.col("split") == "valid")
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(trials):
        reg = float(10 ** rng.uniform(-6, -1))
        mix = float(rng.choice([0.0, 0.5, 1.0]))
        iters = int(rng.choice([50, 100, 200]))
        # One pass builds the normal equations (300 x 300); the elastic-net solve then runs on them.
        model = LinearRegression(featuresCol="x", labelCol="target", regParam=reg, elasticNetParam=mix,
                                 maxIter=iters, solver="normal").fit(train)
        mse = model.evaluate(valid).meanSquaredError if valid.limit(1).count() else None
        rows.append((i + 1, reg, mix, iters, float(mse) if mse is not None else None))
    best = min((r for r in rows if r[4] is not None), key=lambda r: r[4], default=None)
    return spark.createDataFrame([r + (best is not None and r[0] == best[0],) for r in rows],
                                 "trial int, reg_param double, elastic_net double, max_iter int, valid_mse double, "
                                 "best boolean")
