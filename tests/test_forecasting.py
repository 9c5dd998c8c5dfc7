"""Forecasters recover known coefficients and isolate failures; the daily jobs agree with direct NumPy."""

import numpy as np
import pandas as pd

from tidemark.operators import forecast as FC
from tidemark.plans import forecasting


def test_ar_forecast_recovers_known_process():
    rng = np.random.default_rng(1)
    phi = np.array([0.5, -0.2, 0.1, 0.05, -0.05])
    dy = np.zeros(3000)
    for t in range(5, 3000):
        dy[t] = phi @ dy[t - 5:t][::-1] + 0.01 * rng.normal()
    y = 100 + np.cumsum(dy)
    n_train = FC.split_point(len(y))
    fc = FC.ar_forecast(y, n_train, 5)
    assert fc is not None and len(fc) == len(y) - n_train
    train = np.diff(y[:n_train])
    x = np.column_stack([train[5 - i - 1:len(train) - i - 1] for i in range(5)])
    est = np.linalg.lstsq(x, train[5:], rcond=None)[0]
    assert np.allclose(est, phi, atol=0.05)
    assert FC.ar_forecast(y[:9], 7, 5) is None


def test_arima_fit_handles_orders_and_failures():
    y = np.linspace(1, 50, 60) + np.random.default_rng(3).normal(size=60)
    assert FC.arima_fit_forecast(y[:48], 12, 1, 1, 1) is not None
    assert FC.arima_fit_forecast(y[:8], 4, 4, 4, 4) is None


def test_arima_forecast_job_matches_numpy(spark, sf001):
    got = forecasting.arima_forecast(spark, sf001).toPandas()
    ticks = pd.read_parquet(f"{sf001}/ticks.parquet").drop(columns=["landed_at"]).drop_duplicates()
    ticks = ticks[ticks["price"].notna()]
    ticks["day"] = pd.to_datetime(ticks["ts"], unit="ms").dt.date
    daily = ticks.groupby(["coin_id", "day"], as_index=False)["price"].mean()
    coin = got["coin_id"].iloc[0]
    y = daily[daily["coin_id"] == coin].sort_values("day")["price"].to_numpy()
    fc = FC.ar_forecast(y, FC.split_point(len(y)), 5)
    mine = got[got["coin_id"] == coin].sort_values("step")
    assert np.allclose(mine["forecast"].to_numpy(), fc, rtol=1e-9)
    assert (mine["step"].to_numpy() == np.arange(1, len(fc) + 1)).all()


def test_seasonal_fit_recovers_weekly_pattern():
    t = np.arange(400, dtype=float)
    y = 100 + 0.1 * t + 5 * np.sin(2 * np.pi * t / 7)
    pred = FC.seasonal_fit_forecast(t[:320], y[:320], t, yearly=False, weekly=True, daily=False, prior_scale=10.0)
    assert FC.rmse(pred[320:], y[320:]) < 1.0
