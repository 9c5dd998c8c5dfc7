"""Per-series forecasters for many series at once.

Each series (one coin's daily prices, bounded by calendar days) is fitted in
its own task through grouped Arrow batches; all series are fitted in
parallel.  The solvers are small least-squares problems:

* ARIMA(p, d, q) by differencing and Hannan-Rissanen regressions
  (a long autoregression supplies residuals for the moving-average terms),
  forecast recursively over the holdout and integrated back;
* trend plus Fourier seasonality fitted by ridge regression, the prior scale
  setting the penalty.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd


def split_point(n: int, train: float = 0.8) -> int:
    return int(math.floor(n * train))


def ar_forecast(y: np.ndarray, n_train: int, p: int = 5):
    """ARIMA(p,1,0) without constant: OLS on train differences, recursive multi-step forecast. None if unfit."""
    train = y[:n_train]
    dy = np.diff(train)
    if n_train < p + 3 or len(dy) <= p:
        return None
    x = np.column_stack([dy[p - i - 1:len(dy) - i - 1] for i in range(p)])
    target = dy[p:]
    if x.shape[0] < p or np.linalg.matrix_rank(x) < p:
        return None
    phi = np.linalg.solve(x.T @ x, x.T @ target)
    hist = list(dy[-p:])
    level = train[-1]
    out = []
    for _ in range(len(y) - n_train):
        nxt = float(np.dot(phi, hist[::-1][:p]))
        hist.append(nxt)
        level = level + nxt
        out.append(level)
    return np.array(out)


def _difference(y: np.ndarray, d: int):
    tails = []
    z = y.copy()
    for _ in range(d):
        tails.append(z[-1])
        z = np.diff(z)
    return z, tails


def _integrate(fc: np.ndarray, y: np.ndarray, d: int) -> np.ndarray:
    out = fc.copy()
    for k in range(d, 0, -1):
        base = y.copy()
        for _ in range(k - 1):
            base = np.diff(base)
        out = base[-1] + np.cumsum(out)
    return out


def arima_fit_forecast(y_train: np.ndarray, horizon: int, p: int, d: int, q: int):
    """Hannan-Rissanen ARIMA(p,d,q) with a constant; multi-step forecast of ``horizon`` values, or None."""
    z, _ = _difference(y_train, d)
    n = len(z)
    if n < max(p, q) + 10:
        return None
    resid = np.zeros(n)
    if q > 0:
        m = min(max(p + q, 10), n // 3)
        if m < 1:
            return None
        xl = np.column_stack([np.ones(n - m)] + [z[m - i - 1:n - i - 1] for i in range(m)])
        beta, *_ = np.linalg.lstsq(xl, z[m:], rcond=None)
        resid[m:] = z[m:] - xl @ beta
    start = max(p, q) + (min(max(p + q, 10), n // 3) if q > 0 else 0)
    if n - start < p + q + 2:
        return None
    cols = [np.ones(n - start)]
    cols += [z[start - i - 1:n - i - 1] for i in range(p)]
    cols += [resid[start - j - 1:n - j - 1] for j in range(q)]
    x = np.column_stack(cols)
    if np.linalg.matrix_rank(x) < x.shape[1]:
        return None
    coef, *_ = np.linalg.lstsq(x, z[start:], rcond=None)
    zs, es = list(z), list(resid)
    fc = []
    for _ in range(horizon):
        v = coef[0] + sum(coef[1 + i] * zs[-1 - i] for i in range(p)) + sum(coef[1 + p + j] * es[-1 - j] for j in range(q))
        zs.append(v)
        es.append(0.0)
        fc.append(v)
    fc = np.array(fc)
    if not np.all(np.isfinite(fc)):
        return None
    return _integrate(fc, y_train, d)


def arima_orders(max_p: int = 4, max_d: int = 4, max_q: int = 4):
    return list(itertools.product(range(max_p + 1), range(max_d + 1), range(max_q + 1)))


def fourier_design(t_days: np.ndarray, n_train_span: float, yearly: bool, weekly: bool, daily: bool,
                   changepoints: int = 10, t_train_end: float | None = None):
    """Trend (linear plus hinge changepoints over the training span) and Fourier seasonal columns."""
    span = t_train_end if t_train_end else max(float(t_days.max()), 1.0)
    cols = [np.ones(len(t_days)), t_days / span]
    for c in np.linspace(0, span, changepoints + 2)[1:-1]:
        cols.append(np.maximum(0.0, (t_days - c) / span))
    n_season = 0
    for on, period, order in ((yearly, 365.25, 10), (weekly, 7.0, 3), (daily, 1.0, 4)):
        if not on:
            continue
        for k in range(1, order + 1):
            for f in (np.sin, np.cos):
                col = f(2 * np.pi * k * t_days / period)
                if np.ptp(col) > 1e-9:
                    cols.append(col)
                    n_season += 1
    return np.column_stack(cols), 2 + changepoints, n_season


def seasonal_fit_forecast(t_train, y_train, t_all, yearly=True, weekly=True, daily=True, prior_scale=10.0,
                          changepoints: int = 10):
    """Ridge fit of trend + seasonality on scaled prices; predictions for every ``t_all``."""
    scale = float(np.max(np.abs(y_train))) or 1.0
    end = float(t_train.max()) or 1.0
    x_tr, n_trend, n_season = fourier_design(t_train, len(t_train), yearly, weekly, daily, changepoints, end)
    x_all, _, _ = fourier_design(t_all, len(t_train), yearly, weekly, daily, changepoints, end)
    pen = np.zeros(x_tr.shape[1])
    pen[2:n_trend] = 1.0 / 0.05
    pen[n_trend:] = 1.0 / max(prior_scale, 1e-9)
    a = x_tr.T @ x_tr + np.diag(pen)
    beta = np.linalg.solve(a, x_tr.T @ (y_train / scale))
    return (x_all @ beta) * scale


SEASONAL_GRID = [dict(yearly=y, weekly=w, daily=d, prior_scale=s)
                 for y, w, d in itertools.product((True, False), repeat=3) for s in (10.0, 1.0, 0.1)]


def rmse(a: np.ndarray, b: np.ndarray) -> float:
    return float(np.sqrt(np.mean((np.asarray(a) - np.asarray(b)) ** 2)))


def window_regression_forecast(y: np.ndarray, n_train: int, look_back: int = 30, ridge: float = 1e-6):
    """One-step forecasts of the holdout from a linear regression on the previous ``look_back`` values."""
    if n_train <= look_back + 2:
        return None
    lo, hi = float(y[:n_train].min()), float(y[:n_train].max())
    span = hi - lo if hi > lo else 1.0
    s = (y - lo) / span
    x = np.array([s[i - look_back:i] for i in range(look_back, n_train)])
    t = s[look_back:n_train]
    x1 = np.column_stack([np.ones(len(x)), x])
    beta = np.linalg.solve(x1.T @ x1 + ridge * np.eye(x1.shape[1]), x1.T @ t)
    preds = [float(beta[0] + beta[1:] @ s[i - look_back:i]) for i in range(n_train, len(y))]
    return np.array(preds) * span + lo


def frame(rows: list[dict], columns: list[str]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=columns)
