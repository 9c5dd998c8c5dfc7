"""Series diagnostics: autocorrelation with Bartlett bands, partial autocorrelation, ADF unit-root test.

The data pass is relational (lags in one window, sums in one aggregate per
series).  Only small per-series numbers (41 autocorrelations, or one series'
regression) reach Python, through grouped Arrow batches.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import ship_package


def autocorrelation(df: DataFrame, keys: list[str], order: str, value: str, max_lag: int = 40, z: float = 1.96) -> DataFrame:
    """Sample ACF (biased estimator) for lags 0..min(max_lag, n-1) with Bartlett bands; constant series omitted."""
    w = Window.partitionBy(*keys).orderBy(order)
    whole = Window.partitionBy(*keys)
    d = df.select(*keys, order, (F.col(value) - F.avg(value).over(whole)).alias("_dev"))
    leads = [F.lead("_dev", k).over(w).alias(f"_l{k}") for k in range(1, max_lag + 1)]
    d = d.select(*keys, "_dev", *leads)
    sums = [F.sum(F.col("_dev") * F.col("_dev")).alias("_s0")] + [
        F.sum(F.col("_dev") * F.col(f"_l{k}")).alias(f"_s{k}") for k in range(1, max_lag + 1)
    ]
    agg = d.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), (F.min("_dev") < F.max("_dev")).alias("_varies"), *sums)
    agg = agg.where((F.col("_n") >= 2) & F.col("_varies"))
    acfs = F.array(*[F.coalesce(F.col(f"_s{k}"), F.lit(0.0)) / F.col("_s0") for k in range(0, max_lag + 1)])
    agg = agg.select(*keys, "_n", acfs.alias("_acf"))
    kmax = F.least(F.lit(max_lag), F.col("_n") - 1).cast("int")
    rows = agg.select(*keys, "_n", "_acf", F.explode(F.sequence(F.lit(0), kmax)).alias("lag"))
    acf = F.element_at("_acf", F.col("lag") + 1)
    cum = F.aggregate(
        F.slice("_acf", 2, F.greatest(F.col("lag") - 1, F.lit(0))), F.lit(0.0), lambda acc, v: acc + v * v
    )
    half = F.when(F.col("lag") == 0, F.lit(0.0)).otherwise(z * F.sqrt((1 + 2 * cum) / F.col("_n")))
    return rows.select(*keys, F.col("lag").cast("int").alias("lag"), acf.alias("acf"), (acf - half).alias("lower"),
                       (acf + half).alias("upper"))


def _durbin_levinson(r: np.ndarray) -> np.ndarray:
    k_max = len(r) - 1
    out = np.zeros(k_max + 1)
    out[0] = 1.0
    if k_max == 0:
        return out
    phi = np.zeros(k_max + 1)
    phi[1] = r[1]
    out[1] = r[1]
    for k in range(2, k_max + 1):
        num = r[k] - np.dot(phi[1:k], r[1:k][::-1])
        den = 1.0 - np.dot(phi[1:k], r[1:k])
        pkk = num / den if den != 0 else np.nan
        new = phi.copy()
        new[1:k] = phi[1:k] - pkk * phi[1:k][::-1]
        new[k] = pkk
        phi = new
        out[k] = pkk
    return out


def partial_autocorrelation(acf: DataFrame, keys: list[str]) -> DataFrame:
    """Yule-Walker PACF from ACF rows (keys, lag, acf) by the Durbin-Levinson recursion, per series."""
    schema = ", ".join([f"{k} {t}" for k, t in acf.select(*keys).dtypes]) + ", lag int, pacf double"

    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("lag")
        vals = _durbin_levinson(pdf["acf"].to_numpy(dtype=float))
        out = pdf[keys].copy()
        out["lag"] = pdf["lag"].astype("int32").to_numpy()
        out["pacf"] = vals
        return out

    ship_package(acf.sparkSession)
    return acf.select(*keys, "lag", "acf").groupBy(*keys).applyInPandas(per_series, schema)


# MacKinnon (1994) p-value surface and (2010) critical values for the constant-only
# Dickey-Fuller regression with one series: bounds, small/large-p polynomials, and
# the 1%, 5%, 10% critical-value coefficients (tau_inf, b1, b2, b3 in 1/T powers).
ADF_TAU_MAX = 2.74
ADF_TAU_MIN = -18.83
ADF_TAU_STAR = -1.61
ADF_SMALLP = (2.1659, 1.4412, 0.038269)
ADF_LARGEP = (1.7339, 0.93202, -0.12745, -0.010368)
ADF_CRIT = {
    "1%": (-3.43035, -6.5393, -16.786, -79.433),
    "5%": (-2.86154, -2.8903, -4.234, -40.040),
    "10%": (-2.56677, -1.5384, -2.809, 0.0),
}


def _norm_cdf(x: float) -> float:
    return 0.5 * math.erfc(-x / math.sqrt(2.0))


def adf_pvalue(stat: float) -> float:
    if stat > ADF_TAU_MAX:
        return 1.0
    if stat < ADF_TAU_MIN:
        return 0.0
    coefs = ADF_SMALLP if stat <= ADF_TAU_STAR else ADF_LARGEP
    return _norm_cdf(sum(c * stat**i for i, c in enumerate(coefs)))


def adf_critical(nobs: int) -> tuple[float, float, float]:
    return tuple(b0 + b1 / nobs + b2 / nobs**2 + b3 / nobs**3 for b0, b1, b2, b3 in ADF_CRIT.values())


def _ols(y: np.ndarray, x: np.ndarray):
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    return beta, resid


def adf_statistic(x: np.ndarray, max_lag: int | None = None):
    """ADF with a constant; lag chosen by AIC on the common sample, then refitted. Returns (stat, lag, nobs)."""
    n = len(x)
    if max_lag is None:
        max_lag = int(math.ceil(12.0 * (n / 100.0) ** 0.25))
    max_lag = min(max_lag, n // 2 - 2)
    max_lag = max(max_lag, 0)
    dx = np.diff(x)

    def design(p: int, first: int):
        rows = range(first, len(dx))
        y = dx[first:]
        cols = [np.ones(len(y)), x[first:-1]]
        for j in range(1, p + 1):
            cols.append(dx[first - j:len(dx) - j])
        return y, np.column_stack(cols), len(list(rows))

    best = None
    for p in range(0, max_lag + 1):
        y, xm, nobs = design(p, max_lag)
        beta, resid = _ols(y, xm)
        ssr = float(resid @ resid)
        if nobs <= 0 or ssr <= 0:
            continue
        llf = -nobs / 2.0 * (math.log(2 * math.pi) + math.log(ssr / nobs) + 1)
        aic = -2 * llf + 2 * xm.shape[1]
        if best is None or aic < best[0] - 1e-12:
            best = (aic, p)
    p = 0 if best is None else best[1]
    y, xm, nobs = design(p, p)
    beta, resid = _ols(y, xm)
    dof = nobs - xm.shape[1]
    sigma2 = float(resid @ resid) / dof
    cov = sigma2 * np.linalg.inv(xm.T @ xm)
    stat = beta[1] / math.sqrt(cov[1, 1])
    return float(stat), p, nobs


def adf_test(df: DataFrame, keys: list[str], order: str, value: str, min_rows: int = 20, alpha: float = 0.05) -> DataFrame:
    """Augmented Dickey-Fuller test per series (constant only); stationary when p-value <= ``alpha``."""
    key_schema = ", ".join([f"{k} {t}" for k, t in df.select(*keys).dtypes])
    schema = (key_schema + ", adf_stat double, p_value double, used_lag int, n_obs int, crit_1 double, "
              "crit_5 double, crit_10 double, stationary boolean")

    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order)
        x = pdf[value].to_numpy(dtype=float)
        if len(x) < min_rows:
            return pd.DataFrame(columns=[*keys, "adf_stat", "p_value", "used_lag", "n_obs", "crit_1", "crit_5",
                                         "crit_10", "stationary"])
        try:
            stat, lag, nobs = adf_statistic(x)
        except (np.linalg.LinAlgError, ZeroDivisionError, ValueError):
            return pd.DataFrame(columns=[*keys, "adf_stat", "p_value", "used_lag", "n_obs", "crit_1", "crit_5",
                                         "crit_10", "stationary"])
        pv = adf_pvalue(stat)
        c1, c5, c10 = adf_critical(nobs)
        row = {k: pdf[k].iloc[0] for k in keys}
        row.update(adf_stat=stat, p_value=pv, used_lag=int(lag), n_obs=int(nobs), crit_1=c1, crit_5=c5,
                   crit_10=c10, stationary=bool(pv <= alpha))
        return pd.DataFrame([row])

    ship_package(df.sparkSession)
    return df.select(*keys, order, value).groupBy(*keys).applyInPandas(per_series, schema)
