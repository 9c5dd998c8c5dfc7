"""The stored indicator table agrees with the separately checked jobs and with pandas on the same series."""

import numpy as np
import pandas as pd

from tidemark.plans import indicators as I


def _pdf(df, cols):
    return df.toPandas().sort_values(["coin_id", "day"]).reset_index(drop=True)[["coin_id", "day", *cols]]


def _close(a, b):
    a, b = np.asarray(a, dtype=float), np.asarray(b, dtype=float)
    both = ~np.isnan(a) & ~np.isnan(b)
    assert (np.isnan(a) == np.isnan(b)).all()
    assert np.allclose(a[both], b[both], rtol=1e-9, atol=1e-9)


def test_indicator_table_matches_component_jobs(spark, sf001, out_dir):
    table = I.price_indicator_table(spark, sf001, out_dir=out_dir)
    assert table.columns == ["coin_id", "day", "price", "ret", "sma_7", "sma_30", "volatility_30", "rsi_14",
                             "macd", "macd_signal", "macd_hist"]
    t = _pdf(table, table.columns[2:])
    assert not t.duplicated(["coin_id", "day"]).any()

    means = _pdf(I.rolling_means(spark, sf001), ["ma_7", "ma_30"])
    rsi = _pdf(I.rsi_wilder(spark, sf001), ["rsi_14"])
    macd = _pdf(I.macd_lines(spark, sf001), ["macd", "macd_signal", "macd_hist"])
    for part in (means, rsi, macd):
        assert (part["coin_id"] == t["coin_id"]).all() and (part["day"] == t["day"]).all()
    _close(t["sma_7"], means["ma_7"])
    _close(t["sma_30"], means["ma_30"])
    _close(t["rsi_14"], rsi["rsi_14"])
    for c in ("macd", "macd_signal", "macd_hist"):
        _close(t[c], macd[c])

    series = _pdf(I.daily_series(spark, sf001), ["price"])
    _close(t["price"], series["price"])
    prev = series.groupby("coin_id")["price"].shift(1)
    ret = pd.Series(np.where(prev.notna() & (prev != 0), series["price"] / prev.where(prev != 0) - 1, np.nan))
    _close(t["ret"], ret)
    full = ret.groupby(series["coin_id"]).transform(lambda s: s.rolling(30, min_periods=30).count())
    vol = ret.groupby(series["coin_id"]).transform(lambda s: s.rolling(30, min_periods=30).std(ddof=1))
    _close(t["volatility_30"], vol.where(full == 30))


def test_indicator_table_rerun_replaces_rows(spark, sf001, out_dir):
    first = I.price_indicator_table(spark, sf001, out_dir=out_dir).count()
    again = I.price_indicator_table(spark, sf001, out_dir=out_dir)
    assert again.count() == first
