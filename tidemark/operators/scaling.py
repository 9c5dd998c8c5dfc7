"""Min-max scaling with explicit state: fit per group on chosen rows, apply to all, invert."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_minmax(df: DataFrame, keys: list[str], cols: list[str], fit_on=None) -> DataFrame:
    """State rows (keys..., feature, min, max) fitted on the rows where ``fit_on`` holds (all rows if None)."""
    src = df.where(fit_on) if fit_on is not None else df
    aggs = []
    for c in cols:
        aggs += [F.min(F.col(c).cast("double")).alias(f"min__{c}"), F.max(F.col(c).cast("double")).alias(f"max__{c}")]
    wide = src.groupBy(*keys).agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"min__{c}").alias("min"), F.col(f"max__{c}").alias("max"))
                     for c in cols])
    return wide.select(*keys, F.explode(rows).alias("s")).select(*keys, "s.*")


def _wide_state(state: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    aggs = []
    for c in cols:
        aggs += [F.max(F.when(F.col("feature") == c, F.col("min"))).alias(f"min__{c}"),
                 F.max(F.when(F.col("feature") == c, F.col("max"))).alias(f"max__{c}")]
    return state.groupBy(*keys).agg(*aggs)


def scale_value(x, lo, hi, low: float = 0.0, high: float = 1.0) -> F.Column:
    """``(x - lo)/(hi - lo)`` mapped to [low, high]; a constant feature maps to ``low``."""
    span = hi - lo
    unit = F.when(span != 0, (x - lo) / span).otherwise(F.when(x.isNotNull(), F.lit(0.0)))
    return unit * (high - low) + low


def apply_minmax(df: DataFrame, state: DataFrame, keys: list[str], cols: list[str], suffix: str = "_s",
                 low: float = 0.0, high: float = 1.0) -> DataFrame:
    """Add ``<col><suffix>`` scaled with the fitted state of the row's group."""
    d = df.join(_wide_state(state, keys, cols), keys, "left")
    for c in cols:
        d = d.withColumn(c + suffix, scale_value(F.col(c).cast("double"), F.col(f"min__{c}"), F.col(f"max__{c}"), low, high))
    return d.drop(*[f"{p}__{c}" for c in cols for p in ("min", "max")])


def invert_minmax(df: DataFrame, state: DataFrame, keys: list[str], col: str, feature: str, out: str,
                  low: float = 0.0, high: float = 1.0) -> DataFrame:
    """Return a scaled column to original units with the group's state for ``feature``."""
    s = state.where(F.col("feature") == feature).select(*keys, F.col("min").alias("_lo"), F.col("max").alias("_hi"))
    d = df.join(s, keys, "left")
    unit = (F.col(col) - low) / (high - low)
    restored = F.when(F.col("_hi") != F.col("_lo"), unit * (F.col("_hi") - F.col("_lo")) + F.col("_lo")).otherwise(F.col("_lo"))
    return d.withColumn(out, restored).drop("_lo", "_hi")
