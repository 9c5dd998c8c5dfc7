"""Sampling a corpus to target shares of several properties at once, by iterative proportional fitting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import gathered, sized, stored

NONE = "(none)"
DIMENSIONS = ("source", "lang", "topic")
# Topics by what a text mentions; the first that fits counts.
TOPICS = {
    "software": r"(?i)\b(?:api|software|source code|licen[cs]ed? under|public license|javascript|python)\b",
    "listing": r"(?:\|[^|\n]*){4}",
}


def topic_of(text: Column) -> Column:
    """The first topic whose pattern occurs in ``text``, else ``general``."""
    topic = F.lit("general")
    for name, pattern in reversed(TOPICS.items()):
        topic = F.when(text.rlike(pattern), name).otherwise(topic)
    return topic


def damped_targets(cells: DataFrame, dimension: str, power: float) -> DataFrame:
    """``value`` and target ``share``: present shares raised to ``power`` and scaled to a sum of 1."""
    sums = cells.groupBy(F.col(dimension).alias("value")).agg((F.sum("tokens") ** power).alias("mass"))
    total = sums.agg(F.sum("mass").alias("total"))
    return sums.join(F.broadcast(total)).select("value", (F.col("mass") / F.col("total")).alias("share"))


def raked_weights(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 1e-4, max_rounds: int = 50) -> DataFrame:
    """``cells`` with ``weight``: their tokens rescaled until each dimension has its target shares.

    ``cells`` has the dimensions and ``tokens``.  A value without a target gets
    weight 0.  Each round scales to one dimension after another; fitting stops once a
    round changes no value's sum by more than ``tolerance`` of its target.
    """
    targets = {d: gathered(stored(t)) for d, t in targets.items()}
    cells = gathered(stored(cells.withColumn("weight", F.col("tokens").cast("double"))))
    for _ in range(max_rounds):
        off = F.lit(0.0)
        for dimension, target in targets.items():
            sums = cells.groupBy(dimension).agg(F.sum("weight").alias("sum")).where("sum > 0")
            scale = sums.join(target.withColumnRenamed("value", dimension), dimension).select(dimension, (F.col("share") / F.col("sum")).alias("scale"))
            cells = cells.join(scale, dimension, "left").withColumn("weight", F.col("weight") * F.coalesce("scale", F.lit(0.0)))
            cells = cells.withColumnRenamed("scale", f"scale_{dimension}")
            off = F.greatest(off, F.abs(F.coalesce(f"scale_{dimension}", F.lit(1.0)) - 1))
        cells = gathered(stored(cells.withColumn("off", off).drop(*(f"scale_{d}" for d in targets))))
        worst = cells.agg(F.max("off")).first()[0]
        cells = cells.drop("off")
        if worst is None or worst <= tolerance:
            break
    return cells


def chances(ratios: DataFrame, keep: float) -> DataFrame:
    """``ratios`` with ``mix_probability``, in proportion to weight per token, so that ``keep`` of all tokens is expected.

    No probability exceeds 1: where a rare cell would need more, the others
    make up for it, so that it does not thin them.
    """
    ratios = stored(ratios.withColumn("ratio", F.col("weight") / F.col("tokens")))
    budget = ratios.agg((keep * F.sum("tokens")).alias("budget"))
    # With the cells of the highest ratios taken whole, this scale would use up the budget.  It is never too high,
    # and right for the right number of them.
    order = Window.orderBy(F.desc("ratio"), *DIMENSIONS)
    whole = F.coalesce(F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    scales = ratios.where("weight > 0").select("tokens", whole.alias("whole"), rest.alias("rest")).join(F.broadcast(budget))
    scale = scales.agg(F.max((F.col("budget") - F.col("whole")) / F.col("rest")).alias("scale"))
    return ratios.join(F.broadcast(scale)).select(*DIMENSIONS, F.least(F.lit(1.0), F.col("scale") * F.col("ratio")).alias("mix_probability"))


def mixed(
    docs: DataFrame, power: float = 0.9, targets: dict[str, DataFrame] | None = None, keep: float = 0.8, seed: int = 0,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Sample documents so that expected tokens meet target shares of ``source``, ``lang`` and topic.

    The topic is the column ``topic`` if there is one, else follows from what a
    text mentions.  Tokens are estimated as a quarter of a text's UTF-8 bytes, 1
    at least.  ``targets`` maps dimensions to tables of ``value`` and ``share``;
    the default raises present shares to ``power``, which lifts rare values.
    About ``keep`` of all tokens stays.  A cell that is too small for its target
    is kept whole.  The choice depends only on ``id_col`` and ``seed``.  Nulls of a
    dimension are the value ``(none)``.  Returns the chosen rows with all their
    columns, and ``mix_topic`` and ``mix_probability`` in place of any of those names.
    """
    topic = F.coalesce("topic", F.lit(NONE)) if "topic" in docs.columns else F.coalesce(topic_of(F.col(text_col)), F.lit("general"))
    key = {"source": F.coalesce("source", F.lit(NONE)), "lang": F.coalesce("lang", F.lit(NONE)), "topic": topic}
    tokens = F.greatest(F.ceil(F.coalesce(F.octet_length(text_col), F.lit(0)) / 4), F.lit(1))
    cells = docs.select(*(c.alias(d) for d, c in key.items()), tokens.alias("tokens")).groupBy(*DIMENSIONS)
    cells = gathered(stored(cells.agg(F.sum("tokens").alias("tokens"))))
    targets = targets or {d: damped_targets(cells, d, power) for d in DIMENSIONS}
    found = stored(chances(raked_weights(cells, targets), keep))
    found = found.select(F.struct(*DIMENSIONS).alias("cell"), "mix_probability")
    place = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(1 << 52)) / (1 << 52)
    rows = docs.select(F.struct(*(c.alias(d) for d, c in key.items())).alias("cell"), F.struct(*docs.columns).alias("row"), place.alias("place"))
    own = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("mix_topic", "mix_probability")]
    return rows.join(sized(found), "cell").where("place < mix_probability").select(*own, F.col("cell.topic").alias("mix_topic"), "mix_probability")
