"""Training texts from logged conversations, without the snapshots that a longer log continues."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import stored

PART_TURNS = 1000


def chat_markup(role: Column, text: Column) -> Column:
    """One turn between start and end marks."""
    return F.concat(F.lit("<|im_start|>"), role, F.lit("\n"), text, F.lit("<|im_end|>\n"))


def _running(value: Column, group: list[str], order: str) -> Column:
    return F.coalesce(F.sum(value).over(Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def _numbered(turns: DataFrame) -> DataFrame:
    """Turns with their place ``n`` in the conversation, from 1, and the slice ``piece`` of the sorted table they lie in.

    The table is cut by conversation and turn, so a very long conversation spans
    several slices; places are counted within a slice and added up over slices.
    """
    keys = ["conv_id", "turn", "role", "text"]
    cut = turns.distinct().repartitionByRange(*keys).sortWithinPartitions(*keys)
    cut = stored(cut.select(*keys, F.spark_partition_id().alias("piece"), F.monotonically_increasing_id().alias("at")), "turns")
    starts = cut.groupBy("conv_id", "piece").agg(F.min("at").alias("start"), F.count("*").alias("size"))
    starts = starts.select("conv_id", "piece", (_running(F.col("size"), ["conv_id"], "piece") - F.col("start") + 1).alias("shift"))
    return cut.join(starts, ["conv_id", "piece"]).select(*keys, "piece", (F.col("at") + F.col("shift")).alias("n"))


def _prefixes(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``n`` and two hashes, ``a`` and ``b``, of the first ``n`` turns, for every ``n``.

    A hash is the sum of its turns' hashes, each taken with the turn's place.
    """
    big = "decimal(38,0)"
    hashed = turns.select(
        "conv_id", "piece", "n", F.xxhash64("n", "role", "text").cast(big).alias("a"), F.xxhash64(F.lit(1), "n", "role", "text").cast(big).alias("b")
    )
    sums = hashed.groupBy("conv_id", "piece").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    sums = sums.select("conv_id", "piece", *(_running(F.col(c), ["conv_id"], "piece").alias(f"{c}_before") for c in "ab"))
    rolled = (F.col(c) + _running(F.col(c), ["conv_id", "piece"], "n") + F.col(f"{c}_before") for c in "ab")
    return hashed.join(sums, ["conv_id", "piece"]).select("conv_id", "n", *(r.cast(big).alias(c) for r, c in zip(rolled, "ab", strict=True)))


def chat_texts(conversations: DataFrame, markup=chat_markup) -> DataFrame:
    """Render every conversation that is not the beginning of a longer one.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Of equal
    conversations the one with the smallest id stays.  Repeated rows count once;
    turns with equal numbers are in order of role and text.  A null role is
    written as ``unknown``, a null text as empty; rows with a null ``conv_id`` belong
    to no conversation and are left out.  Returns ``conv_id``, ``part``, ``n_turns``
    and ``text``: one row for each conversation, and a further part after every
    ``PART_TURNS`` turns of a long one.
    """
    turns = conversations.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    turns = stored(_numbered(turns), "numbered-turns")
    prefixes = stored(_prefixes(turns), "prefixes")
    lengths = prefixes.groupBy("conv_id").agg(F.max("n").alias("n"))
    whole = prefixes.join(lengths, ["conv_id", "n"]).groupBy("n", "a", "b").agg(F.min("conv_id").alias("conv_id"))
    begun = prefixes.join(lengths.withColumnRenamed("n", "length"), "conv_id").where("n < length").select("n", "a", "b").distinct()
    kept = whole.join(begun, ["n", "a", "b"], "left_anti").select("conv_id")
    part = F.floor((F.col("n") - 1) / PART_TURNS).cast("int").alias("part")
    ordered = F.array_sort(F.collect_list(F.struct("n", "said")))
    return (
        turns.join(kept, "conv_id", "left_semi")
        .select("conv_id", part, "n", markup(F.col("role"), F.col("text")).alias("said"))
        .groupBy("conv_id", "part")
        .agg(F.count("*").alias("n_turns"), F.array_join(F.transform(ordered, lambda x: x["said"]), "").alias("text"))
    )
