"""Benchmark items inside documents, also with other numbers, names and units.

Texts become templates: numbers, names and units are replaced by typed
placeholders.  Documents are joined to benchmark items on hashes of short
template windows.  Where a whole stretch of an item lines up with a document,
its placeholders must be filled consistently: each value of the item stands for
one value in the document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import sized, stored

NAME, NUMBER, UNIT = "\x01", "\x02", "\x03"
# Stands before a capitalised word that begins a sentence, line or text: a name, or a plain word.
OPENING = "\x04"
# Frequent first words of sentences, which are no names.
OPENERS = (
    "A An And Another Are As At Before After Because Both But By Calculate Can Compute Could Describe Determine Did Do Does Each Every Evaluate "
    "Explain Find For From Give Given Has Have He Her Here His How However If In Is It Its Last Let List Many Most My Name Next No Not Now Of On "
    "One Or Our Prove She Should Show Simplify So Solve Some State Suppose That The Their Then There These They This Those To Today Two Was We "
    "Were What When Where Which While Who Whose Why Will With Would Write Yesterday You Your"
).split()
# Units that may follow a number.
UNITS = (
    "km kilometers kilometres kilometer kilometre m meters metres meter metre cm mm miles mile feet foot inches inch yards yard "
    "kg kilograms kilogram g grams gram mg pounds pound lb ounces ounce oz tons tonnes l liters litres liter litre ml gallons gallon "
    "hours hour minutes minute seconds second days day weeks week months month years year dollars dollar euros euro cents cent "
    "percent degrees degree mph kmh"
).split()
# What turns a text into marked words, in this order; a mark stands before the value that it types.
MARKS = (
    (r"(?<=[\p{Ll},] )\p{Lu}[\p{L}'’]+", f"{NAME}$0"),
    (r"(?=\p{Lu}\p{Ll})(?<=(?:^|\s)\p{Punct}{0,3})(?!(?:" + "|".join(OPENERS) + r")\b)\p{Lu}\p{Ll}[\p{L}'’]*", f"{OPENING}$0"),
    (r"(?<=[0-9] ?)(?:" + "|".join(UNITS) + r")\b", f" {UNIT}$0"),
    (r"[0-9]+(?:[.,:/][0-9]+)*", f"{NUMBER}$0"),
    (r"\p{Punct}+(?=\s|$)|(?<=\s|^)\p{Punct}+", ""),
)


def marked_words(text: Column) -> Column:
    """The lower-case words of ``text``; names, numbers, units and what may be a name carry a mark."""
    for pattern, by in MARKS:
        text = F.regexp_replace(text, pattern, by)
    return F.filter(F.split(F.lower(text), r"\s+"), lambda w: w != "")


def _is_slot(word: Column) -> Column:
    return word < F.lit(OPENING)


def _opened(words: Column, mark: str) -> Column:
    """``words`` with ``mark`` in place of ``OPENING``."""
    return F.transform(words, lambda w: F.when(w.startswith(OPENING), F.concat(F.lit(mark), F.substring(w, 2, 1 << 30))).otherwise(w))


def _windows(words: Column, width: int) -> Column:
    """A hash of each ``width``-word template window of ``words``."""
    # Each word is hashed once, and a window from the hashes of its words.
    template = F.transform(words, lambda w: F.xxhash64(F.when(_is_slot(w), F.substring(w, 1, 1)).otherwise(w)))
    # Binding the template as an element keeps it from being computed once for each window.
    hashes = F.transform(
        F.array(template),
        lambda t: F.transform(F.sequence(F.lit(1), F.size(t) - (width - 1)), lambda i: F.xxhash64(F.slice(t, i, width))),
    )
    return F.when(F.size(words) >= width, F.get(hashes, F.lit(0)))


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, width: int = 5, share: float = 0.5, literals: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Documents that hold at least ``share`` of a benchmark item's ``width``-word template windows.

    Windows with fewer than ``literals`` plain words say too little and do not
    count.  A capitalised word at the start of a sentence is tried as a name and as a
    plain word, for the whole item, and the better share counts.  Items without a window that counts match nothing, as do null or
    blank texts.  Returns one row per pair: ``id_col``, ``item_id`` and
    ``share``.  Rows that repeat an id count as one document; null ids are left out.
    """
    items = benchmark.where("item_id is not null").select("item_id", F.explode(F.array(marked_words(F.col("text")))).alias("words"))
    # One reading takes opening words as plain ones, the other as names.
    items = items.select("item_id", F.posexplode(F.array_distinct(F.array(_opened(F.col("words"), ""), _opened(F.col("words"), NAME)))).alias("reading", "item_words"))
    items = items.select(F.struct("item_id", "reading").alias("item_id"), "item_words")
    plain = F.size(F.filter(F.slice("item_words", F.col("item_at") + 1, width), lambda w: ~_is_slot(w)))
    wanted = stored(
        items.select("item_id", "item_words", F.posexplode(_windows(F.col("item_words"), width)).alias("item_at", "key"))
        .where(plain >= literals)
        .select("item_id", "item_at", "key", F.slice("item_words", F.col("item_at") + 1, width).alias("item_slots")),
        "benchmark-windows",
    )
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    marked = F.explode(F.array(marked_words(F.col("text")))).alias("words")
    plain_keys, name_keys = (_windows(_opened(F.col("words"), mark), width) for mark in ("", NAME))
    keys = F.zip_with(plain_keys, name_keys, lambda a, b: F.when(a == b, F.array(a)).otherwise(F.array(a, b)))
    found = texts.select("id", marked).select("id", F.posexplode(keys).alias("at", "keys")).select("id", "at", F.explode("keys").alias("key"))
    hits = stored(found.join(sized(wanted.drop("item_slots")), "key").select("id", "item_id", "at", "item_at"), "benchmark-hits")
    total = wanted.groupBy("item_id").agg(F.countDistinct("item_at").alias("total"))
    enough = F.countDistinct("item_at") / F.first("total") >= share
    likely = hits.join(sized(total), "item_id").groupBy("id", "item_id").agg(enough.alias("enough")).where("enough").drop("enough")
    likely = stored(likely, "benchmark-pairs")
    # Only the few documents that may match are marked again.
    few = texts.join(sized(likely.select("id").distinct()), "id", "left_semi").select("id", marked)
    filled = (
        few.select("id", _opened(F.col("words"), NAME).alias("words"))
        .join(hits.join(sized(likely), ["id", "item_id"], "left_semi").groupBy("id").agg(F.collect_list(F.struct("item_id", "at", "item_at")).alias("hits")), "id")
        .select("id", F.explode("hits").alias("hit"), "words")
        .select("id", "hit.*", F.slice("words", F.col("hit.at") + 1, width).alias("slots"))
        .join(sized(wanted.drop("key")), ["item_id", "item_at"])
        .withColumn("pairs", F.filter(F.arrays_zip("item_slots", "slots"), lambda p: _is_slot(p["item_slots"])))
    )
    pairs = F.array_distinct(F.flatten(F.collect_list("pairs")))
    copies = filled.groupBy("id", "item_id", (F.col("at") - F.col("item_at")).alias("offset")).agg(
        F.collect_set("item_at").alias("windows"), pairs.alias("pairs")
    )
    one_each = F.size("pairs") == F.size(F.array_distinct(F.transform("pairs", lambda p: p["item_slots"])))
    return (
        copies.where(one_each)
        .groupBy("id", "item_id")
        .agg(F.size(F.array_distinct(F.flatten(F.collect_list("windows")))).alias("n"))
        .join(sized(total), "item_id")
        .groupBy("id", F.col("item_id.item_id").alias("item"))
        .agg(F.max(F.col("n") / F.col("total")).alias("share"))
        .where(F.col("share") >= share)
        .select(F.col("id").alias(id_col), F.col("item").alias("item_id"), "share")
    )
