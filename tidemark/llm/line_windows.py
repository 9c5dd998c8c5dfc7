"""Passages that repeat across documents, found as windows of short pieces of text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import stored

# Where words part; each keeps the spaces and the line feed after it, and a blank line is a word of its own.
BETWEEN_WORDS = r"(?<=\n)|(?<=\S[^\S\n])(?=[^\S\n]*+\S)"
# A piece has at most this many words, so that any 51 words hold three whole pieces whose cuts depend on these words alone.
PIECE = 8
# Fewer successive words than this only go as whole lines.
LEAST_WORDS = 20


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed only once however often it occurs."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _windows(words: Column, width: int) -> Column:
    """Each window of ``width`` successive pieces: the places of its first and last word and a 128-bit hash.

    Pieces end with lines and sentences.  In longer sentences they also end at the
    word with the lowest hash of each ``PIECE`` successive ones.
    """

    def hashed(word: Column, i: Column) -> Column:
        bare = F.btrim(word, F.lit(" \t\r\n\u00a0"))
        ends = word.endswith("\n") | F.right(bare, F.lit(1)).isin(".", "!", "?")
        return F.struct(i.alias("i"), F.xxhash64(bare).alias("a"), F.xxhash64(F.lit(1), bare).alias("b"), ends.alias("ends"), (bare == "").alias("blank"))

    def ends_of_pieces(held: Column) -> Column:
        def rank(x: Column, at: Column) -> Column:
            first = x["ends"] | (at == F.size(held) - 1)
            return F.when(first, at.cast("long")).otherwise(F.shiftleft(F.shiftrightunsigned(x["a"], 34) + 1, 32) + at)

        lowest = _bound(F.transform(held, rank), lambda r: F.transform(r, lambda _, at: F.array_min(F.slice(r, at + 1, PIECE))))
        return F.transform(F.array_distinct(lowest), lambda r: r.bitwiseAND(F.lit(0xFFFFFFFF)).cast("int"))

    def window(held: Column, ends: Column, k: Column) -> Column:
        start = F.when(k == 0, F.lit(0)).otherwise(F.get(ends, k - 1) + 1)
        end = F.get(ends, k + (width - 1))
        part = F.slice(held, start + 1, end - start + 1)
        return _bound(part, lambda p: F.struct(
            F.get(p, F.lit(0))["i"].alias("first"), F.element_at(p, -1)["i"].alias("last"), F.xxhash64(p["a"]).alias("a"), F.xxhash64(p["b"]).alias("b"),
        ))

    def windows(held: Column) -> Column:
        return _bound(ends_of_pieces(held), lambda ends: F.when(
            F.size(ends) >= width, F.transform(F.sequence(F.lit(0), F.size(ends) - width), lambda k: window(held, ends, k))
        ))

    return _bound(F.filter(F.transform(words, hashed), lambda x: ~x["blank"]), windows)


def _runs(covered: DataFrame) -> DataFrame:
    """``id`` and ``gone``, the stretches of words that its windows ``first`` to ``last`` cover together, in order."""
    order = Window.partitionBy("id").orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        covered.withColumn("new", F.coalesce(F.col("first") > reached + 1, F.lit(True)).cast("int"))
        .withColumn("run", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("id", "run")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .groupBy("id")
        .agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("gone"))
    )


def _starts_line(words: Column, at: Column) -> Column:
    return (at == 0) | F.get(words, at - 1).endswith("\n")


def _is_passage(words: Column, run: Column, width: int) -> Column:
    """Whether a run is long enough to go: ``LEAST_WORDS`` words or ``width`` whole lines."""
    part = F.filter(F.slice(words, run["first"] + 1, run["last"] - run["first"] + 1), lambda w: F.trim(w) != "\n")
    ended = F.size(F.filter(part, lambda w: w.endswith("\n"))) + (run["last"] == F.size(words) - 1).cast("int")
    return (F.size(part) >= LEAST_WORDS) | (ended - (~_starts_line(words, run["first"])).cast("int") >= width)


def _without(words: Column, gone: Column) -> Column:
    """The text of ``words`` without the runs ``gone``; what is left of different lines stays on different lines."""
    end = F.size(words)
    runs = F.concat(gone, F.array(F.struct(end.alias("first"), end.alias("last"))))

    def before(run: Column, k: Column) -> Column:
        start = F.when(k == 0, F.lit(0)).otherwise(F.get(gone, k - 1)["last"] + 1)
        broken = F.exists(F.slice(words, run["first"] + 1, run["last"] - run["first"] + 1), lambda w: w.endswith("\n"))
        feed = F.when(~_starts_line(words, run["first"]) & broken & (run["last"] < end - 1), "\n").otherwise("")
        return F.concat(F.array_join(F.slice(words, start + 1, F.greatest(run["first"] - start, F.lit(0))), ""), feed)

    left = F.array_join(F.transform(runs, before), "")
    return F.when(F.element_at(gone, -1)["last"] == end - 1, F.regexp_replace(left, r"\n\z", "")).otherwise(left)


def without_repeated_passages(docs: DataFrame, width: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every later occurrence of a passage that occurred before.

    A passage is ``width`` successive lines, or part of a text of any number of
    lines.  Of every repeated passage of more than 50 words (for a ``width`` of 3) at
    least ``LEAST_WORDS`` go, and all of it if it consists of whole sentences; shorter
    stretches than that only go as whole lines.  Words are parted by spaces and compared
    without them; blank lines do not count but go with the passage around them.
    "Before" is in order of id, then of words.  Each removed word has an equal one that
    stays.  Returns, per input row: ``id_col``, ``text_col`` (null stays null, a text with
    nothing left is empty), ``n_lines`` and ``n_removed``, the lines of which nothing is
    left.  Rows with a null id stay whole.  Rows that repeat an id count as one document.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    words = F.split("text", BETWEEN_WORDS)
    windows = stored(
        texts.where("id is not null").select("id", F.explode(_windows(words, width)).alias("w")).select("id", "w.*"),
        "line-windows",
    )
    repeated = windows.groupBy("a", "b").agg(F.min(F.struct("id", "first")).alias("origin"), F.count("*").alias("n")).where("n > 1").drop("n")
    covered = windows.join(repeated, ["a", "b"]).where(F.struct("id", "first") != F.col("origin")).select("id", "first", "last")
    cut = _bound(words, lambda w: _bound(
        F.filter("gone", lambda run: _is_passage(w, run, width)),
        lambda gone: F.when(F.size(gone) > 0, F.struct(
            _without(w, gone).alias("text"),
            ((F.size(gone) == 1) & (F.get(gone, F.lit(0))["first"] == 0) & (F.get(gone, F.lit(0))["last"] == F.size(w) - 1)).alias("all"),
        )),
    ))
    n_lines = lambda text: F.coalesce(F.size(F.split(text, "\n")), F.lit(0))
    return (
        texts.join(_runs(covered), "id", "left")
        .select("id", "text", F.when(F.col("gone").isNotNull(), cut).alias("cut"))
        .select(
            F.col("id").alias(id_col),
            F.coalesce("cut.text", "text").alias(text_col),
            F.when(F.col("text").isNull(), 0).otherwise(n_lines(F.col("text"))).alias("n_lines"),
            F.when(F.col("cut").isNull(), 0)
            .otherwise(n_lines(F.col("text")) - F.when(F.col("cut.all"), 0).otherwise(n_lines(F.col("cut.text"))))
            .alias("n_removed"),
        )
    )
