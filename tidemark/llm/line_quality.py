"""Line-first cleaning: bad lines go, and documents that lose too much of their text are rejected."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
# Separators between menu entries.
MENU_MARKS = "|›»•·"
# Phrases of notices that sites put around their texts.
NOTICES = (
    "accept cookies|all rights reserved|click here|cookie policy|enable javascript|javascript is disabled|log in to|lorem ipsum|privacy policy|"
    "read more|share this|sign in to|skip to content|subscribe to our|terms of service|terms of use|use of cookies|uses cookies"
)


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _count(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _words(spaced: Column) -> Column:
    return F.filter(F.split(spaced, " "), lambda w: w != "")


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of ``WINDOW`` words found more than once, the first included.

    Windows are sorted by hash, so that equal ones are neighbours, and the starts
    of repeated ones are sorted again; each start covers the words up to the next.
    """

    def covered(hashes: Column) -> Column:
        found = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _let(
            found,
            lambda s: _let(
                F.array_sort(F.transform(F.filter(s, lambda x, k: (x["h"] == F.get(s, k + 1)["h"]) | ((k > 0) & (x["h"] == F.get(s, F.greatest(k - 1, F.lit(0)))["h"]))), lambda x: x["i"])),
                lambda starts: F.aggregate(
                    F.transform(starts, lambda at, k: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - at, F.lit(WINDOW)))),
                    F.lit(0),
                    lambda a, b: a + b,
                ),
            ),
        )

    windows = _let(
        F.transform(words, lambda w: F.xxhash64(w)),
        lambda h: F.transform(F.sequence(F.lit(1), F.size(h) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(h, i, WINDOW))),
    )
    return F.when(
        F.size(words) > WINDOW, _let(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
    ).otherwise(0)


def is_bad_line(line: Column) -> Column:
    """Whether a line is a menu, a notice, mostly symbols, all capitals, or holds no end of a sentence.  Blank lines are not bad."""
    n_words = F.size(F.split(F.trim(line), r"\s+"))
    menu = _count(line, MENU_MARKS) * 4 >= n_words
    symbols = (_count(line, SYMBOLS) >= 3) & (_count(line, SYMBOLS) * 10 >= n_words)
    capitals = (n_words >= 3) & (line == F.upper(line)) & (line != F.lower(line))
    sentence = line.rlike(r"[.!?…。？！][\"'’”»)\]]*(\s|$)")
    return (F.trim(line) != "") & (menu | symbols | capitals | ~sentence | F.lower(line).rlike(NOTICES))


def clean_lines(docs: DataFrame, max_lost: float = 0.3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Clean every text by line and judge what is left.

    Words are runs of characters other than white space 0x09-0x0D and 0x20.
    Returns, per input row: ``id_col``; ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier one) and
    ``n_repeat_words`` of the text as it came; ``base_failed`` (too few words, or too
    many in repeated windows); ``text_col`` without its bad lines; ``lost``, the share of
    characters in them; and ``kept``.  Null texts count as empty, and are not kept.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    spaced = F.translate(text, "\t\n\x0b\x0c\r", " " * 5)
    # Each step names what the next ones use more than once, so that it is computed once.
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), _words(spaced).alias("words"), F.length(F.replace(spaced, F.lit(" "), F.lit(""))).alias("word_chars"))
    rows = rows.select(
        "id",
        F.size("words").cast("long").alias("n_words"),
        F.col("word_chars").cast("long").alias("word_chars"),
        _count(F.col("text"), SYMBOLS).cast("long").alias("n_symbols"),
        _repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.split("text", "\n").alias("lines"),
    )
    good = F.filter("lines", lambda line: ~is_bad_line(line))
    full = F.filter("lines", lambda line: F.translate(line, " \t\x0b\x0c\r", "") != "")
    rows = rows.select("*", good.alias("good"), full.alias("full"))
    size = lambda lines: F.aggregate(lines, F.lit(0).cast("long"), lambda n, line: n + F.length(line))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    lost = F.when(size("lines") > 0, 1 - size("good") / size("lines")).otherwise(0.0)
    return rows.select(
        "id", "n_words", "word_chars", "n_symbols", (F.size("full") - F.size(F.array_distinct("full"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words", failed.alias("base_failed"), F.array_join("good", "\n").alias("cleaned"), lost.alias("lost"),
    ).select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("lost") <= max_lost)).alias("kept"), F.col("cleaned").alias(text_col), "lost",
    )
