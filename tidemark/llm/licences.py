"""Licence texts and notices, found by the digest of their canonical form."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.storage import sized

TEXTS = Path(__file__).with_name("licence_texts")
# What follows this line in a licence text is advice on using it, which copies may leave out.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"
# Names by which notices refer to licences; a version follows where there are several.
NAMES = {
    "MIT": ["MIT License"],
    "Apache-2.0": ["Apache License, Version 2.0"],
    "GPL-2.0": ["GNU General Public License, version 2"],
    "GPL-3.0": ["GNU General Public License, version 3"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3"],
    "MPL-2.0": ["Mozilla Public License, version 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "ISC": ["ISC License"],
    "Unlicense": ["The Unlicense"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero 1.0"],
} | {
    f"CC-{terms}-{version}": [f"CC {terms} {version}"] for terms in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND") for version in ("3.0", "4.0")
}
# What follows "copyright" where a line of a licence's own wording begins with it.
WORDING = (
    r"[^\w\n]*(?:$|notice|holder|owner|licen[cs]e|law|interest|disclaimer|permission|treat|statement|doctrine"
    r"|(?:and|also|are|if|in|like|line|on|or|patents?|the software|those)\b)"
)
# Spellings that mean the same, in the order in which they are replaced.
SPELLINGS = (
    (rf"(?m)^[^\w\n]*(?:copyright\b(?!{WORDING})[^\n]*|(?:\(c\)[^\w\n]*\d{{4}}|©)[^\n]*|all rights reserved[^\w\n]*)$", ""),
    (r"[^\p{L}\p{N}]+", " "),
    (r"\bhttps? |\b(?:51 franklin|59 temple|675 mass) (?:\w+ ){1,8}?usa\b ?", ""),
    (r"\blicence", "license"),
    (r"\bcreative commons attribution\b", "cc by"),
    (r"\b(?:gnu gpl|gpl) ?(?=v?\d)", "gnu general public license "),
    (r"\b(?:version|v) ?(?=\d)", ""),
    (r"\b(\d) 0\b", "$1"),
    (r"^ *(?:(?:this|the) (?:\w+ )?(?:is|are) )?(?:licensed|released|distributed|available|published|provided) under (?:the )?(?:terms of (?:the )?)?", ""),
    (r"^ *the | +(?:international|unported|only|or later)? *$", ""),
    (r"^ *(mit|isc|apache \d|bsd \d clause)$", "$1 license"),
    (r"^apache (\d) license$", "apache license $1"),
)

# Every text and name that this package knows has one of these words, in whatever spelling.
MENTION = r"licen[cs]e|gpl|permission|redistribution|apache|creative|(?<![\p{L}\p{N}])(?:mit|isc|bsd|cc)(?![\p{L}])"


def digest(text: Column) -> Column:
    """The SHA-256 digest of ``text`` without case, punctuation, copyright lines, lead-ins, postal addresses and variant spellings."""
    text = F.lower(text)
    for pattern, by in SPELLINGS:
        text = F.regexp_replace(text, pattern, by)
    return F.sha2(F.trim(text), 256)


def known_licences(spark: SparkSession) -> DataFrame:
    """``licence`` and ``digest`` of the licence texts in this package, with and without a title, and of the names in notices."""
    rows = [(file.stem, file.read_text(encoding="utf-8")) for file in sorted(TEXTS.glob("*.txt"))]
    rows += [(licence, part) for licence, text in rows if END_OF_TERMS in text for terms in [text.split(END_OF_TERMS)[0]] for part in (terms, terms + END_OF_TERMS)]
    rows += [(licence, f"{name}\n{text}") for licence, text in rows for name in NAMES[licence]]
    rows += [(licence, name) for licence, names in NAMES.items() for name in names]
    return spark.createDataFrame(rows, "licence string, text string").select("licence", digest(F.col("text")).alias("digest")).distinct()


def licence_matches(
    docs: DataFrame, known: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text", mention: str | None = None
) -> DataFrame:
    """Texts, or single lines of them, that are a known licence or licence notice as a whole.

    ``known`` has ``licence`` and ``digest`` (see :func:`digest`); the default is
    :func:`known_licences`.  ``mention`` is a pattern found in every text of ``known`` in
    lower case; what lacks it is not compared.  The default licences have their own
    (``MENTION``); others are compared with everything if it is not given.  Returns one row for each document and licence:
    ``id_col``, ``licence``, ``whole_text`` (the text is nothing but this licence) and
    ``n_lines``, how many of its lines are.  Null and blank texts match nothing.
    """
    if known is None:
        known, mention = known_licences(docs.sparkSession), MENTION
    mentions = (lambda unit: F.lower(unit).rlike(mention)) if mention else (lambda unit: F.lit(True))
    text = F.col(text_col)
    lines = F.when(F.instr(text, "\n") > 0, F.transform(F.split(text, "\n"), lambda line: F.struct(line.alias("unit"), F.lit(False).alias("whole"))))
    units = F.concat(F.array(F.struct(text.alias("unit"), F.lit(True).alias("whole"))), F.coalesce(lines, F.array()))
    found = docs.where(mentions(text)).select(F.col(id_col).alias("id"), F.explode(units).alias("u")).where(mentions(F.col("u.unit")))
    found = found.select("id", "u.whole", digest(F.col("u.unit")).alias("digest"))
    return (
        found.join(sized(known), "digest")
        .groupBy("id", "licence")
        .agg(F.max("whole").alias("whole_text"), F.count_if(~F.col("whole")).alias("n_lines"))
        .withColumnRenamed("id", id_col)
    )
