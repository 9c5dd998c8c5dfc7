"""Text normalisation as Column expressions: accent folding, cleaning, canonical categories, keyword hits.

Accent folding follows Unicode NFKD followed by dropping non-ASCII code
points.  Spark has no normalisation function, so the fold is derived once
from Python's ``unicodedata`` into a ``translate`` table (one code point to
at most one ASCII character) plus a few replacements for code points that
expand to several letters or digits (ligatures, fractions, roman numerals).
Everything then runs JVM-side inside whole-stage code generation.
"""

from __future__ import annotations

import functools
import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING = "vazio"

# Replacements applied to folded contract types, in order (what the free text says -> canonical term).
CONTRACT_REPLACEMENTS = [
    ("pj/autonomo", "pj_autonomo"),
    ("clt full", "clt_full"),
    ("clt cotas", "clt_cotas"),
    ("candidato podera escolher", ""),
    ("estagiario", "estagio"),
]

# Canonical contract categories, most specific first; the first one contained in the sorted, joined terms wins.
CONTRACT_RULES = [
    "clt_cotas_cooperado_estagio_hunting_pj_autonomo",
    "clt_cotas_cooperado_estagio_pj_autonomo",
    "clt_cotas_clt_full_cooperado_estagio_pj_autonomo",
    "clt_cotas_clt_full_cooperado_pj_autonomo",
    "clt_cotas_clt_full_pj_autonomo",
    "clt_cotas_pj_autonomo",
    "clt_full_cooperado_pj_autonomo",
    "clt_full_hunting_pj_autonomo",
    "cooperado_hunting_pj_autonomo",
    "cooperado_pj_autonomo",
    "clt_cotas_cooperado",
    "clt_cotas_clt_full",
    "clt_full_cooperado",
    "clt_full_hunting",
    "clt_full_pj_autonomo",
    "pj_autonomo_hunting",
    "clt_full",
    "pj_autonomo",
    "hunting",
    "cooperado",
    "clt_cotas",
    "estagio",
]

# Domain stop words added to the Portuguese list for job keywords: generic job-ad words, then the
# words of the application status texts.
KEYWORD_STOPWORDS_EXTRA = [
    "vaga", "atividades", "responsabilidades", "trabalhar", "empresa", "experiência", "profissional", "atuar",
    "área", "conhecimento", "suporte", "realizar", "projetos", "cliente", "analista", "tecnologia",
    "a", "o", "para", "de", "sobre", "por", "nao", "aprovado", "pelo", "rh", "requisitante", "sem", "interesse",
    "nesta", "vaga", "desistiu", "da", "contratacao", "recusado", "contratado", "pela", "decision", "como",
    "hunting", "proposta", "aceita",
]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_to_ascii_text(s: str) -> str:
    """Python reference of the fold: NFKD, then drop non-ASCII code points."""
    return unicodedata.normalize("NFKD", s).encode("ascii", "ignore").decode("ascii")


@functools.lru_cache(maxsize=1)
def _fold_tables():
    src, dst, multi = [], [], []
    for cp in range(0x80, 0x20000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        folded = fold_to_ascii_text(ch)
        if len(folded) <= 1:
            if folded:
                src.append(ch)
                dst.append(folded)
        else:
            multi.append((ch, folded))
    one = "".join(src)
    mapped = "".join(dst)
    return one, mapped, multi


def fold_ascii(c) -> Column:
    """NFKD-fold text and drop every remaining non-ASCII code point (``'Ação'`` -> ``'Acao'``).

    Common text goes through one ``translate``; only text holding a code point
    that expands to several characters (rare: ligatures, fractions, roman
    numerals), detected by a second ``translate``, is mapped character by
    character through a constant map.  Text that is all ASCII stays as it is.
    """
    one, mapped, multi = _fold_tables()
    x = _col(c)
    if multi:
        sep = "\u0001"
        table = F.map_from_arrays(F.split(F.lit(sep.join(ch for ch, _ in multi)), sep),
                                  F.split(F.lit(sep.join(rep for _, rep in multi)), sep))
        chars = F.regexp_extract_all(x, F.lit("(?s)."), 0)
        per_char = F.array_join(F.transform(chars, lambda ch: F.coalesce(F.element_at(table, ch), ch)), "")
        has_multi = F.length(F.translate(x, "".join(ch for ch, _ in multi), "")) < F.length(x)
        x = F.when(has_multi, per_char).otherwise(x)
    common = F.translate(x, one, mapped)
    folded = F.regexp_replace(common, r"[^\x00-\x7F]", "")
    given = _col(c)
    return F.when(F.octet_length(given) == F.length(given), given).otherwise(folded)


def only_lower(c, punctuation: str) -> Column:
    """ASCII text without everything but a-z, 0-9, white space and ``punctuation``.

    The characters to drop are listed: a pattern of those to keep takes ten times as long on long texts.
    """
    kept = string.ascii_lowercase + string.digits + string.whitespace + punctuation
    return F.translate(_col(c), "".join(ch for ch in map(chr, range(128)) if ch not in kept), "")


def is_blank(c) -> Column:
    """Null, empty or only (Unicode) white space."""
    x = _col(c)
    return x.isNull() | x.rlike(r"(?U)^\s*$")


def clean_text(c, missing: str = MISSING) -> Column:
    """Trim, lower-case, fold accents, keep a-z, 0-9, white space and commas, collapse white space.

    Null or blank text gives ``missing``; text with nothing left gives ''.
    """
    x = _col(c)
    folded = fold_ascii(F.lower(F.trim(x)))
    out = F.trim(F.regexp_replace(only_lower(folded, ","), r"\s+", " "))
    return F.when(is_blank(x), F.lit(missing)).otherwise(out)


def clean_any(df_schema, name: str, missing: str = MISSING) -> Column:
    """``clean_text`` for string columns; any other type (e.g. a struct) is not text and gives ``missing``."""
    field = df_schema[name]
    if field.dataType.simpleString() == "string":
        return clean_text(F.col(name), missing)
    return F.lit(missing)


def canonical_contract_type(c, missing: str = MISSING) -> Column:
    """Free-text contract types to a canonical combined category (first matching rule wins)."""
    x = _col(c)
    t = fold_ascii(F.lower(F.trim(x)))
    for a, b in CONTRACT_REPLACEMENTS:
        t = F.replace(t, F.lit(a), F.lit(b))
    t = only_lower(t, "_")
    terms = F.array_sort(F.array_distinct(F.filter(F.split(t, r"\s+"), lambda s: s != "")))
    joined = F.array_join(terms, "_")
    rule = F.lit(None).cast("string")
    for r in reversed(CONTRACT_RULES):
        rule = F.when(F.instr(joined, r) > 0, F.lit(r)).otherwise(rule)
    out = F.coalesce(rule, F.when(joined != "", joined), F.lit(missing))
    return F.when(is_blank(x), F.lit(missing)).otherwise(out)


def keyword_hits(text, keywords) -> Column:
    """How many keywords occur as substrings of the text (each at most once); 0 for null text.

    ``text`` is tested once per keyword, so pass a stored column (or one
    computed below a join or exchange), not an expensive expression.
    """
    t = _col(text)
    kw = F.coalesce(_col(keywords), F.array().cast("array<string>"))
    return F.coalesce(F.size(F.filter(F.array_distinct(kw), lambda k: F.instr(t, k) > 0)), F.lit(0)).cast("int")


def contains_flag(needle, haystack) -> Column:
    """1 when ``needle`` occurs inside ``haystack`` (an empty needle matches), else 0; 0 for nulls."""
    return F.coalesce((F.instr(_col(haystack), _col(needle)) > 0).cast("int"), F.lit(0))


def equal_flag(a, b) -> Column:
    """1 when both are equal, else 0; a null on either side gives 0."""
    return F.coalesce((_col(a) == _col(b)).cast("int"), F.lit(0))


def portuguese_stopwords(extra=KEYWORD_STOPWORDS_EXTRA) -> list[str]:
    """Spark's Portuguese stop words plus ``extra``, folded to ASCII, distinct and sorted."""
    from pyspark.ml.feature import StopWordsRemover

    words = list(StopWordsRemover.loadDefaultStopWords("portuguese")) + list(extra)
    return sorted({fold_to_ascii_text(w.lower()) for w in words})
