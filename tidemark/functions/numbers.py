"""Number, date and time parsing as Column expressions (all JVM-side)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_locale_number(c, thousands: str | None = ".", decimal: str | None = ",") -> Column:
    """Text such as ``4.202.116.747`` or ``37,925`` to a double; unparseable text gives null."""
    x = _col(c)
    if thousands:
        x = F.replace(x, F.lit(thousands), F.lit(""))
    if decimal and decimal != ".":
        x = F.replace(x, F.lit(decimal), F.lit("."))
    return x.try_cast("double")


def millis_to_timestamp(c) -> Column:
    """Epoch milliseconds to a zone-free timestamp (UTC wall clock), independent of the session zone."""
    return F.timestamp_add("MILLISECOND", _col(c), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def parse_dmy2(c, pivot: int = 69) -> Column:
    """``dd-MM-yy`` text to a midnight timestamp; years below ``pivot`` are 20xx, the rest 19xx."""
    x = _col(c)
    m = F.regexp_extract(x, r"^(\d{1,2})-(\d{1,2})-(\d{2})$", 0)
    day = F.regexp_extract(x, r"^(\d{1,2})-(\d{1,2})-(\d{2})$", 1)
    month = F.regexp_extract(x, r"^(\d{1,2})-(\d{1,2})-(\d{2})$", 2)
    yy = F.regexp_extract(x, r"^(\d{1,2})-(\d{1,2})-(\d{2})$", 3)
    year = F.when(yy.cast("int") < pivot, yy.cast("int") + 2000).otherwise(yy.cast("int") + 1900)
    d = F.try_make_timestamp_ntz(year, month.cast("int"), day.cast("int"), F.lit(0), F.lit(0), F.lit(0))
    return F.when(m != "", d)


def date_stamp(c, fmt: str = "yyyyMMdd") -> Column:
    """Format a date or timestamp as text, ``yyyyMMdd`` by default."""
    return F.date_format(_col(c), fmt)


def days_since(c, as_of) -> Column:
    """Calendar days from the date of ``c`` to the run date ``as_of`` (a ``yyyy-MM-dd`` string or Column)."""
    ref = F.to_date(F.lit(as_of)) if isinstance(as_of, str) else as_of
    return F.datediff(ref, F.to_date(_col(c)))


def tier(c, low: float = 0.5, high: float = 1.0, labels=("Alta", "Moderada", "Baixa")) -> Column:
    """Above ``high`` is the first label, ``low``..``high`` inclusive the second, else (null too) the third."""
    x = _col(c)
    return F.when(x > high, labels[0]).when((x >= low) & (x <= high), labels[1]).otherwise(labels[2])


def usable(c) -> Column:
    """True for a value that is neither null nor NaN."""
    x = _col(c)
    return x.isNotNull() & ~F.isnan(x)
