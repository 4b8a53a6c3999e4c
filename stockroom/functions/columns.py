"""Reusable column expressions.

All of them are Spark built-ins, so they stay inside whole-stage code
generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted e-mail shape: local part, '@', domain with a dot and a 2+ letter suffix.
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"
# Characters a phone number may hold: digits, '+', '-', spaces and parentheses.
PHONE_CHARS_PATTERN = r"^[0-9+\-() ]+$"

_MICROS_PER_DAY = 86_400_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def is_blank(c: str | Column) -> Column:
    """True for NULL, empty or white-space-only text."""
    return col(c).isNull() | (strip(c) == F.lit(""))


def title_case(c: str | Column) -> Column:
    """Trim, then upper-case the first letter of each space-separated word and lower-case the rest."""
    return F.initcap(strip(c))


def utc_date(c: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(c)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def exact_date(c: str | Column) -> Column:
    """The date that a text spells as yyyy-MM-dd, spaces around it aside; NULL for any other text."""
    s = F.trim(col(c))
    return F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & ~s.startswith("0000"), s.try_cast("date"))


def date_key(c: str | Column) -> Column:
    """yyyyMMdd integer of a date."""
    d = col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_start(c: str | Column) -> Column:
    return F.trunc(col(c), "month")


def year_month(c: str | Column) -> Column:
    """yyyyMM integer of a date."""
    d = col(c)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def text(c: str | Column) -> Column:
    return col(c).cast("string")


def digits_only(c: str | Column) -> Column:
    return F.regexp_replace(col(c), r"[^0-9]", "")


def padded_code(prefix: str, c: str | Column, width: int) -> Column:
    """``prefix`` + the id left-padded with zeros to at least ``width`` digits, never truncated."""
    s = text(c)
    return F.concat(F.lit(prefix), F.when(F.length(s) < width, F.lpad(s, width, "0")).otherwise(s))


def mask_name(c: str | Column) -> Column:
    """Names longer than 4 characters keep their first and last two around '***'."""
    s = col(c)
    return F.when(F.length(s) > 4, F.concat(F.substring(s, 1, 2), F.lit("***"), F.substring(s, -2, 2))).otherwise(s)


def mask_email(c: str | Column) -> Column:
    """A well-formed address keeps its local part and gets the domain '*****.com'."""
    s = col(c)
    return F.when(s.rlike(EMAIL_PATTERN), F.concat(F.substring_index(s, "@", 1), F.lit("@*****.com"))).otherwise(s)


def round_money(c: Column, scale: int = 2, precision: int = 15) -> Column:
    """Round half away from zero and fix the decimal type."""
    return F.round(c, scale).cast(f"decimal({precision},{scale})")
