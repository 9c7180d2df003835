"""Parsers for raw staging text. None of them raises: bad input becomes NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardbook.functions.text import _col

# Whole-string date layouts accepted by the load: year-month-day and month/day/year,
# four-digit year, one- or two-digit month and day.
ISO_DATE = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$"
US_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"

# Leading integer of a count or age: optional spaces, optional sign, digits ("120 +" -> 120).
LEADING_INT = r"^ *([+-]?[0-9]+)"

# Money after removing "$" and ",": optional sign, digits, optional point with digits.
MONEY_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
MONEY_MAX = "9999999999.99"


def parse_date(c) -> Column:
    """Trimmed whole string as ISO (year-month-day) or US (month/day/year) date with a
    four-digit year and a real calendar day, else NULL.

    The layout is checked by a regex first, so the date parser only sees text of
    the right shape and never pays for a failed parse on junk."""
    s = F.trim(_col(c))
    iso = F.when(s.rlike(ISO_DATE), F.try_to_date(s, "yyyy-M-d"))
    us = F.when(s.rlike(US_DATE), F.try_to_date(s, "M/d/yyyy"))
    return F.coalesce(iso, us)


def leading_int(c, clamp: bool = False) -> Column:
    """Integer at the start of the text, or NULL when there is none. One beyond the int range
    is NULL, or with ``clamp`` the largest or smallest int."""
    digits = F.regexp_extract(_col(c), LEADING_INT, 1)
    beyond = F.when(digits.startswith("-"), -2**31).otherwise(2**31 - 1).cast("int") if clamp else F.lit(None).cast("int")
    return F.when(digits != "", F.coalesce(digits.try_cast("int"), beyond))


def money_text(c) -> Column:
    """The charge text trimmed and stripped of '$' and ',' (NULL when blank)."""
    s = F.nullif(F.trim(_col(c)), F.lit(""))
    return F.translate(s, "$,", "")


def parse_charges(c) -> Column:
    """Charge text to exact money: cents rounded half away from zero, NULL when blank,
    malformed, negative or above 9,999,999,999.99. No floating point is involved."""
    s = money_text(c)
    value = F.when(s.rlike(MONEY_TEXT), s.try_cast("decimal(38,2)"))
    ok = (value >= F.lit(0)) & (value <= F.lit(MONEY_MAX).cast("decimal(12,2)"))
    return F.when(ok, value.cast("decimal(12,2)"))


def charges_parseable(c) -> Column:
    """True when a non-blank charge text would load as money."""
    return parse_charges(c).isNotNull()
