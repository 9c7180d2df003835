"""Exact decimal rounding.

Means, shares and ratios are rounded half away from zero on the exact value.
Spark's ``avg`` pre-rounds decimals to a few places (which can move a cent) and
returns doubles for integers, so these helpers divide exact integers with ``div``
and convert to double only at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardbook.functions.text import _col

_WIDE = "decimal(38,0)"


def round_ratio(num, den, digits: int, num_scale: int = 0) -> Column:
    """``num / den`` rounded half away from zero to ``digits`` decimals, as a double.

    Both are exact numbers with up to ``num_scale`` decimal places (0 for counts,
    2 where either is money). NULL when either is NULL or ``den`` is zero.
    """
    scale = F.lit(10 ** num_scale).cast(_WIDE)
    n = (_col(num) * scale).cast(_WIDE)
    d = (_col(den) * scale).cast(_WIDE)
    twice_n = (F.abs(n) * F.lit(2 * 10 ** digits).cast(_WIDE)).cast(_WIDE)
    q = F.call_function("div", (twice_n + F.abs(d)).cast(_WIDE), (F.abs(d) * F.lit(2)).cast(_WIDE))
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return F.when(d != 0, signed.cast("double") / F.lit(float(10 ** digits)))


def share_pct(part, whole, digits: int = 2) -> Column:
    """``100 * part / whole`` rounded half away from zero, for integer counts."""
    return round_ratio(_col(part) * F.lit(100), whole, digits)


def mean_money(total, count, digits: int = 2) -> Column:
    """Exact mean of money (a decimal with two places) rounded to ``digits``."""
    return round_ratio(total, count, digits, num_scale=2)
