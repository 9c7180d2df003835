"""Text helpers.

Names, labels and keys in this warehouse compare ignoring case and accents
(``Mercy``, ``MERCY`` and ``Mércy`` are one hospital). ``ci`` expresses that with
Spark's ``UNICODE_CI_AI`` collation. Grouping or joining on a collated string plans
as a sort-based operator, so jobs aggregate the fact on plain strings first and
apply ``ci`` only to the small result (see ``wardbook.operators.canonical``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COLLATION = "UNICODE_CI_AI"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ci(c) -> Column:
    """The value under the case- and accent-insensitive collation."""
    return F.collate(_col(c), COLLATION)


def is_ascii(c) -> Column:
    """True when every character is ASCII (one byte per character)."""
    return F.octet_length(_col(c)) == F.length(_col(c))


def ci_isin(c, values: list[str]) -> Column:
    """Whole-value membership ignoring case and accents.

    Pure ASCII text has no accents, so it is compared upper-cased, which is cheap
    and inside codegen; other text goes through the collation.
    """
    col = _col(c)
    return F.when(is_ascii(col), F.upper(col).isin(*[v.upper() for v in values])).otherwise(
        ci(col).isin(*values))


def ci_equals(c, value: str) -> Column:
    """Equality with a literal ignoring case and accents (see ``ci_isin``)."""
    return ci_isin(c, [value])


def ci_contains(c, needle: str) -> Column:
    """Substring test ignoring case and accents (see ``ci_isin``)."""
    col = _col(c)
    return F.when(is_ascii(col), F.upper(col).contains(needle.upper())).otherwise(ci(col).contains(F.lit(needle)))


def trimmed(c) -> Column:
    """Leading and trailing U+0020 removed; tabs and other white space are kept."""
    return F.trim(_col(c))


def blank_to_null(c) -> Column:
    """Trimmed value, with an empty result (or NULL) as NULL."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def no_spaces(c) -> Column:
    """The value with every U+0020 removed, for spacing-insensitive name matches."""
    return F.replace(_col(c), F.lit(" "), F.lit(""))
