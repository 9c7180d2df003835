"""Normalisation rules that map raw demographic and payer text to warehouse categories.

Each rule takes its label table as an argument defaulting to the warehouse's own,
so a team can correct a mapping without touching the code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardbook.functions.parsing import leading_int
from wardbook.functions.text import _col, ci, is_ascii

# Gender: whole-value labels (compared ignoring case and accents) per category;
# everything else, NULL and blank included, is "Unknown".
GENDER_LABELS = {
    "Male": ["M", "MALE"],
    "Female": ["F", "FEMALE"],
    "Other": ["OTHER", "O", "NON-BINARY", "NONBINARY"],
}
GENDER_FALLBACK = "Unknown"

# Race/ethnicity: ordered substring rules, first match wins. The order is kept as
# the warehouse has always applied it, although it mislabels some inputs
# ("Caucasian" contains ASIAN, "White Non-Hispanic" contains HISP,
# "Native Hawaiian" contains NATIVE). Pass other rules to correct it.
RACE_RULES = [
    (["BLACK"], "Black/African American"),
    (["HISP"], "Hispanic/Latino"),
    (["ASIAN"], "Asian"),
    (["WHITE"], "White"),
    (["NATIVE", "AMERICAN INDIAN"], "American Indian/Alaska Native"),
    (["PACIFIC", "HAWAII"], "Native Hawaiian/Other Pacific Islander"),
]
RACE_BLANK = "Unknown"
RACE_FALLBACK = "Other"

# Payer seed map: upper-cased, trimmed raw label -> payer category.
PAYER_SEED = [
    ("MEDICARE", "Medicare"),
    ("MEDICAID", "Medicaid"),
    ("COMMERCIAL", "Commercial"),
    ("PRIVATE", "Commercial"),
    ("BLUE CROSS", "Commercial"),
    ("HMO", "Commercial"),
    ("SELF PAY", "Other"),
    ("SELF-PAY", "Other"),
    ("OTHER", "Other"),
    ("UNKNOWN", "Unknown"),
]
PAYER_FALLBACK = "Other"

# The five payer categories of the payer dimension (display name equals the code).
PAYER_CATEGORIES = ["Medicare", "Medicaid", "Commercial", "Other", "Unknown"]

# Age bands on the unbounded raw age: (lower bound inclusive, label); labels use an en dash.
AGE_BANDS = [
    (None, "0–17"),
    (18, "18–29"),
    (30, "30–44"),
    (45, "45–64"),
    (65, "65+"),
]

AGE_MIN, AGE_MAX = 0, 120


def _whole_value_rules(key: Column, table: dict, fallback: str) -> Column:
    """First category whose labels contain ``key`` (ignoring case and accents).

    The upper-cased text and an ASCII flag are computed once; only non-ASCII text
    is compared through the collation.
    """
    ascii_text = is_ascii(key)
    upper = F.upper(key)
    folded = ci(key)
    out = None
    for category, values in table.items():
        cond = F.when(ascii_text, upper.isin(*[v.upper() for v in values])).otherwise(folded.isin(*values))
        out = F.when(cond, F.lit(category)) if out is None else out.when(cond, F.lit(category))
    return out.otherwise(F.lit(fallback))


def normalize_gender(c, labels: dict | None = None, fallback: str = GENDER_FALLBACK) -> Column:
    """Male / Female / Other by whole-value match of the trimmed text, else Unknown. Never NULL."""
    return _whole_value_rules(F.trim(_col(c)), labels or GENDER_LABELS, fallback)


def normalize_race_ethnicity(c, rules: list | None = None, blank: str = RACE_BLANK,
                             fallback: str = RACE_FALLBACK) -> Column:
    """First substring rule that matches (ignoring case and accents) wins. Never NULL."""
    raw = _col(c)
    ascii_text = is_ascii(raw)
    upper = F.upper(raw)
    folded = ci(raw)
    out = None
    for needles, label in (rules or RACE_RULES):
        cond = None
        for needle in needles:
            hit = F.when(ascii_text, upper.contains(needle.upper())).otherwise(folded.contains(F.lit(needle)))
            cond = hit if cond is None else (cond | hit)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    is_blank = F.nullif(F.trim(raw), F.lit("")).isNull()
    return out.when(is_blank, F.lit(blank)).otherwise(F.lit(fallback))


def normalize_payer(c, seed: list | None = None, fallback: str = PAYER_FALLBACK) -> Column:
    """Whole-value match of the trimmed label against the seed map; all else (NULL too) -> Other."""
    by_code: dict[str, list[str]] = {}
    for label, code in (seed or PAYER_SEED):
        by_code.setdefault(code, []).append(label)
    return _whole_value_rules(F.trim(_col(c)), by_code, fallback)


def bounded_age(c) -> Column:
    """Leading integer of the raw age when within 0..120, else NULL (as smallint)."""
    n = leading_int(c)
    return F.when(n.between(AGE_MIN, AGE_MAX), n).cast("smallint")


def age_group(n: Column, bands: list | None = None) -> Column:
    """Band label for an integer age; unbounded (-5 -> first band, 130 -> last); NULL stays NULL."""
    bands = bands or AGE_BANDS
    out = None
    for (_, label), nxt in zip(bands, bands[1:] + [(None, None)]):
        upper = nxt[0]
        cond = (n < upper) if upper is not None else n.isNotNull()
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def derive_county_code(code, name) -> Column:
    """Trimmed raw code; else the trimmed name without spaces, upper-cased, first six
    characters; else 'UNK'."""
    supplied = F.nullif(F.trim(_col(code)), F.lit(""))
    derived = F.nullif(F.left(F.upper(F.replace(F.trim(_col(name)), F.lit(" "), F.lit(""))), F.lit(6)),
                       F.lit(""))
    return F.coalesce(supplied, derived, F.lit("UNK"))
