"""Column -> Column building blocks, made only of Spark built-ins so they stay inside codegen."""

from wardbook.functions.text import blank_to_null, ci, ci_contains, ci_equals, ci_isin, is_ascii, no_spaces, trimmed
from wardbook.functions.parsing import leading_int, parse_charges, parse_date
from wardbook.functions.normalize import (
    age_group,
    bounded_age,
    derive_county_code,
    normalize_gender,
    normalize_payer,
    normalize_race_ethnicity,
)
from wardbook.functions.numeric import round_ratio, share_pct

__all__ = [
    "blank_to_null", "ci", "ci_contains", "ci_equals", "ci_isin", "is_ascii", "no_spaces", "trimmed",
    "leading_int", "parse_charges", "parse_date",
    "age_group", "bounded_age", "derive_county_code",
    "normalize_gender", "normalize_payer", "normalize_race_ethnicity",
    "round_ratio", "share_pct",
]
