"""Column cleaners against hand-derived input -> expected vectors."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from wardbook.functions import (age_group, blank_to_null, bounded_age, derive_county_code, leading_int,
                                normalize_gender, normalize_payer, normalize_race_ethnicity, parse_charges,
                                parse_date, round_ratio)
from wardbook.functions.numeric import mean_money
from wardbook.plans.cleaning import length_of_stay


def _map(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_blank_to_null(spark):
    assert _map(spark, blank_to_null, [" Sepsis ", "", "  ", None, "\t"]) == ["Sepsis", None, None, None, "\t"]


def test_parse_date(spark):
    good = ["2022-03-04", "2022-3-4", "03/04/2022", " 3/4/2022 "]
    bad = ["", "n/a", "2022-02-30", "13/01/2022", "03/04/22", "2022-03-04 10:00", None]
    assert _map(spark, parse_date, good) == [dt.date(2022, 3, 4)] * 4
    assert _map(spark, parse_date, bad) == [None] * len(bad)


def test_length_of_stay(spark):
    df = spark.createDataFrame(
        [("5", "2022-01-01", "2022-01-04"), ("0", "2022-01-01", "2022-01-04"), ("-2", "2022-01-01", "2022-01-04"),
         ("", "2022-01-01", "2022-01-04"), (None, "2022-01-01", "2022-01-04"), ("120 +", "2022-01-01", "2022-01-04"),
         ("abc", "2022-01-01", "2022-01-04"), (None, "2022-01-01", "2022-01-01"), (None, "2022-01-04", "2022-01-01"),
         (None, None, "2022-01-01"), ("99999999999", "2022-01-01", "2022-01-04")],
        "raw string, a string, d string")
    got = [r[0] for r in df.select(length_of_stay(F.col("raw"), parse_date("a"), parse_date("d"))).collect()]
    assert got == [5, 3, 3, 3, 3, 120, 3, 0, 0, None, 3]


def test_age_and_group(spark):
    raw = ["0", "120", "121", "-1", "", "70 or Older", "unk", "-5", "17", "18", "29", "30", "44", "45", "64", "65", "130"]
    assert _map(spark, bounded_age, raw) == [0, 120, None, None, None, 70, None, None, 17, 18, 29, 30, 44, 45, 64, 65, None]
    groups = _map(spark, lambda c: age_group(leading_int(c)), raw)
    assert groups == ["0–17", "65+", "65+", "0–17", None, "65+", None, "0–17", "0–17", "18–29", "18–29", "30–44",
                      "30–44", "45–64", "45–64", "65+", "65+"]


def test_gender(spark):
    raw = ["m", " Male ", "f", "FEMALE", "o", "other", "Non-Binary", "nonbinary", "non binary", "U", "", None, "Mále"]
    assert _map(spark, normalize_gender, raw) == ["Male", "Male", "Female", "Female", "Other", "Other", "Other",
                                                  "Other", "Unknown", "Unknown", "Unknown", "Unknown", "Male"]


def test_race_rules_keep_their_order(spark):
    raw = ["Black Hispanic", "White Non-Hispanic", "Caucasian", "Asian/Pacific Islander", "white", "American Indian",
           "Native Hawaiian", "Pacific Islander", "Hawaiian", "Unknown", "African American", "Latino", "", None,
           "HISPÁNIC"]
    assert _map(spark, normalize_race_ethnicity, raw) == [
        "Black/African American", "Hispanic/Latino", "Asian", "Asian", "White", "American Indian/Alaska Native",
        "American Indian/Alaska Native", "Native Hawaiian/Other Pacific Islander",
        "Native Hawaiian/Other Pacific Islander", "Other", "Other", "Other", "Unknown", "Unknown", "Hispanic/Latino"]


def test_payer(spark):
    raw = [" medicare ", "MEDICAID", "Private", "Blue Cross", "hmo", "unknown", "Self-Pay", "Blue Cross/Blue Shield",
           "", None, "médicare"]
    assert _map(spark, normalize_payer, raw) == ["Medicare", "Medicaid", "Commercial", "Commercial", "Commercial",
                                                 "Unknown", "Other", "Other", "Other", "Other", "Medicare"]


def test_charges(spark):
    raw = ["$1,234.50", "1.005", "0", "", "-5.00", "N/A", "99999999999", "9999999999.99", " 12 ", "-0.001", "1e5",
           ".5", "5."]
    assert _map(spark, parse_charges, raw) == [Decimal("1234.50"), Decimal("1.01"), Decimal("0.00"), None, None, None,
                                               None, Decimal("9999999999.99"), Decimal("12.00"), Decimal("0.00"),
                                               None, None, None]


def test_county_code(spark):
    df = spark.createDataFrame([(" K1 ", "Kings"), ("", "New York"), (None, "St Lawrence"), (None, None), (None, "")],
                               "c string, n string")
    assert [r[0] for r in df.select(derive_county_code("c", "n")).collect()] == ["K1", "NEWYOR", "STLAWR", "UNK", "UNK"]


@pytest.mark.parametrize("num,den,digits,scale,expected", [
    (100, 20001, 2, 0, 0.0),          # 0.0049997... stays 0.00 (no double rounding)
    (1, 3, 2, 0, 0.33),
    (2, 3, 2, 0, 0.67),
    (-5, 2, 0, 0, -3.0),               # half away from zero
    (5, 2, 0, 0, 3.0),
    (1, 0, 2, 0, None),
])
def test_round_ratio(spark, num, den, digits, scale, expected):
    df = spark.createDataFrame([(num, den)], "n long, d long")
    assert df.select(round_ratio("n", "d", digits, scale)).first()[0] == expected


def test_money_mean_is_exact(spark):
    # 10,000 charges of 0.01 and 10,001 of 0.00: the exact mean is 0.0049997..., so 0.00.
    df = spark.createDataFrame([(Decimal("100.00"), 20001)], "s decimal(22,2), n long")
    assert df.select(mean_money(F.col("s"), F.col("n"))).first()[0] == 0.0
