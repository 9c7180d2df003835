"""The public-use file on rows made up for the test."""

import datetime as dt
from collections import Counter

from tests import builders as B
from wardbook.plans import disclosure


def test_no_small_group_is_described(spark):
    person = lambda n, f, age, gender, race: [{"facility_id": f, "age_group": age, "gender": gender, "race_ethnicity": race, "total_charges": "1234.56",
                                               "admission_date": dt.date(2022, 3, 1), "source_row_id": f"{f}{age}{gender}{race}{i}"} for i in range(n)]
    rows = (person(11, 2, "65+", "Male", "White") + person(10, 2, "65+", "Female", "White") + person(1, 3, "65+", "female", "White")  # county goes
            + person(6, 3, "65+", "Male", "Asian") + person(5, 3, "65+", "Male", "Other")  # race goes
            + person(6, 9, None, "Male", "White") + person(5, 9, "0–17", "MALE", None)  # age goes
            + person(10, 3, "65+", "Unknown", "White"))  # withheld
    fact = B.fact(spark, rows + rows[:5])  # the first five were loaded twice
    stays = disclosure.described_stays(fact, B.facilities(spark, [(2, "North", "N1"), (3, "South", "S1")]))
    plan = disclosure.masking_plan(stays)
    groups = {tuple(r) for r in disclosure.published_groups(plan).collect()}
    assert groups == {("N1", "65+", "MALE", "White", 0, 11), ("*", "65+", "Female", "White", 1, 11), ("*", "65+", "MALE", "*", 2, 11), ("*", "*", "MALE", "*", 3, 11)}
    published = disclosure.public_use_file(stays, plan)
    assert Counter(tuple(r) for r in published.select(*disclosure.DESCRIBES).collect()) == Counter({g[:4]: g[5] for g in groups})
    assert not {"discharge_id", "source_row_id", "facility_id"} & set(published.columns) and "date" not in {t for _, t in published.dtypes}
    assert {(r.admission_year, r.charges_from) for r in published.collect()} == {(2022, 1000)}
