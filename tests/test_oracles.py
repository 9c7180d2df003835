"""Every job with an expected-result SQL file matches it at sf0.01 and on the odd tables."""

import os

import pytest

from tests.compare import duckdb_rows, same_rows
from tests.conftest import data_dir
from wardbook import jobs
from wardbook.plans.sql import expected_sql

CASES = sorted(expected_sql().items())


def _folders():
    out = [f"{data_dir()}/sf0.01"]
    odd = os.path.join(os.path.dirname(data_dir().rstrip("/")), "odd")
    if os.path.isdir(f"{data_dir()}/odd"):
        out.append(f"{data_dir()}/odd")
    elif os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("folder", _folders(), ids=lambda f: os.path.basename(f))
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, folder, name, sql):
    df = getattr(jobs, name)(spark, folder)
    cols, expected = duckdb_rows(folder, sql)
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    actual = [tuple(r) for r in df.collect()]
    ok, why = same_rows(actual, expected)
    assert ok, why
