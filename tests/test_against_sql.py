"""Every query that has a DuckDB statement of its result agrees with it, on
the smallest data set and on the copy with nulls, repeats and repeated keys."""

import importlib

import pytest

from support import assert_same_rows, data_folder

PLAN_MODULES = [
    "time_slots", "carriers", "aircraft", "airports", "routes", "quality", "sequences", "samples",
]


def _cases():
    cases = []
    for name in PLAN_MODULES:
        plans = importlib.import_module(f"aerostat.plans.{name}")
        sql = importlib.import_module(f"aerostat.plans.{name}_sql")
        for const in sorted(c for c in dir(sql) if c.endswith("_SQL")):
            query = const[: -len("_SQL")].lower()
            cases.append(pytest.param(getattr(plans, query), getattr(sql, const), id=query))
    return cases


CASES = _cases()


def test_every_statement_names_a_query():
    assert len(CASES) >= 60


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES)
def test_query_matches_its_sql(spark, query, sql, folder):
    path = data_folder(folder)
    assert_same_rows(query(spark, path), path, sql)
