"""Each job equals an independent DuckDB statement of what it returns, on
the sf0.01 tables and on the small table set with nulls and repeated keys."""

import pytest

import support
from hearth.plans import domain_sql, finance_sql, household_sql, warehouse

PAIRS = [
    (n[:-4].lower(), getattr(module, n)) for module in (finance_sql, domain_sql, household_sql) for n in dir(module) if n.endswith("_SQL")
]


@pytest.fixture(scope="module")
def con():
    return support.duck(support.sf_dir("sf0.01"))


@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_matches_sql(spark, con, name, sql):
    df = getattr(warehouse, "build_" + name)(spark, support.sf_dir("sf0.01"))
    support.assert_same(df, con, sql)


ODD = [
    "stage_postings", "receipt_matches", "fct_postings", "actuals", "all_accounts_ledger", "budget_vs_actuals",
    "fct_positions", "nearest_address", "geofence_labels", "consultancy_hours_detail", "stage_vacation_hours",
    "done_lines", "diff_lines", "dim_category", "budget_report", "task_history", "product_price_history", "place_visits",
    "hours_overview", "day_summary",
]


@pytest.mark.parametrize("name", ODD)
def test_odd_tables(spark, name):
    import os

    odd = os.path.join(support.data_root(), "odd")
    con = support.duck(odd)
    sql = dict(PAIRS)[name]
    support.assert_same(getattr(warehouse, "build_" + name)(spark, odd), con, sql)
