"""Tests that every plan with equivalent SQL matches DuckDB on the sample and edge-case tables."""

import pytest

from spendline.plans.catalog import all_plans, equivalent_sql
from tests.support import assert_matches_sql

PLANS_WITH_SQL = {
    name: plan for name, plan in all_plans().items() if equivalent_sql(plan)
}


@pytest.mark.parametrize("plan", PLANS_WITH_SQL.values(), ids=PLANS_WITH_SQL)
def test_plan_matches_equivalent_sql(spark, data_dir, plan):
    assert assert_matches_sql(plan(spark, data_dir), equivalent_sql(plan), data_dir) > 0
