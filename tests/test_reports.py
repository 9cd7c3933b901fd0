import inspect

import pytest

from spendline.jobs import batches, maintenance, reports
from spendline.plans.catalog import all_plans, equivalent_sql
from spendline.plans.common import saved_tables
from spendline.sources.tables import LEDGER
from tests.odd_tables import END_S, START_S
from tests.support import T0, assert_matches_sql, to_multiset, make_df


@pytest.fixture(scope="module")
def saved(spark, odd_dir):
    return saved_tables(spark, odd_dir, LEDGER)


@pytest.mark.parametrize("name", reports.LEDGER_REPORTS)
def test_ledger_report_matches_plan(spark, odd_dir, saved, name):
    plan = all_plans()[name]
    zone_param = inspect.signature(plan).parameters.get("zone")
    report = reports.build_ledger_report(
        saved, name, START_S, END_S, zone_param.default if zone_param else "UTC"
    )
    if sql := equivalent_sql(plan):
        assert assert_matches_sql(report, sql, odd_dir) > 0
    else:
        exact_columns = [
            column
            for column, dtype in report.dtypes
            if dtype != "double" and column != "segment"
        ]
        assert to_multiset(report, *exact_columns) == to_multiset(
            plan(spark, odd_dir), *exact_columns
        )


def test_summaries_are_refreshed_only_for_changed_batches(spark, warehouse):
    runs = make_df(
        spark, [(1, T0, T0 + 100, 0), (2, T0 + 100, T0 + 200, 0)], "batch_runs"
    )
    late_event = ("u2", T0 + 50, 9, 0, 2)
    events = make_df(
        spark,
        [("u1", T0 + 1, 1, 0, 1), ("u1", T0 + 150, 5, 0, 2), late_event],
        "spend_events",
    )
    first_batch, second_batch = batches.collect_scheduled_batches(runs)

    def refresh_summaries() -> tuple:
        refreshed_batch_ids = reports.summarize_batches(warehouse)
        return refreshed_batch_ids, dict(
            reports.estimated_percentiles(warehouse.snapshot())
            .select("user_id", "events")
            .collect()
        )

    batches.load_batches(warehouse, events, [first_batch])
    batches.start_batches(warehouse, events, [second_batch])
    assert refresh_summaries() == ([1], {"u1": 1})
    batches.load_batches(warehouse, events, [first_batch])
    assert refresh_summaries() == ([1, 2], {"u1": 2})
    assert refresh_summaries() == ([], {"u1": 2})
    maintenance.backfill(warehouse, events, runs)
    assert refresh_summaries() == ([2], {"u1": 2, "u2": 1})
    assert to_multiset(
        reports.estimated_active_users(warehouse.snapshot()), "events", "users_1d"
    ) == to_multiset([(3, 2)])
    batches.full_refresh(warehouse, events, runs.filter("batch_id = 1"))
    assert refresh_summaries() == ([1], {"u1": 1})
