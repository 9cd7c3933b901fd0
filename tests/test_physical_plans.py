"""Tests for physical plan properties that determine scalability."""

import re

import pytest

from spendline.functions.times import DAY
from spendline.jobs.serving import read_user_rows
from spendline.operators.percentiles import (
    spend_percentiles,
    estimate_weighted_percentiles,
)
from spendline.plans import messaging, monitoring, rollups, serving
from spendline.plans.catalog import all_plans
from spendline.plans.common import saved_tables
from spendline.sources.inputs import read_input
from spendline.sources.tables import LEDGER
from tests.odd_tables import START_S
from tests.support import settings


@pytest.fixture
def explain(spark, capsys):
    def get_physical_plan(df) -> str:
        with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
            df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def test_hourly_spend_prunes_columns_and_shuffles_partial_sums_once(
    spark, odd_dir, explain
):
    plan = explain(rollups.hourly_spend(spark, odd_dir))
    assert plan.count("Exchange") == 1
    assert "partial_sum" in plan
    assert (
        "ReadSchema: struct<user_id:string,epoch_s:bigint,spend:decimal(18,2)>" in plan
    )


def test_ingest_window_filter_is_pushed_down_to_event_log(spark, odd_dir, explain):
    plan = explain(rollups.events_hourly_spend(spark, odd_dir))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(ts,.*LessThan\(ts,", plan)


def test_user_range_read_prunes_partitions_and_pushes_down_user_filter(
    spark, odd_dir, explain
):
    df = read_user_rows(
        saved_tables(spark, odd_dir, LEDGER),
        LEDGER,
        "u7",
        START_S + DAY,
        START_S + 3 * DAY,
    )
    assert {re.search("day=([0-9-]+)", path)[1] for path in df.inputFiles()} == {
        "2024-10-27",
        "2024-10-28",
    }
    assert "EqualTo(user_id,u7)" in explain(df)


def test_filtering_decoded_messages_does_not_reparse_json(spark, odd_dir, explain):
    assert (
        explain(
            messaging.decode_messages(spark, odd_dir).filter("valid AND spend > 1")
        ).count("from_json")
        == 1
    )


def test_delivery_report_prunes_payload_column(spark, odd_dir, explain):
    assert "payload" not in explain(messaging.topic_delivery_report(spark, odd_dir))


def test_top_spenders_applies_group_limit_before_shuffling_by_day(
    spark, odd_dir, explain
):
    assert re.search(
        "WindowGroupLimit .*Partial",
        explain(rollups.top_spenders_per_day(spark, odd_dir)),
    )


def test_approx_heavy_users_shuffles_sketches_by_batch_only(spark, odd_dir, explain):
    assert re.findall(
        r"hashpartitioning\((\w+)#\w+, 8\)",
        explain(monitoring.approx_heavy_users(spark, odd_dir)),
    ) == ["batch_id"]


def test_weighted_percentiles_add_one_shuffle_and_no_scans_or_joins(
    spark, odd_dir, explain
):
    events = read_input(spark, odd_dir, "spend_events")
    exact_plan = explain(spend_percentiles(events, ["user_id"]))
    weighted_plan = explain(estimate_weighted_percentiles(events))
    assert weighted_plan.count("FileScan") == exact_plan.count("FileScan")
    assert weighted_plan.count("Exchange") == exact_plan.count("Exchange") + 1 == 7
    assert "Join" not in weighted_plan


def test_dashboard_joins_each_table_once_on_user_and_day(spark, odd_dir, explain):
    plan = explain(serving.refresh_dashboards(spark, odd_dir))
    assert (
        len(re.findall(r"Join \[user_id#\w+, day#\w+\]", plan))
        == plan.count("Join [")
        == 2
    )


@pytest.mark.parametrize(
    "name",
    [
        "subscription_backlog",
        "rewindow_history",
        "topic_delivery_report",
        "exact_range_sums",
        "sums_at_request_time",
    ],
)
def test_range_conditions_use_equi_joins_without_broadcast(
    spark, odd_dir, explain, name
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert not re.search(
            "Broadcast|NestedLoop|Cartesian", explain(all_plans()[name](spark, odd_dir))
        )


@pytest.mark.parametrize(
    "name",
    ["trailing_spend", "spend_percentiles", "delivery_delay_report", "check_gap_model"],
)
def test_large_groups_are_partitioned_by_block_for_sorting(
    spark, odd_dir, explain, name
):
    plan = explain(all_plans()[name](spark, odd_dir))
    assert re.search(r"hashpartitioning\([^)]*_block", plan)
    assert "SinglePartition" not in plan
