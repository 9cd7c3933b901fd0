"""Tests of reports against hand-computed results for synthetic rows spanning the end of DST in Los Angeles."""

import math
from datetime import UTC, date, datetime

import pytest

from spendline.plans.catalog import all_plans
from tests.support import to_multiset

HOUR = 3_600
# 2024-11-03T07:00:00Z: local midnight at the start of a 25-hour Sunday, when 01:00 to 02:00 occurs twice.
BASE_S = 1_730_617_200
MIDDLE = BASE_S + 2 * HOUR + 1_800
END = BASE_S + 26 * HOUR

RUNS = [(1, BASE_S - 10, MIDDLE, MIDDLE), (2, MIDDLE, END, END)]
EVENTS = [
    ("a", BASE_S - 1, 1, BASE_S, 1),
    ("a", BASE_S + HOUR, 20, BASE_S + HOUR, 1),
    ("a", BASE_S + HOUR, 20, BASE_S + HOUR + 5, 1),
    ("a", BASE_S + 2 * HOUR, -5, BASE_S + 2 * HOUR - 1, 1),
    ("a", MIDDLE, 1000, MIDDLE, 1),
    ("a", MIDDLE + 1, 100, MIDDLE + 1, 2),
    ("a", BASE_S + HOUR, 7, MIDDLE + 9, 2),
    ("b", BASE_S + 25 * HOUR - 1, 30, END, 2),
    ("b", BASE_S + 25 * HOUR, 101, END, 2),
]
REQUESTS = [
    (
        1,
        "sum",
        "a",
        str(BASE_S + HOUR),
        str(BASE_S + 2 * HOUR + 1),
        MIDDLE,
        "America/Los_Angeles",
    ),
    (2, "sum", "a", str(BASE_S - 1), str(BASE_S + 2 * HOUR), MIDDLE - 1, "nowhere"),
    (3, "sum", "a", "0m", "-1d", END, None),
    (4, "sum", None, None, None, END, None),
]
WRITTEN_AT = datetime(2024, 11, 4, tzinfo=UTC)
CELLS = [
    (f"a#{BASE_S}", "dcfbhour", WRITTEN_AT, "2"),
    (f"a#{BASE_S}", "dcfbhour", WRITTEN_AT.replace(second=1), "-0.995"),
    (f"a#{BASE_S}", "dcfbhour", WRITTEN_AT.replace(second=2), "junk"),
]
SUMMARY_TEMPLATE = "The sum of spend for user a from 2024-11-{} to 2024-11-{} is {}"

EXPECTED = {
    "running_user_totals": [
        ("a", 1, MIDDLE, 36, 36),
        ("a", 2, END, 100, 136),
        ("b", 2, END, 131, 131),
    ],
    "trailing_spend": [
        ("a", BASE_S - 1, 1, 1, 1),
        ("a", BASE_S + HOUR, 40, 41, 3),
        ("a", BASE_S + 2 * HOUR, -5, 36, 4),
        ("a", MIDDLE + 1, 95, 136, 5),
        ("b", BASE_S + 25 * HOUR - 1, 30, 30, 1),
        ("b", BASE_S + 25 * HOUR, 131, 131, 2),
    ],
    "calendar_rollups": [
        ("a", "day", date(2024, 11, 2), 1, 1),
        ("a", "day", date(2024, 11, 3), 4, 135),
        ("a", "week", date(2024, 10, 28), 5, 136),
        ("a", "month", date(2024, 11, 1), 5, 136),
        ("b", "day", date(2024, 11, 3), 1, 30),
        ("b", "day", date(2024, 11, 4), 1, 101),
        ("b", "week", date(2024, 10, 28), 1, 30),
        ("b", "week", date(2024, 11, 4), 1, 101),
        ("b", "month", date(2024, 11, 1), 2, 131),
    ],
    "dense_hourly_series": [
        ("a", BASE_S - HOUR, 1, 1),
        ("a", BASE_S, 0, 1),
        ("a", BASE_S + HOUR, 40, 41),
        ("a", BASE_S + 2 * HOUR, 95, 136),
        ("b", BASE_S + 24 * HOUR, 30, 30),
        ("b", BASE_S + 25 * HOUR, 101, 131),
    ],
    "hourly_traffic": [
        (BASE_S - HOUR, 1, 1, 1, 1),
        (BASE_S + HOUR, 2, 1, 0, 40),
        (BASE_S + 2 * HOUR, 2, 1, 0, 95),
        *((BASE_S + hour * HOUR, 0, 0, 0, 0) for hour in (0, *range(3, 24))),
        (BASE_S + 24 * HOUR, 1, 1, 1, 30),
        (BASE_S + 25 * HOUR, 1, 1, 0, 101),
    ],
    "timeline_points": [
        ("a", (BASE_S - HOUR) * 1000, 1, "11:30", 1),
        ("a", (BASE_S + HOUR) * 1000, 1, "13:30", 40),
        ("a", (BASE_S + 2 * HOUR) * 1000, 1, "14:30", -5),
        ("a", (BASE_S + 2 * HOUR) * 1000, 2, "14:30", 100),
        ("b", (BASE_S + 24 * HOUR) * 1000, 2, "12:30", 30),
        ("b", (BASE_S + 25 * HOUR) * 1000, 2, "13:30", 101),
    ],
    "spend_summary_lines": [
        (1, SUMMARY_TEMPLATE.format("03T01:00:00", "03T01:00:01", "135.00")),
        (2, SUMMARY_TEMPLATE.format("03T06:59:59", "03T09:00:00", "40.00")),
        (3, SUMMARY_TEMPLATE.format("04T09:00:00", "03T09:00:00", "0.00")),
    ],
    "exact_range_sums": [(1, 3, 35, 135, 100), (2, 3, 41, 40, -1), (3, 0, 0, 0, 0)],
    "sums_at_request_time": [(1, 35, 135, True), (2, 0, 40, True), (3, 0, 0, False)],
    "request_usage_report": [
        ("sum", BASE_S + 2 * HOUR, 2, 1, 0, 0, 2 * HOUR + 1),
        ("sum", END, 2, 1, 1, 1, None),
    ],
    "point_lookups": [(1, 1, "junk"), (1, 2, "-0.995"), (1, 3, "2")],
    "merge_hourly": [("a", BASE_S, 2, 1)],
    "window_loss_report": [
        (1, "kept", 4, 36),
        (1, "on_bound", 1, 1000),
        (2, "kept", 3, 231),
        (2, "late", 1, 7),
    ],
    "schedule_coverage_report": [(MIDDLE, MIDDLE + 1, 0, 1, 1000)],
    "same_second_collisions": [("a", BASE_S + HOUR, 3, 2, 2, 47, 20)],
}


@pytest.fixture(scope="module")
def example_dir(write_tables) -> str:
    return write_tables(
        spend_events=EVENTS,
        batch_runs=RUNS,
        api_requests=REQUESTS,
        store_cells=CELLS,
        key_lookups=[
            (1, "dcfbhour", "a", BASE_S),
            (2, "dcfbhour", "a", BASE_S + 1),
            (3, "dcflist", "a", BASE_S),
        ],
        user_settings=[(1, "b", {"scale": 9}), (2, "b", {"scale": 2})],
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_worked_example(spark, example_dir, name):
    assert to_multiset(all_plans()[name](spark, example_dir)) == to_multiset(
        EXPECTED[name]
    )


def test_histogram_buckets_exclude_upper_bound_except_last(spark, example_dir):
    nonempty_buckets = all_plans()["amount_histogram"](spark, example_dir).filter(
        "events > 0"
    )
    expected = [(1, 0, -4), (1, 1, 40), (2, 2, 30), (2, 8, 100), (2, 9, 101)]
    assert to_multiset(nonempty_buckets, "batch_id", "bucket", "spend") == to_multiset(
        expected
    )


def test_ks_distance_for_single_gap_equals_larger_tail_probability(spark, example_dir):
    (row,) = all_plans()["check_gap_model"](spark, example_dir).collect()
    assert row == ("b", 2, 1, pytest.approx(math.exp(-1 / 2)))
