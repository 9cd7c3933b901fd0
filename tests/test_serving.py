from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spendline.functions.numbers import LONG_MAX, LONG_MIN
from spendline.functions.times import DAY, hour_start, local_datetime_text, zone_or_utc
from spendline.jobs import serving
from spendline.operators.ranges import explode_by_day
from spendline.plans.common import saved_tables
from spendline.sources.tables import DATASETS, HOURLY, LEDGER, TOTALS
from tests.support import GOLDEN_EVENTS, GOLDEN_RUNS, T0, to_multiset, make_df


@pytest.fixture(scope="module")
def saved(spark, write_tables):
    return saved_tables(
        spark,
        write_tables(spend_events=GOLDEN_EVENTS, batch_runs=GOLDEN_RUNS),
        *DATASETS,
    )


def offsets(series) -> list[tuple]:
    return [(time_s - T0, str(spend)) for time_s, spend in series.collect()]


def test_ledger_series_uses_half_open_range_and_breaks_ties_by_latest_write(saved):
    series = serving.get_user_series(saved, LEDGER, "u1", T0 + 1800, T0 + 7250)
    assert offsets(series) == [
        (3599, "30.25"),
        (3600, "40.00"),
        (5000, "60.20"),
        (5000, "50.10"),
    ]
    assert offsets(
        serving.get_user_series(saved, LEDGER, "u1", T0 + 3600, T0 + 5000)
    ) == [(3600, "40.00")]


def test_hour_split_across_batches_returns_one_point_per_batch(saved):
    series = serving.get_user_series(saved, HOURLY, "u1", T0 + 1800, T0 + 7250)
    assert offsets(series) == [(3600, "60.20"), (3600, "90.10"), (7200, "70.00")]


@pytest.mark.parametrize(
    ("table", "lower", "upper", "total"),
    [
        (HOURLY, 1800, 7250, "220.30"),
        (LEDGER, 1800, 7250, "180.55"),
        (HOURLY, 0, 7200, "206.05"),
        (HOURLY, 1, 3600, "0"),
    ],
)
def test_range_sum_uses_whole_hours_unless_reading_ledger(
    saved, table, lower, upper, total
):
    result_df = serving.range_sum(saved, "u1", T0 + lower, T0 + upper, table)
    assert result_df.collect() == [(T0 + lower, T0 + upper, Decimal(total))]


def test_point_lookup_returns_all_versions_or_empty_result(saved):
    assert offsets(serving.point_lookup(saved, LEDGER, "u1", T0 + 5000)) == [
        (5000, "60.20"),
        (5000, "50.10"),
    ]
    assert offsets(serving.point_lookup(saved, TOTALS, "u10", T0 + 10800)) == [
        (10800, "21.00")
    ]
    assert offsets(serving.point_lookup(saved, LEDGER, "u1", T0 + 5001)) == []


def test_bulk_requests_match_individual_requests(spark, saved, tmp_path):
    ranges = [
        ("u1", 1800, 7250),
        ("u1", 7250, 1800),
        ("u10", -(10**9), 10**17),
        ("stranger", 0, 9000),
    ]
    valid_requests = [
        (n, "any", user, str(T0 + lower), str(T0 + upper), 0, None)
        for n, (user, lower, upper) in enumerate(ranges)
    ]
    invalid_requests = [
        (8, "any", None, None, None, 0, None),
        (9, "any", "u1", "junk", None, 0, None),
    ]
    accepted_df = serving.validate_and_log_requests(
        make_df(spark, valid_requests + invalid_requests, "api_requests"),
        str(tmp_path / "log"),
    )
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "log/status=rejected")), "request_id"
    ) == to_multiset([(8,), (9,)])

    processor = serving.RequestProcessor(saved, accepted_df)
    list_rows = processor.lists().orderBy("position").collect()
    hourly_rows = processor.hours().collect()
    sum_rows = processor.sums().collect()
    for n, (user, lower, upper) in enumerate(ranges):
        request_args = user, T0 + lower, T0 + upper
        assert [
            r[2:] for r in list_rows if r.request_id == n
        ] == serving.get_user_series(saved, LEDGER, *request_args).collect()
        series = [(r.hour_s, r.spend) for r in hourly_rows if r.request_id == n]
        assert to_multiset(series) == to_multiset(
            serving.get_user_series(saved, HOURLY, *request_args)
        )
        assert [r.total for r in sum_rows if r.request_id == n] == [
            serving.range_sum(saved, *request_args).first().total
        ]


def test_explode_by_day_limits_ranges_to_existing_partitions(spark):
    ranges = [
        (1, LONG_MIN, LONG_MAX),
        (2, T0 + 5, T0 + DAY),
        (3, T0 + 9, T0 + 8),
        (4, 0, T0),
        (5, 0, LONG_MIN),
    ]
    days = ["1969-12-31", "2024-01-01", "2024-01-02", "2044-05-05"]
    exploded_df = explode_by_day(
        make_df(spark, ranges, "request_id long, from_s long, to_s long"), days
    )
    assert to_multiset(
        exploded_df.selectExpr("request_id", "string(day)")
    ) == to_multiset([*((1, day) for day in days), (2, "2024-01-01")])


def test_hours_are_floored_before_1970_and_after_2038(spark):
    timestamps_df = make_df(
        spark, [(-1,), (2_147_486_400,), (2_147_486_401,)], "at_s bigint"
    )
    assert [row[0] for row in timestamps_df.select(hour_start("at_s")).collect()] == [
        -3600,
        2_147_486_400,
        2_147_486_400,
    ]


def test_time_zone_falls_back_to_utc_without_exact_name_match(spark):
    # The UTC wall-clock time falls in a DST gap in the test session's time zone.
    expected = dict.fromkeys(
        ["UTC", None, "", "PST", "+05:30", "asia/tokyo", "SystemV/PST8"],
        "2024-03-10T02:30:00",
    )
    expected |= {
        "Asia/Kathmandu": "2024-03-10T08:15:00",
        "EST": "2024-03-09T21:30:00",
        "Japan": "2024-03-10T11:30:00",
    }
    zones_df = make_df(spark, [(tz,) for tz in expected], "tz string")
    formatted_df = zones_df.select(
        "tz", local_datetime_text(F.lit(1_710_037_800), zone_or_utc(spark, "tz"))
    )
    assert dict(formatted_df.collect()) == expected
