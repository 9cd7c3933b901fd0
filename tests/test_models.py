import math
from collections import Counter
from datetime import timedelta
from operator import itemgetter

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendline.functions.times import DAY, utc_day
from spendline.models import forecast, gaps, segments
from spendline.plans import models
from spendline.plans.common import read_ledger
from tests import brute_force
from tests.support import T0, make_df

LEDGER_DDL = "user_id string, epoch_s bigint, spend decimal(18,2)"


def times_by_user(data_dir: str) -> dict[str, np.ndarray]:
    rows_by_user = brute_force.group_by(
        brute_force.expected_ledger(data_dir), itemgetter("user_id")
    )
    return {
        user: np.sort([row["epoch_s"] for row in rows])
        for user, rows in rows_by_user.items()
    }


def test_gap_mixture_matches_reference_em_fit(spark, data_dir):
    x = (
        np.concatenate([np.diff(times) for times in times_by_user(data_dir).values()])[
            :, None
        ]
        + 0.5
    )
    weights = np.full(3, 1 / 3)
    means = np.array([200.0, 2000.0, 20000.0])
    for _ in range(20):
        densities = weights / means * np.exp(-x / means)
        responsibilities = densities / densities.sum(axis=1, keepdims=True)
        weights = responsibilities.mean(axis=0)
        means = (responsibilities * x).sum(axis=0) / responsibilities.sum(axis=0)
    components = np.array(sorted(models.fit_gap_mixture(spark, data_dir).collect()))
    assert components == pytest.approx(
        np.column_stack([[1, 2, 3], weights, means, [len(x)] * 3]), rel=1e-9
    )


def test_mixture_weights_sum_to_one_with_extreme_gap(spark):
    ledger = make_df(spark, [("u1", 0, 1), ("u1", 0, 1), ("u1", 10**9, 1)], LEDGER_DDL)
    components = gaps.fit_mixture(ledger, iterations=2).collect()
    assert sum(row.weight for row in components) == pytest.approx(1)
    assert components[2].mean_gap_s == pytest.approx(10**9, rel=0.01)


def test_mixture_is_empty_without_gaps(spark):
    assert (
        gaps.fit_mixture(
            make_df(spark, [("u1", 0, 1), ("u2", 5, 1)], LEDGER_DDL)
        ).collect()
        == []
    )


def test_segments_have_low_variance_and_assign_users_to_nearest_centroid(
    spark, data_dir
):
    event_times = {
        user: times
        for user, times in times_by_user(data_dir).items()
        if len(times) >= 20
    }
    rows = models.segment_users(spark, data_dir).collect()
    assert {row.user_id: row.events for row in rows} == {
        user: len(times) for user, times in event_times.items()
    }
    profiles = np.array(
        [
            np.bincount(event_times[r.user_id] % DAY // 14_400, minlength=6) / r.events
            for r in rows
        ]
    )
    labels = np.array([row.segment for row in rows])
    assert set(labels) == {0, 1, 2, 3}
    distances = np.linalg.norm(
        profiles[:, None]
        - [profiles[labels == label].mean(axis=0) for label in range(4)],
        axis=2,
    )
    assigned_distances = distances[np.arange(len(rows)), labels]
    assert [row.distance for row in rows] == pytest.approx(assigned_distances)
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.95
    assert (assigned_distances**2).sum() <= 0.35 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("distinct_profiles", [0, 1, 3, 4])
def test_segment_count_is_limited_by_distinct_profiles(spark, distinct_profiles):
    time_buckets = [0] * 50 * bool(distinct_profiles) + list(range(distinct_profiles))
    rows = [
        (f"u{user}", T0 + bucket * 14_400, 1)
        for user, bucket in enumerate(time_buckets)
    ]
    actual = segments.segment_users(
        make_df(spark, rows, LEDGER_DDL), min_events=1
    ).collect()
    assert {row.user_id: (row.segment, row.distance) for row in actual} == {
        f"u{user}": (bucket, 0) for user, bucket in enumerate(time_buckets)
    }


def test_forecast_beats_previous_day_baseline_on_holdout(spark, data_dir):
    daily_spend = Counter()
    for row in brute_force.expected_ledger(data_dir):
        daily_spend[row["user_id"], brute_force.utc_date(row)] += row["spend"]
    test_days = [
        max(day for _, day in daily_spend) - timedelta(offset) for offset in range(7)
    ]
    users = {user for user, day in daily_spend if day < min(test_days)}
    rows = models.forecast_daily_spend(spark, data_dir).collect()
    expected = [
        (user, day, daily_spend[user, day], daily_spend[user, day - timedelta(1)])
        for user in users
        for day in test_days
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    assert all(math.isfinite(row.predicted) for row in rows)
    total_abs_error = sum(abs(row.predicted - float(row.actual)) for row in rows)
    assert total_abs_error <= 0.95 * float(
        sum(abs(row.previous - row.actual) for row in rows)
    )


def test_forecast_has_no_leakage_from_target_day_or_later(spark, sample_dir):
    ledger = read_ledger(spark, sample_dir)
    original_backtest = forecast.backtest(ledger)
    cutoff_day = original_backtest.agg(F.min("day")).first()[0] + timedelta(2)
    perturbed_ledger = ledger.withColumn(
        "spend",
        F.col("spend") * F.when(utc_day("epoch_s") >= cutoff_day, 9).otherwise(1),
    )
    before, after = (
        {row[:2]: row.predicted for row in result.collect() if row.day <= cutoff_day}
        for result in (original_backtest, forecast.backtest(perturbed_ledger))
    )
    assert after == pytest.approx(before, abs=1e-4)
