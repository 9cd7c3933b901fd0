import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from spendline.operators.frames import except_all
from spendline.operators.ordering import (
    with_row_numbers,
    with_prefix_sums,
    compute_gaps,
)
from tests.support import to_multiset, make_df, settings


@pytest.fixture(scope="module")
def series() -> dict[str, list[tuple[int, int]]]:
    rng = random.Random(3)
    sizes = {"busy": 300, "quiet": 5, "single": 1}
    return {
        key: [
            (ts, rng.randint(-5, 9)) for ts in sorted(rng.sample(range(-400, 400), n))
        ]
        for key, n in sizes.items()
    }


def make_series_df(spark, series):
    keyed_rows = [(key, *row) for key, rows in series.items() for row in rows]
    return make_df(spark, keyed_rows, "key string, at bigint, n bigint")


@pytest.mark.parametrize("block_width", [1, 7, 10_000])
def test_prefix_sums_are_independent_of_block_width(spark, series, block_width):
    expected = []
    for key, rows in series.items():
        prefix_sums = list(accumulate((n for _, n in rows), initial=0))
        expected += [
            (key, ts, prefix_sum, prefix_sums[-1])
            for (ts, _), prefix_sum in zip(rows, prefix_sums)
        ]
    actual = with_prefix_sums(
        make_series_df(spark, series), ["key"], "at", ["n"], block_width
    )
    assert to_multiset(actual, "key", "at", "n_before", "n_all") == to_multiset(
        expected
    )


@pytest.mark.parametrize("block_width", [1, 7, 10_000])
def test_compute_gaps_handles_block_boundaries_and_duplicates(
    spark, series, block_width
):
    expected = []
    for key, rows in series.items():
        times = [ts for ts, _ in rows]
        expected += [
            (key, ts, next_ts, 1) for ts, next_ts in zip(times, [*times[1:], None])
        ]
    duplicated_df = make_series_df(spark, series | {"busy": series["busy"] * 3})
    actual = (
        compute_gaps(duplicated_df, ["key"], "at", block_width)
        .selectExpr("key", "at", "at + step", "times")
        .collect()
    )
    assert to_multiset([row for row in actual if row[1] != row[2]]) == to_multiset(
        expected
    )
    assert sum(row.times for row in actual if row[1] == row[2]) == 600


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_row_numbering_distributes_duplicate_rows_across_tasks(spark, keys):
    skewed_df = spark.range(0, 6_000, numPartitions=16).selectExpr(
        "IF(id % 3 > 0, 4, id % 10) AS key", "IF(id % 2 = 0, 50, id) AS v"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered = with_row_numbers(skewed_df, keys, [F.desc("v")], "position")
    assert (
        max(spark.read.parquet(path).count() for path in numbered.inputFiles()) < 1_500
    )
    assert to_multiset(numbered, "key", "v") == to_multiset(skewed_df)
    groups = {}
    for row in sorted(numbered.collect(), key=lambda row: row.position):
        groups.setdefault(row.key if keys else None, []).append(row)
    for group in groups.values():
        assert [row.position for row in group] == list(range(1, len(group) + 1))
        assert [row.v for row in group] == sorted(
            (row.v for row in group), reverse=True
        )


def test_except_all_removes_one_row_per_match_with_many_duplicates(spark):
    left_df = spark.range(250_003).selectExpr("least(id, 3) AS value")
    right_df = make_df(spark, [(0,), (1,), (1,), (3,), (9,)], "value bigint")
    assert to_multiset(
        except_all(left_df, right_df).groupBy("value").count()
    ) == to_multiset([(2, 1), (3, 249_999)])
