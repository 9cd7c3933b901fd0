"""Tests that task count scales with input size without increasing task size or shuffle count."""

import re
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendline.functions.times import DAY, HOUR, YEAR_2100_S
from spendline.operators import frames
from spendline.operators.monitoring import same_second_collisions
from spendline.operators.ordering import with_row_numbers
from spendline.operators.rollups import (
    aggregate_batch_totals,
    aggregate_hourly,
    aggregate_sliding_windows,
)
from spendline.operators.trailing import trailing_spend
from spendline.plans.catalog import all_plans, equivalent_sql
from spendline.sources.tables import HOURLY, LEDGER, TOTALS
from spendline.sources.warehouse import WarehouseTransaction
from tests.support import T0, assert_matches_sql, to_multiset, make_df, settings


def make_transactions(spark, num_rows: int) -> DataFrame:
    columns = (
        "string(id % 1000) AS user_id",
        "id AS epoch_s",
        "CAST(id % 7 AS decimal(18,2)) AS spend",
    )
    return spark.range(num_rows).selectExpr(*columns, "id % 5 AS batch_id")


def get_planned_shuffles(df: DataFrame) -> list[tuple[str, int]]:
    """Return the partitioning keys and task count of each planned shuffle, in reverse execution order."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [
        (keys, int(num_tasks))
        for keys, num_tasks in re.findall(
            r"Exchange \w+partitioning\((.*), (\d+)\), ", plan
        )
    ]


def assert_tasks_scale_with_input(spark, operator) -> None:
    small_input_tasks, large_input_tasks = (
        [
            num_tasks
            for _, num_tasks in get_planned_shuffles(
                operator(make_transactions(spark, n))
            )
        ]
        for n in (2**28, 2**31)
    )
    assert small_input_tasks and large_input_tasks == [
        8 * num_tasks for num_tasks in small_input_tasks
    ]


def test_same_second_collisions_uses_single_shuffle(spark):
    rows = [("u1", T0, 5, T0, 1)] * 3 + [
        ("u1", T0, 5, T0, 2),
        ("u1", T0, 7, T0, None),
        ("u2", T0, 1, T0, 1),
    ]
    collisions_df = same_second_collisions(make_df(spark, rows, "spend_events"))
    assert len(get_planned_shuffles(collisions_df)) == 1
    assert to_multiset(collisions_df) == to_multiset([("u1", T0, 5, 2, 2, 27, 15)])
    assert_tasks_scale_with_input(spark, same_second_collisions)


@pytest.mark.parametrize("hours", [1, 6, 60])
def test_sliding_windows_span_days_without_shuffling_by_window(spark, hours):
    timestamps = [
        boundary_s + offset
        for boundary_s in (0, T0, YEAR_2100_S)
        for offset in (-DAY, -1, 0, 0, 4 * HOUR, 5 * HOUR, DAY)
    ]
    events = make_df(
        spark, [("u1", at_s, 2, at_s, 1) for at_s in timestamps], "spend_events"
    )
    windows_df = aggregate_sliding_windows(aggregate_hourly(events), hours)
    assert [
        re.findall(r"(\w+)#", keys) for keys, _ in get_planned_shuffles(windows_df)
    ][:-1] == [["_day", "user_id"]]
    counts_by_start = Counter(
        (at_s // HOUR - lag_hours) * HOUR
        for at_s in timestamps
        for lag_hours in range(hours)
    )
    assert to_multiset(windows_df) == to_multiset(
        [
            ("u1", start, start + hours * HOUR, n, 2 * n)
            for start, n in counts_by_start.items()
        ]
    )


def test_trailing_spend_tasks_scale_with_input(spark):
    assert_tasks_scale_with_input(spark, trailing_spend)


def test_hourly_aggregation_tasks_scale_with_input(spark):
    assert_tasks_scale_with_input(spark, lambda df: aggregate_hourly(df, "batch_id"))


@pytest.mark.parametrize(
    "name",
    [
        "answer_hour_requests",
        "expire_old_transactions",
        "full_refresh",
        "lookup_saved_rows",
        "read_user_range",
        "refresh_dashboards",
    ],
)
def test_hourly_table_is_aggregated_with_bounded_task_size(
    spark, odd_dir, monkeypatch, name
):
    monkeypatch.setattr(
        frames,
        "_INPUT_BYTES_PER_TASK",
        Path(odd_dir, "spend_events.parquet").stat().st_size // 40,
    )
    original_append = WarehouseTransaction.append
    shuffles_by_table = {}

    def spy_append(txn, table, df, *args):
        shuffles_by_table[table] = get_planned_shuffles(df)
        return original_append(txn, table, df, *args)

    monkeypatch.setattr(WarehouseTransaction, "append", spy_append)
    assert_matches_sql(
        all_plans()[name](spark, odd_dir), equivalent_sql(all_plans()[name]), odd_dir
    )
    keys, num_tasks = shuffles_by_table[HOURLY][0]
    assert "hour_s" in keys and num_tasks > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_row_numbering_partitions_scale_with_input(spark, monkeypatch):
    monkeypatch.setattr(frames, "_INPUT_BYTES_PER_TASK", 8_000)
    for num_rows in (10_000, 40_000):
        numbered_df = with_row_numbers(spark.range(num_rows), [], ["id"], "position")
        assert len(numbered_df.inputFiles()) == num_rows // 1_000
        assert numbered_df.filter("position = id + 1").count() == num_rows


@pytest.mark.parametrize("name", ["expire_old_transactions", "read_user_range"])
def test_write_shuffle_stays_within_bypass_merge_threshold(
    spark, odd_dir, monkeypatch, name
):
    original_write = WarehouseTransaction._write
    partition_counts = {}

    def spy_write(txn, table, df, *args):
        if table.order:
            _, partition_counts[table] = get_planned_shuffles(df)[0]
        return original_write(txn, table, df, *args)

    monkeypatch.setattr(WarehouseTransaction, "_write", spy_write)
    assert_matches_sql(
        all_plans()[name](spark, odd_dir), equivalent_sql(all_plans()[name]), odd_dir
    )
    bypass_merge_threshold = int(
        spark.sparkContext.getConf().get(
            "spark.shuffle.sort.bypassMergeThreshold", "200"
        )
    )
    assert (
        LEDGER in partition_counts
        and max(partition_counts.values()) <= bypass_merge_threshold
    )


def test_batch_totals_tasks_scale_with_input(spark):
    assert_tasks_scale_with_input(
        spark,
        lambda df: aggregate_batch_totals(
            df.withColumn("as_of_s", F.col("batch_id") + T0)
        ),
    )


def test_batch_totals_use_two_stage_aggregation_for_skewed_user(spark, monkeypatch):
    monkeypatch.setattr(frames, "_INPUT_BYTES_PER_TASK", 400)
    df = spark.range(1_000, numPartitions=5).selectExpr(
        "CASE id % 100 WHEN 0 THEN NULL WHEN 1 THEN 'u2' ELSE 'u1' END AS user_id",
        "IF(id % 100 = 1, 2, 1) AS batch_id",
        f"{T0} + IF(id % 100 = 1, {HOUR}, 0) AS as_of_s",
        "CAST(IF(id % 100 = 1, NULL, 0.25) AS decimal(18,2)) AS spend",
    )
    totals = aggregate_batch_totals(df)
    assert [
        ("_source" in keys, num_tasks)
        for keys, num_tasks in get_planned_shuffles(totals)
    ] == [(False, 20), (True, 20)]
    assert to_multiset(totals) == to_multiset(
        [("u1", 1, T0, 245), ("u2", 2, T0 + HOUR, None), (None, 1, T0, 2.5)]
    )


def get_join_strategies(df: DataFrame) -> list[str]:
    return re.findall(
        r"(\w+)Join \[", df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize(
    ("count", "method"),
    [(10**3, "BroadcastHash"), (2**21, "ShuffledHash"), (2**28, "SortMerge")],
)
def test_hash_join_is_used_only_when_build_side_fits_in_memory(spark, count, method):
    assert get_join_strategies(
        spark.range(2**31).join(frames.hint_hash_join(spark.range(count)), "id")
    ) == [method]


@pytest.mark.parametrize(
    "name", ["answer_hour_requests", "lookup_saved_rows", "refresh_dashboards"]
)
def test_requests_too_large_to_broadcast_use_shuffled_hash_join(spark, odd_dir, name):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = all_plans()[name](spark, odd_dir)
        assert set(get_join_strategies(result_df)) == {"ShuffledHash"}
        assert_matches_sql(result_df, equivalent_sql(all_plans()[name]), odd_dir)


@pytest.mark.parametrize("name", ["full_refresh", "read_user_range"])
def test_totals_table_is_aggregated_with_bounded_task_size(
    spark, odd_dir, monkeypatch, name
):
    monkeypatch.setattr(
        frames,
        "_INPUT_BYTES_PER_TASK",
        Path(odd_dir, "spend_events.parquet").stat().st_size // 16,
    )
    original_append = WarehouseTransaction.append
    shuffles_by_table = {}

    def spy_append(txn, table, df, *args):
        shuffles_by_table[table] = get_planned_shuffles(df)
        return original_append(txn, table, df, *args)

    monkeypatch.setattr(WarehouseTransaction, "append", spy_append)
    assert_matches_sql(
        all_plans()[name](spark, odd_dir), equivalent_sql(all_plans()[name]), odd_dir
    )
    assert min(num_tasks for _, num_tasks in shuffles_by_table[TOTALS]) > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def count_rows_per_file(df: DataFrame) -> list[int]:
    return [count for _, count in df.groupBy(F.input_file_name()).count().collect()]


@pytest.mark.parametrize(
    "table", [LEDGER, HOURLY, TOTALS], ids=lambda table: table.name
)
def test_sort_task_size_stays_bounded_as_day_partition_grows(
    spark, warehouse, monkeypatch, table
):
    monkeypatch.setattr(frames, "_INPUT_BYTES_PER_TASK", 8_000)
    for num_rows in (10_000, 30_000):
        df = spark.range(num_rows, numPartitions=num_rows // 1_000).selectExpr(
            "CASE WHEN id % 3 = 0 THEN 'busy' WHEN id % 100 != 1 THEN string(id % 1000) END AS user_id",
            f"{T0} + IF(id % 3 = 0, 0, id) AS {table.time}",
            "CAST(2 AS decimal(18,2)) AS spend",
            "1L AS batch_id",
        )
        with warehouse.change() as txn:
            written_df = txn.append(table, df)
        assert max(count_rows_per_file(written_df)) < 2_000
        assert to_multiset(written_df.drop("day")) == to_multiset(df)


@pytest.mark.parametrize(("kept", "files"), [(0, 0), (500, 1), (3_000, 3)])
def test_output_file_count_scales_with_filtered_size(
    spark, warehouse, monkeypatch, kept, files
):
    monkeypatch.setattr(frames, "_INPUT_BYTES_PER_TASK", 8_000)
    with warehouse.change() as txn:
        written_df = txn.append(
            LEDGER, make_transactions(spark, 100_000).filter(F.col("epoch_s") < kept)
        )
    assert (written_df.count(), len(written_df.inputFiles())) == (kept, files)


def test_read_user_range_scans_sorted_files_of_bounded_size(
    spark, write_tables, monkeypatch
):
    events = [
        (f"u{7 if n % 10 == 0 else n % 2_000}", T0 + 1 + n, n % 7, T0 + 1 + n, 1)
        for n in range(12_000)
    ]
    data_dir = write_tables(
        spend_events=events, batch_runs=[(1, T0, T0 + 10 * HOUR, T0 + 11 * HOUR)]
    )
    monkeypatch.setattr(
        frames,
        "_INPUT_BYTES_PER_TASK",
        Path(data_dir, "spend_events.parquet").stat().st_size // 20,
    )
    query = all_plans()["read_user_range"]
    result_df = query(spark, data_dir)
    assert_matches_sql(result_df, equivalent_sql(query), data_dir)
    for table in (LEDGER, HOURLY, TOTALS):
        files = [
            pq.read_table(path)
            for path in result_df.inputFiles()
            if f"/{table.name}/" in path
        ]
        assert 4 * max(map(len, files)) < sum(map(len, files))
        assert all(
            file == file.sort_by([(name, "ascending") for name in table.order])
            for file in files
        )
        assert {user for file in files for user in file["user_id"].to_pylist()} == {
            user for user, *_ in events
        }
