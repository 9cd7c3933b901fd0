"""Tests that jobs avoid rescanning large tables for results they have already computed."""

import re
from datetime import UTC, datetime

import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame

from spendline.functions.numbers import LONG_MIN
from spendline.functions.times import HOUR
from spendline.jobs import batches, maintenance, migration
from spendline.operators import frames
from spendline.plans.common import read_events_and_runs
from spendline.plans.maintenance import backfill_lost_events
from spendline.plans.store import (
    EXPORT_NEW_BATCHES_SQL,
    LOOKUP_SAVED_ROWS_SQL,
    export_new_batches,
    lookup_saved_rows,
)
from spendline.sources.inputs import read_input
from spendline.sources.tables import (
    BY_NAME,
    HOURLY,
    IMPORTED,
    LEDGER,
    TOTALS,
    UNREADABLE_CELLS,
    UNRECOVERED_EVENTS,
)
from spendline.sources.warehouse import Snapshot, Table
from tests.support import T0, assert_matches_sql, to_multiset, make_df

RUNS = [
    (1, T0, T0 + 2 * HOUR, T0 + 2 * HOUR),
    (2, T0 + 2 * HOUR, T0 + 4 * HOUR, T0 + 4 * HOUR),
]
VALID_EVENTS = [
    (f"u{n % 5}", T0 + 1 + 30 * n, 1, T0 + 1 + 30 * n, 1) for n in range(200)
]
VALID_USER_HOURS = 10
LATE_EVENT = ("u1", T0 + 20, 2, T0 + 3 * HOUR, 2)
INCOMPLETE_EVENTS = [
    (None, T0 + 5, 1, T0, 1),
    ("u1", None, 1, T0, 1),
    ("u1", T0 + 5, None, T0, 1),
]
WRITTEN_AT = datetime(2024, 1, 1, tzinfo=UTC)


def track_row_evaluations(df: DataFrame, accumulator: Accumulator) -> DataFrame:
    """Return the rows of ``df`` unchanged, adding their count to ``accumulator`` on every evaluation."""

    def count_rows(record_batches):
        for record_batch in record_batches:
            accumulator.add(record_batch.num_rows)
            yield record_batch

    return df.mapInArrow(count_rows, df.schema)


@pytest.fixture
def rows_read(spark, monkeypatch) -> dict[Table, Accumulator]:
    """Track the number of rows scanned from each warehouse table."""
    original_scan = Snapshot._scan
    accumulators = {
        table: spark.sparkContext.accumulator(0) for table in BY_NAME.values()
    }

    def tracked_scan(snapshot, table, folders):
        return track_row_evaluations(
            original_scan(snapshot, table, folders), accumulators[table]
        )

    monkeypatch.setattr(Snapshot, "_scan", tracked_scan)
    return accumulators


@pytest.fixture(params=["small", "large"])
def either_size(request, monkeypatch) -> None:
    """Run a test with the default task size, then with one small enough that its input is treated as large."""
    if request.param == "large":
        monkeypatch.setattr(frames, "_INPUT_BYTES_PER_TASK", 300)


def test_backfill_scans_events_and_ledger_once(
    spark, write_tables, warehouse, rows_read, either_size
):
    event_rows = [*VALID_EVENTS, LATE_EVENT, LATE_EVENT, *INCOMPLETE_EVENTS]
    events, runs = read_events_and_runs(
        spark, write_tables(spend_events=event_rows, batch_runs=RUNS)
    )
    batches.full_refresh(warehouse, events, runs)
    events_read, rows_read[LEDGER].value = spark.sparkContext.accumulator(0), 0
    backfilled_df = maintenance.backfill(
        warehouse, track_row_evaluations(events, events_read), runs
    )
    assert events_read.value == len(event_rows)
    assert rows_read[LEDGER].value < 2 * len(VALID_EVENTS)
    assert to_multiset(backfilled_df, "user_id", "epoch_s", "spend") == to_multiset(
        [LATE_EVENT[:3]] * 2
    )
    assert to_multiset(
        warehouse.snapshot().read(UNRECOVERED_EVENTS), *events.columns
    ) == to_multiset(INCOMPLETE_EVENTS)


def test_backfill_report_scans_hourly_table_once(spark, write_tables, rows_read):
    report = backfill_lost_events(
        spark, write_tables(spend_events=[*VALID_EVENTS, LATE_EVENT], batch_runs=RUNS)
    )
    assert to_multiset(report) == to_multiset([("u1", T0, 1, 24, 26)])
    assert rows_read[HOURLY].value < 2 * VALID_USER_HOURS


def test_backfill_report_join_partitions_scale_with_input(
    spark, write_tables, monkeypatch
):
    monkeypatch.setattr(frames, "_INPUT_BYTES_PER_TASK", 100)
    report = backfill_lost_events(
        spark, write_tables(spend_events=[*VALID_EVENTS, LATE_EVENT], batch_runs=RUNS)
    )
    plan = report._jdf.queryExecution().executedPlan().toString()
    hourly_partitions, correction_partitions = map(
        int, re.findall(r"hashpartitioning\(user_id#\w+, _hour#\w+, (\d+)\)", plan)
    )
    assert (
        hourly_partitions
        == correction_partitions
        > int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    assert "ShuffledHashJoin" in plan and "Broadcast" not in plan
    assert to_multiset(report) == to_multiset([("u1", T0, 1, 24, 26)])


def test_backfill_report_includes_duplicates_and_null_hours(spark, write_tables):
    # Truncating these timestamps to the hour would go below LONG_MIN, so their hour is null.
    null_hour_events = [("u1", LONG_MIN + 1, 3, T0, 0), ("u1", LONG_MIN + 2, 4, T0, 1)]
    split_hour_events = [
        ("u1", T0 + 1, 10, T0, 0),
        ("u1", T0 + 2, -10, T0, 1),
        ("u1", T0 + 3, 5, T0, 99),
    ]
    boundary_event = ("", T0 + 2 * HOUR, 7, T0, 1)
    event_rows = [
        *null_hour_events,
        *split_hour_events,
        LATE_EVENT,
        LATE_EVENT,
        boundary_event,
        *INCOMPLETE_EVENTS,
    ]
    data_dir = write_tables(
        spend_events=event_rows, batch_runs=[(0, LONG_MIN, T0 + 9, T0 + 9), *RUNS]
    )
    expected = [
        ("u1", None, 1, 3, 7),
        ("u1", T0, 3, 0, 9),
        ("", T0 + 2 * HOUR, 1, None, 7),
    ]
    assert to_multiset(backfill_lost_events(spark, data_dir)) == to_multiset(expected)


@pytest.mark.parametrize(
    "arrived", [[], VALID_EVENTS], ids=["no events", "nothing dropped"]
)
def test_backfill_report_is_empty_without_dropped_events(spark, write_tables, arrived):
    assert (
        backfill_lost_events(
            spark, write_tables(spend_events=arrived, batch_runs=RUNS)
        ).collect()
        == []
    )


def test_incremental_read_returns_new_rows_and_fails_after_compaction(spark, warehouse):
    with warehouse.change() as txn:
        txn.append(HOURLY, make_df(spark, [("u1", T0, 1, 1)], HOURLY.ddl))
    first_snapshot = warehouse.snapshot()
    with warehouse.change() as txn:
        txn.upsert(HOURLY, make_df(spark, [("u1", T0, 2, 1)], HOURLY.ddl))
    assert to_multiset(
        warehouse.snapshot().read_added(HOURLY, since=first_snapshot), "spend"
    ) == to_multiset([(2,)])
    maintenance.compact(warehouse, HOURLY)
    with pytest.raises(ValueError, match="replaced after version 1"):
        warehouse.snapshot().read_added(HOURLY, since=first_snapshot)


def test_finish_batches_scans_ledger_once(spark, warehouse, rows_read, either_size):
    batches.start_batches(
        warehouse,
        make_df(spark, VALID_EVENTS, "spend_events"),
        [batches.Batch(*RUNS[0][:3])],
    )
    batches.finish_batches(warehouse)
    assert rows_read[LEDGER].value == len(VALID_EVENTS)
    totals = warehouse.snapshot().read(TOTALS).drop("day")
    assert to_multiset(totals) == to_multiset(
        [(f"u{n}", T0 + 2 * HOUR, 40, 1) for n in range(5)]
    )


def test_exported_totals_include_duplicates_and_split_hours_by_batch(
    spark, write_tables
):
    runs = [
        (1, T0, T0 + 100, T0 + 100),
        (2, T0 + 100, T0 + 200, T0 + 200),
        (3, T0 + 200, T0 + 900, T0 + 900),
    ]
    event_rows = [("u1", T0 + 1, 2, T0, 1)] * 2 + [
        ("u1", T0 + 101, 5, T0, 2),
        ("u1", T0 + 102, -5, T0, 2),
    ]
    data_dir = write_tables(
        spend_events=[
            *event_rows,
            ("", T0 + 2, 1, T0, 1),
            LATE_EVENT,
            *INCOMPLETE_EVENTS,
        ],
        batch_runs=runs,
    )
    assert (
        assert_matches_sql(
            export_new_batches(spark, data_dir), EXPORT_NEW_BATCHES_SQL, data_dir
        )
        == 11
    )


def test_totals_include_events_with_null_hour(spark, warehouse):
    events = make_df(
        spark, [("u1", LONG_MIN + 1, 3, T0, 1), ("u1", 0, 4, T0, 1)], "spend_events"
    )
    batches.load_batches(warehouse, events, [batches.Batch(1, LONG_MIN, T0)])
    assert to_multiset(
        warehouse.snapshot().read(TOTALS), "as_of_s", "spend"
    ) == to_multiset([(T0, 7)])


def test_duplicate_batch_id_is_aggregated_per_window(spark, warehouse):
    events = make_df(
        spark, [("u1", T0 + 1, 3, T0, 1), ("u1", T0 + 11, 4, T0, 1)], "spend_events"
    )
    runs = make_df(
        spark, [(1, T0, T0 + 10, T0 + 10), (1, T0 + 10, T0 + 20, T0 + 20)], "batch_runs"
    )
    batches.full_refresh(warehouse, events, runs)
    assert to_multiset(
        warehouse.snapshot().read(TOTALS), "as_of_s", "spend"
    ) == to_multiset([(T0 + 10, 3), (T0 + 20, 4)])


def count_persisted_rdds(spark) -> int:
    return spark.sparkContext._jsc.getPersistentRDDs().size()


def test_import_scans_input_once_per_target_table(
    spark, write_tables, warehouse, either_size
):
    # Synthetic cells, including one duplicate and three deliberately malformed cells.
    valid_cells = [
        (f"u{n}#{T0 + n}", "dcflist", WRITTEN_AT, f"{n}.5") for n in (0, *range(200))
    ]
    malformed_cells = [
        ("u1#1", "x", WRITTEN_AT, "1"),
        (None, "dcflist", WRITTEN_AT, "1"),
        ("u1#1", "dcfsum", WRITTEN_AT, None),
    ]
    cells = read_input(
        spark, write_tables(store_cells=valid_cells + malformed_cells), "store_cells"
    )
    cells_read = spark.sparkContext.accumulator(0)
    persisted_before = count_persisted_rdds(spark)
    migration.import_cells(warehouse, track_row_evaluations(cells, cells_read), T0)
    assert cells_read.value == 4 * len(valid_cells + malformed_cells)
    assert count_persisted_rdds(spark) <= persisted_before
    snapshot = warehouse.snapshot()
    assert to_multiset(snapshot.read(IMPORTED[LEDGER]), "row_key") == to_multiset(
        [cell[:1] for cell in valid_cells]
    )
    assert to_multiset(snapshot.read(UNREADABLE_CELLS), *cells.columns) == to_multiset(
        make_df(spark, malformed_cells, "store_cells")
    )
    migration.import_cells(warehouse, cells, T0)
    assert warehouse.snapshot().read(IMPORTED[LEDGER]).count() == len(valid_cells)


def test_large_table_lookups_preserve_duplicates_and_skip_null_keys(
    spark, write_tables, monkeypatch
):
    monkeypatch.setattr(frames, "_INPUT_BYTES_PER_TASK", 300)
    # Synthetic cells that predate the cutover.
    cells = [
        (f"u{n}#{T0 - HOUR}", "dcfbhour", WRITTEN_AT, f"{n}.5")
        for n in (1, *range(300))
    ]
    matching_keys = [
        ("dcflist", "u0", T0 + 1),
        ("dcfbhour", "u1", T0 - HOUR),
        *[("dcfsum", "u0", T0 + 2 * HOUR)] * 2,
    ]
    null_keys = [(None, "u0", T0), ("dcfbhour", None, T0), ("dcfbhour", "u0", None)]
    lookups = [(n, *lookup) for n, lookup in enumerate(matching_keys + null_keys)]
    event_rows = [VALID_EVENTS[0], *VALID_EVENTS, *INCOMPLETE_EVENTS]
    data_dir = write_tables(
        spend_events=event_rows, batch_runs=RUNS, store_cells=cells, key_lookups=lookups
    )
    assert (
        assert_matches_sql(
            lookup_saved_rows(spark, data_dir), LOOKUP_SAVED_ROWS_SQL, data_dir
        )
        == 6
    )
