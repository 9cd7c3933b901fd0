from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq

from spendline.functions.times import DAY
from spendline.jobs import batches, maintenance
from spendline.plans.maintenance import compact_ledger
from spendline.sources import tables
from spendline.sources.datasets import read_datasets
from spendline.sources.tables import (
    HOURLY,
    LEDGER,
    MERGED_HOURS,
    UNRECOVERED_EVENTS,
    WINDOWLESS_EVENTS,
)
from spendline.sources.warehouse import Warehouse
from tests import brute_force
from tests.support import (
    GOLDEN_EVENTS,
    GOLDEN_RUNS,
    T0,
    to_multiset,
    make_df,
    make_spend_message,
)

RUNS = [(1, T0, T0 + 5_000, T0 + 5_000), (2, T0 + 5_000, T0 + 9_000, T0 + 9_000)]
LATE_EVENT = ("u1", T0 + 20, 2, T0 + 6_000, 2)
EVENTS = [
    ("u1", T0 + 10, 1, T0 + 10, 1),
    LATE_EVENT,
    LATE_EVENT,
    ("u1", T0 + 4_000, 10, T0 + 4_000, 1),
    ("u1", T0 + 5_000, 20, T0 + 5_000, 1),
    ("u1", T0 + 9_000, 100, T0 + 9_000, 2),
    ("u1", None, 200, T0, 1),
]


def test_merged_hours_are_independent_of_batch_grouping(spark, tmp_path):
    events = make_df(spark, GOLDEN_EVENTS, "spend_events")
    runs = make_df(spark, GOLDEN_RUNS, "batch_runs")
    bulk_root = str(tmp_path / "once")
    incremental_root = str(tmp_path / "steps")
    for root in (bulk_root, incremental_root):
        batches.start_batches(
            Warehouse(spark, root), events, batches.collect_scheduled_batches(runs)
        )
    maintenance.merge_batches(Warehouse(spark, bulk_root))
    merged_ids = [
        maintenance.merge_batches(Warehouse(spark, incremental_root), ids)
        for ids in ([1], [1, 2], [2])
    ]
    assert merged_ids == [[1], [2], []]
    bulk_df, incremental_df = (
        Warehouse(spark, root).snapshot().read(MERGED_HOURS)
        for root in (bulk_root, incremental_root)
    )
    assert to_multiset(bulk_df) == to_multiset(incremental_df)
    assert bulk_df.count() == 5


def test_merged_hours_stay_consistent_with_ledger_changes(spark, warehouse):
    events = make_df(spark, EVENTS, "spend_events")
    runs = make_df(spark, RUNS, "batch_runs")
    corrected_events = make_df(spark, [("u1", T0 + 10, 7, T0 + 10, 1)], "spend_events")
    batches.full_refresh(warehouse, events, runs)
    maintenance.merge_batches(warehouse, [1, 2])

    def collect_merged_spend() -> dict:
        return {
            row.hour_s - T0: row.spend
            for row in warehouse.snapshot().read(MERGED_HOURS).collect()
        }

    maintenance.backfill(warehouse, events, runs)
    assert collect_merged_spend() == {0: 5, 3_600: 30}
    batches.start_batches(
        warehouse, corrected_events, batches.collect_scheduled_batches(runs)[:1]
    )
    assert collect_merged_spend() == {0: 11}
    batches.full_refresh(warehouse, corrected_events, runs)
    assert collect_merged_spend() == {0: 7}
    batches.reset_and_load(
        warehouse,
        make_df(spark, [make_spend_message(1, "u1", T0 - 1, 3)], "topic_messages"),
        T0,
    )
    assert collect_merged_spend() == {-3_600: 3}


def test_expiry_deletes_whole_ledger_days_and_preserves_aggregates(
    spark, warehouse, crash
):
    spend_by_time = {-5: 1, T0 + 5: 2, T0 + DAY - 1: 4, T0 + DAY: 8}
    events = make_df(
        spark,
        [("u1", epoch_s, spend, 0, 1) for epoch_s, spend in spend_by_time.items()]
        + [LATE_EVENT],
        "spend_events",
    )
    runs = make_df(spark, [(1, -9, T0 + 2 * DAY, 0), RUNS[1]], "batch_runs")
    batches.start_batches(warehouse, events, batches.collect_scheduled_batches(runs))
    maintenance.backfill(warehouse, events, runs)
    aggregates_before = to_multiset(
        read_datasets(warehouse.snapshot()).filter("dataset != 'ledger'")
    )
    with crash():
        maintenance.expire_transactions(warehouse, T0 + 4 * DAY - 1, keep_days=2)
    assert warehouse.snapshot().read(LEDGER).count() == 5

    assert (
        maintenance.expire_transactions(warehouse, T0 + 4 * DAY - 1, keep_days=2)
        == T0 + DAY
    )
    version = warehouse.snapshot().version
    maintenance.expire_transactions(warehouse, T0, keep_days=2)
    assert warehouse.snapshot().version == version
    assert maintenance.backfill(warehouse, events, runs).isEmpty()
    snapshot = warehouse.snapshot()
    assert to_multiset(snapshot.read(LEDGER), "spend") == to_multiset([(8,)])
    assert (
        to_multiset(read_datasets(snapshot).filter("dataset != 'ledger'"))
        == aggregates_before
    )
    assert maintenance.find_batch_mismatches(snapshot).isEmpty()


def test_backfill_recovers_each_duplicate_once_and_keeps_tables_consistent(
    spark, warehouse
):
    events = make_df(spark, EVENTS, "spend_events")
    runs = make_df(spark, RUNS, "batch_runs")
    batches.full_refresh(warehouse, events, runs)
    assert maintenance.backfill(warehouse, events, runs).count() == 3
    first_snapshot = warehouse.snapshot()
    assert to_multiset(
        first_snapshot.read(HOURLY), "hour_s", "batch_id", "spend"
    ) == to_multiset([(T0, 1, 1), (T0, 2, 4), (T0 + 3_600, 1, 30)])
    assert {
        total
        for _, total in read_datasets(first_snapshot)
        .groupBy("dataset")
        .sum("spend")
        .collect()
    } == {35}

    assert maintenance.backfill(warehouse, events, runs).isEmpty()
    assert to_multiset(read_datasets(warehouse.snapshot())) == to_multiset(
        read_datasets(first_snapshot)
    )
    assert to_multiset(
        warehouse.snapshot().read(UNRECOVERED_EVENTS), "spend"
    ) == to_multiset([(100,), (200,)])

    assert (
        maintenance.backfill(
            warehouse, make_df(spark, [*EVENTS, LATE_EVENT], "spend_events"), runs
        ).count()
        == 1
    )


def test_backfill_between_batch_start_and_finish_does_not_double_count(
    spark, warehouse
):
    events = make_df(spark, EVENTS, "spend_events")
    runs = make_df(spark, RUNS, "batch_runs")
    batches.start_batches(warehouse, events, batches.collect_scheduled_batches(runs))
    maintenance.backfill(warehouse, events, runs)
    batches.finish_batches(warehouse)
    reconciliation = maintenance.reconcile_batches(warehouse.snapshot()).drop(
        "user_id", "ledger_rows", "hourly_rows"
    )
    assert to_multiset(reconciliation) == to_multiset(
        [(1, 1, 31, 31, 31), (2, 1, 4, 4, 4)]
    )


def test_backfill_before_batch_load_does_not_double_count(spark, warehouse):
    events = make_df(spark, EVENTS, "spend_events")
    runs = make_df(spark, RUNS, "batch_runs")
    maintenance.backfill(warehouse, events, runs)
    batches.load_batches(warehouse, events, batches.collect_scheduled_batches(runs))
    assert {
        total
        for _, total in read_datasets(warehouse.snapshot())
        .groupBy("dataset")
        .sum("spend")
        .collect()
    } == {35}


def test_rewindow_keeps_late_and_boundary_rows_and_quarantines_unmatched_rows(
    spark, warehouse
):
    totals = maintenance.rewindow(
        warehouse,
        make_df(spark, EVENTS, "spend_events"),
        make_df(spark, RUNS, "batch_runs"),
    )
    assert to_multiset(totals, "batch_id", "events", "moved", "spend") == to_multiset(
        [(1, 4, 2, 15), (2, 1, 1, 20)]
    )
    assert to_multiset(
        warehouse.snapshot().read(WINDOWLESS_EVENTS), "spend", "reason"
    ) == to_multiset([(100, "no_window")])


def test_jobs_preserve_rows_quarantined_by_other_jobs(spark, warehouse):
    sources = make_df(spark, EVENTS, "spend_events"), make_df(spark, RUNS, "batch_runs")
    for job in (batches.full_refresh, maintenance.backfill, maintenance.rewindow):
        job(warehouse, *sources)
    expected = {"unusable_events": 1, "unrecovered_events": 2, "windowless_events": 1}
    assert {
        name: warehouse.snapshot().read(tables.BY_NAME[name]).count()
        for name in expected
    } == expected


def test_compaction_preserves_rows_even_when_interrupted(spark, warehouse, crash):
    events = make_df(spark, GOLDEN_EVENTS * 2, "spend_events")
    schedule = batches.collect_scheduled_batches(
        make_df(spark, GOLDEN_RUNS, "batch_runs")
    )
    for batch in schedule:
        batches.load_batches(warehouse, events, [batch])
    rows_before = to_multiset(warehouse.snapshot().read(LEDGER))
    with crash():
        maintenance.compact(warehouse)
    assert to_multiset(warehouse.snapshot().read(LEDGER)) == rows_before

    assert maintenance.compact(warehouse) == ["2024-01-01"]
    assert maintenance.compact(warehouse) == []
    compacted = warehouse.snapshot().read(LEDGER)
    assert to_multiset(compacted) == rows_before
    (uri,) = compacted.inputFiles()
    sort_keys = [
        (row["user_id"], row["epoch_s"])
        for row in pq.ParquetFile(unquote(urlparse(uri).path)).read().to_pylist()
    ]
    assert sort_keys == sorted(sort_keys)

    batches.load_batches(warehouse, events, schedule[:1])
    assert to_multiset(warehouse.snapshot().read(LEDGER)) == rows_before


def test_compact_ledger_reports_daily_stats(spark, data_dir):
    rows_by_day = brute_force.group_by(
        brute_force.expected_ledger(data_dir), brute_force.utc_date
    )
    daily_stats = compact_ledger(spark, data_dir).collect()
    assert sorted(row.day for row in daily_stats) == sorted(rows_by_day)
    for row in daily_stats:
        users, batch_ids, amounts = zip(
            *((r["user_id"], r["batch_id"], r["spend"]) for r in rows_by_day[row.day])
        )
        assert row[1:5] == (
            len(amounts),
            len(set(users)),
            len(set(batch_ids)),
            sum(amounts),
        )
        assert 1 == row.files_after <= row.batches <= row.files_before


def test_compact_ledger_returns_no_rows_for_empty_ledger(spark, write_tables):
    assert compact_ledger(spark, write_tables()).collect() == []
