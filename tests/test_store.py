from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq

from spendline.jobs import batches, migration, serving
from spendline.operators.cells import (
    build_hourly_corrections,
    compute_key_ranges,
    parse_valid_cells,
)
from spendline.plans.common import saved_tables
from spendline.sources.datasets import read_datasets, read_imported
from spendline.sources.inputs import read_input
from spendline.sources.tables import DATASETS, LEDGER, UNREADABLE_CELLS
from tests.support import (
    GOLDEN_EVENTS,
    GOLDEN_RUNS,
    T0,
    to_multiset,
    read_file_contents,
    make_df,
)

WRITTEN_AT = datetime(2024, 1, 1, tzinfo=UTC)


def make_cell_versions(spark, *offsets_s: float):
    rows = [
        (
            "a#b#5",
            "dcflist",
            WRITTEN_AT + timedelta(seconds=offset_s),
            "150.29999999999998",
        )
        for offset_s in offsets_s
    ]
    return make_df(spark, rows, "store_cells")


def test_every_cell_is_imported_or_quarantined_once(spark, odd_dir, warehouse):
    cells = read_input(spark, odd_dir, "store_cells")
    migration.import_cells(warehouse, cells, T0)
    first_snapshot = warehouse.snapshot()
    quarantined_df = first_snapshot.read(UNREADABLE_CELLS)
    assert (
        read_imported(first_snapshot).count() + quarantined_df.count() == cells.count()
    )
    assert quarantined_df.select("reason").distinct().count() == 4
    migration.import_cells(warehouse, cells, T0)
    assert warehouse.snapshot().version == first_snapshot.version


def test_importing_overlapping_export_adds_only_new_versions(spark, warehouse):
    migration.import_cells(warehouse, make_cell_versions(spark, 0, 1), T0)
    migration.import_cells(warehouse, make_cell_versions(spark, 1, 2), T0)
    imported_df = read_imported(warehouse.snapshot())
    assert to_multiset(imported_df, "user_id", "time_s", "spend") == {
        ("a#b", 5, Decimal("150.30")): 3
    }


def test_imported_history_is_served_up_to_cutover_and_optionally_survives_full_refresh(
    spark, warehouse
):
    cell_specs = [
        (-3_000, "dcflist", "1.5"),
        (-3_600, "dcfbhour", "1.5"),
        (-3_000, "dcfbhour", "2"),
    ]
    cell_specs += [(1_800, "dcflist", "99.99"), (0, "dcfbhour", "99.99")]
    cells = [
        (f"u2#{T0 + offset}", family, WRITTEN_AT, value)
        for offset, family, value in cell_specs
    ]
    migration.import_cells(
        warehouse, make_df(spark, cells, "store_cells"), cut_over_s=T0
    )
    events = make_df(spark, GOLDEN_EVENTS, "spend_events")
    runs = make_df(spark, GOLDEN_RUNS, "batch_runs")
    batches.full_refresh(warehouse, events, runs, keep_imported=True)
    snapshot = warehouse.snapshot()
    series = serving.get_user_series(snapshot, LEDGER, "u2", T0 - 3_600, T0 + 3_600)
    assert series.collect() == [
        (T0 - 3_000, Decimal("1.50")),
        (T0 + 1_800, Decimal("99.99")),
    ]
    assert series.dtypes[1] == ("spend", "decimal(18,2)")
    for lower, upper, total in [
        (-3_600, 1, "103.49"),
        (-3_600, -3_599, "3.50"),
        (-3_599, 0, "0"),
    ]:
        assert serving.range_sum(
            snapshot, "u2", T0 + lower, T0 + upper
        ).first().total == Decimal(total)
    lookups = [
        (n, family, "u2", T0 + offset)
        for n, (offset, family, _) in enumerate(cell_specs)
    ] + [(9, "x", "u2", T0)]
    result_df = serving.point_lookups(snapshot, make_df(spark, lookups, "key_lookups"))
    expected = [
        (n, None if row[0] < 0 else 1, Decimal(row[2]))
        for n, row in enumerate(cell_specs)
    ]
    assert to_multiset(result_df, "lookup_id", "batch_id", "spend") == to_multiset(
        expected
    )

    batches.full_refresh(warehouse, events, runs)
    assert read_imported(warehouse.snapshot()).isEmpty()


def test_finished_batches_are_exported_exactly_once_after_crash(
    spark, tmp_path, warehouse, crash
):
    events = make_df(spark, GOLDEN_EVENTS, "spend_events")
    export_dir = tmp_path / "exports"
    first_batch, second_batch = batches.collect_scheduled_batches(
        make_df(spark, GOLDEN_RUNS, "batch_runs")
    )

    def export_and_count_by_batch() -> dict:
        cells = migration.read_cells(
            spark, migration.export_new_batches(warehouse, str(export_dir))
        )
        return dict(cells.groupBy("batch_id").count().collect())

    batches.load_batches(warehouse, events, [second_batch])
    batches.start_batches(warehouse, events, [first_batch])
    assert export_and_count_by_batch() == {2: 8}
    first_export_contents = read_file_contents(export_dir)
    batches.finish_batches(warehouse)
    with crash():
        export_and_count_by_batch()
    assert [export_and_count_by_batch(), export_and_count_by_batch()] == [{1: 10}, {}]
    assert read_file_contents(export_dir / "export-00000001") == first_export_contents


def test_row_key_is_never_split_across_key_ranges(spark):
    cells = make_df(spark, [(key,) for key in "abbbbbcd"], "row_key string")
    assert to_multiset(compute_key_ranges(cells, 4)) == to_multiset(
        [(0, "a", "b", 6), (3, "c", "d", 2)]
    )


def test_exported_cells_round_trip_and_are_sorted_by_row_key(spark, odd_dir, tmp_path):
    datasets = read_datasets(saved_tables(spark, odd_dir, *DATASETS)).filter(
        "user_id != ''"
    )
    cells = migration.export_cells(datasets, str(tmp_path / "cells"))
    columns = ("dataset", "user_id", "time_s", "spend", "batch_id")
    assert to_multiset(parse_valid_cells(cells), *columns) == to_multiset(
        datasets, *columns
    )
    files = list(tmp_path.glob("cells/column_family=*/*.parquet"))
    assert len({path.parent for path in files}) == 3
    for path in files:
        keys = [
            key.encode() for key in pq.ParquetFile(path).read()["row_key"].to_pylist()
        ]
        assert keys == sorted(keys)


def test_remove_replays_drops_only_versions_from_later_runs(spark, tmp_path):
    classified_df = migration.remove_replays(
        make_cell_versions(spark, 0, 1, 600, 600.000001, 9_000), str(tmp_path / "first")
    )
    assert to_multiset(classified_df, "verdict") == {("kept",): 3, ("removed",): 2}
    deduplicated_df = classified_df.filter("verdict = 'kept'").drop("verdict")
    assert to_multiset(
        migration.remove_replays(deduplicated_df, str(tmp_path / "second")), "verdict"
    ) == {("kept",): 3}


def test_hourly_correction_is_idempotent(spark, odd_dir):
    cells = read_input(spark, odd_dir, "store_cells").drop("written_at")
    corrections = build_hourly_corrections(cells)
    assert not corrections.isEmpty()
    assert build_hourly_corrections(cells.unionByName(corrections)).isEmpty()
