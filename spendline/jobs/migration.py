"""Data migration between the warehouse tables and a wide-column serving store."""

from contextlib import nullcontext
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendline.functions.times import HOUR
from spendline.jobs.batches import read_batch_rows, get_recorded_batches
from spendline.operators.cells import (
    FAMILY_DATASETS,
    encode_cells,
    filter_by_dataset,
    mark_replays,
    parse_cells,
    parse_valid_cells,
)
from spendline.operators.frames import (
    held_on_disk,
    repartition_by_range,
    run_concurrently,
    estimate_partitions,
    union_all,
)
from spendline.sources.datasets import to_dataset_schema
from spendline.sources.files import VersionedFolder, escape_glob_path
from spendline.sources.tables import DATASETS, IMPORTED, UNREADABLE_CELLS
from spendline.sources.warehouse import WarehouseTransaction, Table, Warehouse

RUN_LENGTH_S = 600


def import_cells(warehouse: Warehouse, cells: DataFrame, cut_over_s: int) -> None:
    """Import exported cells into typed ledger, hourly and totals tables, and quarantine unparseable cells.

    All cell versions are retained. Previously imported versions are skipped, so exports may repeat or overlap.
    Queries use imported rows before ``cut_over_s`` and batch rows from then on, which avoids double counting
    transactions present in both. The cutover must be on an hour boundary because hourly sums cannot be split.
    """
    if cut_over_s % HOUR:
        raise ValueError(f"the cut-over must be a full hour, not {cut_over_s}")
    with warehouse.change() as draft:
        draft.progress["cut_over_s"] = cut_over_s
        tasks = [
            partial(
                _append_new_rows,
                draft,
                UNREADABLE_CELLS,
                parse_cells(cells).filter("reason IS NOT NULL"),
            )
        ]
        for dataset, table in IMPORTED.items():
            rows = parse_valid_cells(
                filter_by_dataset(cells, dataset.name)
            ).withColumnRenamed("time_s", table.time)
            tasks.append(partial(_append_new_rows, draft, table, rows))
        run_concurrently(warehouse.spark, *tasks)


def _append_new_rows(
    draft: WarehouseTransaction, table: Table, rows: DataFrame
) -> None:
    """Append the rows whose cell version is not already in the table.

    A large append to a sorted table counts and samples its rows first, so they are persisted to avoid reparsing.
    """
    join_keys = [
        name
        for name in ("column_family", "row_key", "written_at")
        if name in table.schema.names
    ]
    new_rows = table.conform(rows.join(draft.read(table), join_keys, "left_anti"))
    with (
        held_on_disk(new_rows)
        if table.order and estimate_partitions(new_rows)
        else nullcontext()
    ):
        draft.append(table, new_rows)


def export_cells(datasets: DataFrame, output_dir: str) -> DataFrame:
    """Write cells for bulk loading to a new directory, partitioned by column family, and read them back.

    Each file is sorted by row key and covers its own key range.
    """
    cells = encode_cells(datasets)

    def write_family(family: str) -> None:
        partitioned = repartition_by_range(
            cells.filter(F.col("column_family") == family).drop("column_family"),
            "row_key",
        )
        partitioned.sortWithinPartitions("row_key").write.parquet(
            f"{output_dir}/column_family={family}"
        )

    run_concurrently(
        cells.sparkSession,
        *(partial(write_family, family) for family in FAMILY_DATASETS),
    )
    return read_cells(cells.sparkSession, output_dir)


def read_cells(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the cells from an export directory."""
    reader = spark.read.schema(
        "row_key string, column_family string, batch_id bigint, cell_value string"
    )
    return reader.parquet(escape_glob_path(export_dir)).select(
        "row_key", "column_family", "batch_id", "cell_value"
    )


def export_new_batches(warehouse: Warehouse, exports_dir: str) -> str:
    """Incrementally export finished batches to the next ``export-<n>`` directory and return its path.

    Cell versions are additive in the store, so each batch is exported once, even if later replayed or backfilled.
    An export is committed atomically with its batch IDs, so the next run picks up all batches from a failed one.
    After resetting the tables, clear the store and export to a new directory.
    """
    snapshot = warehouse.snapshot()
    exports = VersionedFolder(warehouse.spark, exports_dir, "export")
    with exports.add() as (output_dir, progress):
        exported_ids = set(progress.get("batches", []))
        new_ids = {
            batch.batch_id for batch in get_recorded_batches(snapshot, finished=True)
        } - exported_ids
        export_cells(
            union_all(
                to_dataset_schema(read_batch_rows(snapshot, t, new_ids), t.name, t.time)
                for t in DATASETS
            ),
            output_dir,
        )
        progress["batches"] = sorted(exported_ids | new_ids)
    return exports.last()


def remove_replays(
    cells: DataFrame, output_dir: str, run_length_s: int = RUN_LENGTH_S
) -> DataFrame:
    """Separate the original transaction cells from duplicates written by a rerun.

    They are written to the ``verdict=kept`` and ``verdict=removed`` partitions of a new directory and read back.
    """
    marked = mark_replays(filter_by_dataset(cells, "ledger"), run_length_s)
    classified = marked.select(
        *cells.columns, F.expr("IF(replayed, 'removed', 'kept') AS verdict")
    )
    classified.write.partitionBy("verdict").parquet(output_dir)
    return cells.sparkSession.read.schema(classified.schema).parquet(
        escape_glob_path(output_dir)
    )
