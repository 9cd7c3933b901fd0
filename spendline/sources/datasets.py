"""Shared access to the ledger, hourly and totals datasets."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendline.functions.numbers import MONEY_SUM
from spendline.functions.times import hour_start
from spendline.operators.frames import union_all
from spendline.sources.tables import DATASETS, HOURLY, IMPORTED
from spendline.sources.warehouse import (
    WarehouseTransaction,
    Snapshot,
    Table,
    days_between,
)


def to_dataset_schema(df: DataFrame, dataset: str, time_col: str) -> DataFrame:
    """Convert to the shared schema: add a ``dataset`` label, cast ``spend`` and rename ``time_col`` to ``time_s``."""
    labelled = df.withColumns(
        {"dataset": F.lit(dataset), "spend": F.col("spend").cast(MONEY_SUM)}
    )
    return labelled.withColumnRenamed(time_col, "time_s")


def read_datasets(snapshot: Snapshot) -> DataFrame:
    """Return the union of the ledger, hourly and totals tables."""
    return union_all(
        to_dataset_schema(snapshot.read(table), table.name, table.time)
        for table in DATASETS
    )


def read_imported(snapshot: Snapshot) -> DataFrame:
    """Return the union of the three imported tables."""
    return union_all(
        to_dataset_schema(snapshot.read(IMPORTED[table]), table.name, table.time)
        for table in DATASETS
    )


def list_history_days(snapshot: Snapshot, table: Table) -> set[str]:
    """Return a dataset's day partitions, including imported ones."""
    return snapshot.partitions(table) | snapshot.partitions(IMPORTED[table])


def read_raw_days(snapshot: Snapshot, table: Table, days: Collection[str]) -> DataFrame:
    """Read day partitions, using imported rows (null ``batch_id``) before the cut-over and native rows from then on."""
    df = snapshot.read(table, days)
    cut_over_s = snapshot.progress.get("cut_over_s")
    if cut_over_s is not None:
        before_cut_over = F.col(table.time) < cut_over_s
        imported = snapshot.read(IMPORTED[table], days).filter(before_cut_over)
        df = df.filter(~before_cut_over).unionByName(imported, allowMissingColumns=True)
    return df.select(*table.schema.names, "day")


def read_days(snapshot: Snapshot, table: Table, days: Collection[str]) -> DataFrame:
    """Read like ``read_raw_days``, but truncate imported hourly timestamps to the hour for range queries."""
    df = read_raw_days(snapshot, table, days)
    needs_alignment = table == HOURLY and snapshot.folders_of(IMPORTED[table])
    return df.withColumn("hour_s", hour_start("hour_s")) if needs_alignment else df


def read_history(snapshot: Snapshot, table: Table, from_s: int, to_s: int) -> DataFrame:
    """Read a dataset's rows with ``from_s <= time < to_s``, including imported rows."""
    df = read_days(
        snapshot, table, days_between(list_history_days(snapshot, table), from_s, to_s)
    )
    return df.filter((F.col(table.time) >= from_s) & (F.col(table.time) < to_s)).drop(
        "day"
    )


def claim_datasets(txn: WarehouseTransaction, writer: str) -> None:
    """Register ``writer`` as the sole writer of the three tables, raising ``ValueError`` if another owns them.

    Batch jobs and the ingest stream both tag their rows with ``batch_id``, so replaying a batch would
    delete rows written by the stream.
    """
    owner = txn.progress.setdefault("fed_by", writer)
    if owner != writer:
        raise ValueError(
            f"{txn.warehouse.root.path} is fed by {owner}; give {writer} another folder"
        )
