"""Commands that inspect, repair and migrate warehouse tables."""

from argparse import Namespace

from pyspark.sql import SparkSession

from spendline.cli.arguments import command, get_now_s, read
from spendline.jobs import batches, maintenance, migration, reports
from spendline.sources.datasets import read_datasets
from spendline.sources.tables import BY_NAME
from spendline.sources.warehouse import Warehouse


@command("--tables")
def status(spark: SparkSession, args: Namespace) -> None:
    """Print the existing tables and the progress of the batch and streaming jobs that write them."""
    snapshot = Warehouse(spark, args.tables).snapshot()
    print("version:", snapshot.version)
    print("tables:", *sorted(snapshot.folders))
    print(
        "batches finished:", len(batches.get_recorded_batches(snapshot, finished=True))
    )
    print(
        "batches unfinished:",
        len(batches.get_recorded_batches(snapshot, finished=False)),
    )
    for name, progress in snapshot.progress.get("streams", {}).items():
        print(f"stream {name}: at micro-batch {progress['micro_batch']}")


@command("--tables")
def check(spark: SparkSession, args: Namespace) -> None:
    """Reconcile the ledger, hourly sums and totals for every finished batch and user, failing on any mismatch."""
    snapshot = Warehouse(spark, args.tables).snapshot()
    is_finished = batches.in_batches(
        batch.batch_id
        for batch in batches.get_recorded_batches(snapshot, finished=True)
    )
    mismatch_count = (
        maintenance.find_batch_mismatches(snapshot).filter(is_finished).count()
    )
    if mismatch_count:
        raise SystemExit(
            f"spendline: the tables disagree for {mismatch_count} pairs of batch and user"
        )


@command("--events", "--runs", "--tables")
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the transactions that batch windows dropped."""
    added_df = maintenance.backfill(
        Warehouse(spark, args.tables),
        read(spark, args, "events"),
        read(spark, args, "runs"),
    )
    print("rows recovered:", added_df.count())


@command("--tables")
def merge_hours(spark: SparkSession, args: Namespace) -> None:
    """Merge new ledger batches into the table with one row per user and hour."""
    print(
        "batches merged:", len(maintenance.merge_batches(Warehouse(spark, args.tables)))
    )


@command("--tables", "--now", "--keep-days")
def expire(spark: SparkSession, args: Namespace) -> None:
    """Remove days past the retention period from the ledger. Hourly sums and totals are retained."""
    cutoff_s = maintenance.expire_transactions(
        Warehouse(spark, args.tables), get_now_s(args), args.keep_days
    )
    print("transactions kept from:", cutoff_s)


@command("--tables")
def summarize(spark: SparkSession, args: Namespace) -> None:
    """Write mergeable sketches for new or changed batches."""
    print(
        "batches summarized:",
        len(reports.summarize_batches(Warehouse(spark, args.tables))),
    )


@command("--tables")
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact partitions written by multiple runs into a few sorted files, in every warehouse table."""
    warehouse = Warehouse(spark, args.tables)
    for table in BY_NAME.values():
        if compacted_partitions := maintenance.compact(warehouse, table):
            print(
                f"{table.name} {table.partition_name}s compacted:",
                len(compacted_partitions),
            )


@command("--tables", "--keep")
def superseded(spark: SparkSession, args: Namespace) -> None:
    """List the directories referenced only by old table versions. Nothing is deleted."""
    for folder in Warehouse(spark, args.tables).superseded_folders(args.keep):
        print(folder)


@command("--cells", "--output", "--run-length")
def remove_replays(spark: SparkSession, args: Namespace) -> None:
    """Split an export's transactions into retained rows and duplicates written by reruns."""
    migration.remove_replays(read(spark, args, "cells"), args.output, args.run_length)


@command("--cells", "--tables", "--cut-over")
def import_cells(spark: SparkSession, args: Namespace) -> None:
    """Import a wide-column store export into the historical data used to serve queries."""
    migration.import_cells(
        Warehouse(spark, args.tables), read(spark, args, "cells"), args.cut_over
    )


@command("--tables", "--output")
def export_cells(spark: SparkSession, args: Namespace) -> None:
    """Export the warehouse tables as sorted cells for bulk loading into the wide-column store."""
    migration.export_cells(
        read_datasets(Warehouse(spark, args.tables).snapshot()), args.output
    )


@command("--tables", "--into")
def export_new(spark: SparkSession, args: Namespace) -> None:
    """Incrementally export cells for batches finished since the last export to the target directory."""
    print(migration.export_new_batches(Warehouse(spark, args.tables), args.into))
