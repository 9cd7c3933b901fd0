"""Commands that load batches into the ledger, hourly and totals tables."""

from argparse import Namespace

from pyspark.sql import SparkSession

from spendline.cli.arguments import (
    bounds,
    command,
    read_due_runs,
    get_now_s,
    read,
    stream,
)
from spendline.functions.times import HOUR
from spendline.jobs import batches
from spendline.sources.warehouse import Warehouse
from spendline.streaming.consumers import drain_into_batch

_FROM_A_TOPIC = ("--messages", "--topic", "--json-lines", "--tables", "--now")


@command(*_FROM_A_TOPIC, "--batch-id", "--from", "--to", "--published-after")
def process_batch(spark: SparkSession, args: Namespace) -> None:
    """Process one batch from the spend topic and write it to the warehouse."""
    batch = batches.Batch(args.batch_id, *bounds(spark, args))
    warehouse = Warehouse(spark, args.tables)
    messages_df = read(spark, args, "messages")
    batches.process_batch(
        warehouse, messages_df, batch, args.topic, args.published_after
    )


@command(
    "--messages", "--calls", "--subscription", "--tables", "--from", "--to", "--now"
)
def process_pending(spark: SparkSession, args: Namespace) -> None:
    """Process the messages a subscription received since its last drain as a new batch."""
    messages_df = stream(spark, args, "messages")
    calls_df = read(spark, args, "calls")
    drain_into_batch(
        messages_df,
        calls_df,
        args.subscription,
        Warehouse(spark, args.tables),
        *bounds(spark, args)
    )


@command(
    *_FROM_A_TOPIC, "--hours", "--keep-imported", hours=batches.MAIN_WINDOW_S // HOUR
)
def reset_and_load(spark: SparkSession, args: Namespace) -> None:
    """Discard the warehouse tables and load the most recent hours of the spend topic."""
    warehouse = Warehouse(spark, args.tables)
    messages_df = read(spark, args, "messages")
    batches.reset_and_load(
        warehouse,
        messages_df,
        get_now_s(args),
        args.hours * HOUR,
        args.topic,
        args.keep_imported,
    )


@command(*_FROM_A_TOPIC, "--runs")
def run_schedule(spark: SparkSession, args: Namespace) -> None:
    """Run the scheduled batches that are due and have not run yet."""
    messages_df = read(spark, args, "messages")
    runs_df = read(spark, args, "runs")
    completed = batches.run_schedule(
        Warehouse(spark, args.tables), messages_df, runs_df, get_now_s(args), args.topic
    )
    print("batches run:", len(completed))


@command(
    "--staging",
    "--tables",
    "--batch-id",
    "--now",
    "--hours",
    hours=batches.RERUN_WINDOW_S // HOUR,
)
def aggregate_staged(spark: SparkSession, args: Namespace) -> None:
    """Process one batch from staged CSV files without consuming from the queue."""
    warehouse = Warehouse(spark, args.tables)
    batches.aggregate_staging(
        warehouse, args.staging, {args.batch_id: get_now_s(args)}, args.hours * HOUR
    )


@command("--events", "--runs", "--tables", "--now", "--keep-imported")
def full_refresh(spark: SparkSession, args: Namespace) -> None:
    """Discard the warehouse tables and rebuild all batches to date from retained events."""
    warehouse = Warehouse(spark, args.tables)
    events_df = read(spark, args, "events")
    batches.full_refresh(
        warehouse, events_df, read_due_runs(spark, args), args.keep_imported
    )


@command("--tables")
def finish(spark: SparkSession, args: Namespace) -> None:
    """Complete the batches that were interrupted after their ledger write."""
    print(
        "batches finished:", len(batches.finish_batches(Warehouse(spark, args.tables)))
    )
