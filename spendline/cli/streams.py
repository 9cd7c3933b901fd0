"""Commands that run streaming queries over files arriving in a directory."""

from argparse import Namespace

from pyspark.sql import SparkSession

from spendline.cli.arguments import command, read, stream
from spendline.models.gaps import configured_scales
from spendline.sources.warehouse import Warehouse
from spendline.streaming import alerts, rollups, serving
from spendline.streaming.ingest import ingest_messages
from spendline.streaming.runner import await_all


@command("--messages", "--tables", "--every", "--max-bytes", "--topic", "--json-lines")
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Stream the spend topic into the ledger, the hourly sums and lifetime totals."""
    await_all(
        ingest_messages(
            stream(spark, args, "messages"),
            Warehouse(spark, args.tables),
            args.every,
            args.topic,
        )
    )


@command("rollup", "--events", "--tables", "--every", "--max-bytes")
def keep(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the given rollup table from an event stream."""
    start_query = {
        "hourly_spend": rollups.keep_hourly_spend,
        "sliding_spend": rollups.keep_sliding_spend,
        "user_totals": rollups.keep_user_totals,
        "hourly_amounts": rollups.keep_hourly_amounts,
    }[args.rollup]
    await_all(
        start_query(
            stream(spark, args, "events"), Warehouse(spark, args.tables), args.every
        )
    )


@command("--events", "--into", "--every", "--wait")
def close_hours(spark: SparkSession, args: Namespace) -> None:
    """Publish each user-hour once, after waiting for late-arriving events."""
    await_all(
        *rollups.publish_closed_hours(
            stream(spark, args, "events"), args.into, args.every, args.wait
        )
    )


@command("--events", "--settings", "--tables", "--every")
def watch(spark: SparkSession, args: Namespace) -> None:
    """Raise inactivity alerts for configured users with no incoming events."""
    events_df = stream(spark, args, "events")
    scales = configured_scales(read(spark, args, "settings"))
    await_all(
        alerts.watch_silent_users(
            events_df, Warehouse(spark, args.tables), scales, args.every
        )
    )


@command(
    "live_endpoint", "--requests", "--tables", "--responses", "--every", "--max-bytes"
)
def respond(spark: SparkSession, args: Namespace) -> None:
    """Process one endpoint's request stream with exactly-once semantics."""
    start_query = {"sum": serving.answer_sums, "dashboard": serving.answer_dashboards}[
        args.live_endpoint
    ]
    response_warehouse = Warehouse(spark, args.responses)
    source_warehouse = Warehouse(spark, args.tables)
    await_all(
        start_query(
            stream(spark, args, "requests"),
            response_warehouse,
            source_warehouse,
            args.every,
        )
    )
