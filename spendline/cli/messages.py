"""Commands that move messages between topics, queues and staging."""

from argparse import Namespace

from pyspark.sql import SparkSession

from spendline.cli.arguments import command, read, stream
from spendline.jobs import messaging
from spendline.operators.routing import route_messages, build_subscription_periods
from spendline.sources.topics import write_queues
from spendline.streaming import consumers


@command("--events", "--into", "--topic")
def publish(spark: SparkSession, args: Namespace) -> None:
    """Append one JSON message per event to <into>/topics and quarantine events with nulls in <into>/set_aside."""
    events_df = read(spark, args, "events")
    messaging.publish_transactions(
        events_df, f"{args.into}/topics", f"{args.into}/set_aside", args.topic
    )


@command("--messages", "--calls", "--output")
def route(spark: SparkSession, args: Namespace) -> None:
    """Route the full message log to per-subscription queues."""
    periods_df = build_subscription_periods(read(spark, args, "calls"))
    write_queues(route_messages(read(spark, args, "messages"), periods_df), args.output)


@command("--messages", "--calls", "--subscription", "--into", "--max-bytes")
def drain(spark: SparkSession, args: Namespace) -> None:
    """Consume the messages a subscription received since its last drain."""
    consumers.drain(
        stream(spark, args, "messages"),
        read(spark, args, "calls"),
        args.subscription,
        args.into,
    )


@command("--messages", "--staging", "--topic", "--json-lines")
def stage(spark: SparkSession, args: Namespace) -> None:
    """Stage the spend topic as CSV files, replacing the previously staged data."""
    print(
        messaging.stage_messages(
            read(spark, args, "messages"), args.staging, args.topic
        )
    )


@command("--messages", "--calls", "--subscription", "--staging")
def stage_pending(spark: SparkSession, args: Namespace) -> None:
    """Stage the messages a subscription received since its last staging run, replacing the previously staged data."""
    messages_df = read(spark, args, "messages")
    calls_df = read(spark, args, "calls")
    print(
        messaging.stage_pending(messages_df, calls_df, args.subscription, args.staging)
    )
