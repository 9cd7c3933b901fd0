"""Queue producer and consumer jobs: publish transactions as messages and stage messages as CSV."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendline.operators.frames import cached, run_concurrently
from spendline.operators.ledger import filter_complete_rows, filter_incomplete_rows
from spendline.operators.messages import (
    SPEND_TOPIC,
    decode_for_storage,
    encode_messages,
    filter_topic,
)
from spendline.operators.routing import get_subscription_messages
from spendline.sources.staging import get_staging_versions, write_csv_files
from spendline.sources.topics import topic_inbox


def publish_transactions(
    events: DataFrame, topics_dir: str, quarantine_dir: str, topic: str = SPEND_TOPIC
) -> None:
    """Publish one JSON message per transaction to the topic directory. Append rows with nulls to ``quarantine_dir``."""
    spark = events.sparkSession
    payloads = encode_messages(filter_complete_rows(events), topic).select("payload")
    run_concurrently(
        spark,
        lambda: topic_inbox(spark, topics_dir, topic).deliver(payloads),
        lambda: filter_incomplete_rows(events)
        .hint("rebalance")
        .write.parquet(quarantine_dir, mode="append"),
    )


def stage_messages(
    messages: DataFrame, staging_dir: str, topic: str = SPEND_TOPIC
) -> str:
    """Stage a topic's valid messages as CSV, replacing the previous version, and return the output directory.

    Invalid messages and their payloads are written as Parquet under ``_invalid``, next to the CSV files.
    """
    versions = get_staging_versions(messages.sparkSession, staging_dir)
    with versions.add() as (output_dir, _):
        _write_staging(filter_topic(messages, topic), output_dir)
    return versions.last()


def stage_pending(
    messages: DataFrame, calls: DataFrame, subscription_id: str, staging_dir: str
) -> str:
    """Like ``stage_messages``, but stage only the messages a subscription received since its last run, if any.

    Messages must reach the log in ``seq`` order. The last consumed offset is committed with the staged files, so
    a failure neither loses nor duplicates messages, and earlier messages are skipped at the scan.
    """
    versions = get_staging_versions(messages.sparkSession, staging_dir)
    with versions.add() as (output_dir, progress):
        offsets = progress.setdefault("taken_to_seq", {})
        pending = (
            messages.filter(F.col("seq") > offsets[subscription_id])
            if subscription_id in offsets
            else messages
        )
        _write_staging(
            get_subscription_messages(pending, calls, subscription_id), output_dir
        )
        if (last_seq := pending.agg(F.max("seq")).first()[0]) is not None:
            offsets[subscription_id] = last_seq
    return versions.last()


def _write_staging(messages: DataFrame, output_dir: str) -> None:
    with cached(decode_for_storage(messages)) as decoded:
        write_csv_files(decoded.filter("valid"), output_dir)
        invalid = decoded.filter("NOT valid").select(*messages.columns, "reason")
        invalid.hint("rebalance").write.parquet(f"{output_dir}/_invalid/messages")
