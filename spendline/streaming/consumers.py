"""Subscriptions as independent consumers of the message log."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from spendline.jobs.batches import add_batch
from spendline.operators.frames import repartition_small_scan, union_all
from spendline.operators.routing import get_subscription_messages
from spendline.sources.topics import QUEUE_SCHEMA, queue_name
from spendline.sources.warehouse import WarehouseTransaction, Warehouse
from spendline.streaming.runner import start_append_stream, start_foreach_batch


def drain(
    messages: DataFrame, calls: DataFrame, subscription_id: str, consumers_dir: str
) -> None:
    """Consume the messages a subscription has received since its last drain, then stop.

    Each subscription has its own checkpoint and output, so a slow consumer does not block the others.
    """
    folder = f"{consumers_dir}/{queue_name(subscription_id)}"
    start_append_stream(
        get_subscription_messages(messages, calls, subscription_id), folder
    ).awaitTermination()


def drain_into_batch(
    messages: DataFrame,
    calls: DataFrame,
    subscription_id: str,
    warehouse: Warehouse,
    from_s: int,
    to_s: int,
) -> None:
    """Load a subscription's pending messages into the warehouse as a new batch, then stop.

    Messages outside ``from_s < timestamp < to_s`` are consumed but not saved. Offsets advance only after
    the batch is committed, so it is safe to retry with the same window after a failure.
    """

    def process_batch(txn: WarehouseTransaction, batch_df: DataFrame, _: int) -> None:
        add_batch(txn, repartition_small_scan(batch_df), from_s, to_s)

    queue = get_subscription_messages(messages, calls, subscription_id)
    start_foreach_batch(
        queue, warehouse, queue_name(subscription_id), process_batch
    ).awaitTermination()


def read_consumed(
    spark: SparkSession, subscription_ids: Iterable[str], consumers_dir: str
) -> DataFrame:
    """Read all messages that ``drain`` has consumed for the given subscriptions."""
    folders = (
        f"{consumers_dir}/{queue_name(subscription_id)}/rows"
        for subscription_id in subscription_ids
    )
    return union_all(
        spark.read.schema(QUEUE_SCHEMA).parquet(folder) for folder in folders
    )
