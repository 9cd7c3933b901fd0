"""Streaming ingestion. No batch window applies, so late messages are never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendline.functions.numbers import money_sum
from spendline.operators.frames import cached, run_concurrently, repartition_small_scan
from spendline.operators.messages import SPEND_TOPIC, decode_for_storage, filter_topic
from spendline.operators.rollups import aggregate_hourly
from spendline.sources.datasets import claim_datasets
from spendline.sources.tables import HOURLY, INVALID_MESSAGES, LEDGER, LIFETIME_TOTALS
from spendline.sources.warehouse import WarehouseTransaction, Snapshot, Warehouse
from spendline.streaming.runner import start_foreach_batch


def ingest_messages(
    messages: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    topic: str = SPEND_TOPIC,
) -> StreamingQuery:
    """Decode a topic's messages, append them to the ledger, and upsert each user's hourly and lifetime totals.

    ``batch_id`` is the micro-batch ID in ledger rows and null in hourly rows. A lifetime total is timestamped
    with the publish time of the user's latest message. Invalid messages are quarantined.
    """
    return start_foreach_batch(
        filter_topic(messages, topic), warehouse, "ingest", _ingest_micro_batch, every
    )


def get_last_ingested_s(snapshot: Snapshot) -> int | None:
    """Return the publish time of the latest message processed by the ingest stream as of this snapshot."""
    return snapshot.progress.get("ingested_to_s")


def _ingest_micro_batch(
    draft: WarehouseTransaction, messages: DataFrame, micro_batch: int
) -> None:
    claim_datasets(draft, "the ingest stream")
    with cached(decode_for_storage(repartition_small_scan(messages))) as decoded_df:
        batch_df = decoded_df.withColumn("batch_id", F.lit(micro_batch))
        valid_df = batch_df.filter("valid")
        hourly_df = aggregate_hourly(valid_df).withColumn("batch_id", F.lit(None))
        totals_df = valid_df.groupBy("user_id").agg(
            F.max("published_s").alias("as_of_s"), money_sum("spend").alias("spend")
        )
        *_, last_ingested_s = run_concurrently(
            draft.warehouse.spark,
            lambda: draft.append(LEDGER, valid_df),
            lambda: draft.append(INVALID_MESSAGES, batch_df.filter("NOT valid")),
            lambda: draft.upsert(HOURLY, hourly_df),
            lambda: draft.upsert(LIFETIME_TOTALS, totals_df),
            lambda: decoded_df.agg(
                F.greatest(F.max("published_s"), F.lit(get_last_ingested_s(draft)))
            ).first()[0],
        )
    draft.progress["ingested_to_s"] = last_ingested_s
