"""Plans for publishing, decoding and routing messages."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendline.jobs.messaging import publish_transactions
from spendline.operators import messages, routing
from spendline.operators.frames import run_concurrently, repartition_small_scan
from spendline.operators.ledger import TRANSACTION_COLUMNS
from spendline.plans.common import read_messages
from spendline.plans.common_sql import COPIES_CTE, DOCUMENTS_CTE, DRAINS_CTE, hour_sql
from spendline.sources.files import create_scratch_folder
from spendline.sources.inputs import read_input
from spendline.sources.topics import read_published, read_queues, write_queues
from spendline.streaming.consumers import drain, read_consumed
from spendline.streaming.replay import replay


def _read_messages_and_periods(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    calls = read_input(spark, data_dir, "subscription_calls")
    return read_input(
        spark, data_dir, "topic_messages"
    ), routing.build_subscription_periods(calls)


def publish_spend_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every complete event to the spend topic and read back each message with its decoded values."""
    root = create_scratch_folder(spark, "topics")
    publish_transactions(
        read_input(spark, data_dir, "spend_events"),
        f"{root}/topics",
        f"{root}/set_aside",
    )
    return read_published(spark, f"{root}/topics", messages.SPEND_TOPIC)


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode messages from all topics into transactions, with a rejection reason for each invalid message."""
    return messages.decode_messages(read_messages(spark, data_dir)).select(
        "seq", "valid", *TRANSACTION_COLUMNS, "reason"
    )


def payload_layout_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each topic's ordered payload field names and when they appeared, to detect publisher schema drift."""
    return messages.profile_payload_layouts(read_messages(spark, data_dir))


PAYLOAD_LAYOUT_PROFILE_SQL = f"""
WITH {DOCUMENTS_CTE}
SELECT topic, document IS NOT NULL AS is_object, coalesce(array_to_string(json_keys(document), ','), '') AS field_names,
       count(*) AS messages, min(published_s) AS first_published_s, max(published_s) AS last_published_s
FROM documents GROUP BY ALL"""


def route_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every subscription's queue and return each queued message with its payload size."""
    queues_dir = f"{create_scratch_folder(spark, 'queues')}/queues"
    message_log, periods = _read_messages_and_periods(spark, data_dir)
    write_queues(
        routing.route_messages(repartition_small_scan(message_log), periods), queues_dir
    )
    queued = read_queues(spark, queues_dir)
    return queued.selectExpr(
        "subscription_id", "seq", "topic", "bigint(length(payload)) AS payload_bytes"
    )


ROUTE_MESSAGES_SQL = f"WITH {COPIES_CTE} SELECT * EXCLUDE published_s FROM copies"


def drain_subscriptions(
    spark: SparkSession, data_dir: str, eager: str = "aggregator"
) -> DataFrame:
    """Replay the message log to independent consumers and summarize consumption per subscription and topic.

    The ``eager`` subscription is drained after every replayed chunk; the others are drained only at the end.
    """
    consumers_dir = create_scratch_folder(spark, "consumers")
    message_log, periods = _read_messages_and_periods(spark, data_dir)
    calls = read_input(spark, data_dir, "subscription_calls")
    for stream in replay(message_log, "seq"):
        drain(stream, calls, eager, consumers_dir)
    deferred_ids = {
        row.subscription_id
        for row in periods.select("subscription_id").distinct().collect()
    } - {eager}
    run_concurrently(
        spark,
        *(
            partial(drain, stream, calls, subscription_id, consumers_dir)
            for subscription_id in deferred_ids
        ),
    )
    return (
        read_consumed(spark, [eager, *deferred_ids], consumers_dir)
        .groupBy("subscription_id", "topic")
        .agg(
            F.count("*").alias("messages"),
            F.sum(F.length("payload")).alias("payload_bytes"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )


DRAIN_SUBSCRIPTIONS_SQL = f"""
WITH {COPIES_CTE}
SELECT subscription_id, topic, count(*) AS messages, sum(payload_bytes)::BIGINT AS payload_bytes,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM copies GROUP BY ALL"""


def topic_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count published messages, queued copies and messages with no subscriber, per topic and hour."""
    return routing.count_topic_deliveries(*_read_messages_and_periods(spark, data_dir))


TOPIC_DELIVERY_REPORT_SQL = f"""
WITH {COPIES_CTE}
SELECT topic, {hour_sql("published_s")} AS hour_s, count(DISTINCT seq) AS published, count(subscription_id) AS copies,
       count(*) - count(subscription_id) AS dropped
FROM topic_messages LEFT JOIN copies USING (seq, topic, published_s) GROUP BY ALL"""


def subscription_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report backlog size and age per subscription and scheduled drain, for tuning queue limits and drain frequency."""
    runs = read_input(spark, data_dir, "batch_runs")
    return routing.compute_backlogs(
        routing.get_queued_copies(*_read_messages_and_periods(spark, data_dir), runs)
    )


SUBSCRIPTION_BACKLOG_SQL = f"""
WITH {COPIES_CTE}, {DRAINS_CTE}
SELECT subscription_id, batch_id, count(*) AS messages, sum(payload_bytes)::BIGINT AS payload_bytes,
       max(drained_s - published_s) AS longest_wait_s
FROM copies JOIN drains USING (seq) JOIN batch_runs USING (batch_id) GROUP BY ALL"""


def queue_limit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages each subscription would have dropped at each candidate queue size limit."""
    return routing.compute_losses_by_queue_limit(subscription_backlog(spark, data_dir))


QUEUE_LIMIT_REPORT_SQL = f"""
SELECT subscription_id, 1::BIGINT << power AS queue_limit,
       count(*) FILTER (messages > queue_limit) AS overflowing_drains,
       sum(greatest(messages - queue_limit, 0))::BIGINT AS dropped, dropped / sum(messages) AS dropped_share
FROM ({SUBSCRIPTION_BACKLOG_SQL}), range(62) powers(power)
GROUP BY subscription_id, power HAVING queue_limit < 2 * max(messages)"""
