"""Message routing from topics to subscriptions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendline.functions.times import hour_start
from spendline.operators.schedule import with_drain

_IN_PERIOD_CONDITION = "from_seq <= seq AND (to_seq IS NULL OR seq < to_seq)"


def build_subscription_periods(calls: DataFrame) -> DataFrame:
    """Convert create and delete calls into active subscription periods, ``from_seq <= seq < to_seq``.

    A null ``to_seq`` means the subscription is still active. Calls are applied in ``at_seq``, ``call_id``
    order and are idempotent, so a subscription's periods on a topic never overlap.
    """
    call_window = Window.partitionBy("subscription_id", "topic").orderBy(
        "at_seq", "call_id"
    )
    return (
        calls.filter("call_kind IN ('create', 'delete')")
        .withColumn("_previous", F.lag("call_kind", default="delete").over(call_window))
        .filter("call_kind != _previous")
        .withColumn("to_seq", F.lead("at_seq").over(call_window))
        .filter("call_kind = 'create' AND (to_seq IS NULL OR at_seq < to_seq)")
        .select("subscription_id", "topic", F.col("at_seq").alias("from_seq"), "to_seq")
    )


def route_messages(messages: DataFrame, periods: DataFrame) -> DataFrame:
    """Fan out each message to the subscriptions active on its topic at publish time."""
    return (
        messages.join(periods, "topic")
        .filter(_IN_PERIOD_CONDITION)
        .select("subscription_id", *messages.columns)
    )


def get_subscription_messages(
    messages: DataFrame, calls: DataFrame, subscription_id: str
) -> DataFrame:
    """Return the messages published to a subscription's topics while it was subscribed to them."""
    return route_messages(
        messages,
        build_subscription_periods(
            calls.filter(F.col("subscription_id") == subscription_id)
        ),
    )


def count_topic_deliveries(messages: DataFrame, periods: DataFrame) -> DataFrame:
    """Count published messages, queued copies and messages with no subscribers, per topic and hour.

    Avoids fan-out by joining each message to its topic's subscriber count at publish time.
    """
    topic_window = Window.partitionBy("_topic").orderBy("from_seq")
    subscriber_counts = (
        periods.selectExpr(
            "topic AS _topic", "stack(2, from_seq, 1, to_seq, -1) AS (from_seq, joined)"
        )
        .filter("from_seq IS NOT NULL")
        .groupBy("_topic", "from_seq")
        .agg(F.sum("joined").alias("joined"))
        .withColumns(
            {
                "to_seq": F.lead("from_seq").over(topic_window),
                "subscribers": F.sum("joined").over(topic_window),
            }
        )
    )
    copies = F.coalesce("subscribers", F.lit(0))
    return (
        messages.join(
            subscriber_counts,
            F.expr(f"topic = _topic AND {_IN_PERIOD_CONDITION}"),
            "left",
        )
        .groupBy("topic", hour_start("published_s").alias("hour_s"))
        .agg(
            F.count("*").alias("published"),
            F.sum(copies).alias("copies"),
            F.count_if(copies == 0).alias("dropped"),
        )
    )


def get_queued_copies(
    messages: DataFrame, periods: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return each drained message copy with its scheduled run, replacing the payload with its size."""
    message_sizes = messages.select(
        "seq",
        "topic",
        "published_s",
        F.length("payload").cast("bigint").alias("payload_bytes"),
    )
    return route_messages(with_drain(message_sizes, runs), periods)


def compute_backlogs(copies: DataFrame) -> DataFrame:
    """Compute the size and age of each subscription's backlog at each drain."""
    return copies.groupBy("subscription_id", "batch_id").agg(
        F.count("*").alias("messages"),
        F.sum("payload_bytes").alias("payload_bytes"),
        (F.max("drained_s") - F.min("published_s")).alias("longest_wait_s"),
    )


def compute_losses_by_queue_limit(backlog: DataFrame) -> DataFrame:
    """Compute each subscription's message loss if a full queue dropped new messages until its next drain.

    Each power of two is evaluated as the queue limit, up to the first that drops no messages.
    """
    dropped = F.greatest(F.col("messages") - F.col("queue_limit"), F.lit(0))
    return (
        backlog.withColumn(
            "peak", F.max("messages").over(Window.partitionBy("subscription_id"))
        )
        .withColumn(
            "queue_limit",
            F.expr(
                "explode(transform(sequence(0, 62), power -> shiftleft(1L, power)))"
            ),
        )
        .filter("queue_limit < 2 * peak")
        .groupBy("subscription_id", "queue_limit")
        .agg(
            F.count_if(dropped > 0).alias("overflowing_drains"),
            F.sum(dropped).alias("dropped"),
            (F.sum(dropped) / F.sum("messages")).alias("dropped_share"),
        )
    )
