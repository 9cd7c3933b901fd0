"""Reports on the health of the feed and of the query service."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendline.functions.numbers import (
    LONG_MAX,
    MONEY_SUM,
    money_sum,
    zero_if_null,
    quotient,
)
from spendline.functions.times import DAY, HOUR, WEEK, hour_start
from spendline.operators.frames import repartition_by_key
from spendline.operators.ledger import is_past_deadline
from spendline.operators.percentiles import nearest_rank_percentile, rank_values
from spendline.operators.rollups import transaction_aggregates

CANDIDATE_WAITS_S = (0, 60, 600, HOUR, 2 * HOUR, 6 * HOUR, DAY, WEEK)


def summarize_window_outcomes(classified_events: DataFrame) -> DataFrame:
    """Aggregate events and spend per batch and ``outcome``, so that every drained row is accounted for."""
    return classified_events.groupBy("batch_id", "outcome").agg(
        F.count("*").alias("events"), zero_if_null(money_sum("spend")).alias("spend")
    )


def summarize_delivery_delays(events: DataFrame) -> DataFrame:
    """Compute exact per-batch percentiles of the delay between event time and arrival time.

    Rows with an event time after their arrival are counted as ``ahead`` and excluded from the percentiles.
    """
    is_early = F.col("epoch_s") > F.col("arrived_s")
    delay = F.when(is_early, 0).otherwise(
        F.coalesce(F.try_subtract("arrived_s", "epoch_s"), F.lit(LONG_MAX))
    )
    counts = (
        events.filter("epoch_s IS NOT NULL")
        .groupBy("batch_id", is_early.alias("early"), delay.alias("delay_s"))
        .agg(F.count("*").alias("events"))
    )
    return (
        rank_values(counts, ["batch_id", "early"], "delay_s")
        .withColumn("delay_s", F.when(~F.col("early"), F.col("delay_s")))
        .groupBy("batch_id")
        .agg(
            F.sum("events").alias("events"),
            F.sum(F.expr("IF(early, events, 0)")).alias("ahead"),
            *(
                nearest_rank_percentile("delay_s", percent).alias(f"p{percent}_s")
                for percent in (50, 95, 99)
            ),
            F.max("delay_s").alias("max_s"),
        )
    )


def compute_losses_by_wait(
    transactions: DataFrame, waits_s: Sequence[int] = CANDIDATE_WAITS_S
) -> DataFrame:
    """Compute the events and spend that would be late if each hourly window closed ``wait_s`` after its end.

    Rows with an event time after their arrival are excluded. The rest are pre-aggregated by the longest
    wait they miss, so one table scan covers all waits.
    """
    longest_missed_wait = F.coalesce(
        *(
            F.when(is_past_deadline(wait_s), wait_s)
            for wait_s in sorted(waits_s, reverse=True)
        )
    )
    is_late = F.col("missed_s") >= F.col("wait_s")
    late_events = F.sum(F.when(is_late, F.col("events")).otherwise(0))
    return (
        transactions.filter("epoch_s <= arrived_s")
        .groupBy(longest_missed_wait.alias("missed_s"))
        .agg(*transaction_aggregates())
        .withColumn("wait_s", F.explode(F.lit(list(waits_s)).cast("array<bigint>")))
        .groupBy("wait_s")
        .agg(
            late_events.alias("late_events"),
            (late_events / F.sum("events")).alias("late_share"),
            zero_if_null(money_sum(F.when(is_late, F.col("spend")))).alias(
                "late_spend"
            ),
        )
    )


def same_second_collisions(transactions: DataFrame) -> DataFrame:
    """Find users with multiple transactions in the same second.

    ``repeated_spend`` is the extra spend from duplicate amounts, which may indicate retries.

    Every row is shuffled once, regardless of the number of collisions. Duplicates are counted as they reach their
    task rather than buffered. Batches are counted with ``collect_set``, whose size is bounded by the schedule,
    because a second distinct count would add a shuffle.
    """
    keys = ["user_id", "epoch_s"]
    return (
        repartition_by_key(
            transactions.select(*keys, "batch_id", F.col("spend").alias("amount")),
            *keys,
        )
        .groupBy(*keys, "batch_id", "amount")
        .agg(F.count("*").alias("events"), money_sum("amount").alias("spend"))
        .withColumn("_in_second", F.sum("events").over(Window.partitionBy(keys)))
        .filter("_in_second > 1")
        .groupBy(keys)
        .agg(
            F.sum("events").alias("events"),
            F.count_distinct("amount").alias("amounts"),
            F.size(F.collect_set("batch_id")).cast("bigint").alias("batches"),
            money_sum("spend").alias("spend"),
            (money_sum("spend") - F.sum_distinct("amount"))
            .cast(MONEY_SUM)
            .alias("repeated_spend"),
        )
    )


def amount_histogram(
    ledger: DataFrame, low: int = 20, high: int = 100, width: int = 10
) -> DataFrame:
    """Build a per-batch histogram of amounts with buckets of ``width`` from ``low`` to ``high``, both inclusive.

    Underflow, overflow and empty buckets are included. The edges are fixed, so counts are additive across batches.
    """
    spend = F.col("spend")
    num_buckets = (high - low) // width
    in_range_bucket = F.least(
        quotient((spend - low).cast("bigint"), width) + 1, F.lit(num_buckets)
    )
    bucket = (
        F.when(spend < low, 0)
        .when(spend > high, num_buckets + 1)
        .otherwise(in_range_bucket)
        .cast("int")
    )
    bucket_totals = ledger.groupBy("batch_id", bucket.alias("filled")).agg(
        *transaction_aggregates()
    )
    matches_bucket = F.col("filled") == F.col("bucket")
    events = F.sum(F.when(matches_bucket, F.col("events")).otherwise(0))
    return (
        bucket_totals.withColumn(
            "bucket", F.explode(F.sequence(F.lit(0), F.lit(num_buckets + 1)))
        )
        .groupBy("batch_id", "bucket")
        .agg(
            events.alias("events"),
            zero_if_null(money_sum(F.when(matches_bucket, spend))).alias("spend"),
            (events / F.sum("events")).alias("share"),
        )
    )


def summarize_request_usage(resolved_requests: DataFrame) -> DataFrame:
    """Report requests, distinct users, rejections, empty ranges and the longest range per endpoint and hour."""
    is_accepted = F.col("accepted")
    is_nonempty = F.col("from_s") < F.col("to_s")
    return resolved_requests.groupBy(
        "endpoint", hour_start("requested_s").alias("hour_s")
    ).agg(
        F.count("*").alias("requests"),
        F.count_distinct("user_id").alias("users"),
        F.count_if(~is_accepted).alias("rejected"),
        F.count_if(is_accepted & ~is_nonempty).alias("empty_ranges"),
        F.max(
            F.when(is_accepted & is_nonempty, F.try_subtract("to_s", "from_s"))
        ).alias("longest_range_s"),
    )
