"""Assign messages and transactions to scheduled batch runs.

The schedule has one row per run regardless of data volume, so it is the only input sorted in a single task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendline.functions.numbers import LONG_MIN, money_sum, zero_if_null
from spendline.operators.ranges import interval_join
from spendline.operators.rollups import transaction_aggregates
from spendline.sources.files import materialize


def get_schedule_span(runs: DataFrame) -> tuple[int, int]:
    """Return the earliest window start and latest window end, or ``(0, 0)`` if there are no runs."""
    from_s, to_s = runs.agg(F.min("from_s"), F.max("to_s")).first()
    return from_s or 0, to_s or 0


def build_drain_intervals(runs: DataFrame) -> DataFrame:
    """Return the publish-time interval, ``first_s`` to ``last_s``, that each run drains from the queue.

    When several runs share a drain time, only the one with the lowest ``batch_id`` gets an interval.
    """
    prev_drained_s = F.lag("drained_s").over(Window.orderBy("drained_s"))
    drains = runs.groupBy("drained_s").agg(F.min("batch_id").alias("batch_id"))
    return drains.withColumns(
        {
            "first_s": F.coalesce(prev_drained_s + 1, F.lit(LONG_MIN)),
            "last_s": F.col("drained_s"),
        }
    )


def with_drain(messages: DataFrame, runs: DataFrame) -> DataFrame:
    """Add ``batch_id`` and ``drained_s`` of the first drain at or after ``published_s``; omit undrained messages."""
    return interval_join(messages, "published_s", build_drain_intervals(runs))


def split_schedule_intervals(runs: DataFrame) -> DataFrame:
    """Split the schedule at every window boundary into disjoint intervals from ``first_s`` to ``last_s``.

    ``windows`` counts the runs covering an interval; ``window_id`` and ``as_of_s`` come from the one
    with the lowest ``batch_id``. The result is materialized so that Spark has accurate size statistics
    and can avoid shuffling the other side of a join.
    """
    nonempty_runs = runs.filter("from_s < to_s")
    boundaries = nonempty_runs.select(
        F.explode(F.array("from_s", "to_s")).alias("cut_s")
    ).distinct()
    intervals = boundaries.withColumn(
        "next_s", F.lead("cut_s").over(Window.orderBy("cut_s"))
    ).filter("next_s IS NOT NULL")
    windows = nonempty_runs.selectExpr(
        "batch_id", "to_s", "from_s AS first_s", "to_s - 1 AS last_s"
    )
    coverage = (
        interval_join(intervals, "cut_s", windows, "left")
        .groupBy(F.col("cut_s").alias("first_s"), (F.col("next_s") - 1).alias("last_s"))
        .agg(
            F.count("batch_id").alias("windows"),
            F.min("batch_id").alias("window_id"),
            F.min_by("to_s", "batch_id").alias("as_of_s"),
        )
    )
    return materialize(coverage, "stretches")


def with_event_time_window(transactions: DataFrame, runs: DataFrame) -> DataFrame:
    """Add ``window_id`` and ``as_of_s`` of the run with ``from_s <= epoch_s < to_s``, or nulls if none matches.

    Overlaps resolve to the lowest ``batch_id`` before the join, so each transaction matches at most one window.
    """
    return interval_join(
        transactions, "epoch_s", split_schedule_intervals(runs).drop("windows"), "left"
    )


def find_gaps_and_overlaps(transactions: DataFrame, runs: DataFrame) -> DataFrame:
    """Return schedule gaps and overlaps as intervals ``from_s <= time < to_s``, with their transaction totals.

    Both window bounds are exclusive, so adjacent windows leave a one-second gap.
    """
    half_open_runs = runs.filter("from_s < to_s").withColumn(
        "from_s", F.col("from_s") + 1
    )
    gaps_and_overlaps = (
        split_schedule_intervals(half_open_runs)
        .filter("windows != 1")
        .selectExpr("*", "first_s AS from_s", "last_s + 1 AS to_s")
    )
    interval_totals = (
        interval_join(transactions, "epoch_s", gaps_and_overlaps)
        .groupBy("from_s")
        .agg(*transaction_aggregates())
    )
    return gaps_and_overlaps.join(interval_totals, "from_s", "left").select(
        "from_s",
        "to_s",
        "windows",
        F.coalesce("events", F.lit(0)).alias("events"),
        zero_if_null("spend").alias("spend"),
    )


def aggregate_window_totals(windowed_transactions: DataFrame) -> DataFrame:
    """Aggregate totals per event-time window and user; ``moved`` counts rows drained by a different batch."""
    return (
        windowed_transactions.filter("window_id IS NOT NULL")
        .groupBy("window_id", "user_id", "as_of_s")
        .agg(
            F.count("*").alias("events"),
            F.count_if(F.col("batch_id") != F.col("window_id")).alias("moved"),
            money_sum("spend").alias("spend"),
        )
        .withColumnRenamed("window_id", "batch_id")
    )
