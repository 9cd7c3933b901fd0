"""Validate transactions and filter them by batch window.

A batch keeps a row only if its event time is strictly within the batch's window. Rows that are late,
early or exactly on a boundary have already been consumed from the queue, and are lost unless backfilled.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendline.functions.numbers import MONEY
from spendline.functions.times import HOUR

TRANSACTION_COLUMNS = ["user_id", "epoch_s", "spend"]
INCOMPLETE_CONDITION = " OR ".join(f"{name} IS NULL" for name in TRANSACTION_COLUMNS)

INVALID_OUTCOMES = ("incomplete", "unknown_batch")


def filter_complete_rows(events: DataFrame) -> DataFrame:
    """Return the rows with a non-null user, time and amount."""
    return events.filter(f"NOT ({INCOMPLETE_CONDITION})")


def filter_incomplete_rows(events: DataFrame) -> DataFrame:
    return events.filter(INCOMPLETE_CONDITION)


def filter_window(
    transactions: DataFrame, from_s: int, to_s: int, include_start: bool = False
) -> DataFrame:
    """Filter to ``from_s < epoch_s < to_s``. Set ``include_start`` so adjacent windows do not drop boundary rows."""
    event_time = F.col("epoch_s")
    return transactions.filter(
        (event_time >= from_s if include_start else event_time > from_s)
        & (event_time < to_s)
    )


def build_ledger(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Build the ledger from complete rows within their batch's window, adding the window end as ``as_of_s``."""
    return (
        filter_complete_rows(events)
        .join(runs, "batch_id")
        .filter("from_s < epoch_s AND epoch_s < to_s")
        .select(*TRANSACTION_COLUMNS, "batch_id", F.col("to_s").alias("as_of_s"))
    )


def with_outcome(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Add an ``outcome`` column holding ``kept`` or the reason the row's batch dropped it."""
    outcome = F.expr(f"""CASE WHEN {INCOMPLETE_CONDITION} THEN 'incomplete'
                WHEN from_s IS NULL THEN 'unknown_batch'
                WHEN epoch_s = from_s OR epoch_s = to_s THEN 'on_bound'
                WHEN epoch_s < from_s THEN 'late'
                WHEN epoch_s > to_s THEN 'early'
                ELSE 'kept' END""")
    return events.join(runs, "batch_id", "left").select(
        *events.columns, outcome.alias("outcome")
    )


def find_invalid_rows(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the rows that have a null required field or an unknown batch id, with a ``reason`` column."""
    classified_events = with_outcome(events, runs)
    return classified_events.filter(
        F.col("outcome").isin(*INVALID_OUTCOMES)
    ).withColumnRenamed("outcome", "reason")


def is_past_deadline(grace_period_s: int) -> Column:
    """Check whether a row arrived at least ``grace_period_s`` after its hour ended. Assumes it is not future-dated."""
    return F.expr(
        f"arrived_s >= epoch_s + ({HOUR + grace_period_s:d} - pmod(epoch_s, {HOUR}))"
    )


def extract_log_transactions(event_log: DataFrame, from_s: int, to_s: int) -> DataFrame:
    """Extract the transactions with ``from_s < epoch_s < to_s`` from a generic ``(ts, user_id, value)`` event log.

    ``ts`` has no time zone and is interpreted as UTC. The filter uses the raw column to allow predicate pushdown.
    """
    epoch_seconds = (F.col("ts") - _timestamp_ntz_literal(0)).cast("decimal(20,6)")
    window_events = event_log.filter(
        (F.col("ts") >= _timestamp_ntz_literal(from_s + 1))
        & (F.col("ts") < _timestamp_ntz_literal(to_s))
    )
    return filter_complete_rows(
        window_events.select(
            F.col("user_id").cast("string"),
            F.floor(epoch_seconds).cast("bigint").alias("epoch_s"),
            F.col("value").try_cast(MONEY).alias("spend"),
        )
    )


def _timestamp_ntz_literal(epoch_s: int) -> Column:
    return F.lit((datetime(1970, 1, 1) + timedelta(seconds=epoch_s)).isoformat()).cast(
        "timestamp_ntz"
    )
