"""Streaming rollups of decoded events.

Without a limit on lateness, a streaming aggregation would have to keep every key in state indefinitely.
These streams are stateless instead: they aggregate each micro-batch and write only those deltas to the table.
The closed-hours stream does have a lateness deadline, so it uses a watermark.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendline.functions.times import HOUR, hour_start
from spendline.operators.frames import cached, run_concurrently
from spendline.operators.ledger import (
    INCOMPLETE_CONDITION,
    filter_complete_rows,
    is_past_deadline,
)
from spendline.operators.rollups import (
    transaction_aggregates,
    aggregate_hourly,
    aggregate_sliding_windows,
)
from spendline.operators.sketches import build_amount_sketches
from spendline.sources.tables import (
    HOURLY_AMOUNTS,
    HOURLY_SPEND,
    SLIDING_SPEND,
    UNTIMELY_EVENTS,
    USER_TOTALS,
)
from spendline.sources.warehouse import WarehouseTransaction, Warehouse
from spendline.streaming.runner import start_append_stream, start_foreach_batch

ALLOWED_LATENESS_S = 2 * HOUR


def keep_hourly_spend(
    events: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Incrementally update ``HOURLY_SPEND``. A late row updates its event-time hour, however late it arrives."""

    def process_batch(txn: WarehouseTransaction, batch_df: DataFrame, _: int) -> None:
        txn.upsert(HOURLY_SPEND, aggregate_hourly(batch_df))

    return start_foreach_batch(
        filter_complete_rows(events), warehouse, HOURLY_SPEND.name, process_batch, every
    )


def keep_user_totals(
    events: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Incrementally update ``USER_TOTALS``. ``latest`` is chosen by event time, then arrival time, then amount."""

    def process_batch(txn: WarehouseTransaction, batch_df: DataFrame, _: int) -> None:
        totals = batch_df.groupBy("user_id").agg(
            *transaction_aggregates(),
            F.min("epoch_s").alias("first_s"),
            F.max(F.struct("epoch_s", "arrived_s", "spend")).alias("latest"),
        )
        txn.upsert(USER_TOTALS, totals)

    return start_foreach_batch(
        filter_complete_rows(events), warehouse, USER_TOTALS.name, process_batch, every
    )


def keep_hourly_amounts(
    events: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Incrementally update ``HOURLY_AMOUNTS`` with one quantile sketch of all users' amounts per hour."""

    def process_batch(txn: WarehouseTransaction, batch_df: DataFrame, _: int) -> None:
        sketches = build_amount_sketches(
            batch_df, hour_start("epoch_s").alias("hour_s")
        )
        txn.upsert(HOURLY_AMOUNTS, sketches)

    return start_foreach_batch(
        filter_complete_rows(events),
        warehouse,
        HOURLY_AMOUNTS.name,
        process_batch,
        every,
    )


def _rejection_reason(is_too_late: Column) -> Column:
    """Return the reason a stream with a lateness deadline rejects a row, or null if the row is valid."""
    is_future = F.col("epoch_s") > F.col("arrived_s")
    return (
        F.when(F.expr(INCOMPLETE_CONDITION), "incomplete")
        .when(is_future, "future")
        .when(is_too_late, "too_late")
    )


def keep_sliding_spend(
    events: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    hours: int = 6,
    wait_s: int = ALLOWED_LATENESS_S,
) -> StreamingQuery:
    """Incrementally update ``SLIDING_SPEND`` with each user's spend in the ``hours`` before each hour boundary.

    Rows that arrive at least ``wait_s`` late, or whose event time is after their arrival, go to ``UNTIMELY_EVENTS``.
    """

    def process_batch(txn: WarehouseTransaction, batch_df: DataFrame, _: int) -> None:
        with cached(batch_df):
            windows = aggregate_sliding_windows(
                aggregate_hourly(batch_df.filter("reason IS NULL")), hours
            )
            run_concurrently(
                warehouse.spark,
                lambda: txn.upsert(SLIDING_SPEND, windows, clustered=True),
                lambda: txn.append(
                    UNTIMELY_EVENTS, batch_df.filter("reason IS NOT NULL")
                ),
            )

    flagged_events = events.withColumn(
        "reason", _rejection_reason(F.col("arrived_s") >= F.col("epoch_s") + wait_s)
    )
    return start_foreach_batch(
        flagged_events, warehouse, SLIDING_SPEND.name, process_batch, every
    )


def publish_closed_hours(
    events: DataFrame,
    output_dir: str,
    every: str | None = None,
    wait_s: int = ALLOWED_LATENESS_S,
) -> list[StreamingQuery]:
    """Append each user-hour to ``<output_dir>/hours/rows`` once event time is ``wait_s`` past its end.

    Events must be in arrival order. Rows that miss their hour's deadline, or whose event time is after
    their arrival, are routed to ``<output_dir>/set_aside/rows`` before the watermark is applied. This
    prevents clock skew from closing windows early and the watermark from silently dropping rows. The
    watermark only emits closed windows and evicts them from state.
    """
    flagged_events = events.withColumn(
        "reason", _rejection_reason(is_past_deadline(wait_s))
    )
    closed_hours = (
        flagged_events.filter("reason IS NULL")
        .withColumn("event_time", F.timestamp_seconds("epoch_s"))
        .withWatermark("event_time", f"{wait_s} seconds")
        .groupBy("user_id", F.window("event_time", "1 hour"))
        .agg(*transaction_aggregates())
        .select(
            "user_id", F.unix_seconds("window.start").alias("hour_s"), "events", "spend"
        )
    )
    return [
        start_append_stream(closed_hours, f"{output_dir}/hours", every),
        start_append_stream(
            flagged_events.filter("reason IS NOT NULL"),
            f"{output_dir}/set_aside",
            every,
        ),
    ]
