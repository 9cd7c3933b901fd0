"""Inactivity alerts for users who have stopped sending events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendline.functions.times import DAY
from spendline.operators.frames import cached, run_concurrently
from spendline.operators.ordering import compute_gaps
from spendline.sources.tables import ALERTS, LAST_ARRIVALS
from spendline.sources.warehouse import WarehouseTransaction, Snapshot, Warehouse
from spendline.streaming.runner import start_foreach_batch


def watch_silent_users(
    events: DataFrame,
    warehouse: Warehouse,
    scales: DataFrame,
    every: str | None = None,
    factor: int = 10,
) -> StreamingQuery:
    """Open an alert when a user is inactive for more than ``factor`` times their scale; close it when they resume.

    Events must be in arrival order, and any row with a user ID counts as activity. The current time is the
    latest arrival across all users, so replaying history raises the same alerts as live processing.
    """

    def process_batch(txn: WarehouseTransaction, batch_df: DataFrame, _: int) -> None:
        with cached(batch_df):
            now_s = batch_df.agg(F.max("arrived_s")).first()[0]
            if now_s is None:
                return
            arrivals = batch_df.filter("user_id IS NOT NULL").select(
                "user_id", F.col("arrived_s").alias("last_seen_s")
            )
            alert_changes = _compute_alert_changes(txn, arrivals, scales, now_s, factor)
            run_concurrently(
                warehouse.spark,
                lambda: txn.upsert(ALERTS, alert_changes),
                lambda: txn.upsert(LAST_ARRIVALS, arrivals),
            )
        txn.progress["watched_to_s"] = now_s

    return start_foreach_batch(
        events.select("user_id", "arrived_s"),
        warehouse,
        "silent_users",
        process_batch,
        every,
    )


def _compute_alert_changes(
    snapshot: Snapshot, arrivals: DataFrame, scales: DataFrame, now_s: int, factor: int
) -> DataFrame:
    """Return the alerts that open or close by ``now_s``. Alerts that remain open are omitted to avoid rewrites."""
    all_arrivals = arrivals.unionByName(
        snapshot.read(LAST_ARRIVALS).select(arrivals.columns)
    )
    open_alerts = (
        snapshot.read(ALERTS)
        .filter("resumed_s IS NULL")
        .select(*arrivals.columns, F.lit(True).alias("was_open"))
    )
    is_ongoing = F.col("resumed_s").isNull()
    exceeds_threshold = F.col("silent_s") > F.try_multiply("scale", F.lit(factor))
    return (
        compute_gaps(all_arrivals, ["user_id"], "last_seen_s", DAY)
        .selectExpr(
            "*",
            "last_seen_s + step AS resumed_s",
            f"coalesce(step, {now_s:d} - last_seen_s) AS silent_s",
        )
        .filter(
            F.col("silent_s") > factor
        )  # Scale is at least 1, so short gaps can be dropped before the joins.
        .join(scales, "user_id", "left")
        .join(open_alerts, arrivals.columns, "left")
        .filter(F.when(F.col("was_open"), ~is_ongoing).otherwise(exceeds_threshold))
    )


def read_alerts(snapshot: Snapshot) -> DataFrame:
    """Read all alerts. For open alerts, ``resumed_s`` is null and ``silent_s`` is measured up to the latest arrival."""
    silent_s = F.coalesce(
        "resumed_s", F.lit(snapshot.progress.get("watched_to_s"))
    ) - F.col("last_seen_s")
    return snapshot.read(ALERTS).select(
        "user_id", "last_seen_s", "resumed_s", silent_s.alias("silent_s"), "scale"
    )
