"""Warehouse reports: exact results over a time range of the ledger, and estimates from per-batch sketches."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from spendline.jobs.batches import get_batch_records, read_batch_rows, in_batches
from spendline.models import forecast, gaps, segments
from spendline.operators import (
    monitoring,
    percentiles,
    presentation,
    rollups,
    sketches,
    trailing,
)
from spendline.operators.frames import run_concurrently
from spendline.operators.rollups import aggregate_hourly
from spendline.sources.datasets import read_history
from spendline.sources.tables import AMOUNT_SUMMARIES, LEDGER, USER_SUMMARIES
from spendline.sources.warehouse import Snapshot, Table, Warehouse

# Each report takes ledger rows and a time zone, and returns the same result as the plan of the same name.
LEDGER_REPORTS: dict[str, Callable[[DataFrame, str], DataFrame]] = {
    "statement_rows": presentation.statement_rows,
    "timeline_points": lambda ledger, zone: presentation.timeline_points(
        aggregate_hourly(ledger, "batch_id"), zone
    ),
    "calendar_rollups": rollups.calendar_rollups,
    "dense_hourly_series": lambda ledger, _: rollups.fill_missing_hours(
        aggregate_hourly(ledger)
    ),
    "hourly_traffic": lambda ledger, _: rollups.aggregate_service_traffic(
        aggregate_hourly(ledger)
    ),
    "top_spenders_per_day": lambda ledger, _: rollups.find_top_spenders(ledger),
    "trailing_spend": lambda ledger, _: trailing.trailing_spend(ledger),
    "unusual_spend_hours": lambda ledger, _: trailing.detect_anomalous_hours(
        aggregate_hourly(ledger)
    ),
    "amount_histogram": lambda ledger, _: monitoring.amount_histogram(ledger),
    "spend_percentiles": lambda ledger, _: percentiles.spend_percentiles(
        ledger, ["user_id"]
    ),
    "fit_gap_mixture": lambda ledger, _: gaps.fit_mixture(ledger),
    "segment_users": lambda ledger, _: segments.segment_users(ledger),
    "forecast_daily_spend": lambda ledger, _: forecast.backtest(ledger),
}


def build_ledger_report(
    snapshot: Snapshot, name: str, from_s: int, to_s: int, zone: str = "UTC"
) -> DataFrame:
    """Build one of ``LEDGER_REPORTS`` for ``from_s <= time < to_s``, scanning only the matching day partitions."""
    return LEDGER_REPORTS[name](read_history(snapshot, LEDGER, from_s, to_s), zone)


def summarize_batches(warehouse: Warehouse) -> list[int]:
    """Write sketches for finished batches that are new or have changed since the last call, and return their IDs."""
    with warehouse.change() as txn:
        records = get_batch_records(txn)
        pending_ids = sorted(
            key
            for key, record in records.items()
            if record["finished"] and not record["summarized"]
        )
        ledger = read_batch_rows(txn, LEDGER, pending_ids)

        def overwrite_summaries(table: Table, summaries: DataFrame) -> None:
            txn.discard(table, in_batches(pending_ids))
            txn.append(table, summaries)

        if pending_ids:
            run_concurrently(
                warehouse.spark,
                lambda: overwrite_summaries(
                    AMOUNT_SUMMARIES,
                    sketches.build_amount_sketches(ledger, "batch_id", "user_id"),
                ),
                lambda: overwrite_summaries(
                    USER_SUMMARIES, sketches.build_user_sketches(ledger)
                ),
            )
        for batch_id in pending_ids:
            records[batch_id]["summarized"] = True
    return pending_ids


def estimated_percentiles(snapshot: Snapshot) -> DataFrame:
    """Estimate each user's percentiles across all summarized batches without scanning the ledger."""
    return sketches.estimate_percentiles(snapshot.read(AMOUNT_SUMMARIES), ["user_id"])


def estimated_active_users(snapshot: Snapshot) -> DataFrame:
    """Estimate daily and seven-day active users across all summarized batches without scanning the ledger."""
    return sketches.active_users(snapshot.read(USER_SUMMARIES))
