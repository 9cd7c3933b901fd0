"""Table maintenance: hourly merges, backfills, retention, compaction and reconciliation."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendline.functions.numbers import money_sum
from spendline.functions.times import DAY, day_bin_of
from spendline.jobs.batches import (
    get_batch_records,
    changing_ledger,
    get_retention_cutoff_s,
    finish_batches,
    in_batches,
)
from spendline.operators.frames import except_all, run_concurrently
from spendline.operators.ledger import (
    TRANSACTION_COLUMNS,
    filter_complete_rows,
    with_outcome,
)
from spendline.operators.rollups import (
    aggregate_batch_totals,
    aggregate_hourly,
    merged_hours,
)
from spendline.operators.schedule import (
    get_schedule_span,
    aggregate_window_totals,
    with_event_time_window,
)
from spendline.sources.datasets import claim_datasets, read_datasets
from spendline.sources.files import materialize
from spendline.sources.tables import (
    DATASETS,
    HOURLY,
    LEDGER,
    MERGED_HOURS,
    TOTALS,
    UNRECOVERED_EVENTS,
    WINDOWLESS_EVENTS,
)
from spendline.sources.warehouse import WarehouseTransaction, Snapshot, Table, Warehouse

RETENTION_DAYS = 14


def merge_batches(
    warehouse: Warehouse, batch_ids: Iterable[int] | None = None
) -> list[int]:
    """Merge the given batches (default: all in the ledger) into ``MERGED_HOURS`` and return the newly merged IDs.

    Merged IDs are committed atomically with the table, so a failure or rerun cannot merge a batch twice. Any job
    that later changes a merged batch's ledger rows updates its merged hours in the same transaction.
    """
    with warehouse.change() as txn:
        merged_ids = txn.progress.get("merged_batches", [])
        ledger = txn.read(LEDGER)
        if batch_ids is None:
            unmerged = ledger.filter(~in_batches(merged_ids)) if merged_ids else ledger
            batch_ids = unmerged.agg(F.collect_set("batch_id")).first()[0]
        if new_ids := sorted(set(batch_ids) - set(merged_ids)):
            txn.upsert(MERGED_HOURS, merged_hours(ledger.filter(in_batches(new_ids))))
            txn.fold(MERGED_HOURS)
            txn.progress["merged_batches"] = sorted(merged_ids + new_ids)
    return new_ids


def backfill(warehouse: Warehouse, events: DataFrame, runs: DataFrame) -> DataFrame:
    """Backfill the ledger, hourly and totals tables with rows outside their batch's window, and return the rows added.

    A row is recovered, with its original ``batch_id``, if its time falls within the overall schedule. Other
    dropped rows are quarantined. Ledger rows outside their batch's window were recovered earlier and are
    subtracted with EXCEPT ALL semantics, which makes the backfill idempotent. That check is not possible
    before the retention cutoff, so expired rows are also quarantined.

    The dropped and missing rows are materialized so that the events and the ledger are each scanned only once.
    """
    from_s, to_s = get_schedule_span(runs)
    dropped = (
        with_outcome(events, runs)
        .filter("outcome != 'kept'")
        .withColumnRenamed("outcome", "reason")
    )
    columns = [*TRANSACTION_COLUMNS, "batch_id"]
    event_time = F.col("epoch_s")
    finish_batches(warehouse)
    with changing_ledger(warehouse) as txn:
        claim_datasets(txn, "batches")
        dropped = materialize(
            dropped.select(UNRECOVERED_EVENTS.schema.names), "dropped"
        )
        is_retained = event_time >= get_retention_cutoff_s(txn)
        is_recoverable = (
            (F.col("reason") != "incomplete")
            & (event_time > from_s)
            & (event_time < to_s)
            & is_retained
        )
        already_recovered = with_outcome(txn.read(LEDGER), runs).filter(
            "outcome != 'kept'"
        )
        missing = except_all(
            dropped.filter(is_recoverable).select(columns),
            already_recovered.select(columns),
        )
        backfilled, _ = run_concurrently(
            warehouse.spark,
            lambda: txn.append(LEDGER, materialize(missing, "missing")),
            lambda: txn.replace(UNRECOVERED_EVENTS, dropped.filter(~is_recoverable)),
        )
        with_as_of = backfilled.join(runs, "batch_id", "left").withColumn(
            "as_of_s", F.coalesce("to_s", F.lit(to_s))
        )
        run_concurrently(
            warehouse.spark,
            lambda: txn.upsert(HOURLY, aggregate_hourly(backfilled, "batch_id")),
            lambda: txn.upsert(TOTALS, aggregate_batch_totals(with_as_of)),
            lambda: _invalidate_summaries(txn, backfilled),
        )
        days = set(txn.progress.get("backfilled_days", [])).union(
            *map(txn.changed_partitions, DATASETS)
        )
        txn.progress["backfilled_days"] = sorted(days)
    return backfilled


def _invalidate_summaries(txn: WarehouseTransaction, backfilled: DataFrame) -> None:
    summarized = {
        batch_id: record
        for batch_id, record in get_batch_records(txn).items()
        if record["summarized"]
    }
    if summarized:
        for (batch_id,) in (
            backfilled.filter(in_batches(summarized))
            .select("batch_id")
            .distinct()
            .collect()
        ):
            summarized[batch_id]["summarized"] = False


def rewindow(warehouse: Warehouse, events: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute totals per user and event-time window, regardless of batch. Rows matching no window are quarantined."""
    windowed = with_event_time_window(filter_complete_rows(events), runs)
    with warehouse.change() as txn:
        txn.replace(
            WINDOWLESS_EVENTS,
            windowed.filter("window_id IS NULL").withColumn(
                "reason", F.lit("no_window")
            ),
        )
    return aggregate_window_totals(windowed)


def expire_transactions(
    warehouse: Warehouse, now_s: int, keep_days: int = RETENTION_DAYS
) -> int:
    """Delete ledger rows from before the UTC day ``keep_days`` ago and return that cutoff.

    Interrupted batches are finished first, so the hourly sums and totals still cover the full history. Whole day
    partitions are dropped atomically without rewriting rows, and their directories become superseded.
    """
    cutoff_s = (now_s // DAY - keep_days) * DAY
    finish_batches(warehouse)
    with warehouse.change() as txn:
        first_day = str(day_bin_of(cutoff_s))
        txn.clear(LEDGER, {day for day in txn.partitions(LEDGER) if day < first_day})
        if day_bin_of(cutoff_s - 1) == day_bin_of(cutoff_s):
            txn.discard(LEDGER, F.col("epoch_s") < cutoff_s)
        txn.progress["expired_before_s"] = max(cutoff_s, get_retention_cutoff_s(txn))
    return cutoff_s


def compact(warehouse: Warehouse, table: Table = LEDGER) -> list[str]:
    """Compact each fragmented day partition into a few files, range-partitioned by user, and return those days.

    The new files are swapped in atomically once complete, so an interrupted job loses no data.
    """
    with warehouse.change() as txn:
        return txn.compact(table)


def reconcile_batches(snapshot: Snapshot) -> DataFrame:
    """Return each dataset's row count and spend per batch and user. The spend sums agree for a finished batch."""
    dataset_filters = {table.name: F.col("dataset") == table.name for table in DATASETS}
    return (
        read_datasets(snapshot)
        .groupBy("batch_id", "user_id")
        .agg(
            *(
                F.count_if(in_dataset).alias(f"{name}_rows")
                for name, in_dataset in dataset_filters.items()
            ),
            *(
                money_sum(F.when(in_dataset, F.col("spend"))).alias(f"{name}_spend")
                for name, in_dataset in dataset_filters.items()
            ),
        )
    )


def find_batch_mismatches(snapshot: Snapshot) -> DataFrame:
    """Find batches and users whose hourly sums differ from their totals, or from the ledger within retention."""

    def hourly_diff(other_table: Table, condition: Column) -> Column:
        signed_spend = F.expr(
            f"CASE dataset WHEN '{HOURLY.name}' THEN spend WHEN '{other_table.name}' THEN -spend END"
        )
        return F.sum(F.when(condition, signed_spend)).alias(f"over_{other_table.name}")

    is_retained = F.col("time_s") >= get_retention_cutoff_s(snapshot)
    diff_columns = hourly_diff(LEDGER, is_retained), hourly_diff(TOTALS, F.lit(True))
    diffs = read_datasets(snapshot).groupBy("batch_id", "user_id").agg(*diff_columns)
    return diffs.filter("over_ledger != 0 OR over_totals != 0")
