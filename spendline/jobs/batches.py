"""Batch pipeline: filter transactions to a time window and write the ledger, hourly and totals tables.

A batch is committed in two steps. The first writes its ledger rows and marks it as started. The second
aggregates those rows and marks it as finished. A job interrupted between the steps is recovered from the
ledger alone, and rerunning a batch overwrites its own rows. Multiple batches are processed in a single pass.
"""

from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple, TypedDict

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from spendline.functions.numbers import LONG_MAX, LONG_MIN
from spendline.functions.times import HOUR, day_bin_of
from spendline.operators.frames import (
    cached,
    create_literal_df,
    run_concurrently,
    estimate_partitions,
)
from spendline.operators.ledger import build_ledger, find_invalid_rows
from spendline.operators.messages import SPEND_TOPIC, decode_for_storage, filter_topic
from spendline.operators.rollups import (
    aggregate_batch_totals,
    aggregate_hourly,
    merged_hours,
)
from spendline.operators.schedule import with_drain
from spendline.sources import tables
from spendline.sources.datasets import claim_datasets
from spendline.sources.staging import read_staging
from spendline.sources.tables import (
    HOURLY,
    INVALID_MESSAGES,
    LEDGER,
    MERGED_HOURS,
    TOTALS,
    UNUSABLE_EVENTS,
)
from spendline.sources.warehouse import (
    WarehouseTransaction,
    Snapshot,
    Table,
    Warehouse,
    days_between,
)

# Lookback windows for the main run and for a rerun from staged files.
MAIN_WINDOW_S = 10 * HOUR
RERUN_WINDOW_S = 6 * HOUR

# Auto-generated batch IDs start here to avoid collisions with scheduled batch IDs.
FIRST_AUTO_BATCH_ID = 10**15


class Batch(NamedTuple):
    """A single pipeline run, covering transactions with ``from_s < epoch_s < to_s``."""

    batch_id: int
    from_s: int
    to_s: int


class BatchRecord(TypedDict):
    """Batch metadata stored in the warehouse.

    ``reach`` spans every window the batch has been run with. ``summarized`` is reset whenever its rows change.
    """

    window: list[int]
    reach: list[int]
    starts: int
    finished: bool
    summarized: bool


def collect_scheduled_batches(runs: DataFrame) -> list[Batch]:
    """Collect the schedule as a sorted list. It has one entry per run, regardless of data volume."""
    return sorted(Batch(*row) for row in runs.select(*Batch._fields).collect())


def in_batches(batch_ids: Iterable[int]) -> Column:
    """Build a ``batch_id`` predicate that can be pushed down to the scan."""
    return F.expr(
        f"batch_id IN ({', '.join(f'{batch_id:d}L' for batch_id in batch_ids) or 'NULL'})"
    )


def get_batch_records(snapshot: Snapshot) -> dict[int, BatchRecord]:
    """Return the record of every started batch. Records from a warehouse transaction can be mutated in place."""
    return {
        int(key): record for key, record in snapshot.progress.get("batches", {}).items()
    }


def get_recorded_batches(snapshot: Snapshot, finished: bool) -> list[Batch]:
    """Return either the finished batches, including empty ones, or the started but unfinished batches."""
    records = get_batch_records(snapshot)
    return [
        Batch(key, *record["window"])
        for key, record in records.items()
        if record["finished"] == finished
    ]


def read_batch_rows(
    snapshot: Snapshot, table: Table, batch_ids: Collection[int]
) -> DataFrame:
    """Read the batches' ledger, hourly or totals rows, scanning only their own and backfilled day partitions."""
    return snapshot.read(table, _get_batch_days(snapshot, table, batch_ids)).filter(
        in_batches(batch_ids)
    )


def _get_batch_days(
    snapshot: Snapshot, table: Table, batch_ids: Collection[int]
) -> set[str]:
    records = get_batch_records(snapshot)
    partitions = snapshot.partitions(table)
    covered_ranges = (_get_covered_range(records[batch_id]) for batch_id in batch_ids)
    batch_days = (
        days_between(partitions, from_s, to_s + 1) for from_s, to_s in covered_ranges
    )
    return set(snapshot.progress.get("backfilled_days", [])).union(*batch_days)


def _get_covered_range(record: BatchRecord) -> list[int]:
    """Return the time range that may contain the batch's rows, which is unbounded if the record has no ``reach``."""
    return record.get("reach", [LONG_MIN, LONG_MAX])


def get_retention_cutoff_s(snapshot: Snapshot) -> int:
    """Return the time before which ledger rows have expired."""
    return snapshot.progress.get("expired_before_s", LONG_MIN)


@contextmanager
def changing_ledger(
    warehouse: Warehouse, only: Sequence[Batch] | None = None
) -> Iterator[WarehouseTransaction]:
    """Open a transaction that syncs ``MERGED_HOURS`` with ledger changes to any batch, or ``only`` the given ones."""
    with warehouse.change() as txn:
        yield txn
        merged_ids = txn.progress.get("merged_batches", [])
        first_day = str(day_bin_of(get_retention_cutoff_s(txn)))
        days = {day for day in txn.changed_partitions(LEDGER) if day >= first_day}
        if (
            days
            and merged_ids
            and (only is None or any(batch.batch_id in merged_ids for batch in only))
        ):
            txn.replace(
                MERGED_HOURS,
                merged_hours(txn.read(LEDGER, days).filter(in_batches(merged_ids))),
                days,
            )


def start_batches(
    warehouse: Warehouse, events: DataFrame, batches: Sequence[Batch]
) -> None:
    """Write the ledger rows for ``batches`` from the events with a matching ``batch_id``."""
    batch_events = events.filter(in_batches(batch.batch_id for batch in batches))
    with changing_ledger(warehouse, batches) as txn:
        _record_start(txn, batches)
        _overwrite_batch_rows(
            txn,
            LEDGER,
            build_ledger(batch_events, _build_windows_df(warehouse.spark, batches)),
            batches,
        )


def finish_batches(warehouse: Warehouse) -> list[Batch]:
    """Write hourly sums and totals for all unfinished batches and return those batches."""
    with warehouse.change() as txn:
        batches = get_recorded_batches(txn, finished=False)
        if batches:
            ledger = txn.read_between(LEDGER, *_get_time_span(batches))
            _save_aggregates(
                txn,
                ledger.filter(in_batches(batch.batch_id for batch in batches)),
                batches,
            )
    return batches


def load_batches(
    warehouse: Warehouse, events: DataFrame, batches: Sequence[Batch]
) -> None:
    """Run or replay ``batches`` from decoded events."""
    start_batches(warehouse, events, batches)
    finish_batches(warehouse)


def process_batch(
    warehouse: Warehouse,
    messages: DataFrame,
    batch: Batch,
    topic: str = SPEND_TOPIC,
    published_after_s: int | None = None,
) -> None:
    """Run or replay one batch over a topic of ``messages``. Each invalid message is quarantined in full, only once.

    Set ``published_after_s``, for example to the time of the last run, to skip earlier messages at the scan.
    """
    batch_messages = filter_topic(messages, topic).withColumn(
        "batch_id", F.lit(batch.batch_id)
    )
    if published_after_s is not None:
        batch_messages = batch_messages.filter(F.col("published_s") > published_after_s)
    with changing_ledger(warehouse, [batch]) as txn:
        _save_messages(txn, batch_messages, [batch])
    finish_batches(warehouse)


def add_batch(
    txn: WarehouseTransaction, messages: DataFrame, from_s: int, to_s: int
) -> None:
    """Load and aggregate ``messages`` in the caller's transaction, using the next auto-generated batch ID."""
    batch = Batch(
        max([FIRST_AUTO_BATCH_ID - 1, *get_batch_records(txn)]) + 1, from_s, to_s
    )
    ledger = _save_messages(
        txn, messages.withColumn("batch_id", F.lit(batch.batch_id)), [batch]
    )
    _save_aggregates(txn, ledger, [batch])


def reset_and_load(
    warehouse: Warehouse,
    messages: DataFrame,
    now_s: int,
    window_s: int = MAIN_WINDOW_S,
    topic: str = SPEND_TOPIC,
    keep_imported: bool = False,
) -> None:
    """Atomically clear the tables and load the window ending at ``now_s``, so readers never see the cleared state."""
    with _reset_draft(warehouse, keep_imported) as txn:
        add_batch(txn, filter_topic(messages, topic), now_s - window_s, now_s)


def run_schedule(
    warehouse: Warehouse,
    messages: DataFrame,
    runs: DataFrame,
    until_s: int | None = None,
    topic: str = SPEND_TOPIC,
) -> list[Batch]:
    """Run and return the pending batches whose queue drain time is at or before ``until_s``.

    Each batch consumes the messages published since the previous drain and drops those outside its own
    window. Messages from finished batches are not decoded or written again.
    """
    finish_batches(warehouse)
    with warehouse.change() as txn:
        finished_ids = {
            batch.batch_id for batch in get_recorded_batches(txn, finished=True)
        }
        schedule = runs.collect()
        due_runs = [
            run
            for run in schedule
            if run.batch_id not in finished_ids
            and (until_s is None or run.drained_s <= until_s)
        ]
        batches = sorted(Batch(run.batch_id, run.from_s, run.to_s) for run in due_runs)
        if due_runs:
            pending = filter_topic(messages, topic).filter(
                _publish_time_filter(due_runs, schedule)
            )
            _save_messages(
                txn,
                with_drain(pending, runs).filter(
                    in_batches(run.batch_id for run in due_runs)
                ),
                batches,
            )
    finish_batches(warehouse)
    return batches


def _publish_time_filter(due_runs: Sequence[Row], schedule: Sequence[Row]) -> Column:
    """Build a pushdown predicate on ``published_s`` that covers every message consumed by ``due_runs``."""
    first_s = min(run.drained_s for run in due_runs)
    last_s = max(run.drained_s for run in due_runs)
    earlier_drains = [run.drained_s for run in schedule if run.drained_s < first_s]
    published_s = F.col("published_s")
    return (
        (published_s > max(earlier_drains)) & (published_s <= last_s)
        if earlier_drains
        else published_s <= last_s
    )


def full_refresh(
    warehouse: Warehouse,
    events: DataFrame,
    runs: DataFrame,
    keep_imported: bool = False,
) -> None:
    """Clear the tables and rebuild every batch from retained events in a single transaction."""
    batches = collect_scheduled_batches(runs)
    with _reset_draft(warehouse, keep_imported) as txn:
        _record_start(txn, batches)
        run_concurrently(
            warehouse.spark,
            lambda: _save_aggregates(
                txn, txn.append(LEDGER, build_ledger(events, runs)), batches
            ),
            lambda: txn.append(UNUSABLE_EVENTS, find_invalid_rows(events, runs)),
        )


def aggregate_staging(
    warehouse: Warehouse,
    staging_dir: str,
    now_by_batch: dict[int, int],
    window_s: int = RERUN_WINDOW_S,
) -> None:
    """Run batches from staged CSV files without modifying them. Each window ends at its time in ``now_by_batch``.

    If there is only one batch, files outside a ``batch_id=<n>`` directory are assigned to it.
    """
    records = read_staging(warehouse.spark, staging_dir)
    if len(now_by_batch) == 1:
        records = records.fillna({"batch_id": next(iter(now_by_batch))})
    load_batches(
        warehouse,
        records,
        [
            Batch(batch_id, now_s - window_s, now_s)
            for batch_id, now_s in now_by_batch.items()
        ],
    )


def _save_messages(
    txn: WarehouseTransaction, messages: DataFrame, batches: Sequence[Batch]
) -> DataFrame:
    """Write the ledger rows and invalid messages for ``batches``, and return the ledger rows read back from storage."""
    spark = txn.warehouse.spark
    _record_start(txn, batches)
    from_s, to_s = _get_time_span(batches)
    quarantined = txn.read(INVALID_MESSAGES).filter(
        ~in_batches(batch.batch_id for batch in batches)
    )
    with cached(
        decode_for_storage(messages).filter(
            f"NOT valid OR epoch_s BETWEEN {from_s:d} AND {to_s:d}"
        )
    ) as decoded:
        invalid = decoded.filter("NOT valid").join(
            quarantined, ["seq", "topic"], "left_anti"
        )
        ledger, _ = run_concurrently(
            spark,
            lambda: _overwrite_batch_rows(
                txn,
                LEDGER,
                build_ledger(decoded, _build_windows_df(spark, batches)),
                batches,
            ),
            lambda: _overwrite_batch_rows(txn, INVALID_MESSAGES, invalid, batches),
        )
    return ledger


def _save_aggregates(
    txn: WarehouseTransaction, ledger: DataFrame, batches: Sequence[Batch]
) -> None:
    """Write hourly sums, then derive the totals from them to avoid a second ledger scan.

    Ledger rows outside their batch's window came from a backfill, which has already aggregated them.
    Hourly rows do not identify their window, so totals are computed from the ledger if a batch ID is repeated.
    """
    windows = _build_windows_df(txn.warehouse.spark, batches)
    amounts = build_ledger(ledger, windows)
    hourly = _overwrite_batch_rows(
        txn, HOURLY, aggregate_hourly(amounts, "batch_id"), batches
    )
    if len({batch.batch_id for batch in batches}) == len(batches):
        amounts = hourly.join(windows, "batch_id").withColumnRenamed("to_s", "as_of_s")
    _overwrite_batch_rows(
        txn,
        TOTALS,
        aggregate_batch_totals(amounts, estimate_partitions(ledger)),
        batches,
    )
    records = get_batch_records(txn)
    for batch in batches:
        records[batch.batch_id]["finished"] = True


def _overwrite_batch_rows(
    txn: WarehouseTransaction, table: Table, df: DataFrame, batches: Sequence[Batch]
) -> DataFrame:
    """Append the rows for ``batches`` to a table after deleting any written by earlier runs of those batches."""
    records = get_batch_records(txn)
    replayed_ids = [
        batch.batch_id for batch in batches if records[batch.batch_id]["starts"] > 1
    ]
    if replayed_ids:
        txn.discard(
            table,
            in_batches(replayed_ids),
            _get_batch_days(txn, table, replayed_ids) if table.time else None,
        )
    return txn.append(table, df)


def _record_start(txn: WarehouseTransaction, batches: Sequence[Batch]) -> None:
    claim_datasets(txn, "batches")
    previous = get_batch_records(txn)
    records = txn.progress.setdefault("batches", {})
    for batch_id, *window in batches:
        starts, bounds = (
            (previous[batch_id]["starts"], _get_covered_range(previous[batch_id]))
            if batch_id in previous
            else (0, window)
        )
        bounds = [min(*bounds, *window), max(*bounds, *window)]
        record = BatchRecord(
            window=window,
            reach=bounds,
            starts=starts + 1,
            finished=False,
            summarized=False,
        )
        records[str(batch_id)] = record


@contextmanager
def _reset_draft(
    warehouse: Warehouse, keep_imported: bool
) -> Iterator[WarehouseTransaction]:
    """Open a transaction that clears the ledger, hourly, totals and derived tables, whichever job wrote them.

    Imported history is also cleared unless ``keep_imported`` is set. If hourly merging was in use, it also
    applies to the new batches.
    """
    derived_tables = (MERGED_HOURS, tables.LIFETIME_TOTALS, *tables.SUMMARIES)
    tables_to_clear = [
        *tables.DATASETS,
        *derived_tables,
        INVALID_MESSAGES,
        UNUSABLE_EVENTS,
        tables.UNRECOVERED_EVENTS,
    ]
    keys_to_clear = [
        "batches",
        "fed_by",
        "ingested_to_s",
        "backfilled_days",
        "expired_before_s",
    ]
    if not keep_imported:
        tables_to_clear += [*tables.IMPORTED.values(), tables.UNREADABLE_CELLS]
        keys_to_clear += ["cut_over_s"]
    with changing_ledger(warehouse) as txn:
        for table in tables_to_clear:
            txn.clear(table)
        for key in keys_to_clear:
            txn.progress.pop(key, None)
        yield txn
        if "merged_batches" in txn.progress:
            txn.progress["merged_batches"] = sorted(get_batch_records(txn))


def _get_time_span(batches: Sequence[Batch]) -> tuple[int, int]:
    return min(batch.from_s for batch in batches), max(batch.to_s for batch in batches)


def _build_windows_df(spark: SparkSession, batches: Sequence[Batch]) -> DataFrame:
    return create_literal_df(
        spark, batches, "batch_id bigint, from_s bigint, to_s bigint"
    )
