"""Table maintenance plans: upserts, backfills, rewindowing, retention and compaction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendline.functions.numbers import LONG_MIN, money_sum
from spendline.functions.times import hour_start, utc_day
from spendline.jobs import batches, maintenance
from spendline.operators.frames import repartition_by_key
from spendline.operators.rollups import rollup_aggregates, transaction_aggregates
from spendline.operators.schedule import get_schedule_span
from spendline.plans.common import (
    create_scratch_warehouse,
    read_events_and_runs,
    read_ledger,
    saved_tables,
)
from spendline.plans.common_sql import COMPLETE_CTE, LEDGER_CTE, SUM_SQL, hour_sql
from spendline.sources.datasets import read_datasets
from spendline.sources.inputs import read_input
from spendline.sources.tables import DATASETS, HOURLY, LEDGER
from spendline.sources.warehouse import Warehouse


def upsert_hourly(spark: SparkSession, data_dir: str, sittings: int = 3) -> DataFrame:
    """Upsert batches into one row per user and hour in ``sittings`` runs, replay the last run, and return the table."""
    root = saved_tables(spark, data_dir, LEDGER).warehouse.root.path
    batch_ids = [
        batch.batch_id
        for batch in batches.collect_scheduled_batches(
            read_input(spark, data_dir, "batch_runs")
        )
    ]
    groups = [
        batch_ids[
            len(batch_ids)
            * index
            // sittings : len(batch_ids)
            * (index + 1)
            // sittings
        ]
        for index in range(sittings)
    ]
    for group in (*groups, groups[-1]):
        maintenance.merge_batches(Warehouse(spark, root), group)
    return Warehouse(spark, root).snapshot().read(maintenance.MERGED_HOURS).drop("day")


UPSERT_HOURLY_SQL = f"""
WITH {LEDGER_CTE}
SELECT user_id, {hour_sql("epoch_s")} AS hour_s, count(*) AS events, {SUM_SQL} AS spend, max(batch_id) AS last_batch_id
FROM ledger GROUP BY ALL"""


def _filter_corrected_hours(hourly: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the hourly rows that match a correction on user and hour, treating null hours as equal.

    Corrections grow with event volume, so they are partitioned for a shuffle hash join instead of broadcast.
    """
    join_keys = ["user_id", "_hour"]
    null_safe_hour = F.coalesce("hour_s", F.lit(LONG_MIN))
    partitioned_corrections = repartition_by_key(
        corrections.withColumn("_hour", null_safe_hour), *join_keys
    ).hint("shuffle_hash")
    return (
        hourly.withColumn("_hour", null_safe_hour)
        .join(partitioned_corrections, join_keys, "left_semi")
        .drop("_hour")
    )


def backfill_lost_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill events dropped by the batch windows, and return each affected hour's saved spend before and after."""
    initial_snapshot = saved_tables(spark, data_dir, *DATASETS)
    backfilled = maintenance.backfill(
        initial_snapshot.warehouse, *read_events_and_runs(spark, data_dir)
    )
    corrections = initial_snapshot.warehouse.snapshot().read_added(
        HOURLY, since=initial_snapshot
    )
    original_hourly = _filter_corrected_hours(
        initial_snapshot.read(HOURLY), corrections
    )
    changes = backfilled.select(
        "user_id", hour_start("epoch_s").alias("hour_s"), F.lit(1).alias("recovered")
    )
    for hourly_spend in (
        original_hourly.selectExpr(
            "user_id", "hour_s", "spend AS spend_before", "spend AS spend_after"
        ),
        corrections.selectExpr("user_id", "hour_s", "spend AS spend_after"),
    ):
        changes = changes.unionByName(hourly_spend, allowMissingColumns=True)
    return (
        changes.groupBy("user_id", "hour_s")
        .agg(
            F.sum("recovered").alias("recovered"),
            *(
                money_sum(column).alias(column)
                for column in ("spend_before", "spend_after")
            ),
        )
        .filter("recovered > 0")
    )


BACKFILL_LOST_EVENTS_SQL = f"""
WITH {COMPLETE_CTE},
judged AS (
    SELECT *, coalesce(from_s < epoch_s AND epoch_s < to_s, false) AS kept
    FROM complete LEFT JOIN batch_runs USING (batch_id)
    WHERE (SELECT min(from_s) FROM batch_runs) < epoch_s AND epoch_s < (SELECT max(to_s) FROM batch_runs))
SELECT user_id, {hour_sql("epoch_s")} AS hour_s, count(*) FILTER (NOT kept) AS recovered,
       (sum(spend) FILTER (kept))::DECIMAL(28,2) AS spend_before, {SUM_SQL} AS spend_after
FROM judged GROUP BY ALL HAVING recovered > 0"""


def rewindow_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute batch totals using start-inclusive event-time windows, so late and boundary rows are retained."""
    return maintenance.rewindow(
        create_scratch_warehouse(spark), *read_events_and_runs(spark, data_dir)
    )


REWINDOW_HISTORY_SQL = f"""
WITH {COMPLETE_CTE},
assigned AS (
    SELECT user_id, spend, batch_id AS drained_by,
           (SELECT min(batch_id) FROM batch_runs WHERE from_s <= epoch_s AND epoch_s < to_s) AS batch_id
    FROM complete)
SELECT batch_id, user_id, to_s AS as_of_s, count(*) AS events, count(*) FILTER (drained_by != batch_id) AS moved,
       {SUM_SQL} AS spend
FROM assigned JOIN batch_runs USING (batch_id) GROUP BY ALL"""


def expire_old_transactions(
    spark: SparkSession, data_dir: str, keep_days: int = maintenance.RETENTION_DAYS
) -> DataFrame:
    """Apply ledger retention as of the schedule's end and return the three tables; rollups keep their full history."""
    warehouse, (events, runs) = create_scratch_warehouse(spark), read_events_and_runs(
        spark, data_dir
    )
    batches.full_refresh(warehouse, events, runs)
    maintenance.expire_transactions(warehouse, get_schedule_span(runs)[1], keep_days)
    return read_datasets(warehouse.snapshot()).select(
        "batch_id", "dataset", "user_id", "time_s", "spend"
    )


EXPIRE_OLD_TRANSACTIONS_SQL = f"""
WITH {LEDGER_CTE}
SELECT * FROM datasets
WHERE dataset != 'ledger' OR time_s >= (SELECT (floor(max(to_s) / 86400) - 14) * 86400 FROM batch_runs)"""


def compact_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ledger with separate files per batch, compact it, and return daily totals and file counts."""
    warehouse = create_scratch_warehouse(spark)
    with warehouse.change() as txn:
        fragmented = txn.append(LEDGER, read_ledger(spark, data_dir), lot="batch_id")
    maintenance.compact(warehouse)
    compacted = warehouse.snapshot().read(LEDGER)
    day = utc_day("epoch_s").alias("day")

    def count_files_and_batches(ledger: DataFrame, file_count_col: str) -> DataFrame:
        file_batches = ledger.select(
            day, F.input_file_name().alias("file"), "batch_id"
        ).distinct()
        counts = F.count_distinct("file").alias(file_count_col), F.count_distinct(
            "batch_id"
        ).alias("batches")
        return file_batches.groupBy("day").agg(*counts)

    return (
        compacted.groupBy(day, "user_id")
        .agg(*transaction_aggregates())
        .groupBy("day")
        .agg(*rollup_aggregates(), F.count("*").alias("users"))
        .join(
            count_files_and_batches(fragmented, "files_before").drop("batches"), "day"
        )
        .join(count_files_and_batches(compacted, "files_after"), "day")
        .select(
            "day", "events", "users", "batches", "spend", "files_before", "files_after"
        )
    )
