"""Batch ingestion plans for each source: the message queue, staged CSV files and retained events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendline.functions.times import utc_day
from spendline.jobs import batches
from spendline.jobs.batches import Batch
from spendline.jobs.maintenance import reconcile_batches
from spendline.jobs.messaging import stage_messages, stage_pending
from spendline.operators.frames import union_all
from spendline.operators.schedule import get_schedule_span
from spendline.plans.common import (
    create_scratch_warehouse,
    read_events_and_runs,
    read_ledger,
    read_messages,
)
from spendline.plans.common_sql import (
    COPIES_CTE,
    DECODED_CTE,
    DRAINS_CTE,
    LEDGER_CTE,
    MIDDLE_SQL,
    ROLLUPS_CTE,
    SUM_SQL,
    amount_sql,
    day_sql,
    hour_sql,
    integer_sql,
)
from spendline.sources.datasets import read_datasets
from spendline.sources.files import create_scratch_folder
from spendline.sources.inputs import read_input
from spendline.sources.staging import (
    count_csv_line_outcomes,
    read_staging,
    restore_csv_files,
)
from spendline.sources.warehouse import Warehouse
from spendline.streaming.consumers import drain_into_batch
from spendline.streaming.replay import replay_split_at

_DATASET_COLUMNS = ("dataset", "user_id", "time_s", "spend")


def _build_full_schedule_batch(spark: SparkSession, data_dir: str) -> Batch:
    return Batch(0, *get_schedule_span(read_input(spark, data_dir, "batch_runs")))


def _restore_staging(spark: SparkSession, data_dir: str) -> str:
    staging_dir = f"{create_scratch_folder(spark, 'staging')}/csv"
    restore_csv_files(read_input(spark, data_dir, "staged_lines"), staging_dir)
    return staging_dir


def process_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the entire spend topic as one batch spanning the schedule, and return the three saved tables."""
    warehouse = create_scratch_warehouse(spark)
    batches.process_batch(
        warehouse,
        read_messages(spark, data_dir),
        _build_full_schedule_batch(spark, data_dir),
    )
    return read_datasets(warehouse.snapshot()).select(*_DATASET_COLUMNS)


PROCESS_BATCH_SQL = f"""
WITH {DECODED_CTE},
ledger AS (
    SELECT *, 0 AS batch_id FROM decoded, (SELECT min(from_s) AS from_s, max(to_s) AS as_of_s FROM batch_runs)
    WHERE from_s < epoch_s AND epoch_s < as_of_s),
{ROLLUPS_CTE}
SELECT * EXCLUDE batch_id FROM datasets"""


def reset_and_load_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the schedule's last two main loads. Each resets the tables, so only the last ten hours remain."""
    warehouse = create_scratch_warehouse(spark)
    messages = read_messages(spark, data_dir)
    schedule_end_s = _build_full_schedule_batch(spark, data_dir).to_s
    for now_s in (schedule_end_s - batches.MAIN_WINDOW_S, schedule_end_s):
        batches.reset_and_load(warehouse, messages, now_s)
    return read_datasets(warehouse.snapshot()).select(*_DATASET_COLUMNS)


RESET_AND_LOAD_RECENT_SQL = f"""
WITH {DECODED_CTE},
ledger AS (
    SELECT *, 0 AS batch_id FROM decoded, (SELECT max(to_s) AS as_of_s FROM batch_runs)
    WHERE as_of_s - 36000 < epoch_s AND epoch_s < as_of_s),
{ROLLUPS_CTE}
SELECT * EXCLUDE batch_id FROM datasets"""


def run_batch_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the schedule up to its median drain time, resume to completion, and return the three saved tables."""
    root = create_scratch_folder(spark, "tables")
    messages = read_messages(spark, data_dir)
    runs = read_input(spark, data_dir, "batch_runs")
    median_drained_s = runs.agg(F.percentile_approx("drained_s", 0.5)).first()[0]
    batches.run_schedule(
        Warehouse(spark, root), messages, runs, until_s=median_drained_s
    )
    batches.run_schedule(Warehouse(spark, root), messages, runs)
    return read_datasets(Warehouse(spark, root).snapshot()).select(
        "batch_id", *_DATASET_COLUMNS
    )


RUN_BATCH_SCHEDULE_SQL = f"""
WITH {DECODED_CTE}, {DRAINS_CTE},
ledger AS (
    SELECT *, to_s AS as_of_s FROM decoded JOIN drains USING (seq) JOIN batch_runs USING (batch_id)
    WHERE from_s < epoch_s AND epoch_s < to_s),
{ROLLUPS_CTE}
SELECT * FROM datasets"""


def drain_pending(
    spark: SparkSession, data_dir: str, subscription_id: str = "aggregator"
) -> DataFrame:
    """Drain a subscription into a batch at the schedule's midpoint and end, and return the three saved tables."""
    warehouse = create_scratch_warehouse(spark)
    message_log, calls = (
        read_input(spark, data_dir, table)
        for table in ("topic_messages", "subscription_calls")
    )
    _, from_s, to_s = _build_full_schedule_batch(spark, data_dir)
    midpoint_s = (from_s + to_s) // 2
    for stream, window in zip(
        replay_split_at(message_log, "published_s", [midpoint_s]),
        [(from_s, midpoint_s), (midpoint_s, to_s)],
    ):
        drain_into_batch(stream, calls, subscription_id, warehouse, *window)
    zero_based_batch_id = (F.col("batch_id") - batches.FIRST_AUTO_BATCH_ID).alias(
        "batch_id"
    )
    return read_datasets(warehouse.snapshot()).select(
        zero_based_batch_id, *_DATASET_COLUMNS
    )


DRAIN_PENDING_SQL = f"""
WITH {DECODED_CTE}, {COPIES_CTE},
span AS (SELECT [min(from_s), (min(from_s) + max(to_s)) // 2, max(to_s)] AS bounds FROM batch_runs),
ledger AS (
    SELECT user_id, epoch_s, spend, (published_s > bounds[2])::BIGINT AS batch_id, bounds[batch_id + 2] AS as_of_s
    FROM members, span
    WHERE seq IN (SELECT seq FROM copies WHERE subscription_id = 'aggregator')
      AND user_id IS NOT NULL AND spend IS NOT NULL AND bounds[batch_id + 1] < epoch_s AND epoch_s < as_of_s),
{ROLLUPS_CTE}
SELECT * FROM datasets"""


def stage_messages_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage valid spend messages as CSV files and read them back."""
    staging_dir = create_scratch_folder(spark, "staging")
    stage_messages(read_messages(spark, data_dir), staging_dir)
    return read_staging(spark, staging_dir).select("epoch_s", "user_id", "spend")


STAGE_MESSAGES_CSV_SQL = (
    f"WITH {DECODED_CTE} SELECT epoch_s, user_id, spend FROM decoded"
)


def stage_pending_messages(
    spark: SparkSession, data_dir: str, subscription_id: str = "archive"
) -> DataFrame:
    """Stage a subscription's queue at the schedule's midpoint and twice at its end; return each run's staged rows."""
    staging_dir = create_scratch_folder(spark, "staging")
    message_log = read_messages(spark, data_dir)
    calls, (_, from_s, to_s) = read_input(
        spark, data_dir, "subscription_calls"
    ), _build_full_schedule_batch(spark, data_dir)
    midpoint_seq = (
        message_log.filter(F.col("published_s") <= (from_s + to_s) // 2)
        .agg(F.max("seq"))
        .first()[0]
    )
    staged_dfs = []
    for run_no, available_messages in enumerate(
        [
            message_log.filter(F.col("seq") <= F.lit(midpoint_seq)),
            message_log,
            message_log,
        ],
        1,
    ):
        stage_pending(available_messages, calls, subscription_id, staging_dir)
        staged_dfs.append(
            read_staging(spark, staging_dir).withColumn("run_no", F.lit(run_no))
        )
    return union_all(staged_dfs).select("run_no", "epoch_s", "user_id", "spend")


STAGE_PENDING_MESSAGES_SQL = f"""
WITH {DECODED_CTE}, {COPIES_CTE}
SELECT if(seq <= (SELECT max(seq) FROM topic_messages WHERE published_s <= {MIDDLE_SQL}), 1, 2) AS run_no,
       epoch_s, user_id, spend
FROM members
WHERE seq IN (SELECT seq FROM copies WHERE subscription_id = 'archive')
  AND user_id IS NOT NULL AND epoch_s IS NOT NULL AND spend IS NOT NULL"""


def read_staged_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived CSV files and parse them into transactions using each file's own header."""
    return read_staging(spark, _restore_staging(spark, data_dir))


_CSV_FIELD = """("([^"]|"")*"|[^",]*)"""
_RECORDS_CTE = f"""split_lines AS (
    SELECT *, [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
               FOR field IN regexp_extract_all(line_text || ',', '{_CSV_FIELD},', 1)] AS fields
    FROM staged_lines WHERE regexp_full_match(line_text || ',', '({_CSV_FIELD},)+')),
headers AS (
    SELECT file_id, fields AS names FROM split_lines
    WHERE line_no = 1 AND list_sort([name FOR name IN fields IF name IN ('spend', 'timestamp', 'user_id')])
                          = ['spend', 'timestamp', 'user_id']),
judged AS (
    SELECT file_id, batch_id, nullif(fields[list_position(names, 'user_id')], '') AS user_id,
           {integer_sql("fields[list_position(names, 'timestamp')]")} AS epoch_s,
           {amount_sql("fields[list_position(names, 'spend')]")} AS spend,
           CASE WHEN names IS NULL THEN 'unusable_header' WHEN fields IS NULL THEN 'bad_quoting'
                WHEN len(fields) != len(names) THEN 'wrong_width'
                WHEN user_id IS NULL OR epoch_s IS NULL OR spend IS NULL THEN 'bad_value' ELSE 'kept' END AS outcome
    FROM staged_lines NATURAL LEFT JOIN split_lines LEFT JOIN headers USING (file_id) WHERE line_no > 1),
records AS (SELECT * EXCLUDE outcome FROM judged WHERE outcome = 'kept')"""

READ_STAGED_CSV_SQL = f"WITH {_RECORDS_CTE} SELECT * FROM records"


def staged_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each staged file's accepted lines and its rejected lines by reason, so none are dropped silently."""
    outcomes = count_csv_line_outcomes(spark, _restore_staging(spark, data_dir))
    return outcomes.groupBy("batch_id", "file_id", "outcome").agg(
        F.sum("lines").alias("lines")
    )


STAGED_LINE_REPORT_SQL = f"""
WITH {_RECORDS_CTE} SELECT batch_id, file_id, outcome, count(*) AS lines FROM judged GROUP BY ALL"""


def aggregate_staged_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess the last six hours of every batch from its staged files, and return the three saved tables."""
    warehouse = create_scratch_warehouse(spark)
    schedule = batches.collect_scheduled_batches(
        read_input(spark, data_dir, "batch_runs")
    )
    batches.aggregate_staging(
        warehouse,
        _restore_staging(spark, data_dir),
        {b.batch_id: b.to_s for b in schedule},
    )
    return read_datasets(warehouse.snapshot()).select("batch_id", *_DATASET_COLUMNS)


AGGREGATE_STAGED_CSV_SQL = f"""
WITH {_RECORDS_CTE},
ledger AS (
    SELECT *, to_s AS as_of_s FROM records JOIN batch_runs USING (batch_id)
    WHERE to_s - 21600 < epoch_s AND epoch_s < to_s),
{ROLLUPS_CTE}
SELECT * FROM datasets"""


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every batch of the three tables from the retained events and return them."""
    warehouse = create_scratch_warehouse(spark)
    batches.full_refresh(warehouse, *read_events_and_runs(spark, data_dir))
    datasets = read_datasets(warehouse.snapshot())
    return datasets.select(
        "batch_id",
        "dataset",
        "user_id",
        "time_s",
        utc_day("time_s").alias("day"),
        "spend",
    )


FULL_REFRESH_SQL = f"""
WITH {LEDGER_CTE} SELECT batch_id, dataset, user_id, time_s, {day_sql("time_s")} AS day, spend FROM datasets"""


def resume_stopped_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery: interrupt the last batch after its ledger write, finish it on restart, and replay the first.

    Returns each saved table's resulting row count and spend per batch and user.
    """
    root = create_scratch_folder(spark, "tables")
    events, runs = read_events_and_runs(spark, data_dir)
    schedule = batches.collect_scheduled_batches(runs)
    first_batch_id, last_batch_id = (
        read_ledger(spark, data_dir).agg(F.min("batch_id"), F.max("batch_id")).first()
    )

    interrupted_warehouse = Warehouse(spark, root)
    batches.load_batches(
        interrupted_warehouse,
        events,
        [batch for batch in schedule if batch.batch_id != last_batch_id],
    )
    batches.start_batches(
        interrupted_warehouse,
        events,
        [batch for batch in schedule if batch.batch_id == last_batch_id],
    )

    restarted_warehouse = Warehouse(spark, root)
    batches.finish_batches(restarted_warehouse)
    batches.load_batches(
        restarted_warehouse,
        events,
        [batch for batch in schedule if batch.batch_id == first_batch_id],
    )
    return reconcile_batches(restarted_warehouse.snapshot())


RESUME_STOPPED_BATCH_SQL = f"""
WITH {LEDGER_CTE}
SELECT batch_id, user_id, count(*) AS ledger_rows, count(DISTINCT {hour_sql("epoch_s")}) AS hourly_rows,
       1::BIGINT AS totals_rows, {SUM_SQL} AS ledger_spend, {SUM_SQL} AS hourly_spend, {SUM_SQL} AS totals_spend
FROM ledger GROUP BY batch_id, user_id"""
