"""Plans for metrics that are not additive across batches, computed exactly or estimated from saved sketches."""

from pyspark.sql import DataFrame, SparkSession

from spendline.jobs import reports
from spendline.operators import percentiles, sketches
from spendline.plans.common import create_scratch_warehouse, read_ledger
from spendline.plans.common_sql import LEDGER_CTE
from spendline.sources.tables import AMOUNT_SUMMARIES, USER_SUMMARIES
from spendline.sources.warehouse import Snapshot, Table


def _save_and_snapshot(table: Table, rows: DataFrame) -> Snapshot:
    warehouse = create_scratch_warehouse(rows.sparkSession)
    with warehouse.change() as txn:
        txn.append(table, rows)
    return warehouse.snapshot()


def spend_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact 50th, 90th and 99th percentiles of each user's amounts across all batches."""
    return percentiles.spend_percentiles(read_ledger(spark, data_dir), ["user_id"])


SPEND_PERCENTILES_SQL = f"""
WITH {LEDGER_CTE}
SELECT user_id, count(*) AS events, quantile_cont(spend::DOUBLE, 0.5) AS p50, quantile_cont(spend::DOUBLE, 0.9) AS p90,
       quantile_cont(spend::DOUBLE, 0.99) AS p99
FROM ledger GROUP BY ALL"""


def weighted_percentile_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a cheap estimate, the weighted average of per-batch percentiles, with the exact value."""
    return percentiles.estimate_weighted_percentiles(read_ledger(spark, data_dir))


WEIGHTED_PERCENTILE_ESTIMATES_SQL = f"""
WITH {LEDGER_CTE},
per_batch AS (
    SELECT user_id, count(*) AS events, quantile_cont(spend::DOUBLE, [0.5, 0.9, 0.99]) AS of_batch
    FROM ledger GROUP BY user_id, batch_id),
overall AS (SELECT user_id, quantile_cont(spend::DOUBLE, [0.5, 0.9, 0.99]) AS of_all FROM ledger GROUP BY user_id)
SELECT user_id, pct, count(*) AS batches, sum(of_batch[nth] * events) / sum(events) AS estimate, of_all[nth] AS actual
FROM per_batch JOIN overall USING (user_id), (VALUES (1, 50), (2, 90), (3, 99)) percents(nth, pct) GROUP BY ALL"""


def merged_percentile_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save amount sketches per batch and user, then estimate each user's percentiles from the sketches alone."""
    amount_sketches = sketches.build_amount_sketches(
        read_ledger(spark, data_dir), "batch_id", "user_id"
    )
    return reports.estimated_percentiles(
        _save_and_snapshot(AMOUNT_SUMMARIES, amount_sketches)
    )


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save user sketches per batch and day, then estimate daily and 7-day active users from the sketches alone."""
    return reports.estimated_active_users(
        _save_and_snapshot(
            USER_SUMMARIES, sketches.build_user_sketches(read_ledger(spark, data_dir))
        )
    )
