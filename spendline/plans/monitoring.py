"""Monitoring reports for the event feed, batch windows and query service."""

from pyspark.sql import DataFrame, SparkSession

from spendline.operators import monitoring, schedule, sketches
from spendline.operators.ledger import filter_complete_rows, with_outcome
from spendline.operators.requests import resolve_requests
from spendline.plans.common import read_events_and_runs, read_ledger, read_requests
from spendline.plans.common_sql import (
    COMPLETE_CTE,
    LEDGER_CTE,
    RESOLVED_CTE,
    SUM_SQL,
    hour_sql,
)
from spendline.sources.inputs import read_input


def window_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the events and spend that each batch kept or dropped, by drop reason."""
    return monitoring.summarize_window_outcomes(
        with_outcome(*read_events_and_runs(spark, data_dir))
    )


WINDOW_LOSS_REPORT_SQL = f"""
SELECT batch_id,
       CASE WHEN user_id IS NULL OR epoch_s IS NULL OR spend IS NULL THEN 'incomplete'
            WHEN to_s IS NULL THEN 'unknown_batch' WHEN epoch_s IN (from_s, to_s) THEN 'on_bound'
            WHEN epoch_s < from_s THEN 'late' WHEN epoch_s > to_s THEN 'early' ELSE 'kept' END AS outcome,
       count(*) AS events, coalesce({SUM_SQL}, 0) AS spend
FROM spend_events LEFT JOIN batch_runs USING (batch_id) GROUP BY ALL"""


def schedule_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps and overlaps between batch windows, with the transaction count and spend in each."""
    events, runs = read_events_and_runs(spark, data_dir)
    return schedule.find_gaps_and_overlaps(filter_complete_rows(events), runs)


SCHEDULE_COVERAGE_REPORT_SQL = f"""
WITH {COMPLETE_CTE},
cuts AS (SELECT DISTINCT unnest([from_s + 1, to_s]) AS cut_s FROM batch_runs WHERE from_s + 1 < to_s),
stretches AS (
    SELECT cut_s AS from_s, lead(cut_s) OVER (ORDER BY cut_s) AS to_s,
           (SELECT count(*) FROM batch_runs run WHERE run.from_s < cut_s AND cut_s < run.to_s) AS windows
    FROM cuts)
SELECT from_s, to_s, windows, count(spend) AS events, coalesce({SUM_SQL}, 0) AS spend
FROM stretches LEFT JOIN complete ON from_s <= epoch_s AND epoch_s < to_s
WHERE to_s IS NOT NULL AND windows != 1 GROUP BY ALL"""


def delivery_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays per batch, for tuning the allowed lateness of windows and streams."""
    return monitoring.summarize_delivery_delays(
        read_input(spark, data_dir, "spend_events")
    )


DELIVERY_DELAY_REPORT_SQL = """
SELECT batch_id, events, events - coalesce(len(delays), 0) AS ahead, delays[(len(delays) * 50 + 99) // 100] AS p50_s,
       delays[(len(delays) * 95 + 99) // 100] AS p95_s, delays[(len(delays) * 99 + 99) // 100] AS p99_s,
       delays[-1] AS max_s
FROM (SELECT batch_id, count(*) AS events, list_sort(list(arrived_s - epoch_s) FILTER (epoch_s <= arrived_s)) AS delays
      FROM spend_events WHERE epoch_s IS NOT NULL GROUP BY batch_id)"""


def wait_tradeoff_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the late data that hourly windows would drop at each candidate allowed lateness, from zero to a week."""
    return monitoring.compute_losses_by_wait(
        filter_complete_rows(read_input(spark, data_dir, "spend_events"))
    )


WAIT_TRADEOFF_REPORT_SQL = f"""
WITH {COMPLETE_CTE},
tried AS (
    SELECT *, arrived_s >= {hour_sql("epoch_s")} + 3600 + wait_s AS late
    FROM complete, unnest({list(monitoring.CANDIDATE_WAITS_S)}::BIGINT[]) waits(wait_s) WHERE epoch_s <= arrived_s)
SELECT wait_s, count(*) FILTER (late) AS late_events, late_events / count(*) AS late_share,
       sum(if(late, spend, 0))::DECIMAL(28,2) AS late_spend
FROM tried GROUP BY wait_s"""


def same_second_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transactions that share a user and second, and how much of their spend may be duplicated by retries."""
    return monitoring.same_second_collisions(
        filter_complete_rows(read_input(spark, data_dir, "spend_events"))
    )


SAME_SECOND_COLLISIONS_SQL = f"""
WITH {COMPLETE_CTE}
SELECT user_id, epoch_s, count(*) AS events, count(DISTINCT spend) AS amounts, count(DISTINCT batch_id) AS batches,
       {SUM_SQL} AS spend, (sum(spend) - sum(DISTINCT spend))::DECIMAL(28,2) AS repeated_spend
FROM complete GROUP BY ALL HAVING events > 1"""


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin each batch's amounts in steps of 10 over the expected range of 20 to 100, plus underflow and overflow."""
    return monitoring.amount_histogram(read_ledger(spark, data_dir))


AMOUNT_HISTOGRAM_SQL = f"""
WITH {LEDGER_CTE},
placed AS (
    SELECT *, CASE WHEN spend < 20 THEN 0 WHEN spend > 100 THEN 9
                   ELSE least(floor(spend)::INTEGER // 10 - 1, 8) END AS bucket
    FROM ledger),
grid AS (SELECT batch_id, count(*) AS batch_events, unnest(range(10))::INTEGER AS bucket FROM ledger GROUP BY batch_id)
SELECT batch_id, bucket, count(spend) AS events, coalesce({SUM_SQL}, 0) AS spend, events / batch_events AS share
FROM grid LEFT JOIN placed USING (batch_id, bucket) GROUP BY batch_id, bucket, batch_events"""


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who account for at least 2% of a batch and would be hot keys in a store keyed by user."""
    return sketches.find_heavy_hitters(read_input(spark, data_dir, "spend_events"))


def request_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report request volume, distinct users queried, rejected requests and empty ranges per endpoint and hour."""
    return monitoring.summarize_request_usage(
        resolve_requests(read_requests(spark, data_dir))
    )


REQUEST_USAGE_REPORT_SQL = f"""
WITH {RESOLVED_CTE}
SELECT endpoint, {hour_sql("requested_s")} AS hour_s, count(*) AS requests, count(DISTINCT user_id) AS users,
       count(*) FILTER (NOT accepted) AS rejected, count(*) FILTER (accepted AND to_s <= from_s) AS empty_ranges,
       max(to_s - from_s) FILTER (accepted AND to_s > from_s) AS longest_range_s
FROM resolved GROUP BY ALL"""
