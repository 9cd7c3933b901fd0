"""Plans for serving API requests and formatting transactions for display."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendline.functions.times import WEEK
from spendline.jobs.serving import RequestProcessor, query_user_range
from spendline.operators import presentation, requests
from spendline.operators.frames import run_concurrently
from spendline.operators.ordering import with_row_numbers
from spendline.operators.rollups import aggregate_hourly
from spendline.plans.common import (
    accepted_requests,
    read_ledger,
    read_requests,
    saved_tables,
)
from spendline.plans.common_sql import LEDGER_CTE, RESOLVED_CTE, local_time_sql
from spendline.sources.inputs import read_input
from spendline.sources.tables import DATASETS, HOURLY, LEDGER
from spendline.sources.warehouse import Table


def _create_request_handler(
    spark: SparkSession, data_dir: str, endpoint: str, *tables: Table
) -> RequestProcessor:
    tasks = partial(saved_tables, spark, data_dir, *tables), partial(
        accepted_requests, spark, data_dir, endpoint
    )
    return RequestProcessor(*run_concurrently(spark, *tasks))


def _endpoint_requests_cte(endpoint: str) -> str:
    return f"""{LEDGER_CTE}, {RESOLVED_CTE},
asked AS (
    SELECT *, if(tz IN (SELECT name FROM pg_timezone_names() WHERE name LIKE '%/%'), tz, 'UTC') AS zone
    FROM resolved WHERE endpoint = '{endpoint}' AND accepted),
transactions AS (SELECT * FROM asked JOIN ledger USING (user_id) WHERE from_s <= epoch_s AND epoch_s < to_s),
hours AS (SELECT * FROM asked JOIN hourly USING (user_id) WHERE from_s <= hour_s AND hour_s < to_s),
sums AS (
    SELECT asked.*, coalesce(spend, 0)::DECIMAL(28,2) AS total
    FROM asked LEFT JOIN (SELECT request_id, sum(spend) AS spend FROM hours GROUP BY ALL) USING (request_id))"""


_LINE_SQL = f"""CASE WHEN least(from_s, to_s) >= 0 AND greatest(from_s, to_s) < 4102444800 THEN
    'The sum of spend for user ' || user_id || ' from ' || {local_time_sql("from_s", "zone")}
    || ' to ' || {local_time_sql("to_s", "zone")} || ' is ' || total END"""


def resolve_time_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request's bounds to epoch seconds and flag whether the request is accepted."""
    resolved = requests.resolve_requests(read_requests(spark, data_dir))
    return resolved.select("request_id", "from_s", "to_s", "accepted")


RESOLVE_TIME_RANGES_SQL = (
    f"WITH {RESOLVED_CTE} SELECT request_id, from_s, to_s, accepted FROM resolved"
)


def answer_list_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions for each list request from the persisted ledger."""
    return _create_request_handler(spark, data_dir, "list", LEDGER).lists()


ANSWER_LIST_REQUESTS_SQL = f"""
WITH {_endpoint_requests_cte("list")}
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY epoch_s, batch_id DESC, spend) AS position,
       epoch_s, spend
FROM transactions"""


def answer_hour_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly series for each hour request from the persisted hourly sums."""
    return _create_request_handler(spark, data_dir, "hour", HOURLY).hours()


ANSWER_HOUR_REQUESTS_SQL = f"WITH {_endpoint_requests_cte('hour')} SELECT request_id, hour_s, batch_id, spend FROM hours"


def answer_sum_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total for each sum request, at hourly granularity, from the persisted hourly sums."""
    return (
        _create_request_handler(spark, data_dir, "sum", HOURLY).sums().drop("user_id")
    )


ANSWER_SUM_REQUESTS_SQL = f"WITH {_endpoint_requests_cte('sum')} SELECT request_id, from_s, to_s, total FROM sums"


def refresh_dashboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the transaction table, chart and sum panels for each dashboard request, in the viewer's time zone."""
    return _create_request_handler(
        spark, data_dir, "dashboard", LEDGER, HOURLY
    ).dashboards()


REFRESH_DASHBOARDS_SQL = f"""
WITH {_endpoint_requests_cte("dashboard")}
SELECT request_id, 'table' AS panel, epoch_s AS time_s, {local_time_sql("epoch_s", "zone")} AS label,
       spend::DECIMAL(28,2) AS spend
FROM transactions
UNION ALL SELECT request_id, 'chart', hour_s, {local_time_sql("hour_s", "zone", "%H:%M")}, spend FROM hours
UNION ALL SELECT request_id, 'sum', to_s, {_LINE_SQL}, total FROM sums"""


def read_user_range(
    spark: SparkSession, data_dir: str, user_id: str = "u7", length_s: int = WEEK
) -> DataFrame:
    """Write all users' tables, then query one user's rows and total for ``length_s`` before the last batch run."""
    to_s = (
        read_input(spark, data_dir, "batch_runs").agg(F.max("drained_s")).first()[0]
        or 0
    )
    return query_user_range(
        saved_tables(spark, data_dir, *DATASETS), user_id, to_s - length_s, to_s
    )


READ_USER_RANGE_SQL = f"""
WITH {LEDGER_CTE},
week AS (SELECT max(drained_s) - 604800 AS from_s, max(drained_s) AS to_s FROM batch_runs),
found AS (SELECT dataset, time_s, spend FROM datasets, week WHERE user_id = 'u7' AND from_s <= time_s AND time_s < to_s)
SELECT * FROM found
UNION ALL
SELECT 'sum', to_s, (SELECT coalesce(sum(spend), 0) FROM found WHERE dataset = 'hourly')::DECIMAL(28,2) FROM week"""


def spend_summary_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each sum request's result as a sentence, with both bounds in the viewer's time zone."""
    sum_requests = presentation.with_viewer_zone(
        accepted_requests(spark, data_dir, "sum")
    )
    sums = requests.with_hourly_total(
        sum_requests, aggregate_hourly(read_ledger(spark, data_dir))
    )
    return sums.select("request_id", presentation.format_summary_line().alias("line"))


SPEND_SUMMARY_LINES_SQL = f"WITH {_endpoint_requests_cte('sum')} SELECT request_id, {_LINE_SQL} AS line FROM sums"


def exact_range_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sum request's exact total and its difference from the total at hourly granularity."""
    return requests.compare_exact_and_hourly_totals(
        accepted_requests(spark, data_dir, "sum"), read_ledger(spark, data_dir)
    )


EXACT_RANGE_SUMS_SQL = f"""
WITH {_endpoint_requests_cte("sum")}
SELECT request_id, count(spend) AS events, coalesce(sum(spend), 0)::DECIMAL(28,2) AS exact_total, total AS hourly_total,
       (total - exact_total)::DECIMAL(28,2) AS difference
FROM sums LEFT JOIN transactions USING (request_id) GROUP BY request_id, total"""


def sums_at_request_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each request's point-in-time total, from the batches that had run by then, with the final total."""
    hourly = aggregate_hourly(read_ledger(spark, data_dir), "batch_id")
    runs = read_input(spark, data_dir, "batch_runs")
    return requests.compare_served_and_final_totals(
        accepted_requests(spark, data_dir, "sum"), hourly, runs
    )


SUMS_AT_REQUEST_TIME_SQL = f"""
WITH {_endpoint_requests_cte("sum")},
served AS (SELECT request_id, spend FROM hours JOIN batch_runs USING (batch_id) WHERE drained_s <= requested_s)
SELECT request_id, coalesce(sum(spend), 0)::DECIMAL(28,2) AS served_total, total AS final_total,
       served_total != total AS stale
FROM sums LEFT JOIN served USING (request_id) GROUP BY request_id, total"""


def statement_rows(
    spark: SparkSession, data_dir: str, zone: str = "America/Los_Angeles"
) -> DataFrame:
    """Build each user's statement: one row per transaction with its local date and time."""
    return presentation.statement_rows(read_ledger(spark, data_dir), zone)


STATEMENT_ROWS_SQL = f"""
WITH {LEDGER_CTE}
SELECT user_id, {local_time_sql("epoch_s", "'America/Los_Angeles'")} AS local_time, spend FROM ledger"""


def timeline_points(
    spark: SparkSession, data_dir: str, zone: str = "Asia/Kolkata"
) -> DataFrame:
    """Convert all users' hourly sums to chart points labelled with the local time."""
    return presentation.timeline_points(
        aggregate_hourly(read_ledger(spark, data_dir), "batch_id"), zone
    )


TIMELINE_POINTS_SQL = f"""
WITH {LEDGER_CTE}
SELECT user_id, hour_s * 1000 AS time_ms, batch_id,
       {local_time_sql("hour_s", "'Asia/Kolkata'", "%H:%M")} AS label, spend
FROM hourly"""


def order_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign global row numbers to the ledger by user and time, breaking ties with the latest batch first."""
    ledger = read_ledger(spark, data_dir).drop("as_of_s")
    numbered = with_row_numbers(
        ledger, [], ["user_id", *requests.transaction_sort_order()], "position"
    )
    return numbered.select("position", "user_id", "epoch_s", "batch_id", "spend")


ORDER_SERIES_SQL = f"""
WITH {LEDGER_CTE}
SELECT row_number() OVER (ORDER BY user_id, epoch_s, batch_id DESC, spend) AS position,
       user_id, epoch_s, batch_id, spend
FROM ledger"""
