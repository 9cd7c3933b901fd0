"""Spend rollups by hour, batch and calendar period."""

from pyspark.sql import DataFrame, SparkSession

from spendline.functions.times import hour_start
from spendline.operators import ledger, rollups, trailing
from spendline.operators.ledger import (
    TRANSACTION_COLUMNS,
    filter_complete_rows,
    extract_log_transactions,
)
from spendline.operators.rollups import aggregate_hourly
from spendline.operators.schedule import get_schedule_span
from spendline.plans.common import read_ledger
from spendline.plans.common_sql import (
    COMPLETE_CTE,
    LEDGER_CTE,
    SUM_SQL,
    day_sql,
    hour_sql,
)
from spendline.sources.inputs import read_input

JANUARY_2024 = (1_704_067_200, 1_706_745_600)

_USER_HOURS_CTE = f"{LEDGER_CTE}, user_hours AS (SELECT user_id, hour_s, {SUM_SQL} AS spend FROM hourly GROUP BY ALL)"


def filter_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter transactions to the full schedule span, keeping late arrivals and dropping out-of-range timestamps."""
    events = filter_complete_rows(read_input(spark, data_dir, "spend_events"))
    return ledger.filter_window(
        events, *get_schedule_span(read_input(spark, data_dir, "batch_runs"))
    ).select(TRANSACTION_COLUMNS)


FILTER_WINDOW_SQL = f"""
WITH {COMPLETE_CTE}
SELECT user_id, epoch_s, spend FROM complete
WHERE (SELECT min(from_s) FROM batch_runs) < epoch_s AND epoch_s < (SELECT max(to_s) FROM batch_runs)"""


def bucket_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complete transaction with its hour bucket, for tracing an hourly sum to its source rows."""
    events = filter_complete_rows(read_input(spark, data_dir, "spend_events"))
    return events.select(*TRANSACTION_COLUMNS, hour_start("epoch_s").alias("hour_s"))


BUCKET_BY_HOUR_SQL = f"""
WITH {COMPLETE_CTE} SELECT user_id, epoch_s, spend, {hour_sql("epoch_s")} AS hour_s FROM complete"""


def hourly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend per user and hour over all complete events, ignoring batch windows."""
    return aggregate_hourly(
        filter_complete_rows(read_input(spark, data_dir, "spend_events"))
    ).drop("events")


HOURLY_SPEND_SQL = f"""
WITH {COMPLETE_CTE} SELECT user_id, {hour_sql("epoch_s")} AS hour_s, {SUM_SQL} AS spend FROM complete GROUP BY ALL"""


def events_hourly_spend(
    spark: SparkSession, data_dir: str, window: tuple[int, int] = JANUARY_2024
) -> DataFrame:
    """Aggregate spend per user and hour from a generic event log, within an ingest window."""
    return aggregate_hourly(
        extract_log_transactions(read_input(spark, data_dir, "events"), *window)
    ).drop("events")


EVENTS_HOURLY_SPEND_SQL = f"""
SELECT user_id, {hour_sql("epoch_s")} AS hour_s, {SUM_SQL} AS spend
FROM (SELECT user_id::VARCHAR AS user_id, epoch_us(ts) // 1000000 AS epoch_s,
             if(abs(value) < 0.004, 0, TRY_CAST(value::VARCHAR AS DECIMAL(18,2))) AS spend
      FROM events)
WHERE user_id IS NOT NULL AND spend IS NOT NULL AND {JANUARY_2024[0]} < epoch_s AND epoch_s < {JANUARY_2024[1]}
GROUP BY ALL"""


def user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's total per batch, timestamped at the window end rather than at their last transaction."""
    return rollups.aggregate_batch_totals(read_ledger(spark, data_dir))


USER_TOTALS_SQL = (
    f"WITH {LEDGER_CTE} SELECT user_id, batch_id, as_of_s, spend FROM totals"
)


def running_user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's batch total and running lifetime total as of the end of each batch window."""
    return rollups.with_running_spend(user_totals(spark, data_dir))


RUNNING_USER_TOTALS_SQL = f"""
WITH {LEDGER_CTE}
SELECT user_id, batch_id, as_of_s, spend,
       (sum(spend) OVER (PARTITION BY user_id ORDER BY as_of_s, batch_id))::DECIMAL(28,2) AS running_spend
FROM totals"""


def calendar_rollups(
    spark: SparkSession, data_dir: str, zone: str = "America/Los_Angeles"
) -> DataFrame:
    """Aggregate each user's spend by local day, week and month, for ranges too long to chart by hour."""
    return rollups.calendar_rollups(read_ledger(spark, data_dir), zone)


CALENDAR_ROLLUPS_SQL = f"""
WITH {LEDGER_CTE}
SELECT user_id, grain, date_trunc(grain, timezone('America/Los_Angeles', to_timestamp(epoch_s)))::DATE AS period_start,
       count(*) AS events, {SUM_SQL} AS spend
FROM ledger, (VALUES ('day'), ('week'), ('month')) grains(grain) GROUP BY ALL"""


def dense_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dense hourly series per user, with missing hours zero-filled and a running total."""
    return rollups.fill_missing_hours(aggregate_hourly(read_ledger(spark, data_dir)))


DENSE_HOURLY_SERIES_SQL = f"""
WITH {_USER_HOURS_CTE},
grid AS (SELECT user_id, unnest(generate_series(min(hour_s), max(hour_s), 3600)) AS hour_s FROM hourly GROUP BY user_id)
SELECT user_id, hour_s, coalesce(spend, 0) AS spend,
       (sum(spend) OVER (PARTITION BY user_id ORDER BY hour_s))::DECIMAL(28,2) AS running_spend
FROM grid LEFT JOIN user_hours USING (user_id, hour_s)"""


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate service-wide transactions, active users, new users and spend by hour, including empty hours."""
    return rollups.aggregate_service_traffic(
        aggregate_hourly(read_ledger(spark, data_dir))
    )


HOURLY_TRAFFIC_SQL = f"""
WITH {LEDGER_CTE},
grid AS (SELECT unnest(generate_series(min(hour_s), max(hour_s), 3600)) AS hour_s FROM hourly),
placed AS (SELECT *, {hour_sql("epoch_s")} AS hour_s, min(epoch_s) OVER (PARTITION BY user_id) AS first_s FROM ledger)
SELECT hour_s, count(spend) AS events, count(DISTINCT user_id) AS users,
       count(DISTINCT user_id) FILTER (epoch_s = first_s) AS new_users, coalesce({SUM_SQL}, 0) AS spend
FROM grid LEFT JOIN placed USING (hour_s) GROUP BY ALL"""


def top_spenders_per_day(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return each day's top spenders along with the day's total spend."""
    return rollups.find_top_spenders(read_ledger(spark, data_dir), places)


TOP_SPENDERS_PER_DAY_SQL = f"""
WITH {LEDGER_CTE}
SELECT day, (row_number() OVER (PARTITION BY day ORDER BY spend DESC, user_id))::INTEGER AS place, user_id, spend,
       (sum(spend) OVER (PARTITION BY day))::DECIMAL(28,2) AS day_spend
FROM (SELECT {day_sql("epoch_s")} AS day, user_id, {SUM_SQL} AS spend FROM ledger GROUP BY ALL)
QUALIFY place <= 10"""


def trailing_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's trailing one-hour and six-hour spend at each distinct transaction timestamp."""
    return trailing.trailing_spend(read_ledger(spark, data_dir))


TRAILING_SPEND_SQL = f"""
WITH {LEDGER_CTE}
SELECT DISTINCT user_id, epoch_s, (sum(spend) OVER one_hour)::DECIMAL(28,2) AS spend_1h,
       (sum(spend) OVER six_hours)::DECIMAL(28,2) AS spend_6h, count(*) OVER six_hours AS events_6h
FROM ledger
WINDOW one_hour AS (PARTITION BY user_id ORDER BY epoch_s RANGE 3599 PRECEDING),
       six_hours AS (PARTITION BY user_id ORDER BY epoch_s RANGE 21599 PRECEDING)"""


def unusual_spend_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours with anomalously high spend relative to the user's active hours in the preceding week."""
    return trailing.detect_anomalous_hours(
        aggregate_hourly(read_ledger(spark, data_dir))
    )


UNUSUAL_SPEND_HOURS_SQL = f"""
WITH {_USER_HOURS_CTE}
SELECT *, count(*) OVER history AS history_hours,
       (spend - avg(spend) OVER history) / stddev_samp(spend) OVER history AS score
FROM user_hours
WINDOW history AS (PARTITION BY user_id ORDER BY hour_s RANGE BETWEEN 604800 PRECEDING AND 1 PRECEDING)
QUALIFY history_hours >= 10 AND min(spend) OVER history < max(spend) OVER history AND score > 3 + 1e-12"""
