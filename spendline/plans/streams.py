"""Plans that replay historical data through the streaming queries.

The input is split into ``instalments`` chunks. The query stops after each chunk and restarts from its
checkpoint for the next. Results do not depend on the split points.
"""

from collections.abc import Callable
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spendline.operators.frames import union_all
from spendline.operators.sketches import estimate_percentiles
from spendline.plans.common import create_scratch_warehouse, read_scales, saved_tables
from spendline.plans.common_sql import (
    COMPLETE_CTE,
    DECODED_CTE,
    SCALES_CTE,
    SUM_SQL,
    hour_sql,
)
from spendline.plans.serving import ANSWER_SUM_REQUESTS_SQL
from spendline.sources import tables
from spendline.sources.datasets import to_dataset_schema
from spendline.sources.files import create_scratch_folder
from spendline.sources.inputs import SCHEMAS, read_input
from spendline.sources.topics import Inbox
from spendline.sources.warehouse import Snapshot
from spendline.streaming import alerts, ingest, rollups, serving
from spendline.streaming.replay import split_at, compute_split_points, replay
from spendline.streaming.runner import await_all

_ARRIVAL_ORDER = {
    "spend_events": "arrived_s",
    "topic_messages": "seq",
    "api_requests": "requested_s",
}
_LIVE_TRIGGER = "100 milliseconds"


def _replayed(
    spark: SparkSession,
    data_dir: str,
    table: str,
    start: Callable[..., StreamingQuery],
    instalments: int,
) -> Snapshot:
    warehouse = create_scratch_warehouse(spark)
    for stream in replay(
        read_input(spark, data_dir, table), _ARRIVAL_ORDER[table], instalments
    ):
        start(stream, warehouse).awaitTermination()
    return warehouse.snapshot()


def stream_ingest_messages(
    spark: SparkSession, data_dir: str, instalments: int = 2
) -> DataFrame:
    """Decode the spend topic as a stream and return the final ledger, hourly sums and lifetime totals."""
    snapshot = _replayed(
        spark, data_dir, "topic_messages", ingest.ingest_messages, instalments
    )
    datasets = [
        to_dataset_schema(snapshot.read(table), table.name, table.time)
        for table in (tables.LEDGER, tables.HOURLY)
    ]
    datasets.append(
        to_dataset_schema(snapshot.read(tables.LIFETIME_TOTALS), "totals", "as_of_s")
    )
    return union_all(
        df.select("dataset", "user_id", "time_s", "spend") for df in datasets
    )


STREAM_INGEST_MESSAGES_SQL = f"""
WITH {DECODED_CTE}
SELECT 'ledger' AS dataset, user_id, epoch_s AS time_s, spend::DECIMAL(28,2) AS spend FROM decoded
UNION ALL SELECT 'hourly', user_id, {hour_sql("epoch_s")}, {SUM_SQL} FROM decoded GROUP BY ALL
UNION ALL SELECT 'totals', user_id, max(published_s), {SUM_SQL} FROM decoded GROUP BY ALL"""


def stream_hourly_spend(
    spark: SparkSession, data_dir: str, instalments: int = 2
) -> DataFrame:
    """Aggregate each user's hourly spend by event time, updating earlier hours as late data arrives."""
    snapshot = _replayed(
        spark, data_dir, "spend_events", rollups.keep_hourly_spend, instalments
    )
    return snapshot.read(tables.HOURLY_SPEND).drop("day")


STREAM_HOURLY_SPEND_SQL = f"""
WITH {COMPLETE_CTE}
SELECT user_id, {hour_sql("epoch_s")} AS hour_s, count(*) AS events, {SUM_SQL} AS spend FROM complete GROUP BY ALL"""


def stream_closed_hours(
    spark: SparkSession, data_dir: str, instalments: int = 2
) -> DataFrame:
    """Return each user's finalized hourly sums, emitted after two hours of allowed lateness."""
    output_dir = create_scratch_folder(spark, "closed-hours")
    for stream in replay(
        read_input(spark, data_dir, "spend_events"), "arrived_s", instalments
    ):
        await_all(*rollups.publish_closed_hours(stream, output_dir))
    return spark.read.schema(tables.HOURLY_SPEND.ddl).parquet(
        f"{output_dir}/hours/rows"
    )


STREAM_CLOSED_HOURS_SQL = f"""
WITH {COMPLETE_CTE},
accepted AS (
    SELECT *, {hour_sql("epoch_s")} AS hour_s FROM complete WHERE epoch_s <= arrived_s AND arrived_s < hour_s + 10800)
SELECT user_id, hour_s, count(*) AS events, {SUM_SQL} AS spend
FROM accepted WHERE hour_s + 10800 <= (SELECT max(epoch_s) FROM accepted) GROUP BY ALL"""


def stream_user_totals(
    spark: SparkSession, data_dir: str, instalments: int = 2
) -> DataFrame:
    """Return each user's lifetime total and latest transaction, as maintained by the stream."""
    totals = _replayed(
        spark, data_dir, "spend_events", rollups.keep_user_totals, instalments
    ).read(tables.USER_TOTALS)
    return totals.selectExpr(
        "user_id",
        "events",
        "spend",
        "first_s",
        "latest.epoch_s AS last_s",
        "latest.spend AS last_spend",
    )


STREAM_USER_TOTALS_SQL = f"""
WITH {COMPLETE_CTE}
SELECT user_id, count(*) AS events, {SUM_SQL} AS spend, min(epoch_s) AS first_s, max(epoch_s) AS last_s,
       last(spend ORDER BY epoch_s, arrived_s, spend) AS last_spend
FROM complete GROUP BY ALL"""


def stream_sliding_spend(
    spark: SparkSession, data_dir: str, instalments: int = 2
) -> DataFrame:
    """Aggregate each user's spend over six-hour windows that slide hourly, for the dashboard's default view."""
    snapshot = _replayed(
        spark, data_dir, "spend_events", rollups.keep_sliding_spend, instalments
    )
    return snapshot.read(tables.SLIDING_SPEND).drop("day")


STREAM_SLIDING_SPEND_SQL = f"""
WITH {COMPLETE_CTE}
SELECT user_id, from_s, from_s + 21600 AS to_s, count(*) AS events, {SUM_SQL} AS spend
FROM (SELECT *, {hour_sql("epoch_s")} - 3600 * unnest(range(6)) AS from_s
      FROM complete WHERE arrived_s - epoch_s BETWEEN 0 AND 7199)
GROUP BY ALL"""


def stream_spend_percentiles(
    spark: SparkSession, data_dir: str, instalments: int = 2
) -> DataFrame:
    """Estimate hourly amount percentiles across all users from sketches maintained by the stream."""
    snapshot = _replayed(
        spark, data_dir, "spend_events", rollups.keep_hourly_amounts, instalments
    )
    return estimate_percentiles(snapshot.read(tables.HOURLY_AMOUNTS), ["hour_s"])


def stream_silent_users(
    spark: SparkSession, data_dir: str, instalments: int = 2
) -> DataFrame:
    """Return open and closed alerts for configured users inactive for more than ten times their expected gap."""
    start_query = partial(
        alerts.watch_silent_users, scales=read_scales(spark, data_dir)
    )
    return alerts.read_alerts(
        _replayed(spark, data_dir, "spend_events", start_query, instalments)
    )


STREAM_SILENT_USERS_SQL = f"""
WITH {SCALES_CTE},
arrivals AS (
    SELECT user_id, arrived_s AS last_seen_s,
           lead(arrived_s) OVER (PARTITION BY user_id ORDER BY arrived_s) AS resumed_s
    FROM (SELECT DISTINCT user_id, arrived_s FROM spend_events))
SELECT arrivals.*, coalesce(resumed_s, (SELECT max(arrived_s) FROM spend_events)) - last_seen_s AS silent_s, scale
FROM arrivals JOIN scales USING (user_id) WHERE silent_s > 10::HUGEINT * scale"""


def stream_answer_sums(
    spark: SparkSession, data_dir: str, instalments: int = 2
) -> DataFrame:
    """Return one response per streamed sum request, including rejections, using the persisted hourly table."""
    start_query = partial(
        serving.answer_sums,
        tables=saved_tables(spark, data_dir, tables.HOURLY).warehouse,
    )
    responses = _replayed(
        spark, data_dir, "api_requests", start_query, instalments
    ).read(tables.SUM_RESPONSES)
    return responses.select("request_id", "status", "total")


STREAM_ANSWER_SUMS_SQL = f"""
SELECT request_id, if(total IS NULL, 'rejected', 'ok') AS status, total
FROM api_requests LEFT JOIN ({ANSWER_SUM_REQUESTS_SQL}) USING (request_id) WHERE endpoint = 'sum'"""


def stream_live_dashboards(
    spark: SparkSession, data_dir: str, instalments: int = 2
) -> DataFrame:
    """Run the ingest and dashboard queries concurrently and return all responses.

    Both queries keep running while history is replayed in chunks. Each chunk's requests are sent once its
    messages are ingested, and are served while the next chunk is being ingested. ``tables_version`` and
    ``ingested_to_s`` identify the snapshot that served each response.
    """
    ingest_warehouse = create_scratch_warehouse(spark)
    response_warehouse = create_scratch_warehouse(spark)
    messages, requests = (
        read_input(spark, data_dir, table)
        for table in ("topic_messages", "api_requests")
    )
    message_inbox = Inbox(
        spark, create_scratch_folder(spark, "inbox"), SCHEMAS["topic_messages"]
    )
    request_inbox = Inbox(
        spark, create_scratch_folder(spark, "inbox"), SCHEMAS["api_requests"]
    )
    split_points = compute_split_points(messages, "published_s", instalments)
    with ExitStack() as stack:
        ingest_query = ingest.ingest_messages(
            message_inbox.stream(), ingest_warehouse, every=_LIVE_TRIGGER
        )
        stack.callback(ingest_query.stop)
        dashboard_query = serving.answer_dashboards(
            request_inbox.stream(),
            response_warehouse,
            ingest_warehouse,
            every=_LIVE_TRIGGER,
        )
        stack.callback(dashboard_query.stop)
        for message_chunk, request_chunk in zip(
            split_at(messages, "published_s", split_points),
            split_at(requests, "requested_s", split_points),
        ):
            message_inbox.deliver(message_chunk)
            ingest_query.processAllAvailable()
            request_inbox.deliver(request_chunk)
        dashboard_query.processAllAvailable()
    return response_warehouse.snapshot().read(tables.DASHBOARD_RESPONSES).drop("bucket")
