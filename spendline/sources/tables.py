"""Definitions of all tables written by jobs. Columns that end in ``_s`` are epoch seconds."""

from spendline.operators.sketches import MERGE_AMOUNT_SKETCHES_SQL
from spendline.sources.inputs import SCHEMAS
from spendline.sources.warehouse import Table

_SPEND = {"spend": "sum(spend)"}
_EVENTS_AND_SPEND = {"events": "sum(events)", **_SPEND}


def _time_series_table(name: str, time: str, values_ddl: str, **combine: str) -> Table:
    """Define a per-user time series table, partitioned by day and sorted by user and time."""
    return Table(
        name,
        f"user_id string, {time} bigint, {values_ddl}",
        time=time,
        order=("user_id", time),
        combine=combine,
    )


def _per_user_table(name: str, values_ddl: str, **combine: str) -> Table:
    return Table(
        name,
        f"user_id string, {values_ddl}",
        user_buckets=16,
        order=("user_id",),
        combine=combine,
    )


def _quarantine_table(
    name: str, source: str, extra_ddl: str = "reason string"
) -> Table:
    """Define a table of the input rows one job rejected, stored unchanged with the rejection reason."""
    return Table(name, f"{SCHEMAS[source]}, {extra_ddl}", sparse=True)


# All accepted transactions. Rows have no ID, and identical rows are separate purchases.
LEDGER = _time_series_table("ledger", "epoch_s", "spend decimal(18,2), batch_id bigint")
# Spend per batch, user and hour. An hour that spans two batches has two rows.
HOURLY = _time_series_table(
    "hourly", "hour_s", "spend decimal(28,2), batch_id bigint", **_SPEND
)
# Spend per batch and user, timestamped with the end of the batch window.
TOTALS = _time_series_table(
    "totals", "as_of_s", "spend decimal(28,2), batch_id bigint", **_SPEND
)

DATASETS = (LEDGER, HOURLY, TOTALS)

# The same three datasets imported from a wide-column store, where a row has a key and a version but no batch ID.
# They are stored separately so that a reset or full refresh can preserve history that it cannot rebuild.
IMPORTED = {
    table: _time_series_table(
        f"imported_{table.name}",
        table.time,
        "spend decimal(18,2), row_key string, written_at timestamp",
    )
    for table in DATASETS
}

# One row per user and hour, aggregated across batches.
MERGED_HOURS = _time_series_table(
    "merged_hours",
    "hour_s",
    "events bigint, spend decimal(28,2), last_batch_id bigint",
    **_EVENTS_AND_SPEND,
    last_batch_id="max(last_batch_id)",
)

# Sketches of amounts per user and of users per day, mergeable across batches.
AMOUNT_SUMMARIES = Table(
    "amount_summaries", "batch_id bigint, user_id string, events bigint, sketch binary"
)
USER_SUMMARIES = Table(
    "user_summaries", "batch_id bigint, active_day date, events bigint, sketch binary"
)

SUMMARIES = (AMOUNT_SUMMARIES, USER_SUMMARIES)

# Aggregates maintained by the streaming jobs, with one row per key.
LIFETIME_TOTALS = _per_user_table(
    "lifetime_totals",
    "as_of_s bigint, spend decimal(28,2)",
    as_of_s="max(as_of_s)",
    **_SPEND,
)
HOURLY_SPEND = _time_series_table(
    "hourly_spend", "hour_s", "events bigint, spend decimal(28,2)", **_EVENTS_AND_SPEND
)
SLIDING_SPEND = _time_series_table(
    "sliding_spend",
    "from_s",
    "to_s bigint, events bigint, spend decimal(28,2)",
    **_EVENTS_AND_SPEND,
)
USER_TOTALS = _per_user_table(
    "user_totals",
    "events bigint, spend decimal(28,2), first_s bigint, "
    "latest struct<epoch_s: bigint, arrived_s: bigint, spend: decimal(18,2)>",
    **_EVENTS_AND_SPEND,
    first_s="min(first_s)",
    latest="max(latest)",
)
HOURLY_AMOUNTS = Table(
    "hourly_amounts",
    "hour_s bigint, events bigint, sketch binary",
    time="hour_s",
    order=("hour_s",),
    combine={"events": "sum(events)", "sketch": MERGE_AMOUNT_SKETCHES_SQL},
)

# Inactivity monitoring: each user's last arrival time and alerts. An open alert has a null resumed_s.
LAST_ARRIVALS = _per_user_table(
    "last_arrivals", "last_seen_s bigint", last_seen_s="max(last_seen_s)"
)
ALERTS = _per_user_table(
    "alerts",
    "last_seen_s bigint, resumed_s bigint, scale bigint",
    resumed_s="max(resumed_s)",
    scale="max_by(scale, resumed_s IS NOT NULL)",
)

# Responses to streamed requests. Each records the warehouse version it was served from and, if the
# ingest stream populates the tables, the publish time of the last ingested message.
_ANSWERED_BY = "tables_version bigint, ingested_to_s bigint"
SUM_RESPONSES = Table(
    "sum_responses",
    f"request_id bigint, status string, total decimal(28,2), {_ANSWERED_BY}",
)
DASHBOARD_RESPONSES = Table(
    "dashboard_responses",
    f"request_id bigint, status string, panel string, time_s bigint, label string, spend decimal(28,2), {_ANSWERED_BY}",
)

# Quarantine tables. Each job that overwrites its rejected rows has its own table, so it cannot erase another job's.
INVALID_MESSAGES = _quarantine_table(
    "invalid_messages", "topic_messages", "reason string, batch_id bigint"
)
UNREADABLE_CELLS = _quarantine_table("unreadable_cells", "store_cells")
UNUSABLE_EVENTS = _quarantine_table("unusable_events", "spend_events")
UNRECOVERED_EVENTS = _quarantine_table("unrecovered_events", "spend_events")
WINDOWLESS_EVENTS = _quarantine_table("windowless_events", "spend_events")
UNTIMELY_EVENTS = _quarantine_table("untimely_events", "spend_events")

BY_NAME = {
    table.name: table
    for table in (*globals().values(), *IMPORTED.values())
    if isinstance(table, Table)
}
