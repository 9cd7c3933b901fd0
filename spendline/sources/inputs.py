"""The input tables and their declared schemas. Columns that end in ``_s`` are epoch seconds."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    # Decoded transactions as received, each with the ID of the batch that consumed it.
    "spend_events": "user_id string, epoch_s bigint, spend decimal(18,2), arrived_s bigint, batch_id bigint",
    # Batch job schedule: each run's window and the time it drained the queue.
    "batch_runs": "batch_id bigint, from_s bigint, to_s bigint, drained_s bigint",
    # Message log for all topics, ordered by seq.
    "topic_messages": "seq bigint, topic string, published_s bigint, payload binary",
    # Calls that attach a subscription to a topic or detach it, effective from message at_seq.
    "subscription_calls": "call_id bigint, subscription_id string, topic string, call_kind string, at_seq bigint",
    # An archive of staged CSV files, one row per line; line 1 is the header.
    "staged_lines": "file_id bigint, line_no bigint, batch_id bigint, line_text string",
    # Time range requests with their unparsed bounds and the viewer's time zone.
    "api_requests": (
        "request_id bigint, endpoint string, user_id string, from_expr string, to_expr string, "
        "requested_s bigint, tz string"
    ),
    # A raw export of a wide-column store, one row per cell version.
    "store_cells": "row_key string, column_family string, written_at timestamp, cell_value string",
    # Point lookups against the wide-column store.
    "key_lookups": "lookup_id bigint, column_family string, user_id string, at_s bigint",
    # The configured users; scale is the expected mean gap between transactions, in seconds.
    "user_settings": "entry_id bigint, user_id string, user_info struct<scale: bigint>",
    # A generic event log whose values can be interpreted as spend.
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string",
}


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, which may be one file or a folder."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")
