"""Encode and decode spend messages: JSON objects with ``timestamp``, ``user_id`` and ``spend``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendline.functions import json_text
from spendline.functions.json_text import JSON_INTEGER_PATTERN
from spendline.functions.numbers import parse_amount, parse_integer
from spendline.operators.frames import with_fields
from spendline.operators.ledger import TRANSACTION_COLUMNS

SPEND_TOPIC = "spend"
WIRE_FIELDS = ("timestamp", "user_id", "spend")
WIRE_SCHEMA = "timestamp bigint, user_id string, spend decimal(18,2)"

# The layout that nearly all publishers send. Matching it is several times cheaper than parsing.
_FAST_PATH_PATTERN = (
    rf'\A\{{"timestamp": ?{JSON_INTEGER_PATTERN}, ?'
    r'"user_id": ?"[^"\\\x00-\x1f]++", ?'
    rf'"spend": ?{JSON_INTEGER_PATTERN}(?:\.[0-9]++)?\}}\z'
)
# SQL expressions that extract each field's text from a fast-path payload.
_FAST_PATH_EXPRESSIONS = {
    "_time": "ltrim(substring_index(substring_index(_text, ',', 1), ':', -1))",
    "_user": """substring_index(substring_index(_text, '"', 6), '"', -1)""",
    "_spend": "ltrim(substring_index(substring_index(_text, ':', -1), '}', 1))",
}
# Matches text with an unpaired surrogate escape. UTF-8 cannot encode it, and Spark would read it as "?".
_LONE_SURROGATE_PATTERN = (
    r"(?is)\A(?:[^\\]++|\\ud[89ab]..\\ud[c-f]|\\(?!ud[89a-f]).)*+\\u"
)


def filter_topic(messages: DataFrame, topic: str = SPEND_TOPIC) -> DataFrame:
    return messages.filter(F.col("topic") == topic)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add ``user_id``, ``epoch_s``, ``spend``, ``reason`` and ``valid`` to every message.

    A valid payload is a single strict JSON object encoded as UTF-8. ``timestamp`` is a 64-bit integer and
    ``spend`` is a number that fits the money type; either may be quoted. ``user_id`` is a non-empty
    string or an integer. Fields are matched by name, using the last occurrence of a duplicate key.
    Invalid messages have a ``reason`` and null transaction columns.
    """
    timestamp, user_id, spend = (
        json_text.get_member(F.col("_document"), name) for name in WIRE_FIELDS
    )
    fallback_fields = {
        "_time": _extract_numeric_text(timestamp),
        "_user": _extract_user_id(user_id),
        "_spend": _extract_numeric_text(spend),
    }
    extracted = _parse_payloads(messages, WIRE_FIELDS).withColumns(
        {
            name: F.when(F.col("_usual"), F.expr(expr)).otherwise(fallback_fields[name])
            for name, expr in _FAST_PATH_EXPRESSIONS.items()
        }
    )
    typed = with_fields(
        extracted,
        F.struct(
            F.col("is_object").alias("_object"),
            F.nullif("_user", F.lit("")).alias("user_id"),
            parse_integer(F.col("_time")).alias("epoch_s"),
            parse_amount(F.col("_spend")).alias("spend"),
        ),
    )
    reason = F.expr(
        """CASE WHEN _object IS NOT TRUE THEN 'not one JSON object in UTF-8 within the limits on depth and key length'
                WHEN epoch_s IS NULL THEN 'timestamp is missing or not a 64-bit integer'
                WHEN user_id IS NULL THEN 'user_id is missing, empty or neither text nor an integer'
                WHEN spend IS NULL THEN 'spend is missing, not a number or too large' END"""
    )
    is_valid = reason.isNull()
    values = [F.when(is_valid, F.col(name)).alias(name) for name in TRANSACTION_COLUMNS]
    return typed.select(
        *messages.columns, *values, reason.alias("reason"), is_valid.alias("valid")
    )


def decode_for_storage(messages: DataFrame) -> DataFrame:
    """Decode messages, keeping only the invalid payloads for quarantine so the result is cheap to cache."""
    return decode_messages(messages).withColumn(
        "payload", F.when(~F.col("valid"), F.col("payload"))
    )


def _parse_payloads(messages: DataFrame, members: Sequence[str] = ()) -> DataFrame:
    """Add ``_text``, the fast-path flag ``_usual``, the parsed ``_document`` (slow path only) and ``is_object``."""
    text = F.col("_text")
    is_fast_path = F.col("_usual")
    return (
        messages.withColumn("_text", F.col("payload").cast("string"))
        .withColumn("_usual", F.is_valid_utf8(text) & text.rlike(_FAST_PATH_PATTERN))
        .withColumn(
            "_document", F.when(~is_fast_path, json_text.parse_document(text, members))
        )
        .withColumn("is_object", is_fast_path | json_text.is_object(F.col("_document")))
    )


def _extract_numeric_text(value: Column) -> Column:
    return F.coalesce(json_text.string_value(value), json_text.number_text(value))


def _extract_user_id(value: Column) -> Column:
    string_id = json_text.string_value(value)
    numeric_id = json_text.number_text(value)
    has_lone_surrogate = string_id.contains("?") & F.col("_text").rlike(
        _LONE_SURROGATE_PATTERN
    )
    return F.coalesce(
        F.when(~has_lone_surrogate, string_id),
        F.when(numeric_id.rlike(rf"\A{JSON_INTEGER_PATTERN}\z"), numeric_id),
    )


def encode_messages(transactions: DataFrame, topic: str = SPEND_TOPIC) -> DataFrame:
    """Serialize each transaction to a ``(topic, payload)`` row with a single-line JSON payload."""
    payload = F.struct(F.col("epoch_s").alias("timestamp"), "user_id", "spend")
    return transactions.select(
        F.lit(topic).alias("topic"), F.to_json(payload).alias("payload")
    )


def profile_payload_layouts(messages: DataFrame) -> DataFrame:
    """Return message counts and first and last publish times per topic and sequence of top-level field names."""
    parsed_field_names = F.when(
        F.col("is_object"), F.array_join(json_text.key_names(F.col("_text")), ",")
    ).otherwise("")
    field_names = F.when(F.col("_usual"), ",".join(WIRE_FIELDS)).otherwise(
        parsed_field_names
    )
    return (
        _parse_payloads(messages)
        .groupBy("topic", "is_object", field_names.alias("field_names"))
        .agg(
            F.count("*").alias("messages"),
            F.min("published_s").alias("first_published_s"),
            F.max("published_s").alias("last_published_s"),
        )
    )
