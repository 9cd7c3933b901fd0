"""Resolve "not modified" revisit records in a crawl archive to their original content.

When a server answers a conditional request with 304, the archive stores a revisit record without a body. The content
is recovered from the latest earlier full response for the same URL, provided that their cache validators match.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendline.functions.numbers import quotient
from spendline.llm.bloom import build_bloom_predicate
from spendline.llm.urls import canonical_url
from spendline.llm.workspace import keep
from spendline.operators.frames import with_fields

# The header fields that a 304 may update (RFC 9110, 15.4.5). None describes the stored payload or the connection.
UPDATABLE_HEADERS = (
    "age",
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)

_BLOCK_MICROS = 600_000_000


def _get_header(name: str) -> Column:
    return F.get(
        F.filter("headers", lambda header: F.lower(header["name"]) == name), 0
    )["value"]


def _cache_validators() -> Column:
    """Return a record's cache validators, strongest first. ETags use weak comparison, as in a conditional request."""
    return F.array(
        "payload_digest",
        F.regexp_replace(_get_header("etag"), "^W/", ""),
        _get_header("last-modified"),
    )


def _asof_join_responses(responses: DataFrame, revisits: DataFrame) -> DataFrame:
    """Find the latest earlier response timestamp for each revisit's ``resource`` and timestamp ``at``.

    This as-of join sorts one row per timestamp, partitioned by URL and ten-minute bucket. A seed row in each bucket
    carries forward the result of earlier buckets. This avoids skew even if one URL has a third of all captures.
    """
    timeline = (
        responses.select(
            "resource",
            "at",
            F.col("at").alias("response_at"),
            F.lit(False).alias("asked"),
        )
        .unionByName(
            revisits.select("resource", "at", F.lit(True).alias("asked")),
            allowMissingColumns=True,
        )
        .groupBy("resource", "at")
        .agg(F.max("response_at").alias("response_at"), F.max("asked").alias("asked"))
        .withColumn("block", quotient("at", _BLOCK_MICROS))
    )

    def get_previous_response_at(
        partition_columns: list[str], order_column: str
    ) -> Column:
        window = (
            Window.partitionBy(partition_columns)
            .orderBy(order_column)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.max("response_at").over(window)

    seed_rows = (
        timeline.groupBy("resource", "block")
        .agg(F.max("response_at").alias("response_at"), F.max("asked").alias("needed"))
        .withColumn("response_at", get_previous_response_at(["resource"], "block"))
        .filter("needed")
    )
    seeded = timeline.unionByName(seed_rows, allowMissingColumns=True)
    matches = seeded.withColumn(
        "response_at", get_previous_response_at(["resource", "block"], "at")
    ).filter("asked")
    return matches.select("resource", "at", "response_at")


def _deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Keep one ``original`` per resource and timestamp. Full rows are shuffled only for the few possible duplicates."""
    key_columns = ["resource", "response_at"]
    original = F.struct(
        "record_id", "captured_at", "validators", "headers", "payload"
    ).alias("original")
    df = responses.select("resource", F.col("at").alias("response_at"), original)
    may_be_duplicate = build_bloom_predicate(
        keep(df.groupBy(key_columns).count().filter("count > 1"), "ties"), *key_columns
    )
    deduplicated = (
        df.filter(may_be_duplicate)
        .groupBy(key_columns)
        .agg(F.max("original").alias("original"))
    )
    return df.filter(~may_be_duplicate).unionByName(deduplicated)


def _merge_headers(
    old_headers: Column, new_headers: Column, updatable: tuple[str, ...]
) -> Column:
    updates = F.filter(
        F.coalesce(new_headers, F.array()),
        lambda header: F.lower(header["name"]).isin(*updatable),
    )
    updated_names = F.transform(updates, lambda header: F.lower(header["name"]))
    unchanged = F.filter(
        F.coalesce(old_headers, F.array()),
        lambda old: ~F.array_contains(updated_names, F.lower(old["name"])),
    )
    return F.concat(unchanged, updates)


def resolve_revisits(
    records: DataFrame, updatable: tuple[str, ...] = UPDATABLE_HEADERS
) -> DataFrame:
    """Return one row per not-modified revisit. ``records`` should be the materialized output of ``parse_archives``.

    Each row has the revisit's ``record_id``, ``url`` and ``captured_at``; the ``original_id`` and ``original_at`` of
    the latest strictly earlier, undamaged 200 response with the same canonical URL; and an ``outcome``:

    - ``resolved``: the strongest shared validator (payload digest, ETag, Last-Modified) matches. Only these rows
      include the original's ``payload`` and its ``headers``, merged with the revisit's updatable headers.
    - ``changed``: that validator differs, so the version the server referred to is missing from the archive.
    - ``unverified``: the two records have no validator in common.
    - ``no_original``: there is no such response, or the revisit has no valid URL or timestamp.

    Responses with the same timestamp are deduplicated, keeping the highest id. Duplicate revisits are preserved.
    Other record types and other columns are ignored.
    """
    join_keys = F.struct(
        canonical_url(F.col("url")).alias("resource"),
        F.unix_micros("captured_at").alias("at"),
    )
    columns = [
        "record_id",
        "url",
        "captured_at",
        "headers",
        _cache_validators().alias("validators"),
    ]
    is_full_response = F.expr(
        "record_type = 'response' AND status = 200 AND damage IS NULL"
    )
    is_revisit = F.expr(
        "record_type = 'revisit' AND (profile LIKE '%/server-not-modified' OR status = 304)"
    )
    responses = with_fields(
        records.filter(is_full_response).select(*columns, "payload"), join_keys
    ).dropna(subset=["resource", "at"])
    revisits = with_fields(records.filter(is_revisit).select(columns), join_keys)

    asof_matches = _asof_join_responses(
        responses, revisits.dropna(subset=["resource", "at"])
    )
    with_response_at = revisits.join(asof_matches, ["resource", "at"], "left")
    joined = with_response_at.join(
        _deduplicate_responses(responses), ["resource", "response_at"], "left"
    )

    is_match = F.get(
        F.array_compact(
            F.zip_with("validators", "original.validators", lambda new, old: new == old)
        ),
        0,
    )
    outcome = (
        F.when(F.col("original").isNull(), "no_original")
        .when(is_match, "resolved")
        .when(~is_match, "changed")
    )
    return joined.select(
        "record_id",
        "url",
        "captured_at",
        outcome.otherwise("unverified").alias("outcome"),
        F.col("original.record_id").alias("original_id"),
        F.col("original.captured_at").alias("original_at"),
        F.when(
            is_match,
            _merge_headers(F.col("original.headers"), F.col("headers"), updatable),
        ).alias("headers"),
        F.when(is_match, F.col("original.payload")).alias("payload"),
    )
