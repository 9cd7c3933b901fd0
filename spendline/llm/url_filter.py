"""Allow or block pages using a list of URL and site rules that may be too large to broadcast.

Only a Bloom filter of the rules is broadcast. Pages that miss the filter, nearly all of them for a typical blocklist,
get the default verdict during the scan. Possible matches are verified with an exact hash join against the rules.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendline.llm.bloom import MAX_FILTER_BYTES, build_bloom_filter
from spendline.llm.rows import unpack_row, pack_row
from spendline.llm.urls import canonical_url, url_host, url_path
from spendline.llm.words import sizes_to_offsets
from spendline.llm.workspace import configure_workers
from spendline.operators.frames import prepare_skew_join, with_fields


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Return one row per canonical ``rule``. Site rules also include their host label count and path length."""
    raw_rule = F.col("rule")
    is_site = ~raw_rule.rlike("^[^/]*://")
    as_url = F.concat(F.lit("://"), raw_rule)
    host, path = url_host(as_url), url_path(as_url)
    return (
        rules.filter(raw_rule.isNotNull() & F.col("verdict").isin("allow", "block"))
        .select(
            F.when(is_site, F.concat(host, path))
            .otherwise(canonical_url(raw_rule))
            .alias("rule"),
            F.when(is_site, F.size(F.split(host, r"\."))).alias("labels"),
            F.when(is_site, F.length(path)).alias("path_chars"),
            "verdict",
        )
        .filter("rule != ''")
        .groupBy("rule", "labels", "path_chars")
        .agg(F.bool_or(F.col("verdict") == "block").alias("blocks"))
    )


def _candidate_rules(label_counts: list[int], path_lengths: list[int]) -> Column:
    """Build rule lookup keys: the canonical ``url`` and each ``host`` suffix plus ``path`` prefix of the given sizes."""
    path_prefixes = F.array_distinct(
        F.transform(F.lit(path_lengths).cast("array<int>"), lambda n: F.left("path", n))
    )
    site_keys = F.transform(
        F.lit(label_counts).cast("array<int>"),
        lambda n: F.transform(
            path_prefixes,
            lambda path: F.concat(
                F.call_function("substring_index", F.col("host"), F.lit("."), -n), path
            ),
        ),
    )
    return F.array_distinct(
        F.array_compact(
            F.array_append(F.flatten(site_keys), canonical_url(F.col("url")))
        )
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    url_column: str = "url",
    default: str = "allow",
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Add each page's ``host``, ``path``, best matching ``rule`` (or null) and ``verdict``.

    ``rules`` has a ``rule`` and a ``verdict`` of allow or block; invalid rows are ignored. A rule with a scheme matches
    URLs with the same canonical form. A site rule such as ``example.com/en/`` matches that host and its subdomains
    by path prefix. Exact URL rules take precedence over site rules, then longer rules over shorter ones, then block
    over allow. Unmatched pages get ``default``.

    Each input row is returned once, including duplicates. A null or malformed URL has an empty host and path. Other
    columns pass through, except that the four output columns overwrite input columns with the same names.
    """
    spark = pages.sparkSession
    configure_workers(spark)
    normalized_rules = _normalize_rules(rules)
    rule_count, label_counts, path_lengths = normalized_rules.agg(
        F.count("*"), F.collect_set("labels"), F.collect_set("path_chars")
    ).first()
    bloom = spark.sparkContext.broadcast(
        build_bloom_filter(
            normalized_rules, F.xxhash64("rule"), rule_count, max_filter_bytes
        )
    )

    @F.arrow_udf("array<boolean>")
    def might_contain(hashes: pa.Array) -> pa.Array:
        offsets = pa.array(
            sizes_to_offsets(pc.list_value_length(hashes).to_numpy()), pa.int32()
        )
        return pa.ListArray.from_arrays(
            offsets, bloom.value.may_hold(hashes.flatten().to_numpy())
        )

    url = F.col(url_column)
    df = pages.select(
        pack_row(),
        url.alias("url"),
        url_host(url).alias("host"),
        url_path(url).alias("path"),
    )
    df = with_fields(
        df, F.struct(_candidate_rules(label_counts, path_lengths).alias("fitting"))
    )
    probed = with_fields(
        df,
        F.struct(
            might_contain(F.transform("fitting", lambda r: F.xxhash64(r))).alias(
                "passed"
            )
        ),
    )
    is_hit = F.array_contains("passed", True)
    hits = probed.filter(is_hit)
    misses = probed.filter(~is_hit)
    precedence = F.struct(F.col("labels").isNull(), F.length("rule"), "blocks", "rule")
    verdicts = (
        hits.select(
            "url",
            F.explode(F.filter("fitting", lambda _, i: F.get("passed", i))).alias(
                "rule"
            ),
        )
        .join(normalized_rules.hint("shuffle_hash"), "rule")
        .groupBy("url")
        .agg(F.max(precedence).alias("best"))
        .select(
            "url",
            "best.rule",
            F.when(F.col("best.blocks"), "block").otherwise("allow").alias("verdict"),
        )
    )
    with_verdicts = hits.join(prepare_skew_join(verdicts), "url", "left").unionByName(
        misses, allowMissingColumns=True
    )
    result_columns = {name: F.col(name) for name in ("host", "path", "rule")}
    return unpack_row(
        with_verdicts,
        result_columns | {"verdict": F.coalesce("verdict", F.lit(default))},
    )
