"""Tests for URL filtering and canonicalization. All URLs and rules are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendline.llm.bloom import build_bloom_filter
from spendline.llm.url_filter import apply_url_rules
from spendline.llm.urls import canonical_url
from tests.support import to_multiset, make_df

RULES_SCHEMA = "rule string, verdict string"
RULES = [
    ("com/", "allow"),
    ("Example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("example.org/pri", "block"),
    ("ads.test", "block"),
    ("tie.test/", "allow"),
    ("tie.test/", "block"),
    ("HTTPS://www.example.com:443/en/bad?b=2&a=1", "block"),
    (None, "block"),
    ("", "block"),
    ("org/", None),
]
LONG_PATH = "/en/" + "x" * 200_000
EXPECTED = [
    ("http://a.com/x", "a.com", "/x", "com/", "allow"),
    ("http://a.com", "a.com", "", None, "allow"),
    (
        "http://BLOG.Example.COM/en/1?q#f",
        "blog.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    ("http://example.com/EN/1", "example.com", "/EN/1", "com/", "allow"),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    (
        "http://a.www.example.com/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    (
        "http://example.org/private",
        "example.org",
        "/private",
        "example.org/pri",
        "block",
    ),
    (
        "http://example.org/public?u=http://ads.test/",
        "example.org",
        "/public",
        None,
        "allow",
    ),
    ("ftp://x.ads.test#top", "x.ads.test", "", "ads.test", "block"),
    ("http://tie.test/", "tie.test", "/", "tie.test/", "block"),
    ("http://tie.test/", "tie.test", "/", "tie.test/", "block"),
    ("http://É.test/", "É.test", "/", None, "allow"),
    (
        f"http://example.com{LONG_PATH}",
        "example.com",
        LONG_PATH,
        "example.com/en/",
        "block",
    ),
    (
        "https://www.example.com/en/bad?a=1&utm_source=x&b=2#top",
        "www.example.com",
        "/en/bad",
        "https://www.example.com/en/bad?a=1&b=2",
        "block",
    ),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_applies_most_specific_rule_and_handles_column_name_collisions(spark):
    pages_df = make_df(
        spark,
        [(row[0], 1, 2, 3) for row in EXPECTED],
        "url string, row int, passed int, Rule int",
    )
    result_df = apply_url_rules(pages_df, make_df(spark, RULES, RULES_SCHEMA))
    assert result_df.columns == [
        "url",
        "row",
        "passed",
        "rule",
        "host",
        "path",
        "verdict",
    ]
    assert to_multiset(
        result_df, "url", "host", "path", "rule", "verdict", "row", "passed"
    ) == to_multiset([(*row, 1, 2) for row in EXPECTED])


def test_saturated_bloom_filter_false_positives_do_not_affect_verdicts(spark):
    pages_df = spark.range(2000).select(
        "id", F.format_string("http://site.test/%d", "id").alias("url")
    )
    blocklist_df = pages_df.filter("id % 4 = 0").select(
        F.col("url").alias("rule"), F.lit("block").alias("verdict")
    )
    result_df = apply_url_rules(pages_df, blocklist_df, max_filter_bytes=32)
    assert to_multiset(result_df, "id", "verdict") == to_multiset(
        [(n, "allow" if n % 4 else "block") for n in range(2000)]
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = build_bloom_filter(
        spark.range(5000), F.xxhash64("id"), 5000, 1 << 20
    )
    hashes = spark.range(55_000).select(F.xxhash64("id")).toArrow()[0].to_numpy()
    assert bloom_filter.may_hold(hashes[:5000]).all()
    assert np.mean(bloom_filter.may_hold(hashes[5000:])) < 0.004


@pytest.mark.parametrize("urls, rules", [([], RULES), ([("http://a.com/",)], [])])
def test_handles_empty_tables(spark, urls, rules):
    result_df = apply_url_rules(
        make_df(spark, urls, "url string"),
        make_df(spark, rules, RULES_SCHEMA),
        default="block",
    )
    assert to_multiset(result_df, "rule", "verdict") == to_multiset(
        [(None, "block")] * len(urls)
    )


def test_canonicalizes_urls(spark):
    cases = {
        "HTTP://user@A.test:80": "http://a.test/",
        "https://a.test:80/P?z=1&&gclid=5&a=2#f": "https://a.test:80/P?a=2&z=1",
        "https://a.test/?utm_source=feed": "https://a.test/",
        "http://a.test/%7euser/%41%2f%c3%a9?%61=%3d&utm%5Fsource=x": "http://a.test/~user/A%2F%C3%A9?a=%3D",
        "http://a.test/100%/%zz%4/%2541": "http://a.test/100%/%zz%4/%2541",
        "http://a.test/a/./b/../../c//d": "http://a.test/c//d",
        "http://a.test/../a/b/%2e%2E": "http://a.test/a/",
        "http://a.test/.well-known/..x/.": "http://a.test/.well-known/..x/",
        "http://a.test?next=/../b": "http://a.test/?next=/../b",
        "a.test/p": None,
        None: None,
    }
    urls_df = make_df(spark, [(url,) for url in cases], "url string")
    assert dict(urls_df.select("url", canonical_url(F.col("url"))).collect()) == cases
