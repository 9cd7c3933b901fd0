import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from spendline.llm import mixing
from tests.support import to_multiset, make_df

DOCUMENTS_SCHEMA = "doc_id long, source string, lang string, size long, base double"


def generate_documents() -> list[tuple]:
    rng = random.Random(5)
    return [
        (
            doc_id,
            rng.choice(["a", "a", "b", None]),
            rng.choice(["de", "en"]),
            rng.randint(1, 200),
            doc_id % 3 + 0.5,
        )
        for doc_id in range(3000)
    ]


def make_targets(spark, column: str, targets: dict):
    return make_df(
        spark,
        [(value, float(target)) for value, target in targets.items()],
        f"{column} string, target double",
    )


def sum_by_column(rows: list, column: str, weight_col: str) -> Counter:
    sums = Counter()
    for row in rows:
        sums[row[column]] += row["size"] * row[weight_col]
    return sums


def test_weights_cycle_in_code_point_order_and_excess_is_redistributed(spark):
    groups = make_df(
        spark,
        [(None, 1000), ("é", 0), ("a", 300), ("Z", 10), ("b", 1000)],
        "source string, size long",
    )
    targets_df = mixing.with_targets(
        mixing.with_cyclic_weights(groups, "source", (3, 1, 2)), 1.5, 2
    )
    assert to_multiset(targets_df, "source", "weight") == to_multiset(
        [("Z", 3), ("a", 1), ("b", 2), ("é", 3), (None, 1)]
    )
    expected = {"Z": 20, "a": 600, "é": 0, "b": 2845 * 2 / 3, None: 2845 / 3}
    assert dict(targets_df.select("source", "target").collect()) == pytest.approx(
        expected
    )


def test_product_of_scaling_factors_meets_both_marginal_targets(spark):
    by_source = {"a": 60_000, "b": 90_000, None: 50_000}
    by_lang = {"de": 80_000, "en": 120_000}
    targets = {
        "source": make_targets(spark, "source", by_source),
        "lang": make_targets(spark, "lang", by_lang),
    }
    rows = mixing.balance_mix(
        make_df(spark, generate_documents(), DOCUMENTS_SCHEMA), targets, 3
    ).collect()
    assert sum_by_column(rows, "source", "rate") == pytest.approx(by_source, rel=1e-5)
    assert sum_by_column(rows, "lang", "rate") == pytest.approx(by_lang, rel=1e-5)
    assert sum_by_column(rows, "source", "copies") == pytest.approx(by_source, abs=201)
    rates = {(row.source, row.lang): row.rate for row in rows}
    assert rates["a", "de"] / rates["a", "en"] == pytest.approx(
        rates["b", "de"] / rates["b", "en"]
    )


def test_base_rates_scale_up_to_cap_and_results_are_deterministic(spark):
    documents = make_df(spark, generate_documents(), DOCUMENTS_SCHEMA)
    by_source = {"a": 40_000, "b": 135_000}
    runs = [
        mixing.balance_mix(
            df,
            {"source": make_targets(spark, "source", by_source)},
            2,
            base_rate=F.col("base"),
        ).collect()
        for df in (documents, documents.repartition(5))
    ]
    assert to_multiset(runs[0]) == to_multiset(runs[1])
    rates = {(row.source, row.base): row.rate for row in runs[0]}
    assert rates["a", 2.5] == pytest.approx(5 * rates["a", 0.5])
    assert rates["b", 0.5] < rates["b", 1.5] == rates["b", 2.5] == 2
    assert (rates[None, 0.5], rates[None, 2.5]) == (0.5, 2)
    assert all(
        abs(sum_by_column(runs[0], "source", "copies")[source] - target) <= 101
        for source, target in by_source.items()
    )
    assert all(abs(row.copies - row.rate) < 1 for row in runs[0])
    assert sum_by_column(runs[0], "base", "copies") == pytest.approx(
        sum_by_column(runs[0], "base", "rate"), rel=0.08
    )


def test_handles_edge_case_rows_and_targets(spark):
    rows = [
        (None, "a", 5),
        (1, "a", 5),
        (1, "a", 5),
        (2, "a", None),
        (3, "a", 0),
        (4, "b", 10**12),
        (5, "c", 0),
    ]
    documents = make_df(
        spark,
        [(*row, "x", "y") for row in rows],
        "doc_id long, source string, size long, lot string, " "copies string",
    )
    targets = {
        "source": make_targets(
            spark, "source", {"a": 1000, "b": 0, "c": 5, "absent": 7}
        )
    }
    mixed = mixing.explode_copies(mixing.balance_mix(documents, targets, 2))
    assert to_multiset(mixed, "doc_id", "lot", "copy") == to_multiset(
        [(doc_id, "x", n) for doc_id in (None, 1, 1) for n in (0, 1)]
    )
    assert mixing.balance_mix(documents.limit(0), targets, 2).collect() == []


def test_raises_on_contradictory_targets(spark):
    targets = {
        "source": make_targets(spark, "source", {"a": 5}),
        "lang": make_targets(spark, "lang", {"en": 15}),
    }
    with pytest.raises(ValueError, match="contradict"):
        mixing.balance_mix(
            make_df(spark, [(1, "a", "en", 10, 1.0)], DOCUMENTS_SCHEMA),
            targets,
            2,
            max_sweeps=2,
        )


def test_word_count_splits_on_ascii_whitespace_only(spark):
    texts = make_df(
        spark,
        [(None,), ("",), (" a\tb\x0bc\r\n",), ("a b",), ("w " * 100_000,)],
        "text string",
    )
    assert [
        row[0] for row in texts.select(mixing.word_count(F.col("text"))).collect()
    ] == [0, 0, 3, 1, 100_000]
