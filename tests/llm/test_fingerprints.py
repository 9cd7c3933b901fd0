import random

import pytest
from pyspark.sql import functions as F

from spendline.llm import fingerprints as sketches
from tests.llm.support import (
    jaccard,
    generate_words,
    get_shingles,
    replace_random_words,
)
from tests.support import make_df


def compare_pairs(spark, pairs: list[tuple]) -> list:
    a, b = F.col("a"), F.col("b")
    df = make_df(spark, pairs, "a string, b string").withColumns(
        {"a": sketches.bottom_k_sketch(a), "b": sketches.bottom_k_sketch(b)}
    )
    same_fingerprint = sketches.sketch_to_hex(a) == sketches.sketch_to_hex(b)
    metrics = (
        sketches.estimate_jaccard(a, b),
        sketches.estimate_containment(a, b),
        sketches.estimate_distinct_shingles(a),
        same_fingerprint,
    )
    return [tuple(row) for row in df.select(*metrics).collect()]


def test_estimates_are_exact_for_short_and_edge_case_texts(spark):
    cases = {
        ("a b c d e f g", "A\tb c  d E\nf g "): (1, 1, 3, True),
        ("a b c d e f", "a b c d e f g h"): (0.5, 1, 2, False),
        ("a a a a a a a a", "a a a a a"): (1, 1, 1, True),
        ("two words", "two words more"): (0, 0, 1, False),
        ("É", "é"): (0, 0, 1, False),
        (None, " \n"): (1, 1, 0, True),
        ("word", ""): (0, 0, 1, False),
    }
    assert compare_pairs(spark, list(cases)) == list(cases.values())
    assert compare_pairs(spark, []) == []


def test_estimates_are_within_tolerance_for_long_texts(spark):
    rng = random.Random(2)
    originals = [generate_words(rng, count) for count in [2000] * 30 + [200_000]]
    pairs = [
        (" ".join(words[500:]), replace_random_words(rng, words, n * 10))
        for n, words in enumerate(originals)
    ]
    errors = []
    for (excerpt, full_text), (similarity, containment, count, _) in zip(
        pairs, compare_pairs(spark, pairs)
    ):
        left = get_shingles(excerpt)
        right = get_shingles(full_text)
        errors.append(similarity - jaccard(left, right))
        assert containment == pytest.approx(len(left & right) / len(left), abs=0.2)
        assert count == pytest.approx(len(left), rel=0.35)
    assert max(map(abs, errors)) < 0.16
    assert abs(sum(errors) / len(errors)) < 0.025


def test_merged_chunk_sketches_equal_full_text_sketch(spark):
    words = generate_words(random.Random(3), 3000)
    overlapping_chunks = [
        " ".join(words[start : start + 1004]) for start in (0, 0, 1000, 2000)
    ]
    rows = [
        ("whole", " ".join(words)),
        ("blank", None),
        (None, None),
        *((None, chunk) for chunk in overlapping_chunks),
    ]
    sketches_df = make_df(spark, rows, "hash string, text string").withColumn(
        "sketch", sketches.bottom_k_sketch(F.col("text"))
    )
    merged = dict(sketches.merge_sketches_by_key(sketches_df, "hash").collect())
    assert (merged[None], merged["blank"], len(merged["whole"])) == (
        merged["whole"],
        [],
        sketches.SKETCH_SIZE,
    )

    halves_df = make_df(
        spark, [(" ".join(words[:1504]), " ".join(words[1500:]))], "a string, b string"
    )
    merged_sketch = sketches.merge_sketches(
        sketches.bottom_k_sketch(F.col("a")), sketches.bottom_k_sketch(F.col("b"))
    )
    assert halves_df.select(merged_sketch).first()[0] == merged["whole"]
