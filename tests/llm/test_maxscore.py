import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendline.llm.maxscore import _Segment, quantize, find_top_matches
from tests.support import to_multiset, make_df

VECTORS_SCHEMA = "id long, weights map<string, long>, score string"


def brute_force_top_k(
    queries: dict, corpus: dict, k: int, exclude_self: bool
) -> list[tuple]:
    rows = []
    for query_id, query in queries.items():
        scores = {
            doc_id: sum(
                weight * document.get(term, 0) for term, weight in query.items()
            )
            for doc_id, document in corpus.items()
            if not (exclude_self and doc_id == query_id)
        }
        top_ids = sorted(scores, key=lambda doc_id: (-scores[doc_id], doc_id))[:k]
        rows += [
            (query_id, rank, doc_id, scores[doc_id])
            for rank, doc_id in enumerate(top_ids, 1)
        ]
    return rows


def vectors(spark, rows):
    return make_df(spark, [(*row, "an extra column") for row in rows], VECTORS_SCHEMA)


@pytest.mark.parametrize(
    "terms, present, least, greatest", [(8, 8, -500, 500), (40, 4, 1, 3), (6, 3, -2, 1)]
)
def test_dense_sparse_and_tied_vectors_match_brute_force(
    spark, terms, present, least, greatest
):
    rng = random.Random(terms)
    corpus = {
        doc_id: {
            f"t{term}": rng.randint(least, greatest)
            for term in rng.sample(range(terms), present)
        }
        for doc_id in range(-50, 6000)
    }
    queries = {doc_id: corpus[doc_id] for doc_id in range(0, 6000, 300)} | {
        7000: {},
        7001: {"unknown": 5},
    }
    actual = find_top_matches(
        vectors(spark, queries.items()),
        vectors(spark, corpus.items()),
        7,
        True,
        block_rows=8,
    )
    assert to_multiset(actual) == to_multiset(
        brute_force_top_k(queries, corpus, 7, True)
    )


def test_handles_nulls_duplicates_and_empty_input(spark):
    corpus = [(1, {"a": 2}), (1, {"a": 2}), (1, {"a": 1}), (2, None), (None, {"a": 9})]
    corpus += [(3, {"a": None}), (4, {"a": -1})]
    queries = [(1, {"a": 3}), (1, {"a": 3}), (2, None), (None, {"a": 1})]
    actual = find_top_matches(vectors(spark, queries), vectors(spark, corpus))
    assert to_multiset(actual) == to_multiset(
        [(1, 1, 1, 6), (1, 2, 3, 0), (1, 3, 4, -3)]
    )
    assert find_top_matches(vectors(spark, []), vectors(spark, corpus)).collect() == []
    assert find_top_matches(vectors(spark, queries), vectors(spark, [])).collect() == []


def test_raises_when_scores_may_overflow(spark):
    large_weights_df = vectors(spark, [(1, {"a": 2**40})])
    with pytest.raises(Exception, match="may not fit in 64 bits"):
        find_top_matches(large_weights_df, large_weights_df).collect()


def test_non_essential_terms_are_probed_without_traversal(monkeypatch):
    terms = np.array([0, 1, 0, 0])
    weights = np.array([1, 50, 2, 3])
    segment = _Segment(np.array([10, 11, 12]), np.array([2, 1, 1]), terms, weights, 2)
    traversed = []
    original_traverse = segment._traverse
    monkeypatch.setattr(
        segment,
        "_traverse",
        lambda term, *args: (traversed.append(term), original_traverse(term, *args)),
    )
    ids, scores = segment.above(np.array([0, 1]), np.array([1, 1]), threshold=3)
    assert (ids.tolist(), scores.tolist(), traversed) == ([10], [51], [1])


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    rows = [[0.5, -0.0001], [], None, [1.0, None], [float("nan")], [float("-inf")]]
    quantized = make_df(spark, [(row,) for row in rows], "v array<float>").select(
        quantize(F.col("v"), 1024)
    )
    assert [row[0] for row in quantized.collect()] == [
        {0: 512, 1: -1},
        {},
        None,
        None,
        None,
        None,
    ]
