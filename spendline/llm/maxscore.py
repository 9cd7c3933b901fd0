"""Exact top-k search by inner product with MaxScore (Turtle and Flood, 1995).

The corpus is partitioned into shards and the queries into blocks, so a task holds one shard's inverted index and one
query block regardless of input size. Each task computes an exact local top-k, and Spark merges the results.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendline.llm.workspace import configure_workers
from spendline.operators.frames import with_fields

_FIRST_SEGMENT_SIZE = 256
_SEGMENT_GROWTH = 8
_NO_THRESHOLD = np.iinfo(np.int64).min


def quantize(vector: Column, scale: int) -> Column:
    """Quantize a dense vector to a map from dimension to ``floor(scale * x)``, or null unless all values are finite."""
    all_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    entries = F.transform(
        vector,
        lambda x, dimension: F.struct(dimension, F.floor(x.cast("double") * scale)),
    )
    return F.when(all_finite, F.map_from_entries(entries))


class _Segment:
    """Inverted index over a contiguous range of documents, with each term's minimum and maximum weight."""

    def __init__(
        self,
        ids: np.ndarray,
        sizes: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        term_count: int,
    ):
        term_order = np.argsort(terms, kind="stable")
        self.ids = ids
        self._documents = np.repeat(np.arange(len(ids)), sizes)[term_order]
        self._weights = weights[term_order]
        self._starts = np.searchsorted(
            terms[term_order], np.arange(term_count + 1)
        ).tolist()
        self._least, self._greatest = np.zeros((2, term_count), np.int64)
        np.minimum.at(self._least, terms, weights)
        np.maximum.at(self._greatest, terms, weights)

    def _postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        span = slice(self._starts[term], self._starts[term + 1])
        return self._documents[span], self._weights[span]

    def _traverse(self, term: int, weight: int, scores: np.ndarray) -> None:
        documents, weights = self._postings(term)
        scores[slice(None) if len(documents) == len(scores) else documents] += (
            weight * weights
        )

    def _probe(self, term: int, candidates: np.ndarray) -> np.ndarray | int:
        documents, weights = self._postings(term)
        if len(documents) == len(self.ids):
            return weights[candidates]
        if not len(documents):
            return 0
        positions = np.minimum(
            np.searchsorted(documents, candidates), len(documents) - 1
        )
        return np.where(documents[positions] == candidates, weights[positions], 0)

    def above(
        self, terms: np.ndarray, weights: np.ndarray, threshold: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the documents that score above ``threshold`` for a query.

        Terms whose upper bounds sum to at most the threshold are non-essential: they cannot qualify a document on
        their own. They are only looked up for candidates that can still exceed the threshold.
        """
        upper_bounds = np.maximum(
            weights * self._least[terms], weights * self._greatest[terms]
        )
        bound_order = np.argsort(upper_bounds)
        cumulative_bounds = np.cumsum(upper_bounds[bound_order])
        nonessential_count = int(
            np.searchsorted(cumulative_bounds, threshold, side="right")
        )
        score_cutoffs = [
            threshold,
            *(threshold - cumulative_bounds[:nonessential_count]).tolist(),
        ]
        query = list(zip(terms[bound_order].tolist(), weights[bound_order].tolist()))

        scores = np.zeros(len(self.ids), np.int64)
        for term, weight in query[nonessential_count:]:
            self._traverse(term, weight, scores)
        candidates = np.flatnonzero(scores > score_cutoffs[nonessential_count])
        scores = scores[candidates]
        while nonessential_count and len(candidates):
            nonessential_count -= 1
            term, weight = query[nonessential_count]
            scores += weight * self._probe(term, candidates)
            is_competitive = scores > score_cutoffs[nonessential_count]
            candidates = candidates[is_competitive]
            scores = scores[is_competitive]
        return self.ids[candidates], scores


def _select_top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` distinct ids and their scores, in descending score order."""
    order = np.lexsort((ids, -scores))
    top_indices = order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]
    return ids[top_indices], scores[top_indices]


def _search_tile(tile: pa.Table, k: int, skip_own_id: bool) -> pa.Table:
    """Search one shard for one block of queries.

    Documents are scanned in id order, in segments of increasing size so that a threshold is established early. Ties
    go to the smaller id, so a later document must strictly exceed the threshold.
    """
    tile = tile.sort_by([("is_query", "ascending"), ("id", "ascending")])
    ids = tile["id"].to_numpy()
    vectors = tile["entries"].combine_chunks()
    offsets = vectors.offsets.to_numpy()
    weights = vectors.values.field("value").fill_null(0).to_numpy()
    encoded = vectors.values.field("key").dictionary_encode()
    terms = encoded.indices.to_numpy()
    weights = weights.astype(np.int64, casting="safe")
    document_count = len(ids) - int(tile["is_query"].to_numpy().sum())
    max_abs_weight = np.abs(weights[: offsets[document_count]], dtype=float).max(
        initial=0
    )

    segments, start = [], 0
    while start < document_count:
        end = min(max(start * _SEGMENT_GROWTH, _FIRST_SEGMENT_SIZE), document_count)
        span = slice(offsets[start], offsets[end])
        sizes = np.diff(offsets[start : end + 1])
        segments.append(
            _Segment(
                ids[start:end],
                sizes,
                terms[span],
                weights[span],
                len(encoded.dictionary),
            )
        )
        start = end

    results = [np.empty((3, 0), np.int64)]
    for query in range(document_count, len(ids)):
        span = slice(offsets[query], offsets[query + 1])
        if max_abs_weight * np.abs(weights[span], dtype=float).sum() >= 2**63:
            raise OverflowError(
                f"the scores of query {ids[query]} may not fit in 64 bits"
            )
        top_ids = top_scores = np.empty(0, np.int64)
        for segment in segments:
            threshold = int(top_scores[-1]) if len(top_scores) == k else _NO_THRESHOLD
            match_ids, scores = segment.above(terms[span], weights[span], threshold)
            eligible = match_ids != ids[query] if skip_own_id else slice(None)
            match_ids = np.append(top_ids, match_ids[eligible])
            scores = np.append(top_scores, scores[eligible])
            top_ids, top_scores = _select_top_k(match_ids, scores, k)
        results.append(
            np.stack([np.full(len(top_ids), ids[query]), top_ids, top_scores])
        )
    return pa.table(list(np.concatenate(results, axis=1)), ["query_id", "id", "score"])


def find_top_matches(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    skip_own_id: bool = False,
    shard_rows: int = 32_768,
    block_rows: int = 8_192,
) -> DataFrame:
    """Return the top ``k`` documents for each query as ``query_id``, ``rank`` (1-based), ``id`` and ``score``.

    Both inputs need an integer ``id`` and ``weights``, a map from terms to signed integers as produced by
    ``quantize``. The score is the inner product, and ties go to the smaller id. Every document is a candidate, with
    score 0 if it shares no term with the query. ``skip_own_id`` excludes the document with the same id as the query.

    Rows with a null id or map are dropped, null weights count as 0 and other columns are ignored. Rows that share
    an id are deduplicated, keeping the highest score. The result is empty if either input is empty.
    """
    spark = corpus.sparkSession
    configure_workers(spark)

    def assign_tiles(
        df: DataFrame, is_query: bool, partition_count: int, replica_count: int
    ) -> DataFrame:
        partition_column, replica_column = (
            ("block", "shard") if is_query else ("shard", "block")
        )
        vectors = with_fields(
            df.select("id", "weights"),
            F.struct(F.map_entries("weights").alias("entries")),
        )
        return (
            vectors.select(F.col("id").cast("long"), "entries")
            .dropna()
            .distinct()
            .withColumns(
                {
                    "is_query": F.lit(is_query),
                    partition_column: F.pmod(F.hash("id"), F.lit(partition_count)),
                }
            )
            .withColumn(
                replica_column,
                F.explode(F.sequence(F.lit(0), F.lit(replica_count - 1))),
            )
        )

    block_count = queries.count() // block_rows + 1
    shard_count = max(
        corpus.count() // shard_rows + 1,
        spark.sparkContext.defaultParallelism // block_count,
    )
    matches = (
        assign_tiles(corpus, False, shard_count, block_count)
        .unionByName(assign_tiles(queries, True, block_count, shard_count))
        .groupBy("block", "shard")
        .applyInArrow(
            lambda tile: _search_tile(tile, k, skip_own_id),
            "query_id long, id long, score long",
        )
        .groupBy("query_id", "id")
        .agg(F.max("score").alias("score"))
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return matches.select("query_id", rank.alias("rank"), "id", "score").filter(
        F.col("rank") <= k
    )
