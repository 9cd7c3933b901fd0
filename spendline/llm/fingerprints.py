"""Document fingerprints using bottom-k sketches: the ``k`` smallest word shingle hashes of a text (Broder, 1997).

A sketch is a sorted array of non-negative longs. It is a uniform sample of the shingles that is consistent across
texts, so sketches can be merged and compared without the original texts. Estimates are exact for sets of fewer than
``k`` shingles, and otherwise have a standard error of about ``1 / sqrt(k)``. Use the same ``k`` for all operations.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendline.llm.words import shingle_sets
from spendline.llm.workspace import configure_workers

SKETCH_SIZE = 128

_MAX_HASH = 2**63 - 1


def bottom_k_sketch(
    text: Column, k: int = SKETCH_SIZE, shingle_words: int = 5
) -> Column:
    """Compute the bottom-k sketch of a text of any length, normalizing ASCII case and whitespace.

    A text shorter than ``shingle_words`` is treated as one shingle. A null or blank text yields an empty sketch.
    """
    configure_workers(SparkSession.active())

    @F.arrow_udf("array<long>")
    def compute_sketches(texts: pa.Array) -> pa.Array:
        sketches = [
            (shingles[:k] >> np.uint64(1)).view(np.int64)
            for shingles in shingle_sets(texts, shingle_words)
        ]
        return pa.array(sketches, pa.list_(pa.int64()))

    return compute_sketches(text)


def sketch_to_hex(sketch: Column) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0")), ""
        )
    )


def merge_sketches(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of the union of their shingle sets."""
    return F.slice(F.sort_array(F.array_union(left, right)), 1, k)


def merge_sketches_by_key(
    df: DataFrame, key_column: str, sketch_column: str = "sketch", k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge sketches into one per key, for example across a book's chapters or a source's documents.

    Each task emits at most ``k`` hashes per key, regardless of the key's row count. Null keys form their own group
    and null sketches are treated as empty. Shingles that would span two rows' texts are not included.
    """
    hashes = df.select(
        F.col(key_column).alias("key"), F.explode_outer(sketch_column).alias("hash")
    ).distinct()
    rank = F.row_number().over(
        Window.partitionBy("key").orderBy(F.asc_nulls_last("hash"))
    )
    bottom_k = hashes.withColumn("rank", rank).filter(F.col("rank") <= k)
    return (
        bottom_k.groupBy("key")
        .agg(F.sort_array(F.collect_list("hash")))
        .toDF(key_column, sketch_column)
    )


def estimate_distinct_shingles(sketch: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles from the ``k``-th smallest hash."""
    return F.coalesce(
        (k - 1) * float(_MAX_HASH) / F.get(sketch, k - 1),
        F.array_size(sketch).cast("double"),
    )


def _count_comparable_hashes(sketch: Column, other: Column, k: int) -> Column:
    """Count the hashes of ``sketch`` in the range covered by ``other``, where membership can be tested exactly."""
    upper_bound = F.coalesce(F.get(other, k - 1), F.lit(_MAX_HASH))
    return F.array_size(F.filter(sketch, lambda value: value <= upper_bound))


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two shingle sets: 1 if both sketches are empty, null if either is null."""
    intersection_size = F.array_size(F.array_intersect(left, right))
    union_size = (
        _count_comparable_hashes(left, right, k)
        + _count_comparable_hashes(right, left, k)
        - intersection_size
    )
    return F.when(left == right, 1.0).otherwise(
        F.try_divide(intersection_size, union_size)
    )


def estimate_containment(
    sketch: Column, reference: Column, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of the shingles of ``sketch`` that also occur in ``reference``; 1 if ``sketch`` is empty.

    Returns null if the reference text is so much longer that its hash range covers none of the hashes in ``sketch``.
    """
    overlap = F.array_size(F.array_intersect(sketch, reference))
    return F.when(F.array_size(sketch) == 0, 1.0).otherwise(
        F.try_divide(overlap, _count_comparable_hashes(sketch, reference, k))
    )
