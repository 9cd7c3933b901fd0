"""Helpers for combining, partitioning and caching DataFrames and running Spark actions."""

import json
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import TypeVar

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from spendline.functions.numbers import LONG_MAX

T = TypeVar("T")

_MAX_CONCURRENT_ACTIONS = 8
_COPIES_PER_CHUNK = 100_000
# About 500,000 transactions in Parquet. They take roughly 20x as much space in a sort or a hash table.
_INPUT_BYTES_PER_TASK = 4 << 20
_BYTES_PER_TRANSACTION = 8
_SPLIT_BYTES = 128 << 20


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def except_all(rows: DataFrame, other: DataFrame) -> DataFrame:
    """Return the multiset difference. Avoids Spark's ``exceptAll``, which holds all copies of a row in one task."""
    net_counts = (
        rows.withColumn("_copies", F.lit(1))
        .unionByName(other.withColumn("_copies", F.lit(-1)))
        .groupBy(rows.columns)
        .agg(F.sum("_copies").alias("_copies"))
        .filter("_copies > 0")
    )
    chunks = net_counts.withColumn(
        "_left", F.explode(F.sequence("_copies", F.lit(1), F.lit(-_COPIES_PER_CHUNK)))
    )
    copy_index = F.explode(
        F.sequence(F.lit(1), F.least("_left", F.lit(_COPIES_PER_CHUNK)))
    )
    return (
        chunks.repartition(*rows.columns, "_left")
        .withColumn("_copy", copy_index)
        .select(rows.columns)
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], ddl: str
) -> DataFrame:
    """Create a small DataFrame from local rows. Unlike ``createDataFrame``, this needs no Python workers."""
    schema = StructType.fromDDL(ddl)
    rows_json = json.dumps([dict(zip(schema.names, row)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(schema)))
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan only if it has fewer partitions than cores, so expensive per-row work uses every core."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def _estimate_source_bytes(source) -> int:
    """Return a plan leaf's size, or 0 if unknown. Cap micro-batch and checkpoint estimates, which joins can inflate."""
    size = int(source.stats().sizeInBytes())
    if size == LONG_MAX:
        return 0
    return (
        min(size, source.rdd().getNumPartitions() * _SPLIT_BYTES)
        if source.nodeName() == "LogicalRDD"
        else size
    )


def estimate_partitions(rows: DataFrame) -> int | None:
    """Estimate a partition count from the size of the sources of ``rows``, or return None if Spark's default is enough.

    Spark sizes shuffle partitions by compressed bytes and never exceeds ``spark.sql.shuffle.partitions``, so one
    task can receive millions of narrow rows. The estimate does not trigger a job.
    """
    spark = rows.sparkSession
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    num_partitions = (
        sum(_estimate_source_bytes(sources.apply(i)) for i in range(sources.size()))
        // _INPUT_BYTES_PER_TASK
    )
    default_partitions = min(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return num_partitions if num_partitions > default_partitions else None


def estimate_partitions_by_count(rows: DataFrame) -> int | None:
    """Like ``estimate_partitions``, for transactions that may be heavily filtered. Runs a count if the input is large."""
    if not estimate_partitions(rows):
        return None
    return rows.count() * _BYTES_PER_TRANSACTION // _INPUT_BYTES_PER_TASK or None


def repartition_by_key(rows: DataFrame, *key: str) -> DataFrame:
    """Hash-partition by ``key``, scaling the partition count so that partition size does not grow with the input.

    Aggregations and windows whose grouping columns include ``key`` then need no further shuffle.
    """
    num_partitions = estimate_partitions(rows)
    return (
        rows.repartition(num_partitions, *key)
        if num_partitions
        else rows.repartition(*key)
    )


def repartition_by_range(
    rows: DataFrame, *order: Column | str, ranges: int | None = None
) -> DataFrame:
    """Range-partition rows evenly by ``order``, splitting a skewed key across as many partitions as needed.

    The source partition id breaks ties, so even duplicate rows can be split across partitions.
    Unlike a random salt, it is deterministic across task retries.
    """
    arguments = [*order, "_source"] if ranges is None else [ranges, *order, "_source"]
    return (
        rows.withColumn("_source", F.spark_partition_id())
        .repartitionByRange(*arguments)
        .drop("_source")
    )


def with_fields(rows: DataFrame, struct_column: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as columns, evaluating it once per row.

    Catalyst inlines an expression into every filter on its result. Wrapping it in a generator prevents that, while
    filters on the other columns are still pushed down to the scan.
    """
    return rows.select("*", F.inline_outer(F.array(struct_column)))


def prepare_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Prepare an aggregate to be joined back to rows with a potentially skewed key.

    Spark would reuse the aggregate's partitioning, and could then neither split the skewed key nor see whether
    the aggregate is small enough to broadcast. Wrapping it in a generator forces a separate shuffle.
    """
    return aggregated_df.select(F.inline(F.array(F.struct("*"))))


def hint_hash_join(build_side: DataFrame) -> DataFrame:
    """Add a shuffle hash join hint to the smaller side of a join, so the other side is streamed instead of sorted.

    The hint is skipped if the build side is small enough to broadcast, or if it would exceed the per-task input
    size, since a sort can spill to disk and a join's hash table cannot.
    """
    conf = build_side.sparkSession._jsparkSession.sessionState().conf()
    size = int(build_side._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    use_hash_join = (
        conf.autoBroadcastJoinThreshold()
        < size
        <= conf.numShufflePartitions() * _INPUT_BYTES_PER_TASK
    )
    return build_side.hint("shuffle_hash") if use_hash_join else build_side


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Lineage is preserved, so lost partitions are recomputed.

    The cache is populated eagerly, since concurrent actions would otherwise each compute it on different executors.
    """
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def held_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Lazily persist ``rows`` to executor disk for the duration of the block. Lost partitions are recomputed."""
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
