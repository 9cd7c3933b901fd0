"""Skew-resistant prefix sums, gaps and row numbers.

A plain window sorts each group in a single task, and one user can account for a third of all rows.
These operators split each group into blocks, process the blocks in parallel and combine the results
using one summary row per block.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendline.functions.numbers import quotient
from spendline.operators.frames import repartition_by_range, estimate_partitions
from spendline.sources.files import materialize


def with_prefix_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    columns: Sequence[str],
    block_width: int,
) -> DataFrame:
    """Add ``<column>_before`` (exclusive prefix sum by ``order_col``) and ``<column>_all`` (total) per group.

    ``order_col`` must be a non-null integer that is unique within a group, so ``block_width`` bounds
    the number of rows sorted in each window partition. Each block starts with an offset row holding
    the sum of the preceding blocks.
    """
    binned = df.withColumn("_block", quotient(order_col, block_width))
    group_window = Window.partitionBy(*keys).orderBy("_block")
    preceding_blocks = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_blocks = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_offsets = (
        binned.groupBy(*keys, "_block")
        .agg(*(F.sum(name).alias(name) for name in columns))
        .select(
            *keys,
            "_block",
            *(
                F.coalesce(F.sum(name).over(preceding_blocks), F.lit(0)).alias(name)
                for name in columns
            ),
            *(F.sum(name).over(all_blocks).alias(f"{name}_all") for name in columns),
        )
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(
        F.asc_nulls_first(order_col)
    )
    preceding_rows = block_window.rowsBetween(Window.unboundedPreceding, -1)
    sums = {f"{name}_before": F.sum(name).over(preceding_rows) for name in columns}
    sums |= {
        f"{name}_all": F.first(f"{name}_all").over(preceding_rows) for name in columns
    }
    with_offsets = binned.unionByName(block_offsets, allowMissingColumns=True)
    return (
        with_offsets.withColumns(sums)
        .filter(F.col(order_col).isNotNull())
        .drop("_block")
    )


def compute_gaps(
    df: DataFrame, keys: Sequence[str], order_col: str, block_width: int
) -> DataFrame:
    """Compute the gap (``step``) from each ``order_col`` value to the next in its group, or null for the last.

    ``order_col`` must be a non-null integer. ``times`` is the gap's occurrence count, which is 1 except for
    zero gaps between duplicates. Each block is shuffled as a set of at most ``block_width`` values, regardless
    of the number of duplicates. Gaps between blocks need only each block's minimum and maximum.
    """
    blocks = df.withColumn("_block", quotient(order_col, block_width)).groupBy(
        *keys, "_block"
    )
    gaps_expr = "transform(slice(_sorted, 2, size(_sorted)), (next, i) -> (_sorted[i], next - _sorted[i], 1L))"
    duplicates_expr = "(_sorted[0], 0L, _rows - size(_sorted))"
    intra_block_gaps = (
        blocks.agg(
            F.sort_array(F.collect_set(order_col)).alias("_sorted"),
            F.count("*").alias("_rows"),
        )
        .selectExpr(
            *keys,
            f"inline(array_append({gaps_expr}, {duplicates_expr})) AS ({order_col}, step, times)",
        )
        .filter("times > 0")
    )
    next_block_min = F.lead("_first").over(Window.partitionBy(*keys).orderBy("_block"))
    inter_block_gaps = blocks.agg(
        F.min(order_col).alias("_first"), F.max(order_col).alias(order_col)
    ).select(
        *keys,
        order_col,
        (next_block_min - F.col(order_col)).alias("step"),
        F.lit(1).alias("times"),
    )
    return intra_block_gaps.unionByName(inter_block_gaps)


def with_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add 1-based row numbers in the given order, per group or globally if ``keys`` is empty.

    Range partitioning distributes the rows evenly, even when they are identical. Its boundaries are
    sampled, so the partitions are materialized once and both the counts and the result read that copy.
    Sampling evaluates ``df`` a second time, so cache it for the call if it is expensive to compute.
    Larger inputs get more partitions rather than larger ones.
    """
    partitioned = materialize(
        repartition_by_range(df, *keys, *order_by, ranges=estimate_partitions(df))
        .sortWithinPartitions(*keys, *order_by)
        .select(
            *df.columns,
            F.spark_partition_id().alias("_slice"),
            F.monotonically_increasing_id().alias("_id"),
        ),
        "slices",
    )
    preceding_partitions = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rows_before = F.coalesce(F.sum("_rows").over(preceding_partitions), F.lit(0))
    offsets = (
        partitioned.groupBy(*keys, "_slice")
        .agg(F.count("*").alias("_rows"), F.min("_id").alias("_first_id"))
        .select(*keys, "_slice", (rows_before + 1 - F.col("_first_id")).alias("_shift"))
    )
    if not keys:
        offsets = F.broadcast(
            offsets
        )  # Small enough to broadcast: one row per shuffle partition.
    with_offsets = partitioned.join(offsets, [*keys, "_slice"])
    return with_offsets.select(
        *df.columns, (F.col("_id") + F.col("_shift")).alias(output_col)
    )
