"""Exact percentiles. Unlike Spark's ``percentile``, they never hold a group's values in one task's memory."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendline.functions.numbers import quotient
from spendline.operators.ordering import with_prefix_sums

DEFAULT_PERCENTILES = (50, 90, 99)

_VALUES_PER_BLOCK = 100_000


def rank_values(counts: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Rank each group's distinct integers in ``value_col``, given their frequencies in ``events``.

    Each value occupies ``events`` zero-based ranks starting at ``events_before``, out of ``events_all``.
    """
    return with_prefix_sums(counts, keys, value_col, ["events"], _VALUES_PER_BLOCK)


def value_at_rank(value_col: str, rank: Column) -> Column:
    """Return an aggregate that selects the value at ``rank`` from the output of ``rank_values``."""
    first_rank = F.col("events_before")
    return F.max(
        F.when(
            (first_rank <= rank) & (rank < first_rank + F.col("events")),
            F.col(value_col),
        )
    )


def nearest_rank_percentile(value_col: str, percent: float) -> Column:
    """Return the nearest-rank percentile as an aggregate over the output of ``rank_values``.

    This is the smallest value with at least ``percent`` percent of the group at or below it.
    """
    quantile = _percent_to_fraction(percent)
    return value_at_rank(
        value_col,
        quotient(F.col("events_all") * quantile.numerator - 1, quantile.denominator),
    )


def _percent_to_fraction(percent: float) -> Fraction:
    if not 0 < percent <= 100:
        raise ValueError(f"a percentile must be above 0 and at most 100, not {percent}")
    return Fraction(str(percent)) / 100


def percentile_name(percent: float) -> str:
    """Return a percentile's column name, e.g. ``p50`` for 50 and ``p99_9`` for 99.9."""
    return f"p{percent}".replace(".", "_")


def _interpolated_percentile(percent: float) -> Column:
    quantile = _percent_to_fraction(percent)
    scaled_rank = (F.col("events_all") - 1) * quantile.numerator
    rank = quotient(scaled_rank, quantile.denominator)
    lower = value_at_rank("cents", rank).cast("decimal(19,0)")
    delta = F.coalesce(value_at_rank("cents", rank + 1) - lower, F.lit(0))
    scaled_value = lower * quantile.denominator + delta * F.max(
        scaled_rank % quantile.denominator
    ).cast("int")
    return scaled_value.cast("double") / (100 * quantile.denominator)


def spend_percentiles(
    ledger: DataFrame,
    keys: Sequence[str],
    percents: Sequence[float] = DEFAULT_PERCENTILES,
) -> DataFrame:
    """Compute each group's row count and spend percentiles, interpolating linearly between adjacent amounts."""
    cents = (F.col("spend") * 100).cast("bigint").alias("cents")
    counts = (
        ledger.groupBy(*keys, "spend")
        .agg(F.count("*").alias("events"))
        .select(*keys, cents, "events")
    )
    return (
        rank_values(counts, keys, "cents")
        .groupBy(*keys)
        .agg(
            F.max("events_all").alias("events"),
            *(
                _interpolated_percentile(percent).alias(percentile_name(percent))
                for percent in percents
            ),
        )
    )


def estimate_weighted_percentiles(
    ledger: DataFrame, percents: Sequence[int] = DEFAULT_PERCENTILES
) -> DataFrame:
    """Compare the row-count-weighted average of each user's per-batch percentiles with the exact overall percentile.

    A user's pooled rows are ranked as an extra group alongside their batches, so both share the scans and shuffles.
    """
    is_pooled = F.col("pooled")
    batch_count = F.count_if(~is_pooled)
    weight = F.when(~is_pooled, F.col("events"))

    def build_comparison(percent: int) -> Column:
        value = F.col(percentile_name(percent))
        actual = F.max(F.when(is_pooled, value))
        estimate = F.when(batch_count == 1, actual).otherwise(
            F.sum(value * weight) / F.sum(weight)
        )
        return F.struct(
            F.lit(percent).alias("pct"),
            batch_count.alias("batches"),
            estimate.alias("estimate"),
            actual.alias("actual"),
        )

    stacked = ledger.selectExpr(
        "user_id",
        "spend",
        "stack(2, false, batch_id, true, NULL) AS (pooled, batch_id)",
    )
    return (
        spend_percentiles(stacked, ["user_id", "pooled", "batch_id"], percents)
        .groupBy("user_id")
        .agg(F.array(*map(build_comparison, percents)).alias("compared"))
        .select("user_id", F.inline("compared"))
    )
