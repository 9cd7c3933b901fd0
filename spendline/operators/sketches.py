"""Bounded-size sketches for metrics that are not additive across batches: percentiles and distinct users."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendline.functions.times import utc_day
from spendline.operators.percentiles import DEFAULT_PERCENTILES, percentile_name

# With this k, KLL has a rank error of about 0.35% and is exact for up to 800 values.
_KLL_K = 800
# HLL with 2^15 registers has a standard error of about 0.6%.
_HLL_LG_K = 15

MERGE_AMOUNT_SKETCHES_SQL = f"kll_merge_agg_double(sketch, {_KLL_K})"


def build_amount_sketches(transactions: DataFrame, *keys: Column | str) -> DataFrame:
    """Return an exact ``events`` count and a mergeable KLL ``sketch`` of amounts for each group."""
    sketch = F.kll_sketch_agg_double(F.col("spend").cast("double"), _KLL_K)
    return transactions.groupBy(*keys).agg(
        F.count("*").alias("events"), sketch.alias("sketch")
    )


def estimate_percentiles(
    sketches: DataFrame,
    keys: Sequence[str],
    percentiles: Sequence[float] = DEFAULT_PERCENTILES,
) -> DataFrame:
    """Merge ``build_amount_sketches`` output by ``keys`` and estimate percentiles. Each is an observed amount."""
    ranks = F.array(*(F.lit(percentile / 100) for percentile in percentiles))
    estimates = F.kll_sketch_get_quantile_double(
        F.expr(MERGE_AMOUNT_SKETCHES_SQL), ranks
    )
    merged = sketches.groupBy(*keys).agg(
        F.sum("events").alias("events"), estimates.alias("estimates")
    )
    columns = [
        F.get("estimates", index).alias(percentile_name(percentile))
        for index, percentile in enumerate(percentiles)
    ]
    return merged.select(*keys, "events", *columns)


def build_user_sketches(ledger: DataFrame) -> DataFrame:
    """Return an ``events`` count and a mergeable HLL ``sketch`` of users per batch and UTC day.

    User IDs are hashed first because the sketch ignores empty strings.
    """
    return ledger.groupBy("batch_id", utc_day("epoch_s").alias("active_day")).agg(
        F.count("*").alias("events"),
        F.hll_sketch_agg(F.xxhash64("user_id"), _HLL_LG_K).alias("sketch"),
    )


def active_users(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct users per active day and over the trailing ``days`` from ``build_user_sketches`` output."""
    is_same_day = F.col("day") == F.col("active_day")
    return (
        sketches.withColumn("later", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .withColumn("day", F.date_add("active_day", "later"))
        .groupBy("day")
        .agg(
            F.sum(F.when(is_same_day, F.col("events"))).alias("events"),
            F.hll_sketch_estimate(
                F.hll_union_agg(F.when(is_same_day, F.col("sketch")))
            ).alias("users_1d"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(f"users_{days}d"),
        )
        .filter("events IS NOT NULL")
    )


def find_heavy_hitters(events: DataFrame, share: float = 0.02) -> DataFrame:
    """Return every user with at least ``share`` of a batch's rows, and none with less than half that share.

    Tasks shuffle one frequent-items sketch per batch instead of a count per user. The sketch is sized to
    keep the error below a tenth of ``share``, and the threshold is midway between the two limits.
    """
    top_k = round(2 / share)
    max_items_tracked = round(40 / share)
    return (
        events.filter("user_id IS NOT NULL")
        .groupBy("batch_id")
        .agg(
            F.count("*").alias("batch_events"),
            F.expr(f"approx_top_k(user_id, {top_k}, {max_items_tracked})").alias("top"),
        )
        .select(
            "batch_id",
            F.inline("top").alias("user_id", "events_estimate"),
            "batch_events",
        )
        .filter(F.col("events_estimate") >= F.col("batch_events") * 0.75 * share)
    )
