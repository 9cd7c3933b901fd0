"""Inter-arrival time models. Transactions are modelled as a Poisson process, with exponentially distributed gaps."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendline.functions.times import DAY
from spendline.operators.frames import create_literal_df
from spendline.operators.ordering import compute_gaps
from spendline.sources.files import materialize

# Initial component means in seconds, for bursts, regular spending and long pauses.
INITIAL_MEANS_S = (200.0, 2000.0, 20000.0)


def configured_scales(settings: DataFrame) -> DataFrame:
    """Return each user's latest configured ``scale`` (expected mean gap), omitting users where it is not positive."""
    return (
        settings.groupBy("user_id")
        .agg(F.max_by("user_info.scale", "entry_id").alias("scale"))
        .filter("scale > 0")
    )


def gap_counts(ledger: DataFrame, *keys: str) -> DataFrame:
    """Return the count (``events``) of each ``gap_s`` between a user's consecutive transactions, including 0."""
    gaps = compute_gaps(ledger, ["user_id"], "epoch_s", DAY).filter("step IS NOT NULL")
    return gaps.groupBy(*keys, F.col("step").alias("gap_s")).agg(
        F.sum("times").alias("events")
    )


def fit_scales(ledger: DataFrame, scales: DataFrame) -> DataFrame:
    """Compute each user's mean gap and its ratio to ``scale``. Gaps sum to the time span, so no sort is needed."""
    num_gaps = F.count("*") - 1
    return (
        ledger.groupBy("user_id")
        .agg(
            num_gaps.alias("gaps"),
            F.try_divide(F.max("epoch_s") - F.min("epoch_s"), num_gaps).alias(
                "mean_gap_s"
            ),
        )
        .join(scales, "user_id", "left")
        .withColumn("ratio", F.col("mean_gap_s") / F.col("scale"))
    )


def compute_ks_distances(ledger: DataFrame, scales: DataFrame) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance between each user's gaps and their configured exponential distribution.

    Among tied gaps the distance peaks at the first or the last, so one row per distinct gap is enough.
    Distinct gaps sum to at most the history's time span, so even the most active user has under 26,000 in ten years.
    """
    gap_window = Window.partitionBy("user_id").orderBy("gap_s")
    count_columns = {
        "up_to": F.sum("events").over(
            gap_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        "gaps": F.sum("events").over(
            gap_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ),
    }
    expected_cdf = -F.expm1(-F.col("gap_s") / F.col("scale"))
    distance = F.greatest(
        F.expr("up_to / gaps") - expected_cdf,
        expected_cdf - F.expr("(up_to - events) / gaps"),
    )
    return (
        gap_counts(ledger, "user_id")
        .withColumns(count_columns)
        .join(scales, "user_id")
        .groupBy("user_id", "scale", "gaps")
        .agg(F.max(distance).alias("distance"))
    )


def fit_mixture(
    ledger: DataFrame, means_s: Sequence[float] = INITIAL_MEANS_S, iterations: int = 20
) -> DataFrame:
    """Fit an exponential mixture to all users' gaps by expectation-maximisation, starting from equal weights.

    Timestamps are whole seconds, so half a second is added to every gap. The iterations run over the
    gap histogram, whose size depends on the history's time span rather than the number of transactions.
    """
    histogram = materialize(
        gap_counts(ledger).select((F.col("gap_s") + 0.5).alias("x"), "events"), "gaps"
    )
    num_gaps = histogram.agg(F.sum("events")).first()[0]
    weights, means = [1 / len(means_s)] * len(means_s), list(means_s)
    for _ in range(iterations if num_gaps else 0):
        counts, gap_sums = _expectation_step(histogram, weights, means)
        weights = [count / num_gaps for count in counts]
        means = [
            gap_sum / count if gap_sum else mean
            for gap_sum, count, mean in zip(gap_sums, counts, means)
        ]
    components = [
        (index, *params, num_gaps)
        for index, params in enumerate(zip(weights, means), start=1)
        if num_gaps
    ]
    return create_literal_df(
        ledger.sparkSession,
        components,
        "component int, weight double, mean_gap_s double, gaps bigint",
    )


def _expectation_step(
    histogram: DataFrame, weights: list[float], means: list[float]
) -> tuple[tuple, tuple]:
    """Return each component's responsibility-weighted count and sum of gaps.

    Densities are scaled by their maximum (the log-sum-exp trick), so a very long gap cannot underflow all of them.
    """
    ids = range(len(means))
    offsets = [
        math.log(w) - math.log(mean) if w else -math.inf
        for w, mean in zip(weights, means)
    ]
    log_densities = [
        f"(double('{offset!r}') - x / double('{mean!r}'))"
        for offset, mean in zip(offsets, means)
    ]
    log_max = f"greatest(double('-inf'), {', '.join(log_densities)})"
    total = " + ".join(f"density_{i}" for i in ids)
    sums = (
        histogram.selectExpr(
            "x",
            "events",
            *(f"exp({log_densities[i]} - {log_max}) AS density_{i}" for i in ids),
        )
        .selectExpr(
            *(
                f"sum({term} * density_{i} / ({total}))"
                for term in ("events", "events * x")
                for i in ids
            )
        )
        .first()
    )
    return sums[: len(means)], sums[len(means) :]
