"""Forecast each user's next-day spend with one global linear model over per-user history features."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendline.functions.numbers import money_sum, zero_if_null
from spendline.functions.times import utc_day
from spendline.sources.files import materialize

FEATURES = ("yesterday", "week_mean", "lifetime_mean", "steady_mean")

# Lower bound on absolute residuals, which keeps the weights finite for exact predictions.
_MIN_RESIDUAL = 1.0


def build_daily_features(ledger: DataFrame, last_day: int) -> DataFrame:
    """Return actual spend and lagged features for each user and day after their first, through ``last_day``.

    Days are counted from the Unix epoch. ``steady_mean`` is the lifetime mean times the fraction of the past
    week's days with spend, which lets the model discount sporadic or churned users.
    """
    active_day_window = Window.partitionBy("user_id").orderBy("active_day")
    active_days = (
        ledger.groupBy("user_id", F.unix_date(utc_day("epoch_s")).alias("active_day"))
        .agg(money_sum("spend").alias("spend"))
        .withColumn(
            "quiet_until",
            F.coalesce(
                F.lead("active_day").over(active_day_window) - 1, F.lit(last_day)
            ),
        )
    )
    daily_spend = active_days.withColumn(
        "day", F.explode(F.sequence("active_day", "quiet_until"))
    ).select(
        "user_id",
        "day",
        zero_if_null(F.when(F.col("day") == F.col("active_day"), F.col("spend"))).alias(
            "actual"
        ),
    )
    day_window = Window.partitionBy("user_id").orderBy("day")
    week_window = day_window.rowsBetween(-7, -1)
    lifetime_window = day_window.rowsBetween(Window.unboundedPreceding, -1)
    amount = F.col("actual").cast("double")
    features = daily_spend.withColumns(
        {
            "previous": F.lag("actual").over(day_window),
            "week_mean": F.avg(amount).over(week_window),
            "week_activity": F.avg((amount != 0).cast("double")).over(week_window),
            "lifetime_mean": F.avg(amount).over(lifetime_window),
        }
    )
    return features.filter("previous IS NOT NULL").selectExpr(
        "user_id",
        "day",
        "actual",
        "previous",
        "double(previous) AS yesterday",
        "week_mean",
        "lifetime_mean",
        "lifetime_mean * week_activity AS steady_mean",
    )


def prediction_sql(coefficients: np.ndarray) -> str:
    return " + ".join(
        f"double('{weight:.9f}') * {name}"
        for weight, name in zip(coefficients, FEATURES)
    )


def fit_coefficients(train_df: DataFrame, iterations: int = 5) -> np.ndarray:
    """Fit coefficients for ``FEATURES`` that minimise absolute error, using iteratively reweighted least squares.

    Squared error would be dominated by the largest spender. Each iteration computes the normal equations in one
    aggregation. With no training rows, return the initial coefficients, which predict the lifetime mean.
    """
    coefficients = np.array([float(name == "lifetime_mean") for name in FEATURES])
    terms = (*FEATURES, "target")
    moment_exprs = [
        f"sum(weight * {left} * {right})"
        for left, right in combinations_with_replacement(terms, 2)
    ]
    for _ in range(iterations):
        weight_sql = f"1 / greatest(abs(double(actual) - ({prediction_sql(coefficients)})), {_MIN_RESIDUAL}D)"
        weighted_df = train_df.selectExpr(
            *FEATURES, "double(actual) AS target", f"{weight_sql} AS weight"
        )
        sums = weighted_df.selectExpr(*moment_exprs).first()
        if sums[0] is None:
            break
        moments = np.zeros((len(terms), len(terms)))
        moments[np.triu_indices(len(terms))] = sums
        moments += np.triu(moments, 1).T
        coefficients = np.linalg.lstsq(
            moments[:-1, :-1], moments[:-1, -1], rcond=1e-10
        )[0]
    return coefficients


def backtest(ledger: DataFrame, test_days: int = 7) -> DataFrame:
    """Hold out the ledger's last ``test_days``, train on the rest and forecast each test day one day ahead.

    Only users seen before the test period are scored. ``previous`` is the naive baseline forecast.
    """
    last_day = ledger.agg(F.unix_date(utc_day(F.max("epoch_s")))).first()[0] or 0
    is_test = F.col("day") > last_day - test_days
    seen_before = (
        F.min("day").over(Window.partitionBy("user_id")) - 1 <= last_day - test_days
    )
    features = materialize(
        build_daily_features(ledger, last_day)
        .withColumn("seen", seen_before)
        .filter("seen"),
        "features",
    )
    predicted = F.expr(prediction_sql(fit_coefficients(features.filter(~is_test))))
    return features.filter(is_test).select(
        "user_id",
        F.date_from_unix_date("day").alias("day"),
        "actual",
        "previous",
        predicted.alias("predicted"),
    )
