"""Resolve the bounds of range requests and compute their transaction lists, hourly series and totals.

The query operators take either accepted requests or ``range_days``, their ranges exploded by day.
Lower bounds are inclusive and upper bounds are exclusive.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendline.functions.bounds import resolve_bound
from spendline.functions.numbers import MONEY_SUM, money_sum, zero_if_null, quotient
from spendline.functions.times import DAY, day_bin, ceil_to_hour
from spendline.operators.frames import cached, with_fields
from spendline.operators.ordering import with_row_numbers
from spendline.operators.ranges import explode_by_day, range_join, with_sums_before
from spendline.operators.rollups import transaction_aggregates
from spendline.sources.files import materialize

# Requests without explicit bounds default to the last hour.
DEFAULT_FROM = "-1h"
DEFAULT_TO = "0m"

RANGE_COLUMNS = ["request_id", "user_id", "from_s", "to_s"]


def filter_endpoint(requests: DataFrame, endpoint: str) -> DataFrame:
    return requests.filter(F.col("endpoint") == endpoint)


def resolve_requests(requests: DataFrame) -> DataFrame:
    """Add ``from_s``, ``to_s`` and ``accepted``, which is true if both bounds resolve and ``user_id`` is not null.

    Durations are relative to the request's ``requested_s``, so results do not depend on processing time.
    """
    bound_exprs = F.array(
        F.trim(F.coalesce("from_expr", F.lit(DEFAULT_FROM))),
        F.trim(F.coalesce("to_expr", F.lit(DEFAULT_TO))),
    )
    bounds = F.transform(
        bound_exprs, lambda text: resolve_bound(text, F.col("requested_s"))
    )
    return (
        with_fields(requests, F.struct(bounds.alias("_bounds")))
        .select(
            *requests.columns,
            F.get("_bounds", 0).alias("from_s"),
            F.get("_bounds", 1).alias("to_s"),
        )
        .withColumn(
            "accepted",
            F.expr("user_id IS NOT NULL AND from_s IS NOT NULL AND to_s IS NOT NULL"),
        )
    )


def with_status(resolved_requests: DataFrame) -> DataFrame:
    """Replace ``accepted`` with the response ``status``, either ``ok`` or ``rejected``."""
    return resolved_requests.withColumn(
        "status", F.expr("IF(accepted, 'ok', 'rejected')")
    ).drop("accepted")


def transaction_sort_order() -> list[Column]:
    """Return the sort order for a user's transactions: event time, then latest batch first, then spend."""
    return [F.asc("epoch_s"), F.desc("batch_id"), F.asc("spend")]


def list_requested_transactions(range_days: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return each request's transactions with their ``position`` in ``transaction_sort_order``."""
    matches = range_join(range_days, ledger, "epoch_s").select(
        "request_id", "epoch_s", "batch_id", "spend"
    )
    with cached(matches):
        numbered = with_row_numbers(
            matches, ["request_id"], transaction_sort_order(), "position"
        )
    return numbered.select("request_id", "position", "epoch_s", "spend")


def list_requested_hours(range_days: DataFrame, hourly: DataFrame) -> DataFrame:
    """Return the hourly rows that start within each request's range, one row per hour and batch."""
    return range_join(range_days, hourly, "hour_s").select(
        "request_id", "hour_s", "batch_id", "spend"
    )


def _explode_bounds(time_col: str, **bounds: Column) -> Column:
    """Explode a row into one row per named bound, with its name in ``_end`` and its value in ``time_col``."""
    return F.inline(
        F.array(
            *(
                F.struct(F.lit(name).alias("_end"), bound.alias(time_col))
                for name, bound in bounds.items()
            )
        )
    )


def _running_sum_delta(lower: str, upper: str, running_sum: str) -> Column:
    """Return the change in a running sum between two bounds, as an aggregate over ``_explode_bounds`` rows."""
    return F.expr(
        f"sum(IF(_end = '{upper}', {running_sum}, NULL)) - sum(IF(_end = '{lower}', {running_sum}, NULL))"
    )


def with_hourly_total(requests: DataFrame, hourly: DataFrame) -> DataFrame:
    """Add ``total``, the spend in hours that start within the range; 0 if there are none or the range is reversed.

    Hours are not prorated: a partial first hour is excluded and a partial last hour is included in full.
    """
    bounds = _explode_bounds(
        "hour_s",
        lower=ceil_to_hour("from_s"),
        upper=ceil_to_hour(F.greatest("from_s", "to_s")),
    )
    return (
        with_sums_before(
            requests.select("*", bounds), hourly, ["user_id"], "hour_s", spent="spend"
        )
        .groupBy(*requests.columns)
        .agg(
            _running_sum_delta("lower", "upper", "spent").cast(MONEY_SUM).alias("total")
        )
    )


def compare_exact_and_hourly_totals(
    requests: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Compare each request's exact total with its hourly total, which rounds both bounds up to the hour.

    A user's prefix sum at a bound is the sum of earlier days plus the earlier seconds of that day.
    Per-second totals are only used for days that contain a bound.
    """
    lower = F.col("from_s")
    upper = F.greatest("from_s", "to_s")
    bounds = _explode_bounds(
        "epoch_s",
        lower=lower,
        upper=upper,
        lower_hour=ceil_to_hour(lower),
        upper_hour=ceil_to_hour(upper),
    )
    day = quotient("epoch_s", DAY)
    user_day_keys = ["user_id", "_day"]
    points = requests.select("request_id", "user_id", bounds).withColumn("_day", day)
    with_day = ledger.withColumn("_day", day)
    daily_totals = with_day.groupBy(user_day_keys).agg(*transaction_aggregates())
    per_second_totals = (
        with_day.groupBy(*user_day_keys, "epoch_s")
        .agg(*transaction_aggregates())
        .join(points, user_day_keys, "left_semi")
    )
    prior_day_sums = with_sums_before(
        points, daily_totals, ["user_id"], "_day", counted="events", spent="spend"
    )
    intraday_sums = with_sums_before(
        points,
        per_second_totals,
        user_day_keys,
        "epoch_s",
        counted="events",
        spent="spend",
    )
    return (
        prior_day_sums.unionByName(intraday_sums)
        .groupBy("request_id")
        .agg(
            _running_sum_delta("lower", "upper", "counted").alias("events"),
            _running_sum_delta("lower", "upper", "spent")
            .cast(MONEY_SUM)
            .alias("exact_total"),
            _running_sum_delta("lower_hour", "upper_hour", "spent")
            .cast(MONEY_SUM)
            .alias("hourly_total"),
        )
        .withColumn(
            "difference", (F.col("hourly_total") - F.col("exact_total")).cast(MONEY_SUM)
        )
    )


def compare_served_and_final_totals(
    requests: DataFrame, hourly: DataFrame, runs: DataFrame
) -> DataFrame:
    """Compare the hourly total from batches drained by ``requested_s`` with the total from all batches.

    Drain lag is the time from the start of an hour to its drain. At request time, hours older than the maximum lag
    were all available and hours newer than the minimum lag were not, so running sums cover both cases. Only the
    few hours in between are checked individually. ``hourly`` must have a ``batch_id`` column.
    """
    drained = hourly.join(runs, "batch_id").select(
        "user_id", "hour_s", "spend", "drained_s"
    )
    hours = materialize(drained.withColumn("day", day_bin("hour_s")), "hours")
    drain_lag = F.col("drained_s").cast("decimal(20,0)") - F.col("hour_s")
    min_lag, max_lag, days = hours.agg(
        F.min(drain_lag), F.max(drain_lag), F.collect_set(F.col("day").cast("string"))
    ).first()

    lower = F.col("from_s")
    upper = F.greatest("from_s", "to_s")
    uncertain_from, uncertain_to = (
        F.least(F.greatest(F.col("requested_s") - F.lit(lag) + 1, lower), upper).cast(
            "bigint"
        )
        for lag in (max_lag, min_lag)
    )
    bounds = _explode_bounds(
        "hour_s",
        lower=ceil_to_hour(lower),
        sure=ceil_to_hour(uncertain_from),
        upper=ceil_to_hour(upper),
    )
    running_sums = with_sums_before(
        requests.select("request_id", "user_id", bounds),
        hours,
        ["user_id"],
        "hour_s",
        spent="spend",
    )
    uncertain_ranges = requests.select(*RANGE_COLUMNS, "requested_s").withColumns(
        {"from_s": uncertain_from, "to_s": uncertain_to}
    )
    recent_served_hours = range_join(
        explode_by_day(uncertain_ranges, days), hours, "hour_s"
    ).filter("drained_s <= requested_s")
    return (
        running_sums.unionByName(
            recent_served_hours.select("request_id", "spend"), allowMissingColumns=True
        )
        .groupBy("request_id")
        .agg(
            (
                _running_sum_delta("lower", "sure", "spent")
                + zero_if_null(money_sum("spend"))
            )
            .cast(MONEY_SUM)
            .alias("served_total"),
            _running_sum_delta("lower", "upper", "spent")
            .cast(MONEY_SUM)
            .alias("final_total"),
        )
        .withColumn("stale", F.col("served_total") != F.col("final_total"))
    )
