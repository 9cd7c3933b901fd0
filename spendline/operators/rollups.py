"""Spend rollups by user and period.

Except for hourly sums and batch totals on large inputs, each rollup starts with a partial aggregation,
so high-volume users do not skew the shuffle.
Window functions run on one row per user and hour or batch, so their partition size is bounded by the time span.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendline.functions.numbers import MONEY_SUM, money_sum, zero_if_null
from spendline.functions.times import HOUR, day_bin, hour_start, local_day, utc_day
from spendline.operators.frames import estimate_partitions


def transaction_aggregates() -> list[Column]:
    """Return aggregates that count transactions as ``events`` and sum their ``spend``."""
    return [F.count("*").alias("events"), money_sum("spend").alias("spend")]


def rollup_aggregates() -> list[Column]:
    """Return aggregates that sum pre-aggregated ``events`` and ``spend``."""
    return [F.sum("events").alias("events"), money_sum("spend").alias("spend")]


def aggregate_hourly(transactions: DataFrame, *keys: str) -> DataFrame:
    """Aggregate ``events`` and ``spend`` by user, ``hour_s`` and any additional keys.

    There can be nearly as many user-hours as rows, so large inputs are repartitioned by the grouping keys before
    aggregation to keep each task's hash table bounded.
    """
    df = transactions.withColumn("hour_s", hour_start("epoch_s"))
    if num_partitions := estimate_partitions(df):
        df = df.repartition(num_partitions, "user_id", "hour_s", *keys)
    return df.groupBy("user_id", "hour_s", *keys).agg(*transaction_aggregates())


def merged_hours(ledger: DataFrame) -> DataFrame:
    """Aggregate by user and hour across all batches, with the highest batch ID as ``last_batch_id``."""
    grouped = ledger.groupBy("user_id", hour_start("epoch_s").alias("hour_s"))
    return grouped.agg(
        *transaction_aggregates(), F.max("batch_id").alias("last_batch_id")
    )


def aggregate_batch_totals(
    ledger: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Sum spend per user and batch, preserving the input's ``as_of_s``.

    Large inputs are repartitioned before aggregation to keep each task's hash table bounded. The first aggregation
    is salted with the source partition ID, which spreads a high-volume user's batch across many tasks.
    Pre-aggregated input has the same number of groups in fewer bytes, so in that case pass the ``num_partitions``
    estimated from the original rows.
    """
    keys = ["user_id", "batch_id", "as_of_s"]
    df = ledger.select(*keys, "spend")
    if num_partitions := num_partitions or estimate_partitions(df):
        salted = df.withColumn("_source", F.spark_partition_id()).repartition(
            num_partitions, *keys, "_source"
        )
        df = (
            salted.groupBy(*keys, "_source")
            .agg(F.sum("spend").alias("spend"))
            .repartition(num_partitions, *keys)
        )
    return df.groupBy(keys).agg(money_sum("spend").alias("spend"))


def with_running_spend(totals: DataFrame) -> DataFrame:
    """Add each user's cumulative spend up to and including each batch."""
    cumulative_window = (
        Window.partitionBy("user_id")
        .orderBy("as_of_s", "batch_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return totals.withColumn(
        "running_spend", F.sum("spend").over(cumulative_window).cast(MONEY_SUM)
    )


def calendar_rollups(ledger: DataFrame, zone: str) -> DataFrame:
    """Aggregate events and spend per user and local day, then roll the days up to weeks (from Monday) and months."""
    daily_totals = ledger.groupBy(
        "user_id", local_day("epoch_s", F.lit(zone)).alias("local")
    ).agg(*transaction_aggregates())
    periods_expr = "stack(3, 'day', local, 'week', trunc(local, 'week'), 'month', trunc(local, 'month'))"
    return (
        daily_totals.selectExpr(
            "user_id", f"{periods_expr} AS (grain, period_start)", "events", "spend"
        )
        .groupBy("user_id", "grain", "period_start")
        .agg(*rollup_aggregates())
    )


def fill_missing_hours(hourly: DataFrame) -> DataFrame:
    """Zero-fill missing hours between each user's first and last active hour, and add a running sum.

    Only active hours are shuffled; each is then exploded to fill the gap that follows it.
    """
    user_window = Window.partitionBy("user_id").orderBy("hour_s")
    active_hours = hourly.select(
        "user_id",
        "spend",
        F.col("hour_s").alias("active_s"),
        F.coalesce(F.lead("hour_s").over(user_window) - HOUR, "hour_s").alias(
            "quiet_until_s"
        ),
        F.sum("spend")
        .over(user_window.rowsBetween(Window.unboundedPreceding, 0))
        .cast(MONEY_SUM)
        .alias("running_spend"),
    )
    filled = active_hours.withColumn(
        "hour_s", F.explode(F.sequence("active_s", "quiet_until_s", F.lit(HOUR)))
    )
    spend = zero_if_null(F.when(F.col("hour_s") == F.col("active_s"), F.col("spend")))
    return filled.select("user_id", "hour_s", spend.alias("spend"), "running_spend")


def aggregate_service_traffic(hourly: DataFrame) -> DataFrame:
    """Aggregate events, active users, new users and spend per hour, zero-filling gaps between active hours."""
    active_hours = (
        hourly.withColumn(
            "joined_s", F.min("hour_s").over(Window.partitionBy("user_id"))
        )
        .groupBy("hour_s")
        .agg(
            *rollup_aggregates(),
            F.count("*").alias("users"),
            F.count_if(F.col("hour_s") == F.col("joined_s")).alias("new_users"),
        )
    )
    hour_spine = hourly.agg(
        F.sequence(F.min("hour_s"), F.max("hour_s"), F.lit(HOUR)).alias("hours")
    )
    counts = [
        F.coalesce(name, F.lit(0)).alias(name)
        for name in ("events", "users", "new_users")
    ]
    all_hours = hour_spine.select(F.explode("hours").alias("hour_s")).join(
        active_hours, "hour_s", "left"
    )
    return all_hours.select("hour_s", *counts, zero_if_null("spend").alias("spend"))


def find_top_spenders(ledger: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top spenders for each UTC day with the day's total, breaking ties by ascending user ID.

    The rank filter lets each task limit its rows to ``top_n`` per day before the shuffle.
    """
    with_day = ledger.withColumn("day", utc_day("epoch_s"))
    rank_window = Window.partitionBy("day").orderBy(F.desc("spend"), "user_id")
    top_spenders = (
        with_day.groupBy("day", "user_id")
        .agg(money_sum("spend").alias("spend"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
    )
    daily_totals = with_day.groupBy("day").agg(money_sum("spend").alias("day_spend"))
    return top_spenders.join(daily_totals, "day").select(
        "day", "place", "user_id", "spend", "day_spend"
    )


def explode_sliding_windows(hourly: DataFrame, window_hours: int) -> DataFrame:
    """Explode each hourly row into every window ``[from_s, to_s)`` that contains it. Windows slide by one hour."""
    starts = F.sequence(
        F.col("hour_s") - (window_hours - 1) * HOUR, "hour_s", F.lit(HOUR)
    )
    return hourly.withColumn("from_s", F.explode(starts)).withColumn(
        "to_s", F.col("from_s") + window_hours * HOUR
    )


def aggregate_sliding_windows(hourly: DataFrame, window_hours: int) -> DataFrame:
    """Aggregate ``events`` and ``spend`` per user and sliding window, range-partitioned by day and user.

    Each hourly row is shuffled once per day on which any of its windows start, and only then exploded into
    windows. This avoids shuffling the window rows, of which there are several times as many.
    """
    days = F.sequence(
        F.unix_date(day_bin(F.col("hour_s") - (window_hours - 1) * HOUR)),
        F.unix_date(day_bin("hour_s")),
    )
    with_day = hourly.withColumn("_day", F.explode(days))
    keys = ["_day", "user_id"]
    num_partitions = estimate_partitions(hourly)
    partitioned = (
        with_day.repartitionByRange(num_partitions, *keys)
        if num_partitions
        else with_day.repartitionByRange(*keys)
    )
    windows = explode_sliding_windows(partitioned, window_hours).filter(
        F.unix_date(day_bin("from_s")) == F.col("_day")
    )
    return (
        windows.groupBy(*keys, "from_s", "to_s").agg(*rollup_aggregates()).drop("_day")
    )
