"""Per-user metrics over trailing time windows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendline.functions.numbers import MONEY_SUM, quotient
from spendline.functions.times import DAY, HOUR
from spendline.operators.frames import repartition_by_key
from spendline.operators.rollups import transaction_aggregates

# Round scores before comparing, so floating-point error cannot push a score equal to the threshold above it.
_SCORE_DECIMALS = 11


def _split_into_overlapping_blocks(
    df: DataFrame, time_col: str, block_s: int, lookback_s: int
) -> DataFrame:
    """Split rows into overlapping time blocks that can be processed independently.

    Rows in the last ``lookback_s`` seconds of a block are replicated into the next with ``_own`` set to false.
    """
    first_block = quotient(time_col, block_s)
    last_block = quotient(F.col(time_col) + lookback_s, block_s)
    return df.withColumn(
        "_block", F.explode(F.sequence(first_block, last_block))
    ).withColumn("_own", F.col("_block") == first_block)


def trailing_spend(ledger: DataFrame) -> DataFrame:
    """Compute trailing 1-hour spend and 6-hour spend and event count for each second in which a user transacted.

    Spark recomputes a sliding window frame for every row, summing up to 21,600 values for a busy user.
    Subtracting two cumulative sums takes constant time per row.
    """
    per_second_totals = (
        repartition_by_key(ledger, "user_id", "epoch_s")
        .groupBy("user_id", "epoch_s")
        .agg(*transaction_aggregates())
    )
    user_window = Window.partitionBy("user_id", "_block").orderBy("epoch_s")

    def trailing_sum(column: str, window_s: int) -> Column:
        data_type = per_second_totals.schema[column].dataType
        cumulative_sum, sum_before_window = (
            F.sum(column)
            .over(user_window.rangeBetween(Window.unboundedPreceding, end))
            .cast(data_type)
            for end in (0, -window_s)
        )
        return cumulative_sum - F.coalesce(sum_before_window, F.lit(0))

    return (
        repartition_by_key(
            _split_into_overlapping_blocks(per_second_totals, "epoch_s", DAY, 6 * HOUR),
            "user_id",
            "_block",
        )
        .select(
            "user_id",
            "epoch_s",
            trailing_sum("spend", HOUR).cast(MONEY_SUM).alias("spend_1h"),
            trailing_sum("spend", 6 * HOUR).cast(MONEY_SUM).alias("spend_6h"),
            trailing_sum("events", 6 * HOUR).alias("events_6h"),
            "_own",
        )
        .filter("_own")
        .drop("_own")
    )


def detect_anomalous_hours(
    hourly: DataFrame,
    lookback_hours: int = 168,
    min_history: int = 10,
    threshold: float = 3,
) -> DataFrame:
    """Return hours whose spend z-score, relative to the user's recent active hours, exceeds ``threshold``.

    The baseline uses only earlier hours and requires at least ``min_history`` of them, with nonzero variance.
    """
    lookback_s = lookback_hours * HOUR
    history_window = (
        Window.partitionBy("user_id", "_block")
        .orderBy("hour_s")
        .rangeBetween(-lookback_s, -1)
    )
    hourly_cents = hourly.select(
        "user_id",
        "hour_s",
        "spend",
        (F.col("spend") * 100).cast("double").alias("cents"),
    )
    z_score = F.try_divide(
        F.col("cents") - F.avg("cents").over(history_window),
        F.stddev_samp("cents").over(history_window),
    )
    return (
        _split_into_overlapping_blocks(
            hourly_cents, "hour_s", 8 * lookback_s, lookback_s
        )
        .withColumns(
            {"history_hours": F.count("*").over(history_window), "score": z_score}
        )
        .filter(F.col("_own") & (F.col("history_hours") >= min_history))
        .filter(F.round("score", _SCORE_DECIMALS) > threshold)
        .select("user_id", "hour_s", "spend", "history_hours", "score")
    )
