"""Time range joins and sums, implemented as equi-joins on bins.

A table of ranges has one row per ``request_id`` with a ``user_id`` and the bounds ``from_s``
(inclusive) and ``to_s`` (exclusive).
"""

import json
from collections.abc import Iterable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendline.functions.times import day_bin
from spendline.operators.frames import hint_hash_join


def explode_by_day(ranges: DataFrame, days: Iterable[str]) -> DataFrame:
    """Explode each range into one row per overlapping ``day``, limited to the ISO dates in ``days``.

    Pass the days present in a table so that the cost depends on the available data, not the range length.
    """
    day_spans: list[dict[str, date]] = []
    for day in sorted(map(date.fromisoformat, days)):
        if not day_spans or day_spans[-1]["last"] < day - timedelta(1):
            day_spans.append({"first": day})
        day_spans[-1]["last"] = day
    available_spans = F.from_json(
        F.lit(json.dumps(day_spans, default=str)),
        "array<struct<first: date, last: date>>",
    )
    first_day = day_bin("from_s")
    last_day = day_bin(F.col("to_s") - 1)
    overlapping_spans = F.filter(
        available_spans,
        lambda span: (span["first"] <= last_day) & (first_day <= span["last"]),
    )
    overlapping_days = F.transform(
        overlapping_spans,
        lambda span: F.sequence(
            F.greatest(first_day, span["first"]), F.least(last_day, span["last"])
        ),
    )
    return ranges.withColumn(
        "day", F.explode(F.when(F.expr("from_s < to_s"), F.flatten(overlapping_days)))
    )


def range_join(range_days: DataFrame, facts: DataFrame, time_col: str) -> DataFrame:
    """Join ranges from ``explode_by_day`` to the same user's facts whose ``time_col`` is within the range.

    ``facts`` must have a ``day`` column derived from ``time_col``. Joining on the user alone would compare every
    request of a high-volume user with all of that user's rows. With ``day`` in the join key, the range filter
    only discards rows from a range's first and last day.
    """
    return facts.join(hint_hash_join(range_days), ["user_id", "day"]).filter(
        f"from_s <= {time_col} AND {time_col} < to_s"
    )


def with_sums_before(
    points: DataFrame, facts: DataFrame, keys: Sequence[str], time_col: str, **sums: str
) -> DataFrame:
    """Add to each point the sums of facts with the same ``keys`` and an earlier ``time_col``, or 0 if there are none.

    ``sums`` maps each output column to a column of ``facts``. A range sum is the difference of two prefix
    sums, so the work is linear in ranges plus facts, regardless of range length or overlap. Each group is
    sorted in a single task, so facts must be pre-aggregated until the time span bounds the group size, e.g.
    to hours per user or seconds per user and day. Points are deduplicated before the sort.
    """
    prefix_window = (
        Window.partitionBy(*keys)
        .orderBy(time_col, F.desc("_asked"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    query_points = (
        points.select(*keys, time_col).distinct().withColumn("_asked", F.lit(True))
    )
    prefix_sums = (
        facts.select(*keys, time_col, *sums.values())
        .unionByName(query_points, allowMissingColumns=True)
        .withColumns(
            {
                name: F.coalesce(F.sum(column).over(prefix_window), F.lit(0))
                for name, column in sums.items()
            }
        )
        .filter("_asked")
    )
    return points.join(prefix_sums.select(*keys, time_col, *sums), [*keys, time_col])


def interval_join(
    df: DataFrame, time_col: str, intervals: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each row to the intervals where ``first_s <= time_col <= last_s``, regardless of user.

    A row is compared only with intervals that overlap its day. Day bins are clamped at 1970 and
    2100, which limits the fan-out of an open-ended interval.
    """
    days = F.sequence(F.unix_date(day_bin("first_s")), F.unix_date(day_bin("last_s")))
    binned = intervals.filter("first_s <= last_s").withColumn("_day", F.explode(days))
    join_condition = (F.unix_date(day_bin(time_col)) == F.col("_day")) & F.col(
        time_col
    ).between(F.col("first_s"), F.col("last_s"))
    return df.join(binned, join_condition, how).drop("_day", "first_s", "last_s")
