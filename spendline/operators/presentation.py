"""Display formatting for statements, chart points, summary lines and dashboards."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendline.functions.numbers import MONEY_SUM, money_sum, zero_if_null
from spendline.functions.times import (
    YEAR_2100_S,
    local_clock_text,
    local_datetime_text,
    zone_or_utc,
)
from spendline.operators.ranges import range_join
from spendline.operators.requests import RANGE_COLUMNS

# Dashboard summary line. Placeholders: user, lower bound, upper bound and total.
_SUMMARY_TEMPLATE = "The sum of spend for user %s from %s to %s is %s"


def statement_rows(ledger: DataFrame, zone: str) -> DataFrame:
    """Return one row per transaction with its local date and time in ``zone``."""
    return ledger.select(
        "user_id",
        local_datetime_text("epoch_s", F.lit(zone)).alias("local_time"),
        "spend",
    )


def timeline_points(hourly: DataFrame, zone: str) -> DataFrame:
    """Build one chart point per hourly row, with epoch milliseconds and a local time label in ``zone``."""
    label = local_clock_text("hour_s", F.lit(zone)).alias("label")
    return hourly.select(
        "user_id", (F.col("hour_s") * 1000).alias("time_ms"), "batch_id", label, "spend"
    )


def with_viewer_zone(requests: DataFrame) -> DataFrame:
    """Select each request's range and add its display time zone as ``zone``."""
    return requests.select(
        *RANGE_COLUMNS, zone_or_utc(requests.sparkSession, "tz").alias("zone")
    )


def format_summary_line() -> Column:
    """Format the summary for a range with a ``zone`` and a ``total``; null if a bound is outside 1970 to 2099."""
    bounds = (local_datetime_text(bound, F.col("zone")) for bound in ("from_s", "to_s"))
    line = F.format_string(
        _SUMMARY_TEMPLATE, "user_id", *bounds, F.col("total").cast("string")
    )
    return F.when(
        (F.least("from_s", "to_s") >= 0) & (F.greatest("from_s", "to_s") < YEAR_2100_S),
        line,
    )


def build_dashboard_panels(
    views: DataFrame, view_days: DataFrame, ledger: DataFrame, hourly: DataFrame
) -> DataFrame:
    """Build the ``table``, ``chart`` and ``sum`` panels for each range.

    ``views`` is the output of ``with_viewer_zone``, and ``view_days`` holds the same ranges exploded by day.
    Chart points, whose count is bounded by the time span, are collected once for both the chart and its sum.
    """
    zone, event_time = F.col("zone"), F.col("epoch_s")
    table_rows = range_join(view_days, ledger, "epoch_s").select(
        "request_id",
        F.inline(
            F.array(
                _panel_struct(
                    "table",
                    event_time,
                    local_datetime_text(event_time, zone),
                    F.col("spend"),
                )
            )
        ),
    )
    points = range_join(view_days, hourly, "hour_s").select(
        *views.columns, F.struct("hour_s", "spend").alias("point")
    )
    charts = (
        points.unionByName(views, allowMissingColumns=True)
        .groupBy(*views.columns)
        .agg(
            F.collect_list("point").alias("points"),
            zero_if_null(money_sum("point.spend")).alias("total"),
        )
    )
    chart_panel = F.transform(
        "points",
        lambda p: _panel_struct(
            "chart", p.hour_s, local_clock_text(p.hour_s, zone), p.spend
        ),
    )
    sum_panel = _panel_struct(
        "sum", F.col("to_s"), format_summary_line(), F.col("total")
    )
    return table_rows.unionByName(
        charts.select("request_id", F.inline(F.concat(chart_panel, F.array(sum_panel))))
    )


def _panel_struct(panel: str, time_s: Column, label: Column, amount: Column) -> Column:
    return F.struct(
        F.lit(panel).alias("panel"),
        time_s.alias("time_s"),
        label.alias("label"),
        amount.cast(MONEY_SUM).alias("spend"),
    )
