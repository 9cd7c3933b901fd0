"""Queries over the warehouse tables and any imported history, for a single user or a table of requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendline.functions.numbers import money_sum, zero_if_null
from spendline.functions.times import day_bin, day_bin_of, zone_or_utc
from spendline.operators import requests as answers
from spendline.operators.cells import filter_by_dataset
from spendline.operators.frames import hint_hash_join, create_literal_df, union_all
from spendline.operators.presentation import build_dashboard_panels, with_viewer_zone
from spendline.operators.ranges import explode_by_day
from spendline.sources.datasets import (
    to_dataset_schema,
    list_history_days,
    read_raw_days,
    read_days,
    read_history,
)
from spendline.sources.files import escape_glob_path, materialize
from spendline.sources.tables import DATASETS, HOURLY, LEDGER
from spendline.sources.warehouse import Snapshot, Table


def resolve_range(
    spark: SparkSession, from_expr: str | None, to_expr: str | None, now_s: int
) -> tuple[int, int]:
    """Parse two user-entered time bounds into epoch seconds, using the same rules as for a table of requests."""
    ddl = "user_id string, from_expr string, to_expr string, requested_s bigint"
    request = answers.resolve_requests(
        create_literal_df(spark, [("", from_expr, to_expr, now_s)], ddl)
    ).first()
    if not request.accepted:
        raise ValueError(
            f"{from_expr if request.from_s is None else to_expr!r} is not a duration, ISO time or epoch"
        )
    return request.from_s, request.to_s


def read_user_rows(
    snapshot: Snapshot, table: Table, user_id: str, from_s: int, to_s: int
) -> DataFrame:
    """Read a user's rows with ``from_s <= time < to_s``. Files are sorted by user, which enables data skipping."""
    return read_history(snapshot, table, from_s, to_s).filter(
        F.col("user_id") == user_id
    )


def get_user_series(
    snapshot: Snapshot, table: Table, user_id: str, from_s: int, to_s: int
) -> DataFrame:
    """Return a user's spend series from the ledger, hourly or totals table, sorted by time, then latest write first."""
    rows = read_user_rows(snapshot, table, user_id, from_s, to_s)
    return rows.orderBy(table.time, F.desc("batch_id"), "spend").select(
        table.time, "spend"
    )


def point_lookup(
    snapshot: Snapshot, table: Table, user_id: str, at_s: int
) -> DataFrame:
    """Return all amounts for an exact user and time, latest write first. The result is empty if nothing matches."""
    rows = read_raw_days(snapshot, table, {str(day_bin_of(at_s))})
    matches = rows.filter((F.col("user_id") == user_id) & (F.col(table.time) == at_s))
    return matches.orderBy(F.desc("batch_id"), "spend").select(table.time, "spend")


def point_lookups(snapshot: Snapshot, lookups: DataFrame) -> DataFrame:
    """Return all rows matching each lookup's column family, user and time, scanning only the requested days."""
    days = set(lookups.agg(F.collect_set(day_bin("at_s").cast("string"))).first()[0])

    def find_matches(table: Table) -> DataFrame:
        lookup_keys = hint_hash_join(
            filter_by_dataset(lookups, table.name).selectExpr(
                "lookup_id", "user_id", "at_s AS time_s"
            )
        )
        rows = to_dataset_schema(
            read_raw_days(snapshot, table, days), table.name, table.time
        )
        return rows.join(lookup_keys, ["user_id", "time_s"]).select(
            "lookup_id", "dataset", "batch_id", "spend"
        )

    return union_all(map(find_matches, DATASETS))


def range_sum(
    snapshot: Snapshot, user_id: str, from_s: int, to_s: int, table: Table = HOURLY
) -> DataFrame:
    """Return one ``(from_s, to_s, total)`` row, summing whole hours. Pass the ledger for second-level precision."""
    return read_user_rows(snapshot, table, user_id, from_s, to_s).agg(
        F.lit(from_s).cast("bigint").alias("from_s"),
        F.lit(to_s).cast("bigint").alias("to_s"),
        zero_if_null(money_sum("spend")).alias("total"),
    )


def query_user_range(
    snapshot: Snapshot, user_id: str, from_s: int, to_s: int
) -> DataFrame:
    """Return a user's ledger, hourly and totals rows in a time range, plus a whole-hour ``sum`` row at ``to_s``."""
    dfs = [
        to_dataset_schema(
            read_user_rows(snapshot, t, user_id, from_s, to_s), t.name, t.time
        )
        for t in DATASETS
    ]
    total = range_sum(snapshot, user_id, from_s, to_s).withColumnRenamed(
        "total", "spend"
    )
    return union_all(
        df.select("dataset", "time_s", "spend")
        for df in [*dfs, to_dataset_schema(total, "sum", "to_s")]
    )


def validate_and_log_requests(requests: DataFrame, log_dir: str) -> DataFrame:
    """Resolve requests, log them to a new directory under ``status=ok`` or ``status=rejected``, and return the valid ones."""
    validated = answers.with_status(answers.resolve_requests(requests))
    validated.write.partitionBy("status").parquet(log_dir)
    return (
        requests.sparkSession.read.schema(validated.schema)
        .parquet(escape_glob_path(log_dir))
        .filter("status = 'ok'")
    )


class RequestProcessor:
    """Processes a table of accepted requests against a single warehouse snapshot.

    Each range is split by day and limited to existing partitions. Only partitions that overlap a request are
    scanned, and each is filtered to the users requested for that day. The per-day ranges are materialized so
    that Spark can use their actual size to decide whether to broadcast them.
    """

    def __init__(self, snapshot: Snapshot, requests: DataFrame):
        self._snapshot = snapshot
        self._requests = requests
        available_days = list_history_days(snapshot, LEDGER) | list_history_days(
            snapshot, HOURLY
        )
        self._range_days = materialize(
            explode_by_day(
                requests.select(*answers.RANGE_COLUMNS, "tz"), available_days
            ),
            "ranges",
        )
        self._days = set(
            self._range_days.agg(F.collect_set(F.col("day").cast("string"))).first()[0]
        )

    def _rows(self, table: Table) -> DataFrame:
        return read_days(self._snapshot, table, self._days)

    def lists(self) -> DataFrame:
        return answers.list_requested_transactions(self._range_days, self._rows(LEDGER))

    def hours(self) -> DataFrame:
        return answers.list_requested_hours(self._range_days, self._rows(HOURLY))

    def sums(self) -> DataFrame:
        requested_hourly = self._rows(HOURLY).join(
            self._range_days, ["user_id", "day"], "left_semi"
        )
        return answers.with_hourly_total(
            self._requests.select(answers.RANGE_COLUMNS), requested_hourly
        )

    def dashboards(self) -> DataFrame:
        view_days = self._range_days.withColumn(
            "zone", zone_or_utc(self._requests.sparkSession, "tz")
        )
        return build_dashboard_panels(
            with_viewer_zone(self._requests),
            view_days,
            self._rows(LEDGER),
            self._rows(HOURLY),
        )
