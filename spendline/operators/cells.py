"""Parse and validate cells exported from a wide-column serving store, and build cells to load into it.

A cell has the row key ``<user_id>#<epoch seconds>``, a column family that identifies its dataset and an
amount stored as a string. Rewriting a key adds a version, and all versions count towards totals.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendline.functions.numbers import (
    MONEY_SUM,
    money_sum,
    zero_if_null,
    parse_amount,
    parse_integer,
    quotient,
)
from spendline.functions.times import hour_start
from spendline.operators.frames import with_fields
from spendline.operators.ordering import with_row_numbers
from spendline.sources.files import materialize

# Maps each of the store's column families to the dataset it holds.
FAMILY_DATASETS = {"dcflist": "ledger", "dcfbhour": "hourly", "dcfsum": "totals"}
DATASET_FAMILIES = {dataset: family for family, dataset in FAMILY_DATASETS.items()}
KEY_SEPARATOR = "#"


def row_key(time_column: str) -> Column:
    return F.concat("user_id", F.lit(KEY_SEPARATOR), F.col(time_column).cast("string"))


def _map_values(column: str, mapping: dict[str, str]) -> Column:
    return F.try_element_at(
        F.create_map(*(F.lit(item) for pair in mapping.items() for item in pair)),
        column,
    )


def filter_by_dataset(cells: DataFrame, *datasets: str) -> DataFrame:
    return cells.filter(
        F.col("column_family").isin([DATASET_FAMILIES[dataset] for dataset in datasets])
    )


def parse_cells(cells: DataFrame) -> DataFrame:
    """Add ``dataset``, ``user_id``, ``time_s``, ``spend`` at cent precision and, for invalid cells, a ``reason``.

    The row key is split at its last separator, since user ids may also contain one.
    """
    key = F.col("row_key")
    time_text = F.substring_index(key, KEY_SEPARATOR, -1)
    fields = F.struct(
        _map_values("column_family", FAMILY_DATASETS).alias("dataset"),
        F.left(key, F.length(key) - F.length(time_text) - 1).alias("user_id"),
        parse_integer(time_text).alias("time_s"),
        parse_amount(F.col("cell_value")).cast(MONEY_SUM).alias("spend"),
    )
    reason = F.expr("""CASE WHEN dataset IS NULL THEN 'unknown column family'
                WHEN user_id = '' THEN 'row key names no user'
                WHEN time_s IS NULL THEN 'row key does not end in a 64-bit time'
                WHEN spend IS NULL THEN 'value is not a number or too large' END""")
    return with_fields(cells, fields).withColumn("reason", reason)


def parse_valid_cells(cells: DataFrame) -> DataFrame:
    return parse_cells(cells).filter("reason IS NULL")


def encode_cells(df: DataFrame) -> DataFrame:
    """Encode each ``(dataset, user_id, time_s, spend, batch_id)`` row as a cell."""
    return df.select(
        row_key("time_s").alias("row_key"),
        _map_values("dataset", DATASET_FAMILIES).alias("column_family"),
        "batch_id",
        F.col("spend").cast("string").alias("cell_value"),
    )


def _sum_dataset_spend(dataset: str) -> Column:
    return money_sum(F.when(F.col("dataset") == dataset, F.col("spend")))


def merge_partial_hours(cells: DataFrame) -> DataFrame:
    """Merge the partial sums written by separate batches into one row per user and hour."""
    return (
        parse_valid_cells(filter_by_dataset(cells, "hourly"))
        .groupBy("user_id", hour_start("time_s").alias("hour_s"))
        .agg(F.count("*").alias("partials"), money_sum("spend").alias("spend"))
    )


def find_hourly_mismatches(cells: DataFrame) -> DataFrame:
    """Return the user-hours where the stored hourly and ledger totals differ, or where either is missing."""
    mismatch_type = F.expr("""CASE WHEN hourly_spend IS NULL THEN 'no_hourly'
                WHEN ledger_spend IS NULL THEN 'no_ledger'
                WHEN ledger_spend != hourly_spend THEN 'differs' END""")
    return (
        parse_valid_cells(filter_by_dataset(cells, "ledger", "hourly"))
        .groupBy("user_id", hour_start("time_s").alias("hour_s"))
        .agg(
            _sum_dataset_spend("ledger").alias("ledger_spend"),
            _sum_dataset_spend("hourly").alias("hourly_spend"),
        )
        .withColumn("problem", mismatch_type)
        .filter("problem IS NOT NULL")
    )


def build_hourly_corrections(cells: DataFrame) -> DataFrame:
    """Build the correction cells that reconcile the store's hourly sums with its transactions.

    Versions are additive, so each correction is a delta and nothing has to be deleted from the store.
    """
    delta = (zero_if_null("ledger_spend") - zero_if_null("hourly_spend")).cast(
        MONEY_SUM
    )
    return (
        find_hourly_mismatches(cells)
        .filter(F.col("hourly_spend").isNull() | (delta != 0))
        .select(
            row_key("hour_s").alias("row_key"),
            F.lit(DATASET_FAMILIES["hourly"]).alias("column_family"),
            delta.cast("string").alias("cell_value"),
        )
    )


def compute_key_ranges(cells: DataFrame, num_ranges: int) -> DataFrame:
    """Split the sorted row keys into up to ``num_ranges`` ranges of similar cell count and return their bounds.

    A key is assigned entirely to the range of its first cell, so a hot key can cause range numbers to be skipped.
    """
    numbered_cells = with_row_numbers(
        cells.select("row_key"), [], ["row_key"], "position"
    )
    key_stats = numbered_cells.groupBy("row_key").agg(
        F.min("position").alias("position"), F.count("*").alias("cells")
    )
    range_no = quotient((F.col("position") - 1) * num_ranges, max(cells.count(), 1))
    return key_stats.groupBy(range_no.alias("range_no")).agg(
        F.min("row_key").alias("first_key"),
        F.max("row_key").alias("last_key"),
        F.sum("cells").alias("cells"),
    )


def reconcile_user_totals(cells: DataFrame) -> DataFrame:
    """Return each user's all-time spend in each of the three datasets, and whether the totals match."""
    return (
        parse_valid_cells(cells)
        .groupBy("user_id")
        .agg(
            *(
                zero_if_null(_sum_dataset_spend(dataset)).alias(f"{dataset}_spend")
                for dataset in DATASET_FAMILIES
            )
        )
        .withColumn(
            "balanced",
            F.expr("ledger_spend = hourly_spend AND hourly_spend = totals_spend"),
        )
    )


def mark_replays(cells: DataFrame, run_length_s: int) -> DataFrame:
    """Flag a cell as ``replayed`` if the same key and value were first written more than ``run_length_s`` earlier.

    Versions within that interval are legitimate repeats from one run. The few replayed values are aggregated
    and materialized first. The join then has two plain inputs of known size, so Spark can either
    broadcast the aggregate or split a skewed key across several tasks.
    """
    join_keys = ["column_family", "row_key", "cell_value"]
    written_us = F.unix_micros("written_at")
    replay_cutoffs = (
        cells.groupBy(join_keys)
        .agg(
            (F.min(written_us) + run_length_s * 1_000_000).alias("_run_end_us"),
            F.max(written_us).alias("_last_us"),
        )
        .filter("_last_us > _run_end_us")
        .drop("_last_us")
    )
    is_replayed = F.coalesce(written_us > F.col("_run_end_us"), F.lit(False))
    joined_df = cells.join(materialize(replay_cutoffs, "replays"), join_keys, "left")
    return joined_df.select(*cells.columns, is_replayed.alias("replayed"))


def look_up_versions(lookups: DataFrame, cells: DataFrame) -> DataFrame:
    """Return all stored versions for each lookup's column family, user and time, numbered newest first.

    Versions are numbered once per requested key, regardless of how many lookups request it.
    """
    join_keys = ["column_family", "row_key"]
    requests = lookups.select(
        "lookup_id", "column_family", row_key("at_s").alias("row_key")
    )
    versions = with_row_numbers(
        cells.join(requests, join_keys, "left_semi"),
        join_keys,
        [F.desc("written_at")],
        "version_no",
    )
    return requests.join(versions, join_keys).select(
        "lookup_id", "version_no", "cell_value"
    )
