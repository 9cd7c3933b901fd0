"""Helpers for building small inputs and comparing results."""

import json
import math
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendline.sources.inputs import SCHEMAS

T0 = 1_704_067_200  # 2024-01-01T00:00:00Z

# Two batches over (T0, T0 + 10800), with rows on both bounds, a duplicate timestamp and an hour split across batches.
GOLDEN_EVENTS = [
    (user_id, T0 + offset, spend, T0 + offset, batch_id)
    for offset, user_id, spend, batch_id in [
        (0, "u1", "20.00", 1),
        (10, "u1", "25.50", 1),
        (1800, "u2", "99.99", 1),
        (3599, "u1", "30.25", 1),
        (3600, "u1", "40.00", 1),
        (5000, "u1", "50.10", 1),
        (5000, "u1", "60.20", 2),
        (7300, "u1", "70.00", 2),
        (9000, "u10", "21.00", 2),
        (10800, "u2", "80.00", 2),
    ]
]
GOLDEN_RUNS = [(1, T0, T0 + 10800, T0 + 5000), (2, T0, T0 + 10800, T0 + 10800)]


def make_spend_message(
    seq: int, user_id: str, epoch_s: int, spend: float, published_s: int | None = None
) -> tuple:
    payload = json.dumps(
        {"timestamp": epoch_s, "user_id": user_id, "spend": spend}
    ).encode()
    return seq, "spend", epoch_s if published_s is None else published_s, payload


def read_file_contents(directory: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in directory.rglob("*") if path.is_file()}


def make_arrow_table(rows: list[tuple], ddl: str) -> pa.Table:
    """Build an Arrow table from rows. Decimal values may be given as integers or strings."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(ddl, ddl)))
    columns = [[row[index] for row in rows] for index in range(len(schema))]
    for values, field in zip(columns, schema):
        if pa.types.is_decimal(field.type):
            values[:] = [None if value is None else Decimal(value) for value in values]
    return pa.table(columns, schema=schema)


def make_df(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    """Build a DataFrame from rows. `ddl` is a DDL schema string or the name of an input table whose schema to use."""
    return spark.createDataFrame(
        make_arrow_table(rows, ddl), StructType.fromDDL(SCHEMAS.get(ddl, ddl))
    )


def to_multiset(rows: DataFrame | list, *columns: str) -> Counter:
    """Convert rows to a multiset of tuples for order-independent comparison."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).collect()
    return Counter(tuple(row) for row in rows)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            spark.conf.set(key, value)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
    return connection


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that column names, types and rows match the DuckDB query result, and return the row count."""
    with connect_duckdb(data_dir) as connection:
        actual = result_df.toArrow()
        expected = pa.table(connection.sql(sql))
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    return actual.num_rows
