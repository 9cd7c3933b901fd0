"""Input and setup helpers shared across plans."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spendline.jobs.serving import validate_and_log_requests
from spendline.models.gaps import configured_scales
from spendline.operators.frames import run_concurrently, repartition_small_scan
from spendline.operators.ledger import build_ledger
from spendline.operators.requests import filter_endpoint
from spendline.operators.rollups import aggregate_batch_totals, aggregate_hourly
from spendline.sources.files import create_scratch_folder
from spendline.sources.inputs import read_input
from spendline.sources.tables import HOURLY, LEDGER, TOTALS
from spendline.sources.warehouse import Snapshot, Table, Warehouse


def read_events_and_runs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, "spend_events"), read_input(
        spark, data_dir, "batch_runs"
    )


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_ledger(*read_events_and_runs(spark, data_dir))


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the message log, repartitioning small scans to parallelize payload processing."""
    return repartition_small_scan(read_input(spark, data_dir, "topic_messages"))


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the request log, repartitioning small scans to parallelize parsing of time bounds."""
    return repartition_small_scan(read_input(spark, data_dir, "api_requests"))


def accepted_requests(spark: SparkSession, data_dir: str, endpoint: str) -> DataFrame:
    """Return the valid requests for an endpoint and log the invalid ones as rejected."""
    endpoint_requests = filter_endpoint(read_requests(spark, data_dir), endpoint)
    return validate_and_log_requests(
        endpoint_requests, f"{create_scratch_folder(spark, 'requests')}/log"
    )


def read_scales(spark: SparkSession, data_dir: str) -> DataFrame:
    return configured_scales(read_input(spark, data_dir, "user_settings"))


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, create_scratch_folder(spark, "tables"))


def saved_tables(spark: SparkSession, data_dir: str, *tables: Table) -> Snapshot:
    """Write the requested tables (ledger, hourly or totals) for all users and return a snapshot."""
    ledger = read_ledger(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    table_dfs = {
        LEDGER: ledger,
        HOURLY: aggregate_hourly(ledger, "batch_id"),
        TOTALS: aggregate_batch_totals(ledger),
    }
    with warehouse.change() as txn:
        run_concurrently(
            spark, *(partial(txn.append, table, table_dfs[table]) for table in tables)
        )
    return warehouse.snapshot()
