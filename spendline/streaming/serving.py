"""Serve requests from a stream.

Each micro-batch is served from the latest snapshot of the warehouse tables, which another job or stream
may be updating concurrently. Responses are written to a separate warehouse, exactly once per request.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendline.jobs.serving import RequestProcessor
from spendline.operators.frames import cached
from spendline.operators.requests import filter_endpoint, resolve_requests, with_status
from spendline.sources.tables import DASHBOARD_RESPONSES, SUM_RESPONSES
from spendline.sources.warehouse import WarehouseTransaction, Table, Warehouse
from spendline.streaming.ingest import get_last_ingested_s
from spendline.streaming.runner import start_foreach_batch


def answer_sums(
    requests: DataFrame,
    responses: Warehouse,
    tables: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Append one row per sum request to ``SUM_RESPONSES``. A rejected request gets a null total."""
    return _start_serving(
        filter_endpoint(requests, "sum"),
        RequestProcessor.sums,
        tables,
        responses,
        SUM_RESPONSES,
        every,
    )


def answer_dashboards(
    requests: DataFrame,
    responses: Warehouse,
    tables: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Append each dashboard request's panels, computed from a single snapshot, or one status row if rejected."""
    dashboard_requests = filter_endpoint(requests, "dashboard")
    return _start_serving(
        dashboard_requests,
        RequestProcessor.dashboards,
        tables,
        responses,
        DASHBOARD_RESPONSES,
        every,
    )


def _start_serving(
    requests: DataFrame,
    handler: Callable[[RequestProcessor], DataFrame],
    tables: Warehouse,
    responses: Warehouse,
    response_table: Table,
    every: str | None,
) -> StreamingQuery:
    def process_batch(txn: WarehouseTransaction, batch_df: DataFrame, _: int) -> None:
        snapshot = tables.snapshot()
        with cached(batch_df):
            results_df = handler(
                RequestProcessor(snapshot, batch_df.filter("status = 'ok'"))
            ).withColumn("status", F.lit("ok"))
            rejected_df = batch_df.filter("status = 'rejected'").select(
                "request_id", "status"
            )
            responses_df = results_df.unionByName(rejected_df, allowMissingColumns=True)
            metadata_cols = {
                "tables_version": F.lit(snapshot.version),
                "ingested_to_s": F.lit(get_last_ingested_s(snapshot)),
            }
            txn.append(response_table, responses_df.withColumns(metadata_cols))

    return start_foreach_batch(
        with_status(resolve_requests(requests)),
        responses,
        response_table.name,
        process_batch,
        every,
    )
