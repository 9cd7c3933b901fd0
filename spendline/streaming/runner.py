"""Start streaming queries and apply their micro-batches to warehouse tables exactly once.

Every stream takes ``every``: a trigger interval such as ``"5 minutes"`` to keep running, or None to
process the available data and stop.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from spendline.sources.tables import BY_NAME
from spendline.sources.warehouse import WarehouseTransaction, Warehouse


def _create_writer(
    stream: DataFrame, checkpoint_dir: str, every: str | None
) -> DataStreamWriter:
    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir)
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def start_append_stream(
    stream: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append a stream to Parquet files in ``<output_dir>/rows``, checkpointing to ``<output_dir>/checkpoint``."""
    return _create_writer(stream, f"{output_dir}/checkpoint", every).start(
        f"{output_dir}/rows", "parquet"
    )


def start_foreach_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[WarehouseTransaction, DataFrame, int], None],
    every: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch(txn, batch_df, batch_id)`` for each micro-batch and commit its changes as one version.

    Spark replays the last micro-batch after a restart. The batch ID is committed with the tables, so a
    replayed batch is detected and skipped. A new checkpoint resets the batch IDs and is therefore rejected.
    No other job may write while a stream runs, so the stream compacts its own output.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with warehouse.change() as txn:
            streams = txn.progress.setdefault("streams", {})
            last_commit = streams.setdefault(
                name, {"query_id": query_id, "micro_batch": -1}
            )
            if (
                query_id != last_commit["query_id"]
                or batch_id < last_commit["micro_batch"]
            ):
                raise RuntimeError(
                    f"the checkpoint of stream {name} was lost or is older than its tables"
                )
            if batch_id > last_commit["micro_batch"]:
                process_batch(txn, batch_df, batch_id)
                last_commit["micro_batch"] = batch_id
                for table in BY_NAME.values():
                    txn.fold(table)

    return (
        _create_writer(stream, f"{warehouse.root.path}/_checkpoints/{name}", every)
        .foreachBatch(process_batch_once)
        .start()
    )


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()
