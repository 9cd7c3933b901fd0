"""Jobs produce the same result when tasks fail partway through and are retried, as after executor loss."""

from pyspark.sql import DataFrame

from spendline.jobs import batches
from spendline.jobs.messaging import publish_transactions
from spendline.operators.ledger import filter_complete_rows
from spendline.operators.ordering import with_row_numbers
from spendline.operators.rollups import merged_hours
from spendline.sources.datasets import read_datasets
from spendline.sources.inputs import read_input
from spendline.sources.tables import INVALID_MESSAGES, MERGED_HOURS
from spendline.sources.topics import read_published
from spendline.sources.warehouse import Warehouse
from tests.odd_tables import END_S, START_S
from tests.support import to_multiset


def test_batch_writes_each_message_exactly_once(spark, odd_dir, tmp_path, unreliable):
    def process_and_collect(messages: DataFrame, subdir: str):
        warehouse = Warehouse(spark, str(tmp_path / subdir))
        batches.process_batch(warehouse, messages, batches.Batch(1, START_S, END_S))
        return to_multiset(read_datasets(warehouse.snapshot())), to_multiset(
            warehouse.snapshot().read(INVALID_MESSAGES), "seq"
        )

    topic_messages = read_input(spark, odd_dir, "topic_messages")
    assert process_and_collect(
        unreliable(topic_messages), "disturbed"
    ) == process_and_collect(topic_messages, "calm")


def test_upsert_counts_each_event_exactly_once(spark, odd_dir, tmp_path, unreliable):
    def upsert_and_collect(df: DataFrame, subdir: str):
        warehouse = Warehouse(spark, str(tmp_path / subdir))
        for batch_ids in ([1, 3], [2, 4]):
            with warehouse.change() as txn:
                txn.upsert(
                    MERGED_HOURS,
                    merged_hours(
                        filter_complete_rows(df).filter(batches.in_batches(batch_ids))
                    ),
                )
        return to_multiset(warehouse.snapshot().read(MERGED_HOURS))

    events = read_input(spark, odd_dir, "spend_events")
    assert upsert_and_collect(unreliable(events), "disturbed") == upsert_and_collect(
        events, "calm"
    )


def test_partially_written_files_are_not_published(
    spark, odd_dir, tmp_path, unreliable
):
    events = filter_complete_rows(read_input(spark, odd_dir, "spend_events")).select(
        "user_id", "epoch_s", "spend"
    )
    publish_transactions(
        unreliable(events), str(tmp_path / "topics"), str(tmp_path / "aside")
    )
    assert to_multiset(
        read_published(spark, str(tmp_path / "topics"), "spend"), *events.columns
    ) == to_multiset(events)


def test_row_numbers_have_no_gaps_or_duplicates(spark, unreliable):
    numbered = with_row_numbers(
        unreliable(spark.range(3_000).selectExpr("id DIV 1000 AS value")),
        [],
        ["value"],
        "position",
    )
    assert to_multiset(numbered) == to_multiset(
        [(index // 1_000, index + 1) for index in range(3_000)]
    )
