from decimal import Decimal

from spendline.functions.times import DAY
from spendline.jobs import batches
from spendline.jobs.batches import Batch
from spendline.operators.ledger import filter_window
from spendline.sources.datasets import read_datasets
from spendline.sources.tables import (
    HOURLY,
    INVALID_MESSAGES,
    LEDGER,
    TOTALS,
    UNUSABLE_EVENTS,
)
from tests.support import (
    GOLDEN_EVENTS,
    GOLDEN_RUNS,
    T0,
    to_multiset,
    make_df,
    make_spend_message,
)

GOLDEN_MESSAGES = [
    make_spend_message(seq, row[0], row[1], float(row[2]))
    for seq, row in enumerate(GOLDEN_EVENTS)
]
# Synthetic message with a truncated payload.
MALFORMED_MESSAGE = (99, "spend", T0 + 1, b'{"timestamp": \xff')


def collect_datasets(warehouse):
    return to_multiset(
        read_datasets(warehouse.snapshot()),
        "batch_id",
        "dataset",
        "user_id",
        "time_s",
        "spend",
    )


def test_window_bounds_are_exclusive_by_default(spark):
    events_df = make_df(spark, GOLDEN_EVENTS, "spend_events")
    assert filter_window(events_df, T0, T0 + 10800).count() == 8
    assert filter_window(events_df, T0, T0 + 10800, include_start=True).count() == 9


def test_batch_writes_three_tables_and_quarantines_raw_payloads(spark, warehouse):
    other_topic_message = (98, "Spend", *GOLDEN_MESSAGES[1][2:])
    messages_df = make_df(
        spark,
        [*GOLDEN_MESSAGES, MALFORMED_MESSAGE, other_topic_message],
        "topic_messages",
    )
    for _ in range(2):
        batches.process_batch(warehouse, messages_df, Batch(1, T0, T0 + 10800))
        snapshot = warehouse.snapshot()
        assert snapshot.read(LEDGER).count() == 8
        assert {
            (row.user_id, row.hour_s - T0): str(row.spend)
            for row in snapshot.read(HOURLY).collect()
        } == {
            ("u1", 0): "55.75",
            ("u1", 3600): "150.30",
            ("u1", 7200): "70.00",
            ("u2", 0): "99.99",
            ("u10", 7200): "21.00",
        }
        expected_totals = [
            ("u1", Decimal("276.05")),
            ("u2", Decimal("99.99")),
            ("u10", 21),
        ]
        assert to_multiset(
            snapshot.read(TOTALS), "user_id", "spend", "as_of_s"
        ) == to_multiset([(*row, T0 + 10800) for row in expected_totals])
        assert [
            bytes(row.payload) for row in snapshot.read(INVALID_MESSAGES).collect()
        ] == [MALFORMED_MESSAGE[3]]


def test_later_batches_do_not_requarantine_and_can_skip_earlier_messages(
    spark, warehouse
):
    messages_df = make_df(
        spark, [*GOLDEN_MESSAGES, MALFORMED_MESSAGE], "topic_messages"
    )
    for batch_id in (1, 2):
        batches.process_batch(warehouse, messages_df, Batch(batch_id, T0, T0 + 1))
    batches.process_batch(
        warehouse, messages_df, Batch(3, T0, T0 + 10800), published_after_s=T0 + 7300
    )
    assert to_multiset(
        warehouse.snapshot().read(INVALID_MESSAGES), "batch_id"
    ) == to_multiset([(1,)])
    assert to_multiset(warehouse.snapshot().read(LEDGER), "epoch_s") == to_multiset(
        [(T0 + 9000,)]
    )


def test_empty_queue_produces_empty_tables(spark, warehouse):
    batches.process_batch(
        warehouse, make_df(spark, [], "topic_messages"), Batch(1, T0, T0 + 10)
    )
    assert not collect_datasets(warehouse)
    assert batches.get_recorded_batches(warehouse.snapshot(), finished=True) == [
        Batch(1, T0, T0 + 10)
    ]


def test_interrupted_batch_recovers_from_committed_ledger(spark, warehouse, crash):
    with crash(after=True):
        batches.process_batch(
            warehouse,
            make_df(spark, GOLDEN_MESSAGES, "topic_messages"),
            Batch(1, T0, T0 + 10800),
        )
    assert {row[1] for row in collect_datasets(warehouse)} == {"ledger"}
    assert batches.finish_batches(warehouse) == [Batch(1, T0, T0 + 10800)]
    spend_by_dataset_df = (
        read_datasets(warehouse.snapshot()).groupBy("dataset").sum("spend")
    )
    assert dict(spend_by_dataset_df.collect()) == dict.fromkeys(
        ["ledger", "hourly", "totals"], Decimal("397.04")
    )
    assert batches.finish_batches(warehouse) == []


def test_replay_overwrites_only_its_own_rows_across_all_days(spark, warehouse):
    initial_events_df = make_df(
        spark,
        [("u1", T0 + 1, 1, 0, 1), ("u1", T0 + DAY, 2, 0, 1), ("u1", T0 + 1, 4, 0, 2)],
        "spend_events",
    )
    batches.load_batches(
        warehouse, initial_events_df, [Batch(1, T0, T0 + 2 * DAY), Batch(2, T0, T0 + 9)]
    )
    other_batch_rows = {
        row: count for row, count in collect_datasets(warehouse).items() if row[0] == 2
    }
    batches.load_batches(
        warehouse,
        make_df(spark, [("u9", T0 + 2, 8, 0, 1)], "spend_events"),
        [Batch(1, T0, T0 + 5)],
    )
    replayed_rows = [
        (1, "ledger", "u9", T0 + 2, 8),
        (1, "hourly", "u9", T0, 8),
        (1, "totals", "u9", T0 + 5, 8),
    ]
    assert collect_datasets(warehouse) == {
        **other_batch_rows,
        **to_multiset(replayed_rows),
    }


def test_reset_replaces_all_data_atomically(spark, warehouse, crash):
    batches.process_batch(
        warehouse,
        make_df(spark, [*GOLDEN_MESSAGES, MALFORMED_MESSAGE], "topic_messages"),
        Batch(7, T0, T0 + 20),
    )
    rows_before_reset = collect_datasets(warehouse)
    now_s = T0 + 5 * DAY
    recent_messages = [
        make_spend_message(seq, "u5", now_s - age_s, 3)
        for seq, age_s in enumerate([0, 35_999, 36_000])
    ]
    with crash():
        batches.reset_and_load(
            warehouse, make_df(spark, recent_messages, "topic_messages"), now_s
        )
    assert collect_datasets(warehouse) == rows_before_reset
    batches.reset_and_load(
        warehouse, make_df(spark, recent_messages, "topic_messages"), now_s
    )
    time_by_dataset = {
        "ledger": now_s - 35_999,
        "hourly": now_s - 36_000,
        "totals": now_s,
    }
    expected = [
        (batches.FIRST_AUTO_BATCH_ID, dataset, "u5", time_s, 3)
        for dataset, time_s in time_by_dataset.items()
    ]
    assert collect_datasets(warehouse) == to_multiset(expected)
    assert warehouse.snapshot().read(INVALID_MESSAGES).isEmpty()


def test_schedule_resumes_without_reprocessing_finished_batches(spark, warehouse):
    runs_df = make_df(
        spark, [(1, 0, 100, 100), (2, 0, 100, 100), (3, 100, 200, 210)], "batch_runs"
    )
    times_by_user = {
        "at the drain": (50, 100),
        "late": (60, 101),
        "next": (150, 150),
        "still queued": (160, 211),
    }
    rows = [
        make_spend_message(seq, user, times[0], 1, times[1])
        for seq, (user, times) in enumerate(times_by_user.items())
    ]
    messages_df = make_df(
        spark,
        [*rows, (*MALFORMED_MESSAGE[:2], 150, MALFORMED_MESSAGE[3])],
        "topic_messages",
    )

    assert [
        batch.batch_id
        for batch in batches.run_schedule(warehouse, messages_df, runs_df, until_s=100)
    ] == [1, 2]
    initial_folders = warehouse.snapshot().folders_of(LEDGER)
    assert [
        batch.batch_id
        for batch in batches.run_schedule(warehouse, messages_df, runs_df)
    ] == [3]
    assert batches.run_schedule(warehouse, messages_df, runs_df) == []

    snapshot = warehouse.snapshot()
    assert set(initial_folders) < set(snapshot.folders_of(LEDGER))
    assert to_multiset(snapshot.read(TOTALS), "batch_id", "user_id") == to_multiset(
        [(1, "at the drain"), (3, "next")]
    )
    assert to_multiset(
        snapshot.read(INVALID_MESSAGES), "batch_id", "seq"
    ) == to_multiset([(3, 99)])
    assert len(batches.get_recorded_batches(snapshot, finished=True)) == 3


def test_full_refresh_drops_stale_batches_and_quarantines_invalid_rows(
    spark, warehouse
):
    stale_events_df = make_df(spark, [("old", T0 - 9 * DAY, 1, 0, 50)], "spend_events")
    batches.load_batches(warehouse, stale_events_df, [Batch(50, 0, T0)])
    events_df = make_df(
        spark,
        [*GOLDEN_EVENTS, (None, T0 + 1, 1, 0, 1), ("u1", T0 + 1, 1, 0, 3)],
        "spend_events",
    )
    runs_df = make_df(spark, GOLDEN_RUNS, "batch_runs")
    batches.full_refresh(warehouse, events_df, runs_df)
    first_refresh_rows = collect_datasets(warehouse)
    batches.full_refresh(warehouse, events_df, runs_df)
    assert collect_datasets(warehouse) == first_refresh_rows
    assert {row[0] for row in first_refresh_rows} == {1, 2}
    assert to_multiset(
        warehouse.snapshot().read(UNUSABLE_EVENTS), "reason"
    ) == to_multiset([("incomplete",), ("unknown_batch",)])
