"""The ledger, hourly and totals tables match an in-memory reference model for any order of complete or partial jobs."""

import random
from collections import Counter
from decimal import Decimal

import pytest

from spendline.jobs import batches, maintenance
from spendline.sources.datasets import read_datasets
from tests.support import T0, to_multiset, make_df

RUNS = [
    (1, T0, T0 + 50_000, 0),
    (2, T0 + 50_000, T0 + 100_000, 0),
    (3, T0 + 90_000, T0 + 150_000, 0),
]
WINDOWS = {batch_id: range(from_s + 1, to_s) for batch_id, from_s, to_s, _ in RUNS}


def expected_tables(ledger_rows: list[tuple]) -> Counter:
    """Return the expected spend per batch, dataset, user and time for the given ledger rows."""
    spend_by_key = Counter()
    for user_id, epoch_s, spend, _, batch_id in ledger_rows:
        times = {
            "ledger": epoch_s,
            "hourly": epoch_s // 3_600 * 3_600,
            "totals": WINDOWS[batch_id].stop,
        }
        spend_by_key.update(
            {
                (batch_id, dataset, user_id, time_s): Decimal(spend)
                for dataset, time_s in times.items()
            }
        )
    return spend_by_key


@pytest.mark.parametrize("seed", [1, 2])
def test_tables_match_reference_for_random_job_order(spark, warehouse, seed):
    rng = random.Random(seed)
    rows = [
        (
            rng.choice("ab"),
            T0 + rng.randrange(1, 15) * 10_000,
            2**n,
            0,
            rng.randint(1, 3),
        )
        for n in range(30)
    ] * 2
    in_window_rows = [row for row in rows if row[1] in WINDOWS[row[4]]]
    events = make_df(spark, rows, "spend_events")
    runs = make_df(spark, RUNS, "batch_runs")
    schedule, ledger_rows = batches.collect_scheduled_batches(runs), []

    for job in rng.sample(
        ["start", "finish", "backfill", "compact", "refresh"],
        counts=[4, 3, 3, 1, 1],
        k=12,
    ):
        if job == "start":
            sampled_batches = rng.sample(schedule, 2)
            batches.start_batches(warehouse, events, sampled_batches)
            batch_ids = {batch.batch_id for batch in sampled_batches}
            ledger_rows = [row for row in ledger_rows if row[4] not in batch_ids] + [
                row for row in in_window_rows if row[4] in batch_ids
            ]
        elif job == "backfill":
            maintenance.backfill(warehouse, events, runs)
            ledger_rows = [row for row in ledger_rows if row in in_window_rows] + [
                row for row in rows if row not in in_window_rows
            ]
        elif job == "refresh":
            batches.full_refresh(warehouse, events, runs)
            ledger_rows = in_window_rows
        elif job == "compact":
            maintenance.compact(warehouse)
        else:
            batches.finish_batches(warehouse)

        snapshot = warehouse.snapshot()
        if not batches.get_recorded_batches(snapshot, finished=False):
            actual = (
                read_datasets(snapshot)
                .groupBy("batch_id", "dataset", "user_id", "time_s")
                .sum("spend")
            )
            assert to_multiset(actual) == to_multiset(
                [(*key, spend) for key, spend in expected_tables(ledger_rows).items()]
            ), job
