import re
from datetime import UTC, datetime
from pathlib import Path

import pytest

from spendline.cli import build_parser, main
from spendline.plans.catalog import all_plans
from spendline.sources.tables import INVALID_MESSAGES, TOTALS
from spendline.sources.warehouse import Warehouse
from tests.support import (
    GOLDEN_EVENTS,
    GOLDEN_RUNS,
    T0,
    to_multiset,
    make_spend_message,
)

END_S = T0 + 10800


@pytest.fixture(scope="module")
def inputs(write_tables) -> str:
    return write_tables(
        spend_events=GOLDEN_EVENTS,
        batch_runs=GOLDEN_RUNS,
        topic_messages=[
            make_spend_message(seq, row[0], row[1], float(row[2]))
            for seq, row in enumerate(GOLDEN_EVENTS)
        ],
        api_requests=[(1, "sum", "u10", "-3h", None, END_S, None)],
        subscription_calls=[(1, "s1", "spend", "create", 0)],
        key_lookups=[(1, "dcfsum", "u10", END_S)],
        user_settings=[(1, "u2", {"scale": 60})],
        store_cells=[
            (f"u1#{T0}", "dcflist", datetime(2024, 1, day, tzinfo=UTC), "7")
            for day in (1, 2)
        ],
    )


@pytest.fixture
def run(spark, inputs, tmp_path, capsys):
    """Return a CLI runner that expands IN/ and OUT/ to the input and output directories and returns stdout lines."""

    def run_command(command: str) -> list[str]:
        main(
            [
                arg.replace("OUT/", f"{tmp_path}/").replace("IN/", f"{inputs}/")
                for arg in command.split()
            ]
        )
        return capsys.readouterr().out.splitlines()

    return run_command


@pytest.fixture
def inboxes(spark, inputs, tmp_path) -> None:
    """Copy each streamable table to the streaming source directory OUT/<table>."""
    for table in ("topic_messages", "spend_events", "api_requests"):
        spark.read.parquet(f"{inputs}/{table}.parquet").write.parquet(
            f"{tmp_path}/{table}"
        )


def query_u1_total(run) -> str:
    return run("ask sum --tables OUT/t --user u1 --from 2024-01-01 --to 2024-01-02")[
        1
    ].split(",")[2]


def test_process_batch_and_reset_and_load_produce_queryable_tables(run):
    run(
        f"process-batch --messages IN/topic_messages.parquet --tables OUT/t --batch-id 1 --from=-3h --now {END_S}"
    )
    assert run(f"ask list --tables OUT/t --user u1 --now {END_S}") == [
        "epoch_s,spend",
        f"{T0 + 7300},70.00",
    ]
    assert query_u1_total(run) == "276.05"
    assert run("finish --tables OUT/t") == ["batches finished: 0"]
    run(
        f"reset-and-load --messages IN/topic_messages.parquet --tables OUT/t --now {END_S} --hours 1"
    )
    assert query_u1_total(run) == "70.00"
    assert len(run("superseded --tables OUT/t --keep 1")) == 3


def test_aggregates_staged_files(run):
    run("stage --messages IN/topic_messages.parquet --staging OUT/csv")
    run(f"aggregate-staged --staging OUT/csv --tables OUT/t --batch-id 1 --now {END_S}")
    assert query_u1_total(run) == "296.05"


def test_run_schedule_then_compact(run):
    command = "run-schedule --messages IN/topic_messages.parquet --runs IN/batch_runs.parquet --tables OUT/t"
    assert run(f"{command} --now {T0 + 5000}") == run(command) == ["batches run: 1"]
    assert run("compact --tables OUT/t")[0] == "ledger days compacted: 1"
    assert query_u1_total(run) == "276.05"


def test_full_refresh_leaves_future_batches_pending(run):
    common_args = "--runs IN/batch_runs.parquet --tables OUT/t"
    run(
        f"full-refresh --events IN/spend_events.parquet {common_args} --now {T0 + 5000}"
    )
    assert run(f"run-schedule --messages IN/topic_messages.parquet {common_args}") == [
        "batches run: 1"
    ]


def test_full_refresh_then_backfill_answer_and_export(spark, run, tmp_path):
    common_args = (
        "--events IN/spend_events.parquet --runs IN/batch_runs.parquet --tables OUT/t"
    )
    run(f"full-refresh {common_args}")
    assert run(f"backfill {common_args}") == ["rows recovered: 0"]
    run(
        "answer sum --requests IN/api_requests.parquet --tables OUT/t --output OUT/sums"
    )
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/sums/answers"), "request_id", "total"
    ) == to_multiset([(1, 21)])
    run("export-cells --tables OUT/t --output OUT/cells")
    assert spark.read.parquet(f"{tmp_path}/cells/column_family=dcflist").count() == 8


def test_check_passes_on_consistent_tables_and_counts_mismatches(spark, run, tmp_path):
    run(
        "full-refresh --events IN/spend_events.parquet --runs IN/batch_runs.parquet --tables OUT/t"
    )
    assert run("status --tables OUT/t")[1:3] == [
        "tables: hourly ledger totals",
        "batches finished: 2",
    ]
    assert run("check --tables OUT/t") == []
    with Warehouse(spark, f"{tmp_path}/t").change() as txn:
        txn.clear(TOTALS)
    with pytest.raises(SystemExit, match="disagree for 4 pairs"):
        run("check --tables OUT/t")


def test_report_summarize_and_estimate_read_saved_tables(spark, run, tmp_path):
    run(
        "full-refresh --events IN/spend_events.parquet --runs IN/batch_runs.parquet --tables OUT/t"
    )
    run(
        f"report statement_rows --tables OUT/t --output OUT/statement --now {T0 + 11} --zone Asia/Tokyo"
    )
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/statement"), "local_time"
    ) == to_multiset([("2024-01-01T09:00:10",)])
    assert run("summarize --tables OUT/t") == ["batches summarized: 2"]
    run("estimate active_users --tables OUT/t --output OUT/active")
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/active"), "events", "users_7d"
    ) == to_multiset([(8, 3)])


def test_merge_key_lookup_export_and_expire_commands(spark, run, tmp_path):
    run(
        "full-refresh --events IN/spend_events.parquet --runs IN/batch_runs.parquet --tables OUT/t"
    )
    assert [run("merge-hours --tables OUT/t") for _ in range(2)] == [
        ["batches merged: 2"],
        ["batches merged: 0"],
    ]
    assert run(f"get ledger --tables OUT/t --user u1 --at {T0 + 10}")[1:] == [
        f"{T0 + 10},25.50"
    ]
    run("look-up --lookups IN/key_lookups.parquet --tables OUT/t --output OUT/found")
    assert to_multiset(spark.read.parquet(f"{tmp_path}/found")) == to_multiset(
        [(1, "totals", 2, 21)]
    )
    assert run("export-new --tables OUT/t --into OUT/cells")[0].endswith(
        "export-00000001"
    )
    run("expire --tables OUT/t")
    assert (
        run(f"get ledger --tables OUT/t --user u1 --at {T0 + 10}")[1:]
        == run("check --tables OUT/t")
        == []
    )
    assert query_u1_total(run) == "276.05"


def test_deduplicated_export_can_be_imported_and_queried(run):
    run("remove-replays --cells IN/store_cells.parquet --output OUT/cells")
    run(
        f"import-cells --cells OUT/cells/verdict=kept --tables OUT/t --cut-over {END_S}"
    )
    assert run(f"ask list --tables OUT/t --user u1 --now {T0 + 1}")[1:] == [
        f"{T0},7.00"
    ]


@pytest.mark.parametrize("consume", ["ingest", f"reset-and-load --now {END_S}"])
def test_consumes_published_json_lines_and_quarantines_invalid_ones(
    spark, run, tmp_path, consume
):
    run("publish --events IN/spend_events.parquet --into OUT/sent --topic sales")
    assert spark.read.text(f"{tmp_path}/sent/topics/topic=sales/*").count() == 10
    # Add a synthetic line that is not valid UTF-8.
    (tmp_path / "sent/topics/topic=sales/broken.txt").write_bytes(
        b'{"user_id": "\xff"}\n'
    )
    run(
        f"{consume} --messages OUT/sent/topics/topic=sales --json-lines --topic sales --tables OUT/t"
    )
    assert query_u1_total(run) == "296.05"
    quarantined = Warehouse(spark, f"{tmp_path}/t").snapshot().read(INVALID_MESSAGES)
    assert to_multiset(quarantined, "topic", "payload") == to_multiset(
        [("sales", b'{"user_id": "\xff"}')]
    )


def test_routes_drains_and_processes_subscription_messages(
    spark, run, inboxes, tmp_path
):
    source_args = "--messages OUT/topic_messages --calls IN/subscription_calls.parquet"
    run(f"route {source_args} --output OUT/queues")
    run(f"drain {source_args} --subscription s1 --into OUT/consumed")
    assert [
        spark.read.parquet(f"{tmp_path}/{path}").count()
        for path in ("queues", "consumed/*/rows")
    ] == [10, 10]
    (staged_path,) = run(
        f"stage-pending {source_args} --subscription s1 --staging OUT/csv"
    )
    assert spark.read.csv(staged_path, header=True).count() == 10
    for _ in range(2):
        run(
            f"process-pending {source_args} --subscription s1 --tables OUT/t --from=-3h --now {END_S}"
        )
    assert query_u1_total(run) == "276.05"


def test_ingests_message_directory_and_responds_to_requests(
    spark, run, inboxes, tmp_path
):
    run("ingest --messages OUT/topic_messages --tables OUT/t --max-bytes 1000000")
    assert query_u1_total(run) == "296.05"
    assert run("status --tables OUT/t")[-1] == "stream ingest: at micro-batch 0"
    run("respond sum --requests OUT/api_requests --tables OUT/t --responses OUT/r")
    run("dump sum_responses --tables OUT/r --output OUT/responses")
    assert to_multiset(spark.read.parquet(f"{tmp_path}/responses")) == to_multiset(
        [(1, "ok", 21, 1, END_S)]
    )


def test_streaming_commands_read_event_directory(spark, run, inboxes, tmp_path):
    run("keep user_totals --events OUT/spend_events --tables OUT/t")
    run(
        "watch --events OUT/spend_events --settings IN/user_settings.parquet --tables OUT/t"
    )
    assert run("status --tables OUT/t")[1] == "tables: alerts last_arrivals user_totals"
    run("close-hours --events OUT/spend_events --into OUT/closed --wait 3600")
    assert spark.read.parquet(f"{tmp_path}/closed/hours/rows").count() == 3


def test_runs_plan_by_name(spark, run, tmp_path):
    run("plan hourly_spend --data IN/ --output OUT/result")
    assert spark.read.parquet(f"{tmp_path}/result").count() == 6


def test_error_message_includes_invalid_time_bound(run):
    with pytest.raises(SystemExit, match="'yesterday' is not a duration"):
        run("ask sum --tables OUT/t --user u1 --from yesterday")


def test_help_lists_commands_and_plans_have_docstrings():
    assert "reset-and-load" in build_parser().format_help()
    assert all(plan.__doc__ for plan in all_plans().values())


def test_readme_lists_every_command_and_plan():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    commands = re.findall(r"(?m)^    ([a-z-]+)", build_parser().format_help())
    assert "reset-and-load" in commands
    assert [
        name for name in (*commands, *all_plans()) if f"| `{name}` |" not in readme
    ] == []
