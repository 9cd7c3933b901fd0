"""Shared CLI arguments and helpers that resolve them to DataFrames, streams and timestamps."""

import time
from argparse import Namespace
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from spendline.jobs.maintenance import RETENTION_DAYS
from spendline.jobs.migration import RUN_LENGTH_S
from spendline.jobs.reports import LEDGER_REPORTS
from spendline.jobs.serving import resolve_range
from spendline.operators.messages import SPEND_TOPIC
from spendline.operators.requests import DEFAULT_FROM, DEFAULT_TO
from spendline.plans.catalog import all_plans
from spendline.sources import tables
from spendline.sources.inputs import SCHEMAS
from spendline.sources.topics import Inbox, to_message_log, lines_inbox
from spendline.streaming.rollups import ALLOWED_LATENESS_S

CommandHandler = Callable[[SparkSession, Namespace], None]

# Maps each Parquet input argument to the input table whose schema it must match.
_INPUTS = {
    "messages": "topic_messages",
    "calls": "subscription_calls",
    "events": "spend_events",
    "runs": "batch_runs",
    "requests": "api_requests",
    "cells": "store_cells",
    "lookups": "key_lookups",
    "settings": "user_settings",
}
_BOUND_HELP = "epoch seconds, ISO 8601 or a duration from now, written as --%(dest)s=-2h30m (default: %(default)s)"

ARGUMENTS = {
    **{
        f"--{key}": {"required": True, "help": f"Parquet with the columns of {name}"}
        for key, name in _INPUTS.items()
    },
    "--data": {
        "required": True,
        "help": "folder of the input tables, each as <table>.parquet",
    },
    "--tables": {"required": True, "help": "root folder of the saved tables"},
    "--responses": {"required": True, "help": "root folder of the saved responses"},
    "--staging": {"required": True, "help": "folder of staged CSV files"},
    "--output": {"required": True, "help": "new folder for the result"},
    "--into": {"required": True, "help": "folder that this and later runs add to"},
    "--topic": {
        "default": SPEND_TOPIC,
        "help": "the topic of the transactions (default: %(default)s)",
    },
    "--json-lines": {
        "action": "store_true",
        "help": "the messages are text files with one payload per line",
    },
    "--subscription": {"required": True, "help": "subscription id, compared exactly"},
    "--user": {"required": True, "help": "user id, compared exactly"},
    "--from": {"default": DEFAULT_FROM, "help": _BOUND_HELP},
    "--to": {"default": DEFAULT_TO, "help": _BOUND_HELP},
    "--now": {"type": int, "help": "the present in epoch seconds (default: the clock)"},
    "--zone": {
        "default": "UTC",
        "help": "time zone of local dates and labels (default: %(default)s)",
    },
    "--hours": {
        "type": int,
        "help": "length of the window that ends now (default: %(default)s)",
    },
    "--batch-id": {
        "type": int,
        "required": True,
        "help": "running an id again replaces that batch",
    },
    "--every": {
        "help": 'keep running at an interval such as "5 minutes" (default: stop when caught up)'
    },
    "--max-bytes": {
        "type": int,
        "help": "input per micro-batch, for working off a backlog (default: all)",
    },
    "--wait": {
        "type": int,
        "default": ALLOWED_LATENESS_S,
        "help": "seconds to wait for delayed rows (default: %(default)s)",
    },
    "--run-length": {
        "type": int,
        "default": RUN_LENGTH_S,
        "help": "seconds that a run takes (default: %(default)s)",
    },
    "--keep": {
        "type": int,
        "default": 10,
        "help": "versions that readers may still use (default: %(default)s)",
    },
    "--keep-days": {
        "type": int,
        "default": RETENTION_DAYS,
        "help": "retention period (default: %(default)s)",
    },
    "--keep-imported": {
        "action": "store_true",
        "help": "keep the history that was imported from the store",
    },
    "--cut-over": {
        "type": int,
        "required": True,
        "help": "the full hour, in epoch seconds, from which batches answer",
    },
    "--published-after": {
        "type": int,
        "help": "skip messages published up to this epoch second, as by the last run",
    },
    "--at": {"type": int, "required": True, "help": "the exact time in epoch seconds"},
    "dataset": {"choices": [table.name for table in tables.DATASETS]},
    "question": {"choices": ["list", "hour", "totals", "sum"]},
    "endpoint": {"choices": ["list", "hour", "sum", "dashboard"]},
    "live_endpoint": {"choices": ["sum", "dashboard"]},
    "rollup": {
        "choices": ["hourly_spend", "sliding_spend", "user_totals", "hourly_amounts"]
    },
    "figure": {"choices": ["percentiles", "active_users"]},
    "report": {
        "choices": list(LEDGER_REPORTS),
        "metavar": "report",
        "help": "one of: %(choices)s",
    },
    "table": {
        "choices": sorted(tables.BY_NAME),
        "metavar": "table",
        "help": "one of: %(choices)s",
    },
    "name": {
        "choices": sorted(all_plans()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
}


class Command(NamedTuple):
    run: CommandHandler
    arguments: tuple[str, ...]
    defaults: dict


def command(*arguments: str, **defaults) -> Callable[[CommandHandler], Command]:
    """Expose a function as a subcommand named after it, using its docstring as the help text."""
    return lambda handler: Command(handler, arguments, defaults)


def read(spark: SparkSession, args: Namespace, arg_name: str) -> DataFrame:
    path = getattr(args, arg_name)
    if arg_name == "messages" and args.json_lines:
        return to_message_log(lines_inbox(spark, path).read(), args.topic)
    return spark.read.schema(SCHEMAS[_INPUTS[arg_name]]).parquet(path)


def stream(spark: SparkSession, args: Namespace, arg_name: str) -> DataFrame:
    path = getattr(args, arg_name)
    if arg_name == "messages" and args.json_lines:
        return to_message_log(
            lines_inbox(spark, path).stream(args.max_bytes), args.topic
        )
    return Inbox(spark, path, SCHEMAS[_INPUTS[arg_name]]).stream(args.max_bytes)


def get_now_s(args: Namespace) -> int:
    return int(time.time()) if args.now is None else args.now


def read_due_runs(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the runs with a drain time at or before now. Future runs must not be recorded as complete."""
    return read(spark, args, "runs").filter(f"drained_s <= {get_now_s(args):d}")


def bounds(spark: SparkSession, args: Namespace) -> tuple[int, int]:
    try:
        return resolve_range(spark, vars(args)["from"], args.to, get_now_s(args))
    except ValueError as error:
        raise SystemExit(f"spendline: {error}") from error
