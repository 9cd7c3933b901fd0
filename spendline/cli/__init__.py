"""Command-line interface. Run with ``python -m spendline <command>`` or through ``spark-submit``."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from spendline.cli import answers, batches, messages, streams, upkeep
from spendline.cli.arguments import ARGUMENTS, Command
from spendline.session import open_session


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="spendline", description="Per-user spend analytics on Apache Spark."
    )
    parser.set_defaults(json_lines=False, max_bytes=None)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for module in (batches, answers, streams, messages, upkeep):
        for command in (
            member for member in vars(module).values() if isinstance(member, Command)
        ):
            name = command.run.__name__.replace("_", "-")
            summary = command.run.__doc__
            subparser = subparsers.add_parser(name, help=summary, description=summary)
            for argument in command.arguments:
                subparser.add_argument(argument, **ARGUMENTS[argument])
            subparser.set_defaults(run=command.run, **command.defaults)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("spendline").setLevel(logging.INFO)
    args.run(
        SparkSession.getActiveSession() or open_session(f"spendline {args.command}"),
        args,
    )
