"""Query and reporting commands."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from spendline.cli.arguments import bounds, command, read
from spendline.jobs import reports, serving
from spendline.operators.requests import filter_endpoint
from spendline.plans.catalog import all_plans
from spendline.sources import tables
from spendline.sources.warehouse import Warehouse


@command("question", "--tables", "--user", "--from", "--to", "--now")
def ask(spark: SparkSession, args: Namespace) -> None:
    """Print one user's transactions, hourly series, batch totals or sum for a time range."""
    snapshot, (from_s, to_s) = Warehouse(spark, args.tables).snapshot(), bounds(
        spark, args
    )
    if args.question == "sum":
        result_df = serving.range_sum(snapshot, args.user, from_s, to_s)
    else:
        table = {"list": tables.LEDGER, "hour": tables.HOURLY, "totals": tables.TOTALS}[
            args.question
        ]
        result_df = serving.get_user_series(snapshot, table, args.user, from_s, to_s)
    _print_rows(result_df)


@command("dataset", "--tables", "--user", "--at")
def get(spark: SparkSession, args: Namespace) -> None:
    """Print all amounts in a dataset for an exact user and timestamp."""
    snapshot = Warehouse(spark, args.tables).snapshot()
    _print_rows(
        serving.point_lookup(snapshot, tables.BY_NAME[args.dataset], args.user, args.at)
    )


def _print_rows(df: DataFrame) -> None:
    print(*df.columns, sep=",")
    for row in df.toLocalIterator():
        print(*row, sep=",")


@command("--lookups", "--tables", "--output")
def look_up(spark: SparkSession, args: Namespace) -> None:
    """Run a table of point lookups against the warehouse."""
    snapshot = Warehouse(spark, args.tables).snapshot()
    serving.point_lookups(snapshot, read(spark, args, "lookups")).write.parquet(
        args.output
    )


@command("endpoint", "--requests", "--tables", "--output")
def answer(spark: SparkSession, args: Namespace) -> None:
    """Process one endpoint's requests, writing responses to <output>/answers and a log to <output>/requests."""
    requests_df = filter_endpoint(read(spark, args, "requests"), args.endpoint)
    valid_df = serving.validate_and_log_requests(requests_df, f"{args.output}/requests")
    processor = serving.RequestProcessor(
        Warehouse(spark, args.tables).snapshot(), valid_df
    )
    handler = {
        "list": processor.lists,
        "hour": processor.hours,
        "sum": processor.sums,
        "dashboard": processor.dashboards,
    }[args.endpoint]
    handler().write.parquet(f"{args.output}/answers")


@command(
    "report",
    "--tables",
    "--output",
    "--from",
    "--to",
    "--now",
    "--zone",
    **{"from": "-4w"},
)
def report(spark: SparkSession, args: Namespace) -> None:
    """Run a rollup, statement or model over a time range of the ledger."""
    snapshot = Warehouse(spark, args.tables).snapshot()
    reports.build_ledger_report(
        snapshot, args.report, *bounds(spark, args), args.zone
    ).write.parquet(args.output)


@command("figure", "--tables", "--output")
def estimate(spark: SparkSession, args: Namespace) -> None:
    """Estimate per-user percentiles or the active user count using only the stored sketches."""
    estimator = {
        "percentiles": reports.estimated_percentiles,
        "active_users": reports.estimated_active_users,
    }[args.figure]
    estimator(Warehouse(spark, args.tables).snapshot()).write.parquet(args.output)


@command("table", "--tables", "--output")
def dump(spark: SparkSession, args: Namespace) -> None:
    """Export the current snapshot of a warehouse table as plain Parquet for other tools."""
    table = tables.BY_NAME[args.table]
    Warehouse(spark, args.tables).snapshot().read(table).select(
        table.schema.names
    ).write.parquet(args.output)


@command("name", "--data", "--output")
def plan(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined plan over a directory of input tables and write the result as Parquet."""
    all_plans()[args.name](spark, args.data).write.parquet(args.output)
