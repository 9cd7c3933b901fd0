"""Plans for migrating from, auditing and loading the wide-column serving store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendline.functions.times import HOUR, YEAR_2100_S
from spendline.jobs import batches, migration, serving
from spendline.operators import cells
from spendline.operators.frames import union_all
from spendline.operators.rollups import aggregate_batch_totals, aggregate_hourly
from spendline.operators.schedule import get_schedule_span
from spendline.plans.common import (
    accepted_requests,
    create_scratch_warehouse,
    read_events_and_runs,
    read_ledger,
    saved_tables,
)
from spendline.plans.common_sql import (
    LEDGER_CTE,
    MIDDLE_SQL,
    RESOLVED_CTE,
    SUM_SQL,
    amount_sql,
    hour_sql,
    integer_sql,
)
from spendline.sources.datasets import to_dataset_schema, read_imported
from spendline.sources.files import create_scratch_folder
from spendline.sources.inputs import read_input
from spendline.sources.tables import DATASETS, HOURLY
from spendline.sources.warehouse import Snapshot, Table

_FAMILY_SQL = "CASE dataset WHEN 'ledger' THEN 'dcflist' WHEN 'hourly' THEN 'dcfbhour' ELSE 'dcfsum' END"

_CELLS_CTE = f"""keyed AS (
    SELECT *, regexp_extract(row_key, '(?s)^(.*)#([^#]*)$', ['user_id', 'time']) AS key FROM store_cells),
cells AS (
    SELECT CASE column_family WHEN 'dcflist' THEN 'ledger' WHEN 'dcfbhour' THEN 'hourly' WHEN 'dcfsum' THEN 'totals' END
               AS dataset,
           key.user_id, {integer_sql("key.time")} AS time_s, written_at,
           ({amount_sql("cell_value")})::DECIMAL(28,2) AS spend
    FROM keyed WHERE dataset IS NOT NULL AND key.user_id != '' AND time_s IS NOT NULL AND spend IS NOT NULL)"""

_HISTORY_CTE = f"""{_CELLS_CTE}, {LEDGER_CTE},
cut_over AS (SELECT {hour_sql("(min(from_s) + 3599)")} AS cut_over_s FROM batch_runs),
history AS (
    SELECT dataset, user_id, time_s, batch_id, spend FROM datasets, cut_over WHERE time_s >= cut_over_s
    UNION ALL SELECT dataset, user_id, time_s, NULL, spend FROM cells, cut_over WHERE time_s < cut_over_s)"""


def _dataset_spend_sql(dataset: str) -> str:
    return f"(sum(spend) FILTER (dataset = '{dataset}'))::DECIMAL(28,2)"


def _read_store_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "store_cells")


def _build_migrated_snapshot(
    spark: SparkSession, data_dir: str, *tables: Table
) -> Snapshot:
    """Build a snapshot of the batch tables and the imported store, cutting over at the schedule's first full hour."""
    warehouse = saved_tables(spark, data_dir, *tables).warehouse
    from_s, _ = get_schedule_span(read_input(spark, data_dir, "batch_runs"))
    migration.import_cells(
        warehouse, _read_store_export(spark, data_dir), from_s + -from_s % HOUR
    )
    return warehouse.snapshot()


def import_store_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the store export into typed tables, preserving all cell versions, and return the imported rows."""
    warehouse = create_scratch_warehouse(spark)
    migration.import_cells(
        warehouse, _read_store_export(spark, data_dir), cut_over_s=YEAR_2100_S
    )
    return read_imported(warehouse.snapshot()).select(
        "dataset", "user_id", "time_s", "written_at", "spend"
    )


IMPORT_STORE_CELLS_SQL = f"WITH {_CELLS_CTE} SELECT * FROM cells"


def sums_across_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the store and serve each sum request from the imported history combined with subsequent batches."""
    processor = serving.RequestProcessor(
        _build_migrated_snapshot(spark, data_dir, HOURLY),
        accepted_requests(spark, data_dir, "sum"),
    )
    return processor.sums().drop("user_id")


SUMS_ACROSS_MIGRATION_SQL = f"""
WITH {_HISTORY_CTE}, {RESOLVED_CTE},
hours AS (SELECT user_id, {hour_sql("time_s")} AS hour_s, spend FROM history WHERE dataset = 'hourly')
SELECT request_id, from_s, to_s, coalesce({SUM_SQL}, 0) AS total
FROM (FROM resolved WHERE endpoint = 'sum' AND accepted) asked
LEFT JOIN hours ON hours.user_id = asked.user_id AND from_s <= hour_s AND hour_s < to_s GROUP BY ALL"""


def lookup_saved_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all imported and batch rows that exactly match each lookup's dataset, user and time."""
    snapshot = _build_migrated_snapshot(spark, data_dir, *DATASETS)
    return serving.point_lookups(snapshot, read_input(spark, data_dir, "key_lookups"))


LOOKUP_SAVED_ROWS_SQL = f"""
WITH {_HISTORY_CTE}
SELECT lookup_id, dataset, batch_id, spend FROM key_lookups JOIN history USING (user_id)
WHERE time_s = at_s AND column_family = {_FAMILY_SQL}"""


def export_store_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ledger, hourly sums and totals as sorted cells for a bulk load, and return the cells."""
    ledger = read_ledger(spark, data_dir)
    table_dfs = (
        ledger,
        aggregate_hourly(ledger, "batch_id"),
        aggregate_batch_totals(ledger),
    )
    datasets = union_all(
        to_dataset_schema(df.select(table.schema.names), table.name, table.time)
        for table, df in zip(DATASETS, table_dfs)
    )
    return migration.export_cells(
        datasets, f"{create_scratch_folder(spark, 'cells')}/cells"
    )


EXPORT_STORE_CELLS_SQL = f"""
WITH {LEDGER_CTE}
SELECT user_id || '#' || time_s AS row_key,
       {_FAMILY_SQL} AS column_family, batch_id, spend::VARCHAR AS cell_value
FROM datasets"""


def export_new_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run incremental exports at the schedule's midpoint, at its end and once more, and return each export's cells."""
    warehouse = create_scratch_warehouse(spark)
    exports_dir = create_scratch_folder(spark, "exports")
    events, runs = read_events_and_runs(spark, data_dir)
    in_first_half = F.col("drained_s") <= sum(get_schedule_span(runs)) // 2
    export_paths = []
    for run_filter in (in_first_half, ~in_first_half):
        batches.load_batches(
            warehouse,
            events,
            batches.collect_scheduled_batches(runs.filter(run_filter)),
        )
        export_paths.append(migration.export_new_batches(warehouse, exports_dir))
    export_paths.append(migration.export_new_batches(warehouse, exports_dir))
    return union_all(
        migration.read_cells(spark, path).select(
            F.lit(export_no).alias("export_no"), "*"
        )
        for export_no, path in enumerate(export_paths, 1)
    )


EXPORT_NEW_BATCHES_SQL = f"""
SELECT if(drained_s <= {MIDDLE_SQL}, 1, 2) AS export_no, exported.*
FROM ({EXPORT_STORE_CELLS_SQL}) exported JOIN batch_runs USING (batch_id)"""


def point_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cell versions that exactly match each lookup's column family, user and time, newest first."""
    return cells.look_up_versions(
        read_input(spark, data_dir, "key_lookups"), _read_store_export(spark, data_dir)
    )


POINT_LOOKUPS_SQL = """
SELECT lookup_id, row_number() OVER (PARTITION BY lookup_id ORDER BY written_at DESC) AS version_no, cell_value
FROM key_lookups JOIN store_cells USING (column_family) WHERE row_key = user_id || '#' || at_s"""


def merge_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the store's per-batch partial sums into one row per user and hour."""
    return cells.merge_partial_hours(_read_store_export(spark, data_dir))


MERGE_HOURLY_SQL = f"""
WITH {_CELLS_CTE}
SELECT user_id, {hour_sql("time_s")} AS hour_s, count(*) AS partials, {SUM_SQL} AS spend
FROM cells WHERE dataset = 'hourly' GROUP BY ALL"""


def audit_store_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user-hours where the store's hourly sums do not match its transactions, e.g. after lost writes."""
    return cells.find_hourly_mismatches(_read_store_export(spark, data_dir))


AUDIT_STORE_HOURLY_SQL = f"""
WITH {_CELLS_CTE},
hours AS (
    SELECT user_id, {hour_sql("time_s")} AS hour_s,
           {_dataset_spend_sql("ledger")} AS ledger_spend, {_dataset_spend_sql("hourly")} AS hourly_spend
    FROM cells GROUP BY ALL)
SELECT *, CASE WHEN hourly_spend IS NULL THEN 'no_hourly' WHEN ledger_spend IS NULL THEN 'no_ledger' ELSE 'differs' END
              AS problem
FROM hours WHERE ledger_spend IS DISTINCT FROM hourly_spend"""


def repair_store_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build correction cells that, once written, reconcile the store's hourly sums with its transactions."""
    return cells.build_hourly_corrections(_read_store_export(spark, data_dir))


REPAIR_STORE_HOURLY_SQL = f"""
SELECT user_id || '#' || hour_s AS row_key, 'dcfbhour' AS column_family,
       (coalesce(ledger_spend, 0) - coalesce(hourly_spend, 0))::VARCHAR AS cell_value
FROM ({AUDIT_STORE_HOURLY_SQL}) WHERE problem != 'no_ledger' OR hourly_spend != 0"""


def store_key_ranges(spark: SparkSession, data_dir: str, ranges: int = 64) -> DataFrame:
    """Compute row key ranges for pre-splitting the store evenly across nodes, accounting for user skew."""
    return cells.compute_key_ranges(_read_store_export(spark, data_dir), ranges)


STORE_KEY_RANGES_SQL = """
SELECT range_no, min(row_key) AS first_key, max(row_key) AS last_key, count(*) AS cells
FROM (SELECT row_key, (rank() OVER (ORDER BY row_key) - 1) * 64 // count(*) OVER () AS range_no FROM store_cells)
GROUP BY ALL"""


def reconcile_store_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each user's transactions, hourly sums and batch totals in the store sum to the same amount."""
    return cells.reconcile_user_totals(_read_store_export(spark, data_dir))


RECONCILE_STORE_TOTALS_SQL = f"""
WITH {_CELLS_CTE}
SELECT user_id, coalesce({_dataset_spend_sql("ledger")}, 0) AS ledger_spend,
       coalesce({_dataset_spend_sql("hourly")}, 0) AS hourly_spend, coalesce({_dataset_spend_sql("totals")}, 0) AS totals_spend,
       ledger_spend = hourly_spend AND hourly_spend = totals_spend AS balanced
FROM cells GROUP BY user_id"""


def remove_replayed_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate transactions rewritten by a rerun, and count kept and removed cells per affected key and value."""
    classified_cells = migration.remove_replays(
        _read_store_export(spark, data_dir),
        f"{create_scratch_folder(spark, 'cells')}/cells",
    )
    counts = [
        F.count_if(F.col("verdict") == verdict).alias(verdict)
        for verdict in ("kept", "removed")
    ]
    return (
        classified_cells.groupBy("row_key", "cell_value")
        .agg(*counts)
        .filter("removed > 0")
    )


REMOVE_REPLAYED_CELLS_SQL = """
SELECT row_key, cell_value, count(*) FILTER (age_us <= 600000000) AS kept, count(*) - kept AS removed
FROM (SELECT *, epoch_us(written_at) - min(epoch_us(written_at)) OVER (PARTITION BY row_key, cell_value) AS age_us
      FROM store_cells WHERE column_family = 'dcflist')
GROUP BY row_key, cell_value HAVING removed > 0"""
