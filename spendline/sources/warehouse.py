"""Versioned Parquet tables, updated by writing new folders and then committing a manifest of the current ones.

Overwriting Parquet in place loses rows if a job fails midway, and breaks concurrent readers. Instead,
each write goes to its own folder, and one small JSON manifest per version lists the folders that
make up every table. A failed job therefore changes nothing, multiple tables and the job's progress
are committed atomically, and readers get snapshot isolation. Nothing is ever deleted.

    <root>/_versions/00000007.json
    <root>/ledger/write=rows0-<id>/lot=0/day=2024-10-14/part-....parquet

Upserts are merge-on-read: they write only a delta, to a folder named ``changes``, which readers merge with the
existing rows. The digit is the folder's compaction tier, which increases each time its rows are compacted.

A warehouse supports only one writer at a time.
"""

import copy
import json
import logging
import re
import uuid
from collections import Counter
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendline.functions.times import day_bin, day_bin_of
from spendline.operators.frames import (
    estimate_partitions_by_count,
    repartition_by_range,
    estimate_partitions,
)
from spendline.sources.files import Folder, escape_glob_path

_log = logging.getLogger(__name__)

# Enough shuffle partitions that days rarely collide. Parallelism is not capped, as Spark splits large ones by size.
# Up to this count, Spark streams a task's rows to the shuffle files. Above it, Spark buffers them in memory first.
_SHUFFLE_SLOTS = 200
_CHUNKS_PER_COMPACTION = 16
_COMPACTED_TIER = 9


@dataclass(frozen=True)
class Table:
    """A table definition, partitioned by the day of its ``time`` column, by a hash of the user ID, or not at all.

    Files are sorted by ``order``. A ``sparse`` table receives only a few rows from each of many tasks.
    For tables that support upserts, ``combine`` maps each value column to the SQL aggregate that merges it.
    The remaining columns form the merge key.
    """

    name: str
    ddl: str
    time: str | None = None
    user_buckets: int = 0
    order: tuple[str, ...] = ()
    sparse: bool = False
    combine: Mapping[str, str] = field(default_factory=dict, compare=False)

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def partition_name(self) -> str:
        return "day" if self.time else "bucket"

    def partition_value(self) -> Column:
        if self.time:
            return day_bin(self.time)
        return (
            F.pmod(F.hash("user_id"), F.lit(self.user_buckets))
            if self.user_buckets
            else F.lit(0)
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns, cast them to their declared types and append the partition column."""
        cast_columns = [
            F.expr(f"CAST(`{column.name}` AS {column.dataType.simpleString()})")
            for column in self.schema
        ]
        return df.select(*cast_columns, self.partition_value()).toDF(
            *self.schema.names, self.partition_name
        )

    def combined(self, df: DataFrame) -> DataFrame:
        """Aggregate ``df``, which must conform to the table, to one row per merge key."""
        merge_keys = [name for name in df.columns if name not in self.combine]
        aggregates = (
            F.expr(sql).cast(self.schema[name].dataType).alias(name)
            for name, sql in self.combine.items()
        )
        return df.groupBy(merge_keys).agg(*aggregates).select(df.columns)

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition values of ``df``: at most one per day bin or bucket."""
        partition_values = df.select(self.partition_value().alias("value")).distinct()
        return {str(row.value) for row in partition_values.collect()}


def days_between(days: Collection[str], from_s: int, to_s: int) -> set[str]:
    """Return the day partitions in ``days`` that overlap the time range ``[from_s, to_s)``."""
    first_day = str(day_bin_of(from_s))
    last_day = str(day_bin_of(to_s - 1))
    return {day for day in days if first_day <= day <= last_day}


def _parse_partition(folder: str) -> str:
    return folder.rpartition("=")[2]


def _is_delta_folder(folder: str) -> bool:
    return "/write=changes" in folder


def _parse_tier(folder: str) -> int:
    match = re.search(r"/write=[a-z]+([0-9])-", folder)
    return int(match[1]) if match else 0


def _get_partition_columns(table: Table, df: DataFrame) -> list[str]:
    """Return the partition columns present in ``df``.

    A missing ``lot`` gets no default, because Spark drops the sort of a write with a constant partition column.
    """
    return [name for name in ("lot", table.partition_name) if name in df.columns]


def _rebalance(table: Table, df: DataFrame) -> DataFrame:
    """Add a rebalance hint, which coalesces small partitions into one file and splits large ones into many.

    Range partitioning would also cluster each user's rows, but it computes the input a second time to sample
    the bounds. It is reserved for large appends, and for tiered and full compaction, which read from files.
    """
    if table.order:
        return df.hint("rebalance", _SHUFFLE_SLOTS, *_get_partition_columns(table, df))
    return df.hint("rebalance") if table.sparse else df


def _repartition_for_write(table: Table, df: DataFrame) -> DataFrame:
    """Range-partition large inputs by the table's sort order to bound each task's sort. Rebalance small inputs.

    A rebalance uses compressed size and cannot split one task's rows for a day, so a task may sort millions of rows.
    Aggregates are sized from their input, since counting them would repeat their shuffle.
    """
    if table.order and (
        num_partitions := (
            estimate_partitions(df)
            if table.combine
            else estimate_partitions_by_count(df)
        )
    ):
        return repartition_by_range(
            df, *_get_partition_columns(table, df), *table.order, ranges=num_partitions
        )
    return _rebalance(table, df)


class Snapshot:
    """A view of all warehouse tables at one version, with the job ``progress`` committed in that version."""

    def __init__(
        self,
        warehouse: "Warehouse",
        version: int,
        folders: dict[str, list[str]],
        progress: dict,
    ):
        self.warehouse = warehouse
        self.version = version
        self.folders = folders
        self.progress = progress

    def folders_of(self, table: Table) -> list[str]:
        return self.folders.get(table.name, [])

    def partitions(self, table: Table) -> set[str]:
        return set(map(_parse_partition, self.folders_of(table)))

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table, or only the given partitions. A table that was never written reads as empty."""
        folders = self.folders_of(table)
        return self._current(
            table,
            [
                f
                for f in folders
                if partitions is None or _parse_partition(f) in partitions
            ],
        )

    def read_between(self, table: Table, from_s: int, to_s: int) -> DataFrame:
        """Read rows with ``from_s <= time < to_s``. Other day partitions are pruned before file listing."""
        df = self.read(table, days_between(self.partitions(table), from_s, to_s))
        return df.filter((F.col(table.time) >= from_s) & (F.col(table.time) < to_s))

    def read_added(self, table: Table, since: "Snapshot") -> DataFrame:
        """Incrementally read the rows appended or upserted after ``since``, without scanning older data."""
        folders = self.folders_of(table)
        previous_folders = set(since.folders_of(table))
        if not previous_folders.issubset(folders):
            raise ValueError(
                f"rows of {table.name} were replaced after version {since.version}"
            )
        return self._current(table, [f for f in folders if f not in previous_folders])

    def _current(self, table: Table, folders: list[str]) -> DataFrame:
        """Read ``folders`` and merge deltas. Only partitions with a delta and another folder are shuffled."""
        folder_counts = Counter(map(_parse_partition, folders))
        unmerged = {
            _parse_partition(f)
            for f in folders
            if _is_delta_folder(f) and folder_counts[_parse_partition(f)] > 1
        }
        df = self._scan(
            table, [f for f in folders if _parse_partition(f) not in unmerged]
        )
        if not unmerged:
            return df
        return df.unionByName(
            table.combined(
                self._scan(
                    table, [f for f in folders if _parse_partition(f) in unmerged]
                )
            )
        )

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        spark = self.warehouse.spark
        root = self.warehouse.root.path
        ddl = f"{table.ddl}, {'day date' if table.time else 'bucket int'}"
        if not folders:
            return spark.createDataFrame([], ddl).limit(0)
        reader = spark.read.schema(f"{ddl}, write string, lot string").option(
            "basePath", f"{root}/{table.name}"
        )
        return reader.parquet(
            *(escape_glob_path(f"{root}/{folder}") for folder in folders)
        ).drop("write", "lot")


class WarehouseTransaction(Snapshot):
    """The uncommitted next version of a warehouse. It reads its own writes, which others see only after commit."""

    def __init__(self, base: Snapshot):
        super().__init__(
            base.warehouse,
            base.version + 1,
            dict(base.folders),
            copy.deepcopy(base.progress),
        )
        self._base = base

    def changed_partitions(self, table: Table) -> set[str]:
        """Return the partitions in which this transaction added or removed a folder."""
        return set(
            map(
                _parse_partition,
                set(self.folders_of(table)) ^ set(self._base.folders_of(table)),
            )
        )

    def append(self, table: Table, df: DataFrame, lot: str | None = None) -> DataFrame:
        """Append ``df`` and return a scan of the written rows. ``lot`` names an extra column to partition files by."""
        df = (
            table.conform(df).withColumn("lot", F.col(lot))
            if lot
            else table.conform(df)
        )
        return self._scan(
            table, self._write(table, _repartition_for_write(table, df), "rows", 0)
        )

    def replace(
        self, table: Table, df: DataFrame, partitions: Collection[str] | None = None
    ) -> None:
        """Overwrite the whole table, or only the given partitions, with ``df``."""
        self.clear(table, partitions)
        self.append(table, df)

    def clear(self, table: Table, partitions: Collection[str] | None = None) -> None:
        retained_folders = [
            f
            for f in self.folders_of(table)
            if partitions is not None and _parse_partition(f) not in partitions
        ]
        self.folders[table.name] = retained_folders

    def discard(
        self, table: Table, condition: Column, partitions: Collection[str] | None = None
    ) -> None:
        """Delete rows matching ``condition`` from all or the given partitions, rewriting only those affected."""
        affected_partitions = table.partitions_of(
            self.read(table, partitions).filter(condition)
        )
        if affected_partitions:
            self.replace(
                table,
                self.read(table, affected_partitions).filter(
                    ~condition.eqNullSafe(True)
                ),
                affected_partitions,
            )

    def upsert(self, table: Table, changes: DataFrame, clustered: bool = False) -> None:
        """Upsert ``changes`` by merge key. They are computed once, and no existing rows are read or rewritten.

        Set ``clustered`` to skip the shuffle when the changes have one row per key and few table partitions per task.
        """
        df = table.conform(changes)
        self._write(
            table,
            df if clustered else _rebalance(table, table.combined(df)),
            "changes",
            0,
        )

    def fold(self, table: Table) -> None:
        """Run tiered compaction: when a partition has enough folders in a tier, merge them into one in the next tier.

        For a frequently written table, this keeps both the folder count and the write amplification
        logarithmic in the number of writes.
        """
        for tier in range(_COMPACTED_TIER - 1):
            folders = [
                folder
                for folder in self.folders_of(table)
                if _parse_tier(folder) == tier
            ]
            folder_counts = Counter(map(_parse_partition, folders))
            to_compact = [
                folder
                for folder in folders
                if folder_counts[_parse_partition(folder)] >= _CHUNKS_PER_COMPACTION
            ]
            self._rewrite(
                table,
                to_compact,
                "changes" if any(map(_is_delta_folder, to_compact)) else "rows",
                tier + 1,
            )

    def compact(self, table: Table) -> list[str]:
        """Compact each partition with multiple folders or unclustered files to one folder. Return those partitions."""
        folders = self.folders_of(table)
        root = self.warehouse.root
        folder_counts = Counter(map(_parse_partition, folders))
        fragmented = {
            _parse_partition(folder)
            for folder in folders
            if folder_counts[_parse_partition(folder)] > 1
            or (_parse_tier(folder) == 0 and root.files_and_bytes(folder)[0] > 1)
        }
        self._rewrite(
            table,
            [f for f in folders if _parse_partition(f) in fragmented],
            "rows",
            _COMPACTED_TIER,
        )
        return sorted(fragmented)

    def _rewrite(self, table: Table, folders: list[str], kind: str, tier: int) -> None:
        """Rewrite ``folders`` as files of the advisory partition size, range-partitioned by the table's sort order."""
        if not folders:
            return
        spark = self.warehouse.spark
        replaced_folders = set(folders)
        advisory_size = spark.conf.get(
            "spark.sql.adaptive.advisoryPartitionSizeInBytes"
        )
        target_file_bytes = (
            spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
                advisory_size
            )
        )
        num_files = (
            sum(self.warehouse.root.files_and_bytes(folder)[1] for folder in folders)
            // target_file_bytes
            + 1
        )
        df = repartition_by_range(
            self._current(table, folders),
            table.partition_name,
            *table.order,
            ranges=num_files,
        )
        self.folders[table.name] = [
            folder
            for folder in self.folders_of(table)
            if folder not in replaced_folders
        ]
        self._write(table, df, kind, tier)

    def _write(self, table: Table, df: DataFrame, kind: str, tier: int) -> list[str]:
        root = self.warehouse.root
        write_dir = f"{table.name}/write={kind}{tier}-{uuid.uuid4().hex}"
        partition_columns = _get_partition_columns(table, df)
        target_dir = write_dir if "lot" in partition_columns else f"{write_dir}/lot=0"
        sorted_df = df.sortWithinPartitions(*partition_columns, *table.order)
        sorted_df.write.parquet(
            f"{root.path}/{target_dir}", partitionBy=partition_columns
        )
        lot_dirs = [f"{write_dir}/{lot}" for lot in root.names_in(write_dir, "lot=.*")]
        new_folders = [
            f"{lot}/{folder}"
            for lot in lot_dirs
            for folder in root.names_in(lot, f"{table.partition_name}=.*")
        ]
        if new_folders:
            self.folders[table.name] = self.folders_of(table) + new_folders
        return new_folders


class Warehouse:
    """A set of versioned tables under one root folder, which need not exist yet."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)
        self._known_version = 0

    def snapshot(self) -> Snapshot:
        version = self._latest_version()
        return Snapshot(self, version, **self._contents(version))

    @contextmanager
    def change(self) -> Iterator[WarehouseTransaction]:
        """Open a transaction. It commits a new version if the block succeeds and made any changes."""
        base = self.snapshot()
        txn = WarehouseTransaction(base)
        yield txn
        folders = {
            name: table_folders
            for name, table_folders in txn.folders.items()
            if table_folders
        }
        if (folders, txn.progress) != (base.folders, base.progress):
            manifest = json.dumps(
                {"folders": folders, "progress": txn.progress}, indent=1
            )
            self.root.publish_text(_version_file(txn.version), manifest)
            changed_tables = sorted(
                name
                for name in folders | base.folders
                if folders.get(name) != base.folders.get(name)
            )
            _log.info(
                "published version %d of %s, changing %s",
                txn.version,
                self.root.path,
                changed_tables,
            )

    def superseded_folders(self, keep_versions: int = 1) -> list[str]:
        """List folders referenced only by versions older than the latest ``keep_versions``, for retention cleanup."""
        if keep_versions < 1:
            raise ValueError("the newest version is always kept")
        latest = self._latest_version()
        expired, retained = set(), set()
        for version in range(1, latest + 1):
            (retained if version > latest - keep_versions else expired).update(
                *self._contents(version)["folders"].values()
            )
        return [
            f"{self.root.path}/{folder}"
            for folder in sorted(expired - retained)
            if self.root.exists(folder)
        ]

    def _contents(self, version: int) -> dict:
        return (
            json.loads(self.root.read_text(_version_file(version)))
            if version
            else {"folders": {}, "progress": {}}
        )

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""
        version, step = self._known_version, 1
        while step:
            if self.root.exists(_version_file(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        self._known_version = version
        return version


def _version_file(version: int) -> str:
    return f"_versions/{version:08d}.json"
