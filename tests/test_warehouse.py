from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from spendline.functions.numbers import LONG_MAX, LONG_MIN
from spendline.functions.times import DAY
from spendline.sources.files import create_scratch_folder
from spendline.sources.warehouse import Table, Warehouse
from tests.support import T0, to_multiset, make_df, settings

COUNTS_TABLE = Table(
    "counts",
    "user_id string, at_s bigint, events bigint",
    time="at_s",
    order=("user_id", "at_s"),
    combine={"events": "sum(events)"},
)


def add(warehouse, *rows):
    with warehouse.change() as txn:
        txn.append(COUNTS_TABLE, make_df(warehouse.spark, list(rows), COUNTS_TABLE.ddl))


def collect_counts(snapshot):
    return to_multiset(snapshot.read(COUNTS_TABLE).drop("day"))


def test_unwritten_table_is_empty(warehouse):
    df = warehouse.snapshot().read(COUNTS_TABLE)
    assert (df.columns, df.count()) == (["user_id", "at_s", "events", "day"], 0)


def test_readers_have_snapshot_isolation(spark, warehouse):
    add(warehouse, ("u1", T0, 1))
    first_snapshot = warehouse.snapshot()
    with warehouse.change() as txn:
        txn.replace(COUNTS_TABLE, make_df(spark, [("u2", T0, 2)], COUNTS_TABLE.ddl))
        assert collect_counts(warehouse.snapshot()) == to_multiset([("u1", T0, 1)])
    assert collect_counts(first_snapshot) == to_multiset([("u1", T0, 1)])
    assert collect_counts(warehouse.snapshot()) == to_multiset([("u2", T0, 2)])


def test_conflicting_commit_fails_without_overwriting_first_commit(warehouse):
    with pytest.raises(FileExistsError), warehouse.change() as txn:
        add(warehouse, ("first", T0, 1))
        txn.progress["second"] = True
    assert collect_counts(warehouse.snapshot()) == to_multiset([("first", T0, 1)])


def test_snapshot_resolves_latest_version(spark, warehouse):
    for count in range(1, 20):
        with warehouse.change() as txn:
            txn.progress["count"] = count
        assert Warehouse(spark, warehouse.root.path).snapshot().progress == {
            "count": count
        }


def test_root_path_with_glob_characters_is_readable(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "tables[1]{a,b}*"))
    add(warehouse, ("u1", T0, 1))
    assert collect_counts(warehouse.snapshot()) == to_multiset([("u1", T0, 1)])


def test_upsert_defers_file_rewrites_until_compaction(spark, warehouse):
    add(warehouse, ("u1", T0, 1), ("u1", T0 + DAY, 1), ("u2", T0 + DAY, 1))
    first_partition, second_partition = warehouse.snapshot().folders_of(COUNTS_TABLE)
    with warehouse.change() as txn:
        changes = [
            ("u1", T0 + DAY, 5),
            ("u3", T0 + 2 * DAY, 3),
            ("u3", T0 + 2 * DAY, 4),
        ]
        txn.upsert(COUNTS_TABLE, make_df(spark, changes, COUNTS_TABLE.ddl))
    expected = to_multiset(
        [
            ("u1", T0, 1),
            ("u1", T0 + DAY, 6),
            ("u2", T0 + DAY, 1),
            ("u3", T0 + 2 * DAY, 7),
        ]
    )
    assert (collect_counts(warehouse.snapshot()), warehouse.superseded_folders()) == (
        expected,
        [],
    )

    with warehouse.change() as txn:
        assert txn.compact(COUNTS_TABLE) == ["2024-01-02"]
    assert collect_counts(warehouse.snapshot()) == expected
    assert first_partition in warehouse.snapshot().folders_of(COUNTS_TABLE)
    assert f"{warehouse.root.path}/{second_partition}" in warehouse.superseded_folders()
    assert warehouse.superseded_folders(keep_versions=2) == []


def test_compaction_clusters_by_user_and_splits_skewed_user_across_files(
    spark, warehouse
):
    user_id_expr = (
        "IF(id % 3 = 0, 'u500', concat('u', pmod(hash(id), 1000))) AS user_id"
    )
    df = spark.range(0, 200_000, numPartitions=16).selectExpr(
        user_id_expr, f"{T0} + id % {DAY} AS at_s", "id AS events"
    )
    with settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "150k"}
    ), warehouse.change() as txn:
        txn.append(COUNTS_TABLE, df)
        txn.compact(COUNTS_TABLE)
    grouped_by_file = (
        warehouse.snapshot()
        .read(COUNTS_TABLE)
        .withColumn("file", F.input_file_name())
        .groupBy("file")
    )
    user_ranges = grouped_by_file.agg(F.min("user_id"), F.max("user_id")).collect()
    files_per_user = {
        f"u{n}": sum(
            min_user <= f"u{n}" <= max_user for _, min_user, max_user in user_ranges
        )
        for n in range(1_000)
    }
    assert files_per_user.pop("u500") > 3
    assert max(files_per_user.values()) <= 2


def test_out_of_range_timestamps_share_two_partitions_and_remain_queryable(warehouse):
    timestamps = [LONG_MIN, -5 * DAY, -1, T0, T0 * 1000, (T0 + DAY) * 1000, LONG_MAX]
    add(warehouse, *(("u1", at_s, 1) for at_s in timestamps))
    snapshot = warehouse.snapshot()
    assert len(snapshot.folders_of(COUNTS_TABLE)) == 3
    for from_s, to_s in [
        (LONG_MIN, LONG_MAX),
        (-DAY, T0),
        (T0, T0 + 1),
        (T0 * 999, T0 * 1000 + 1),
        (T0, -1),
    ]:
        result_df = snapshot.read_between(COUNTS_TABLE, from_s, to_s)
        assert to_multiset(result_df, "at_s") == to_multiset(
            [(at_s,) for at_s in timestamps if from_s <= at_s < to_s]
        )


def test_append_writes_one_file_for_small_partition_and_many_for_large(
    spark, warehouse
):
    skewed_time_expr = f"IF(id % 1000 = 0, {T0 + DAY}, {T0})"
    df = spark.range(0, 200_000, numPartitions=16).selectExpr(
        "'u1' AS user_id", f"{skewed_time_expr} AS at_s", "id AS events"
    )
    with settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}
    ), warehouse.change() as txn:
        written_df = txn.append(COUNTS_TABLE, df)
    files_per_partition = Counter(
        path.split("/")[-2] for path in written_df.inputFiles()
    )
    assert files_per_partition["day=2024-01-01"] >= 8
    assert files_per_partition["day=2024-01-02"] == 1
    assert written_df.count() == 200_000


def test_sparse_table_append_coalesces_to_single_file(spark, warehouse):
    with warehouse.change() as txn:
        written_df = txn.append(
            Table("rare", "id bigint", sparse=True),
            spark.range(0, 40, numPartitions=40),
        )
    assert (written_df.count(), len(written_df.inputFiles())) == (40, 1)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(sparkContext=spark_context, conf={}), "test"
        )
