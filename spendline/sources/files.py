"""Helpers for small metadata files and scratch folders on any Hadoop-compatible file system."""

import json
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


class Folder:
    """A folder accessed through the Hadoop FileSystem API. Names are paths relative to the folder."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        raw_path = self._hadoop_path(str(path))
        self._fs = raw_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._fs.makeQualified(raw_path).toString()

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def create(self) -> None:
        self._fs.mkdirs(self._at("."))

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._at(name))

    def names_in(self, name: str, pattern: str) -> list[str]:
        """Return the sorted entry names in an existing subfolder that fully match the regex ``pattern``."""
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._at(name))
        )
        return sorted(
            entry_name for entry_name in names if re.fullmatch(pattern, entry_name)
        )

    def files_and_bytes(self, name: str) -> tuple[int, int]:
        summary = self._fs.getContentSummary(self._at(name))
        return summary.getFileCount(), summary.getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically by writing to a temporary name and renaming it."""
        temp_name = f"{name}.{uuid.uuid4().hex}.pending"
        stream = self._fs.create(self._at(temp_name), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        self.publish(temp_name, name)

    def publish(self, temp_name: str, name: str) -> None:
        """Rename a temporary file or folder to its final name, which must not exist yet."""
        if self.exists(name) or not self._fs.rename(
            self._at(temp_name), self._at(name)
        ):
            raise FileExistsError(f"{self.path}/{name} was published by another writer")

    def new_scratch(self, purpose: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        name = f"spendline-{purpose}-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._at(name))
        self._fs.deleteOnExit(self._at(name))
        return f"{self.path}/{name}"


class VersionedFolder:
    """Versioned output of a recurring job, stored as ``<prefix>-<n>`` subfolders that include the job's progress.

    Each version is written to a temporary folder and renamed, so its files and progress are committed atomically.
    """

    def __init__(self, spark: SparkSession, path: str, prefix: str):
        self._folder = Folder(spark, path)
        self._prefix = prefix

    def _last_name(self) -> str | None:
        names = (
            self._folder.names_in(".", rf"{self._prefix}-[0-9]{{8}}")
            if self._folder.exists(".")
            else []
        )
        return names[-1] if names else None

    def last(self) -> str | None:
        """Return the path of the latest version, or None if there is none."""
        return (name := self._last_name()) and f"{self._folder.path}/{name}"

    @contextmanager
    def add(self) -> Iterator[tuple[str, dict]]:
        """Yield an output path and the latest version's progress to update. Commit both if the block succeeds."""
        latest = self._last_name()
        temp_name = f"_pending-{uuid.uuid4().hex}"
        has_progress = latest and self._folder.exists(f"{latest}/_progress.json")
        progress = (
            json.loads(self._folder.read_text(f"{latest}/_progress.json"))
            if has_progress
            else {}
        )
        yield f"{self._folder.path}/{temp_name}", progress
        self._folder.publish_text(f"{temp_name}/_progress.json", json.dumps(progress))
        self._folder.publish(
            temp_name, f"{self._prefix}-{int(latest[-8:]) + 1 if latest else 1:08d}"
        )


@cache
def _get_local_scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="spendline-")


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under ``spark.checkpoint.dir``, which every executor can reach and none takes with it."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = _get_local_scratch_dir()
    return Folder(spark, shared_dir).new_scratch(purpose)


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield the path of a new scratch folder and delete it when the block exits."""
    folder = Folder(spark, create_scratch_folder(spark, purpose))
    try:
        yield folder.path
    finally:
        folder._fs.delete(folder._at("."), True)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to shared scratch space and read it back, so that every later action sees the same rows."""
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, purpose)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(escape_glob_path(path))
