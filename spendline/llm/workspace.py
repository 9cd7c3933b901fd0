"""Cluster utilities for the corpus operators: shared scratch tables and shipping this library to Python workers."""

import io
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from importlib import resources
from importlib.resources.abc import Traversable
from itertools import count
from threading import Lock
from weakref import WeakSet

from py4j.protocol import Py4JJavaError
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from spendline.sources.files import (
    Folder,
    escape_glob_path,
    create_scratch_folder,
    temporary_folder,
)

CheckpointFn = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_configured_contexts: WeakSet[SparkContext] = WeakSet()
_configure_lock = Lock()


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(escape_glob_path(path))


def keep(df: DataFrame, purpose: str) -> DataFrame:
    """Cut the lineage with a table under ``spark.checkpoint.dir`` that lasts as long as the application.

    No lost executor takes it along, so the shuffle files behind it are released at once.
    """
    return _write_and_read(
        df, f"{create_scratch_folder(df.sparkSession, purpose)}/rows"
    )


@contextmanager
def working_tables(spark: SparkSession, purpose: str) -> Iterator[CheckpointFn]:
    """Yield a checkpoint function like ``keep`` for intermediate tables, which are deleted when the block exits."""
    table_ids = count()
    with temporary_folder(spark, purpose) as folder:
        yield lambda df: _write_and_read(df, f"{folder}/{next(table_ids)}")
    _trim_native_heap(spark)


def _trim_native_heap(spark: SparkSession) -> None:
    """Run the equivalent of ``jcmd System.trim_native_heap``, if the JVM supports it.

    After planning many queries, the C allocator retains hundreds of megabytes of freed memory that count against
    the container's memory limit.
    """
    jvm = spark._jvm
    new_array = spark.sparkContext._gateway.new_array
    arguments = new_array(jvm.Object, 4)
    arguments[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments[1] = "systemTrimNativeHeap"
    methods = jvm.Class.forName("javax.management.MBeanServer").getMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    with suppress(Py4JJavaError):
        invoke_method.invoke(
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(),
            arguments,
        )


def _iter_modules(package: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in package.iterdir():
        if entry.is_dir():
            yield from _iter_modules(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()


def _zip_library() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path, source in _iter_modules(resources.files("spendline"), "spendline"):
            archive.writestr(path, source)
    return buffer.getvalue()


def configure_workers(spark: SparkSession) -> None:
    """Ship this library to the Python workers, which may not have it installed, and limit the Arrow batch size.

    Several copies of each text batch are held outside the executor's heap. An existing session limit is preserved.
    """
    spark.conf.set(
        _ARROW_BATCH_BYTES_CONF, spark.conf.get(_ARROW_BATCH_BYTES_CONF, "4000k")
    )
    with _configure_lock:
        if spark.sparkContext not in _configured_contexts:
            folder = Folder(spark, create_scratch_folder(spark, "code"))
            folder.publish_bytes("spendline-workers.zip", _zip_library())
            spark.sparkContext.addPyFile(f"{folder.path}/spendline-workers.zip")
            _configured_contexts.add(spark.sparkContext)
