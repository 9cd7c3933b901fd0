"""Spark session setup for the CLI. The library itself works with any session."""

from pyspark.sql import SparkSession

_STARTUP_SETTINGS = {
    # Recording a Python call site for every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_DEFAULT_SETTINGS = {
    # Split join partitions skewed by hot user keys, even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join over a sort-merge join when shuffle partitions are small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Use RocksDB to keep the state for all users' open hourly windows off the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def open_session(app_name: str, settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session on the master set by ``spark-submit``. Cluster settings override the defaults."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=_STARTUP_SETTINGS | (settings or {}))
        .getOrCreate()
    )
    spark_conf = spark.sparkContext.getConf()
    for key, value in _DEFAULT_SETTINGS.items():
        spark.conf.set(key, spark_conf.get(key, value))
    return spark
