"""File-backed topics and subscription queues."""

import hashlib
import uuid
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendline.operators.messages import WIRE_SCHEMA
from spendline.sources.files import Folder, escape_glob_path
from spendline.sources.inputs import SCHEMAS

QUEUE_SCHEMA = f"subscription_id string, {SCHEMAS['topic_messages']}"

_QUEUE_NAME_LENGTH = 24


class Inbox:
    """A landing folder that serves as a streaming file source. Each write is published atomically."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
    ):
        self._spark = spark
        self._schema = schema
        self._format = file_format
        self._folder = Folder(spark, path)
        self._source = escape_glob_path(self._folder.path)

    def deliver(self, df: DataFrame) -> None:
        name = f"delivery-{uuid.uuid4().hex}"
        df.write.save(f"{self._folder.path}/_{name}", self._format)
        self._folder.publish(f"_{name}", name)

    def read(self) -> DataFrame:
        return self._spark.read.load(
            self._source, self._format, self._schema, recursiveFileLookup=True
        )

    def stream(self, max_bytes: int | None = None) -> DataFrame:
        """Read the folder as a stream. ``max_bytes`` splits a backlog into micro-batches of about that size.

        A limit can split one write across micro-batches, so omit it for streams that need rows in arrival order.
        """
        self._folder.create()
        reader = (
            self._spark.readStream.option("maxBytesPerTrigger", max_bytes)
            if max_bytes
            else self._spark.readStream
        )
        return reader.load(
            self._source, self._format, self._schema, recursiveFileLookup=True
        )


def lines_inbox(spark: SparkSession, path: str) -> Inbox:
    """Return an inbox of UTF-8 text files with one JSON ``payload`` per line."""
    return Inbox(spark, path, "payload string", "text")


def topic_inbox(spark: SparkSession, topics_dir: str, topic: str) -> Inbox:
    return lines_inbox(spark, f"{topics_dir}/topic={quote(topic, safe='')}")


def to_message_log(lines: DataFrame, topic: str) -> DataFrame:
    """Convert batch or streaming ``lines_inbox`` rows to a message log. Publish time is the file modification time."""
    modified_at = F.col("_metadata.file_modification_time")
    return lines.select(
        F.unix_micros(modified_at).alias("seq"),
        F.lit(topic).alias("topic"),
        F.unix_seconds(modified_at).alias("published_s"),
        F.col("payload").cast("binary"),
    )


def read_published(spark: SparkSession, topics_dir: str, topic: str) -> DataFrame:
    """Read a topic's messages with both the raw payload and the parsed transaction fields."""
    lines = topic_inbox(spark, topics_dir, topic).read()
    parsed = lines.select(
        F.lit(topic).alias("topic"),
        "payload",
        F.from_json("payload", WIRE_SCHEMA).alias("wire"),
    )
    return parsed.selectExpr(
        "topic", "payload", "wire.user_id", "wire.timestamp AS epoch_s", "wire.spend"
    )


def queue_name(subscription_id: str) -> str:
    """Return a subscription's folder name. IDs are hashed, as they may be empty, very long or differ only in case."""
    return f"queue={hashlib.sha256(subscription_id.encode()).hexdigest()[:_QUEUE_NAME_LENGTH]}"


def write_queues(routed_messages: DataFrame, queues_dir: str) -> None:
    """Write routed messages to a new folder, partitioned by subscription. Large partitions span multiple files."""
    queues_df = routed_messages.withColumn(
        "queue", F.substring(F.sha2("subscription_id", 256), 1, _QUEUE_NAME_LENGTH)
    )
    queues_df.sortWithinPartitions("queue", "seq").write.partitionBy("queue").parquet(
        queues_dir
    )


def read_queues(spark: SparkSession, queues_dir: str) -> DataFrame:
    return (
        spark.read.schema(f"{QUEUE_SCHEMA}, queue string")
        .parquet(escape_glob_path(queues_dir))
        .drop("queue")
    )
