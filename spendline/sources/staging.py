"""CSV staging: the intermediate format between draining the queue and aggregating."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendline.functions.csv_text import parse_csv_line
from spendline.functions.numbers import parse_amount, parse_integer, quotient
from spendline.operators.frames import with_fields
from spendline.operators.ledger import INCOMPLETE_CONDITION, TRANSACTION_COLUMNS
from spendline.operators.messages import WIRE_FIELDS, WIRE_SCHEMA
from spendline.sources.files import VersionedFolder, escape_glob_path

# Quote only where needed, escape quotes by doubling them, and preserve whitespace.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# A quoted ID may contain a line break, so staged files are not splittable and must be small enough for one task.
_ROWS_PER_FILE = 2_000_000
# A header and its path take about 300 bytes, so this caps the broadcast at about 30 MB.
_MAX_BROADCAST_HEADERS = 100_000
_LINES_PER_CHUNK = 100_000


def get_staging_versions(spark: SparkSession, staging_dir: str) -> VersionedFolder:
    """Return the ``staged-<n>`` versions. Only the latest is read; a failed write leaves the previous one current."""
    return VersionedFolder(spark, staging_dir, "staged")


def write_csv_files(transactions: DataFrame, folder: str) -> None:
    wire_df = transactions.select(
        F.col("epoch_s").alias("timestamp"), "user_id", "spend"
    )
    wire_df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE).csv(folder)


def read_staging(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Read transactions from a staging folder written by this library or an external program."""
    latest_path = get_staging_versions(spark, staging_dir).last()
    if not latest_path:
        return read_csv_files(spark, staging_dir)
    wire_df = (
        spark.read.schema(WIRE_SCHEMA)
        .options(**_CSV_OPTIONS, multiLine=True)
        .csv(escape_glob_path(latest_path))
    )
    return wire_df.selectExpr(
        "bigint(NULL) AS file_id",
        "bigint(NULL) AS batch_id",
        "user_id",
        "timestamp AS epoch_s",
        "spend",
    )


def read_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read CSV files with one record per line, using each file's own header and dropping malformed lines.

    A header must contain ``timestamp``, ``user_id`` and ``spend`` exactly once each, in any order, or the file
    is skipped. ``batch_id`` and ``file_id`` are parsed from ``batch_id=<n>/file_id=<n>`` path segments and
    are null if those are absent.
    """
    return (
        _read_classified_lines(spark, folder)
        .filter("outcome = 'kept'")
        .select("file_id", "batch_id", *TRANSACTION_COLUMNS)
    )


def count_csv_line_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Count ``lines`` per file ``path`` and outcome: kept by ``read_csv_files``, or the reason they are dropped."""
    counts = (
        _read_classified_lines(spark, folder)
        .groupBy("path", "batch_id", "file_id", "outcome")
        .count()
    )
    # Exclude the header, which is classified like any other line and always gets one of these two outcomes.
    header_count = F.col("outcome").isin("unusable_header", "bad_value").cast("int")
    return (
        counts.withColumn("lines", F.col("count") - header_count)
        .filter("lines > 0")
        .drop("count")
    )


def _read_classified_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return every line with its parsed values and validation ``outcome``.

    Spark's CSV source would apply one header to all files, so the files are read as text, which also
    keeps large files splittable.
    """
    text_df = spark.read.text(
        escape_glob_path(folder), lineSep="\n", recursiveFileLookup=True
    )
    lines = text_df.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.regexp_replace("value", r"\r\z", "").alias("line"),
    )
    headers = _parse_headers(lines)
    if len(text_df._jdf.inputFiles()) <= _MAX_BROADCAST_HEADERS:
        headers = F.broadcast(headers)
    records = with_fields(
        lines, F.struct(parse_csv_line(F.col("line")).alias("fields"))
    ).join(headers, "path")
    timestamp, user_id, spend = (
        F.get("fields", F.col(f"{name}_at")) for name in WIRE_FIELDS
    )
    parsed_values = F.struct(
        F.nullif(user_id, F.lit("")).alias("user_id"),
        parse_integer(timestamp).alias("epoch_s"),
        parse_amount(spend).alias("spend"),
    )
    outcome = F.expr(f"""CASE WHEN usable IS NOT TRUE THEN 'unusable_header'
                WHEN fields IS NULL THEN 'bad_quoting'
                WHEN size(fields) != width THEN 'wrong_width'
                WHEN {INCOMPLETE_CONDITION} THEN 'bad_value'
                ELSE 'kept' END""")
    return with_fields(records, parsed_values).withColumn("outcome", outcome)


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Parse each file's header into a ``usable`` flag, a column count and the index of each wire field.

    Lines that cannot be a header are aggregated into one row per file, so finding the first line needs no sort.
    """
    first_lines = (
        lines.filter("split_start = 0")
        .withColumn("read_order", F.monotonically_increasing_id())
        .groupBy(
            "path",
            F.when(F.col("line").contains("timestamp"), F.col("line")).alias("line"),
        )
        .agg(F.min("read_order").alias("read_order"))
        .groupBy("path")
        .agg(F.min_by("line", "read_order").alias("line"))
    )
    headers = with_fields(
        first_lines, F.struct(parse_csv_line(F.col("line")).alias("names"))
    )
    valid_header_sql = " AND ".join(
        f"size(array_remove(names, '{name}')) = size(names) - 1" for name in WIRE_FIELDS
    )
    return headers.selectExpr(
        "path",
        f"{valid_header_sql} AS usable",
        "size(names) AS width",
        *(
            f"int(array_position(names, '{name}')) - 1 AS {name}_at"
            for name in WIRE_FIELDS
        ),
        "try_cast(regexp_extract(path, '.*/batch_id=(-?[0-9]+)/') AS bigint) AS batch_id",
        "try_cast(regexp_extract(path, '.*/file_id=(-?[0-9]+)/') AS bigint) AS file_id",
    )


def restore_csv_files(archived_lines: DataFrame, folder: str) -> None:
    """Restore CSV files into a new folder from archived ``(file_id, line_no, batch_id, line_text)`` rows.

    Large files are split into chunks that can be written in parallel, each starting with the file's header.
    Readers strip one byte order mark (BOM), so a header's leading BOM is doubled to preserve it.
    """
    chunk_keys = ["batch_id", "file_id", "piece"]
    data_lines = archived_lines.filter("line_no > 1").withColumn(
        "piece", quotient("line_no", _LINES_PER_CHUNK)
    )
    escaped_header = F.regexp_replace("line_text", r"\A\uFEFF", "$0$0").alias(
        "line_text"
    )
    headers = archived_lines.filter("line_no = 1").select("file_id", escaped_header)
    chunk_headers = (
        data_lines.select(chunk_keys)
        .distinct()
        .join(headers, "file_id", "left")
        .fillna("")
        .withColumn("line_no", F.lit(1))
    )
    (
        data_lines.unionByName(chunk_headers)
        .repartition(*chunk_keys)
        .sortWithinPartitions(*chunk_keys, "line_no")
        .select(*chunk_keys, "line_text")
        .write.partitionBy(chunk_keys)
        .text(folder, lineSep="\r\n")
    )
