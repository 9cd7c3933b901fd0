"""Replay historical data as a stream to backfill tables or simulate a restart."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendline.sources.files import create_scratch_folder
from spendline.sources.topics import Inbox


def compute_split_points(df: DataFrame, order_col: str, num_batches: int) -> list[int]:
    """Return the values that split the range of ``order_col`` into equal-width intervals."""
    lower, upper = (
        value or 0 for value in df.agg(F.min(order_col), F.max(order_col)).first()
    )
    return [
        lower + (upper - lower) * step // num_batches for step in range(1, num_batches)
    ]


def split_at(
    df: DataFrame, order_col: str, split_points: Sequence[int]
) -> Iterator[DataFrame]:
    """Yield consecutive batches with each split point as an inclusive upper bound, then the remaining rows."""
    for split_point in split_points:
        yield df.filter(F.col(order_col) <= split_point)
        df = df.filter(F.col(order_col) > split_point)
    yield df


def replay_split_at(
    df: DataFrame, order_col: str, split_points: Sequence[int]
) -> Iterator[DataFrame]:
    """Write ``df`` to a new inbox in batches ordered by a non-null column, yielding its stream after each batch."""
    spark = df.sparkSession
    inbox = Inbox(spark, create_scratch_folder(spark, "inbox"), df.schema.toDDL())
    for batch_df in split_at(df, order_col, split_points):
        inbox.deliver(batch_df)
        yield inbox.stream()


def replay(df: DataFrame, order_col: str, num_batches: int = 2) -> Iterator[DataFrame]:
    """Run ``replay_split_at`` with evenly spaced split points."""
    return replay_split_at(
        df, order_col, compute_split_points(df, order_col, num_batches)
    )
