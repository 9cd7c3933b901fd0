"""Pack document pieces into training sequences using shortest-pack-first (Krell et al., 2021).

The packing plan is computed from a length histogram, whose size depends on the sequence length rather than the corpus.
Each piece is then assigned a slot in the plan by its rank among pieces of the same length.
"""

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendline.llm.rows import unpack_row, pack_row
from spendline.llm.tokens import ID_TYPE
from spendline.llm.workspace import keep
from spendline.operators.ordering import with_prefix_sums

# The piece lengths in a sequence, in descending order.
Pattern = tuple[int, ...]

_SLOT_COLUMNS = [
    "length",
    "first_rank",
    "end_rank",
    "sequences",
    "first_sequence",
    "first_offset",
]


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> Counter[Pattern]:
    """Return the number of sequences per packing pattern, given a histogram of piece lengths.

    Lengths are assigned in descending order to the emptiest packs, updating packs with the same pattern together.
    New packs are created only when no existing pack has room, and hold as many pieces of that length as fit.
    """
    packs: list[tuple[int, Pattern, int]] = []

    def push_packs(pattern: Pattern, count: int) -> None:
        if pattern and count:
            heapq.heappush(packs, (sum(pattern), pattern, count))

    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and packs and packs[0][0] + length <= capacity:
            _, pattern, count = heapq.heappop(packs)
            num_assigned = min(count, remaining)
            push_packs((*pattern, length), num_assigned)
            push_packs(pattern, count - num_assigned)
            remaining -= num_assigned
        full_packs, remainder = divmod(remaining, capacity // length)
        push_packs((length,) * (capacity // length), full_packs)
        push_packs((length,) * remainder, 1)

    patterns: Counter[Pattern] = Counter()
    for _, pattern, count in packs:
        patterns[pattern] += count
    return patterns


def _generate_slots(patterns: Mapping[Pattern, int]) -> Iterator[tuple[int, ...]]:
    """Yield the rank range and position of each length in each pattern. Each length adds at most three patterns."""
    next_rank: Counter[int] = Counter()
    first_sequence = 0
    for pattern, count in sorted(patterns.items(), reverse=True):
        offset = 0
        for length, repeats in Counter(pattern).items():
            yield length, next_rank[length], next_rank[
                length
            ] + repeats * count, count, first_sequence, offset
            next_rank[length] += repeats * count
            offset += repeats * length
        first_sequence += count


def pack_pieces(pieces: DataFrame, capacity: int, seed: int = 0) -> DataFrame:
    """Add each piece's ``sequence_id`` and its ``offset`` in that sequence. Both are zero-based with no gaps.

    Pieces must have a ``doc_id``, a ``start`` and a ``length`` from 1 to ``capacity``, as produced by
    ``tokenize_into_pieces``. The input is evaluated only once. Pieces of equal length are ranked by a seeded hash, so
    adjacent pieces in a sequence are unrelated and the result is deterministic.

    Duplicate rows are all packed. Their ranks are consecutive, so each pattern assigns ranks to its sequences
    round-robin, which separates duplicates when it has enough sequences. Existing ``sequence_id`` and ``offset``
    columns are overwritten; other columns pass through.
    """
    sort_key = F.shiftrightunsigned(F.xxhash64("doc_id", "start", F.lit(seed)), 2)
    rows = keep(pieces.select(pack_row(), "length", sort_key.alias("lot")), "pieces")
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(rows.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    slot_rows = np.fromiter(
        _generate_slots(shortest_pack_first(histogram, capacity)),
        (np.int64, len(_SLOT_COLUMNS)),
    )
    slots = pieces.sparkSession.createDataFrame(
        pa.table(list(slot_rows.T), _SLOT_COLUMNS)
    )
    block_width = 2**62 // (isqrt(sum(histogram.values())) // 4 + 1)
    ranked = with_prefix_sums(
        rows.withColumn("pieces", F.lit(1)), ["length"], "lot", ["pieces"], block_width
    )
    assigned = ranked.join(F.broadcast(slots), "length").filter(
        "pieces_before >= first_rank AND pieces_before < end_rank"
    )
    return unpack_row(
        assigned,
        {
            "sequence_id": F.expr(
                "first_sequence + (pieces_before - first_rank) % sequences"
            ),
            "offset": F.expr(
                "first_offset + (pieces_before - first_rank) div sequences * length"
            ),
        },
    )


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return one row per sequence with ``ids``, the unpadded ``tokens`` count, and piece ``doc_ids`` and ``offsets``.

    A sequence is padded to ``capacity`` unless its length is a power of two, which can be batched without padding.
    """
    num_tokens = F.col("tokens")
    padded_length = F.when(F.bit_count(num_tokens) == 1, num_tokens).otherwise(capacity)
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    ids = F.rpad(
        concatenated_ids,
        (padded_length * ID_TYPE.itemsize).cast("int"),
        F.lit(pad_id.to_bytes(ID_TYPE.itemsize, "little")),
    )
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"), F.sum("length").alias("tokens"))
        .select("sequence_id", ids, num_tokens, "pieces.doc_id", "pieces.offset")
        .toDF("sequence_id", "ids", "tokens", "doc_ids", "offsets")
    )
