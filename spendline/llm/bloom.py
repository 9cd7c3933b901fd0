"""A blocked Bloom filter, built with Spark and probed on the executors.

Each key sets one bit in each of the eight 32-bit words of a single block, so a probe touches one cache line. The top
24 bits of the key's 64-bit hash select the block, and the remaining 40 select the bit positions.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendline.llm.workspace import configure_workers

MAX_FILTER_BYTES = 128 << 20

_WORDS_PER_BLOCK = 8
_BLOCK_BYTES = 4 * _WORDS_PER_BLOCK
_BLOCK_SHIFT = 5 * _WORDS_PER_BLOCK
_KEYS_PER_BLOCK = 16


@dataclass(frozen=True)
class BloomFilter:
    blocks: np.ndarray

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership. False positives are possible, but false negatives are not."""
        hashes = hashes.view(np.uint64)
        words = self.blocks[
            (hashes >> np.uint64(_BLOCK_SHIFT)) % np.uint64(len(self.blocks))
        ]
        bit_positions = (
            hashes[:, None] >> np.arange(0, _BLOCK_SHIFT, 5, dtype=np.uint64)
        ) & np.uint64(31)
        return ((words >> bit_positions) & np.uint64(1)).all(axis=1)


def build_bloom_filter(
    keys: DataFrame, key_hash: Column, key_count: int, max_bytes: int
) -> BloomFilter:
    """Build a Bloom filter with 16 bits per key, giving a false positive rate of about 1 in 800.

    Its size is capped at ``max_bytes``, beyond which more keys raise that rate. Only the blocks are collected.
    """
    block_count = max(
        1,
        min(
            -(-key_count // _KEYS_PER_BLOCK),
            max_bytes // _BLOCK_BYTES,
            1 << (64 - _BLOCK_SHIFT),
        ),
    )
    populated_blocks = (
        keys.select(key_hash.alias("hash"))
        .groupBy(
            (F.shiftrightunsigned("hash", _BLOCK_SHIFT) % block_count).alias("block")
        )
        .agg(
            *(
                F.expr(f"bit_or(shiftleft(1, int(shiftright(hash, {5 * word}) & 31)))")
                for word in range(_WORDS_PER_BLOCK)
            )
        )
        .toArrow()
    )
    blocks = np.zeros((block_count, _WORDS_PER_BLOCK), np.uint32)
    for word, column in enumerate(populated_blocks.columns[1:]):
        blocks[populated_blocks["block"].to_numpy(), word] = column.to_numpy().view(
            np.uint32
        )
    return BloomFilter(blocks)


def build_bloom_predicate(
    keys: DataFrame, *columns: str, max_bytes: int = MAX_FILTER_BYTES
) -> Column:
    """Build a predicate matching rows whose ``columns`` occur in ``keys``, with a few false positives.

    Filtering on it first avoids shuffling the remaining rows.
    """
    configure_workers(keys.sparkSession)
    key_hash = F.xxhash64(*columns)
    bloom = keys.sparkSession.sparkContext.broadcast(
        build_bloom_filter(keys, key_hash, keys.count(), max_bytes)
    )

    @F.arrow_udf("boolean")
    def probe_bloom_filter(hashes: pa.Array) -> pa.Array:
        return pa.array(bloom.value.may_hold(hashes.to_numpy()))

    # Mark the UDF as nondeterministic so that Catalyst does not copy the filter to the other side of a join.
    return probe_bloom_filter.asNondeterministic()(key_hash)
