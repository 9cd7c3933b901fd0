"""Word tokenization and shingling for batches of texts, for use inside Arrow tasks.

Words are delimited by ASCII whitespace (space and U+0009 to U+000D). A null text has no words.
"""

import ctypes
import sys
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

_SLICE_BYTES = 4 << 20
# For operations that run on all cores at once and need roughly 50x their input size in memory.
SMALL_SLICE_BYTES = 1 << 20
_malloc_trim = (
    getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Dictionary-encoded words. Text ``i`` is the ``vocabulary`` entries at ``indices[bounds[i]:bounds[i + 1]]``."""

    vocabulary: pa.Array
    indices: np.ndarray
    bounds: np.ndarray


def release_memory() -> None:
    """Return freed memory to the OS. Arrow and the C allocator would otherwise retain it in each idle Spark worker."""
    pa.default_memory_pool().release_unused()
    if _malloc_trim:
        _malloc_trim(0)


def iter_slices(texts: pa.Array, slice_bytes: int = _SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield whole texts in slices of about ``slice_bytes``, so memory use is independent of Spark's batch size."""
    end_offsets = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())
    split_points = np.flatnonzero(np.diff(end_offsets // slice_bytes)) + 1
    for start, end in pairwise([0, *split_points, len(texts)]):
        yield texts.slice(start, end - start).fill_null("")
    release_memory()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive ranges of the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges ``[start, start + size)``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which each output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``width`` values."""
    num_windows = max(len(values) - width + 1, 0)
    hashes = np.full(num_windows, width, np.uint64)
    for shift in range(width):
        hashes *= _HASH_MULTIPLIER
        hashes += values[shift : shift + num_windows]
    return splitmix64(hashes)


def split_words(texts: pa.Array) -> Words:
    """Tokenize and dictionary-encode texts so each distinct word can be processed once. Texts must be non-null."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.values.dictionary_encode()
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy()[is_word],
        sizes_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )


def word_hashes(vocabulary: pa.Array) -> np.ndarray:
    word_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64, len(vocabulary))


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct ``width``-word shingles, after ASCII lowercasing, as sorted 64-bit hashes.

    A text with fewer than ``width`` words forms a single shingle, and a text without words has none.
    """
    for text_slice in iter_slices(texts):
        words = split_words(pc.ascii_lower(text_slice))
        hashes = word_hashes(words.vocabulary)[words.indices]
        shingles = window_hashes(hashes, width)
        for start, end in pairwise(words.bounds.tolist()):
            if end - start < width:
                yield window_hashes(hashes[start:end], max(end - start, 1))
            else:
                sorted_shingles = np.sort(shingles[start : end - width + 1])
                yield sorted_shingles[
                    np.concatenate(
                        [[True], sorted_shingles[1:] != sorted_shingles[:-1]]
                    )
                ]
