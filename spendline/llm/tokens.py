"""Tokenize documents and split the token ids into pieces that each fit in one training sequence."""

import json
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spendline.llm.words import (
    SMALL_SLICE_BYTES,
    sizes_to_offsets,
    iter_slices,
    expand_ranges,
    release_memory,
)
from spendline.llm.workspace import configure_workers

ID_TYPE = np.dtype("<u4")

_REMEMBERED_WORDS = 600_000
_WORDS_PER_CALL = 64


def _contents(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and zero-based offsets of a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _slice_by_offsets(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType
) -> pa.Array:
    """Split ``data`` at ``offsets`` into a zero-copy Arrow array of large strings or binaries."""
    buffers = [None, pa.py_buffer(offsets * data.itemsize), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return the offsets of spaces and line feeds in UTF-8 text that are guaranteed to follow non-whitespace."""
    separators = np.flatnonzero((data[3:] == ord(" ")) | (data[3:] == ord("\n"))) + 3
    prev1 = data[separators - 1]
    prev2 = data[separators - 2]
    prev3 = data[separators - 3]
    # Non-ASCII whitespace is encoded as C2 xx, or as E1, E2 or E3 followed by two bytes.
    may_be_whitespace = (prev1 >= 0x80) & (
        (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    )
    return separators[(prev1 > ord(" ")) & ~may_be_whitespace]


class Encoder:
    """Encode full texts to token ids using a ``tokenizers`` definition, without adding special tokens.

    A plain byte-level BPE never merges across the whitespace that ends a word. For these tokenizers, each distinct
    word is encoded once and cached, which produces the same ids several times faster.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._remembered: dict[str, bytes] = {}
        self._token_bytes = self._byte_level_sizes(json.loads(tokenizer_json))

    def _byte_level_sizes(self, settings: dict) -> np.ndarray | None:
        """Return token lengths in bytes, indexed by id, or None if the tokenizer is not a plain byte-level BPE."""
        pre_tokenizer = settings["pre_tokenizer"] or {}
        model = settings["model"]
        added_tokens = settings["added_tokens"]
        is_plain_bpe = (
            (
                pre_tokenizer.get("type"),
                pre_tokenizer.get("use_regex"),
                model.get("type"),
            )
            == ("ByteLevel", True, "BPE")
            and not (settings["normalizer"] or pre_tokenizer["add_prefix_space"])
            and not any(
                map(
                    model.get,
                    ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
                )
            )
            and not any(
                token["lstrip"]
                or token["rstrip"]
                or {" ", "\n"} & set(token["content"])
                for token in added_tokens
            )
        )
        if not is_plain_bpe:
            return None
        sizes = {token_id: len(token) for token, token_id in model["vocab"].items()}
        sizes |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
        return np.array([sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)])

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes. Words that cannot merge are batched, then split by byte length."""
        data, offsets = _contents(words)
        continues_batch = np.isin(offsets, _find_word_starts(data)) & (
            np.arange(len(offsets)) % _WORDS_PER_CALL > 0
        )
        batches = _slice_by_offsets(
            data, offsets[~continues_batch], pa.large_string()
        ).to_pylist()
        ids = np.fromiter(chain.from_iterable(map(self._ids, batches)), ID_TYPE)
        return _slice_by_offsets(
            ids,
            np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets),
            pa.large_binary(),
        )

    def _word_ids(self, vocabulary: pa.Array) -> pa.Array:
        if len(self._remembered) > _REMEMBERED_WORDS:
            self._remembered.clear()
        words = vocabulary.to_numpy(zero_copy_only=False)
        cached_ids = pa.array(
            map(self._remembered.get, words), pa.large_binary(), size=len(words)
        )
        is_cache_miss = cached_ids.is_null()
        encoded = self._encode_words(vocabulary.filter(is_cache_miss))
        self._remembered.update(
            zip(
                words[np.asarray(is_cache_miss)], encoded.to_numpy(zero_copy_only=False)
            )
        )
        return pc.replace_with_mask(cached_ids, is_cache_miss, encoded)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, returning their concatenated token ids and the offsets that delimit each text."""
        if self._token_bytes is None:
            ids_per_text = [
                np.array(self._ids(text), ID_TYPE) for text in texts.to_pylist()
            ]
            return np.concatenate(ids_per_text), sizes_to_offsets(
                [len(ids) for ids in ids_per_text]
            )
        data, text_offsets = _contents(texts)
        split_offsets = np.sort(np.concatenate([_find_word_starts(data), text_offsets]))
        words = _slice_by_offsets(
            data, split_offsets, pa.large_string()
        ).dictionary_encode()
        ids, word_offsets = _contents(
            self._word_ids(words.dictionary).take(words.indices)
        )
        return (
            ids.view(ID_TYPE),
            word_offsets[np.searchsorted(split_offsets, text_offsets)]
            // ID_TYPE.itemsize,
        )


def _split_into_pieces(
    doc_ids: pa.Array,
    ids: np.ndarray,
    offsets: np.ndarray,
    max_length: int,
    eos_id: int,
) -> pa.RecordBatch:
    doc_lengths = np.diff(offsets) + 1
    piece_counts = -(-doc_lengths // max_length)
    doc_indices = np.repeat(np.arange(len(doc_ids)), piece_counts)
    starts = expand_ranges(np.zeros_like(piece_counts), piece_counts) * max_length
    lengths = np.minimum(doc_lengths[doc_indices] - starts, max_length)
    pieces = _slice_by_offsets(
        np.insert(ids, offsets[1:], eos_id),
        sizes_to_offsets(lengths),
        pa.large_binary(),
    ).cast(pa.binary())
    columns = [
        doc_ids.take(doc_indices),
        starts,
        lengths,
        doc_lengths[doc_indices],
        pieces,
    ]
    return pa.record_batch(columns, ["doc_id", "start", "length", "doc_tokens", "ids"])


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    max_length: int,
    eos_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split the result into pieces of at most ``max_length`` tokens.

    Each piece has an integer ``doc_id``, its ``start`` offset in the document, its ``length``, the document's token
    count ``doc_tokens`` and its ``ids`` as little-endian unsigned 32-bit integers. The tokenizer file is only needed
    on the driver. Null or empty text encodes to just ``eos_id``. Rows with null ids and duplicate rows are processed
    normally, and other columns are ignored.
    """
    spark = documents.sparkSession
    configure_workers(spark)
    tokenizer_broadcast = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_broadcast.value)
        for batch in batches:
            doc_ids = batch["doc_id"]
            for texts in iter_slices(batch["text"], SMALL_SLICE_BYTES):
                yield _split_into_pieces(
                    doc_ids[: len(texts)], *encoder.encode(texts), max_length, eos_id
                )
                doc_ids = doc_ids[len(texts) :]
        del encoder
        release_memory()

    texts = documents.select(
        F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")
    )
    return texts.mapInArrow(
        tokenize, "doc_id long, start long, length long, doc_tokens long, ids binary"
    )
