import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from spendline.llm import tokens
from spendline.llm.packing import assemble_sequences, pack_pieces, shortest_pack_first
from spendline.llm.tokens import ID_TYPE, Encoder, tokenize_into_pieces
from tests.llm.support import generate_words
from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, ids string"
EDGE_CASE_FRAGMENTS = [
    *"ab1'é.語😀à",
    *" \n \n\t\r\x1c\x85\xa0 　 ",
    "'s",
    "word",
    "<|endoftext|>",
    "\x00",
]


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_word_encoding_matches_full_text_encoding(monkeypatch, name):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 1500)
    rng = random.Random(3)
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encoder = Encoder(Path(tokenizer_file(name)).read_text(encoding="utf-8"))
    batches = [
        [
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 40)))
            for _ in range(400)
        ]
        for _ in range(6)
    ]
    for texts in [[""], *batches, batches[-1][:3], ["", ""]]:
        ids, offsets = encoder.encode(pa.array(["skipped", *texts]).slice(1))
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == expected


@pytest.mark.parametrize("seed", range(5))
def test_histogram_packing_matches_sequential_packing(seed):
    rng, pack_lengths = random.Random(seed), []
    lengths = [rng.randint(1, rng.choice([5, 20, 50])) for _ in range(600)]
    for length in sorted(lengths, reverse=True):
        if pack_lengths and min(pack_lengths) + length <= 50:
            pack_lengths[pack_lengths.index(min(pack_lengths))] += length
        else:
            pack_lengths.append(length)
    patterns = list(shortest_pack_first(Counter(lengths), 50).elements())
    assert sorted(map(sum, patterns)) == sorted(pack_lengths)
    assert Counter(length for pattern in patterns for length in pattern) == Counter(
        lengths
    )


def test_packing_plan_does_not_grow_with_corpus_size():
    assert (
        len(
            shortest_pack_first(
                {length: 10**12 // length for length in range(1, 1025)}, 1024
            )
        )
        <= 3 * 1024
    )


def test_documents_round_trip_through_packed_sequences(spark):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(tokenizer_file())
    texts = {n: " ".join(generate_words(rng, rng.randint(0, 50))) for n in range(300)}
    texts |= {
        None: "no id",
        -1: None,
        -2: "",
        -3: " ".join(generate_words(rng, 20_000)),
        -4: " a" * 47,
    }
    documents = [*texts.items(), (5, texts[5])]
    pieces = tokenize_into_pieces(
        make_df(spark, [(*row, "x") for row in documents], DOCUMENTS_SCHEMA),
        tokenizer_file(),
        48,
        0,
    )
    packed = pack_pieces(pieces.selectExpr("*", "1 AS lot", "2 AS offset"), 48)
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed, 48, pad_id=77).collect()
    }

    actual, sequence_lengths = Counter(), Counter()
    for piece in packed.orderBy("sequence_id", "offset").collect():
        assert (piece.offset, piece.lot) == (sequence_lengths[piece.sequence_id], 1)
        sequence_lengths[piece.sequence_id] += piece.length
        ids = np.frombuffer(sequences[piece.sequence_id].ids, ID_TYPE)[
            piece.offset : piece.offset + piece.length
        ]
        actual.update(
            (piece.doc_id, piece.doc_tokens, pos, token)
            for pos, token in enumerate(ids.tolist(), piece.start)
        )
    encoded_with_eos = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0])
        for doc_id, text in documents
    ]
    assert actual == Counter(
        (doc_id, len(ids), pos, token)
        for doc_id, ids in encoded_with_eos
        for pos, token in enumerate(ids)
    )
    assert sorted(sequences) == list(range(len(sequences)))
    assert sequence_lengths.total() > 0.99 * 48 * len(sequences)
    for row in sequences.values():
        padding = 0 if row.tokens.bit_count() == 1 else 48 - row.tokens
        assert np.frombuffer(row.ids, ID_TYPE)[row.tokens :].tolist() == [77] * padding


def test_duplicate_documents_are_packed_into_different_sequences(spark):
    pieces = make_df(
        spark,
        [(doc_id, 0, 4) for doc_id in range(40)] * 2,
        "doc_id long, start long, length long",
    )
    assignments = Counter(
        (row.doc_id, row.sequence_id) for row in pack_pieces(pieces, 16).collect()
    )
    assert (len(assignments), len({sequence_id for _, sequence_id in assignments})) == (
        80,
        20,
    )


def test_handles_empty_input_and_raises_on_invalid_piece_lengths(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(
                make_df(spark, [], DOCUMENTS_SCHEMA), tokenizer_file(), 8, 0
            ),
            8,
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            make_df(
                spark, [(1, 0, 9), (2, 0, None)], "doc_id long, start long, length long"
            ),
            8,
        )
