import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import add_conflicting_columns, documents, generate_text
from tests.support import get_physical_plan
from tillsift.llm.packing import (
    HarmonicPacking,
    Piece,
    pack_documents,
    build_piece_manifest,
)
from tillsift.llm.queries import get_tokenizer_path
from tillsift.llm.tokens import TOKEN_ID_DTYPE, CachingEncoder

EDGE_CASE_TEXTS = [
    "",
    " \t\n",
    "It's\x0bÉ\u00a0e\u0301 \u0301İ ΑΣ",
    "a<|endoftext|>b <|startoftext|>",
    "字 😀\x00\x1c1 23",
    "\u2003",
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_caching_encoder_matches_tokenizer(name):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 3000)] * 2
    tokenizer = Tokenizer.from_str(tokenizer_json)
    actual = [
        np.frombuffer(ids, TOKEN_ID_DTYPE).tolist()
        for ids in CachingEncoder(tokenizer_json).encode(pa.array(texts))
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("remembered_bytes", [0, 4000])
def test_cache_eviction_does_not_change_token_ids(monkeypatch, remembered_bytes):
    monkeypatch.setattr("tillsift.llm.tokens._REMEMBERED_BYTES", remembered_bytes)
    tokenizer_json = Path(get_tokenizer_path()).read_text(encoding="utf-8")
    encoder = CachingEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for text in [
        *(generate_text(seed % 5, 400) for seed in range(12)),
        *EDGE_CASE_TEXTS,
    ]:
        (ids,) = encoder.encode(pa.array([text]))
        assert (
            np.frombuffer(ids, TOKEN_ID_DTYPE).tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 700), max_size=80),
    st.integers(1, 256),
    st.integers(1, 14),
    st.floats(0, 0.6),
)
def test_bins_respect_size_classes_and_padding_limit(
    lengths, capacity, num_classes, max_padding
):
    input_pieces = [
        Piece(i, i, np.empty(length), 0, length) for i, length in enumerate(lengths)
    ]
    bins = list(HarmonicPacking(capacity, num_classes, max_padding).bins(input_pieces))
    token_counts = [sum(piece.length for piece in pieces) for _, pieces in bins]
    assert sum(token_counts) == sum(lengths) and all(
        0 < count <= capacity for count in token_counts
    )
    assert all(
        capacity - count <= max(max_padding * capacity, num_classes - 1)
        for count in token_counts[:-1]
    )
    for size_class, pieces in bins:
        assert (
            size_class == num_classes
            or [capacity // piece.length for piece in pieces]
            == [size_class] * size_class
        )


def test_documents_are_not_split_when_padding_limit_allows():
    input_pieces = [
        Piece(i, i, np.empty(size), 0, size)
        for i, size in enumerate([60, 40, 26, 35, 30, 27])
    ]
    bins = HarmonicPacking(100, max_padding=0.5).bins(input_pieces)
    assert [[piece.length for piece in pieces] for _, pieces in bins] == [
        [60],
        [40, 35],
        [26, 30, 27],
    ]


def test_documents_can_be_reconstructed_from_packed_sequences(spark):
    rows = [(i, generate_text(i, i * 7 % 400)) for i in range(150)]
    rows += [(200, text) for text in EDGE_CASE_TEXTS] + [
        (None, "no id"),
        (201, None),
        (202, generate_text(0, 150_000)),
        rows[9],
    ]
    sequences_df = pack_documents(
        add_conflicting_columns(documents(spark, rows)), get_tokenizer_path(), end_id=1
    )
    assert "Exchange" not in get_physical_plan(sequences_df)

    sequences = sequences_df.collect()
    reconstructed = defaultdict(dict)
    for sequence in sequences:
        ids = np.frombuffer(sequence.token_ids, TOKEN_ID_DTYPE)
        offset = 0
        for piece in sequence.pieces:
            assert piece.offset == offset
            reconstructed[piece.doc_id, piece.row_no][piece.start] = ids[
                offset : offset + piece.length
            ]
            offset += piece.length
        assert (
            offset == sequence.n_tokens
            and len(ids) in (offset, 2048)
            and not ids[offset:].any()
        )
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    assert Counter(
        (doc_id, *np.concatenate([parts[start] for start in sorted(parts)]))
        for (doc_id, _), parts in reconstructed.items()
    ) == Counter(
        (doc_id, *tokenizer.encode(text or "", add_special_tokens=False).ids, 1)
        for doc_id, text in rows
    )
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    assert sum(sequence.n_tokens for sequence in sequences) > 0.97 * 2048 * len(
        sequences
    )
    for piece in build_piece_manifest(sequences_df).collect():
        assert piece.ids_crc32 == zlib.crc32(
            reconstructed[piece.doc_id, piece.row_no][piece.start]
        )


def test_empty_input_returns_no_sequences(spark):
    assert build_piece_manifest(
        pack_documents(documents(spark, []), get_tokenizer_path(), end_id=1)
    ).isEmpty()
