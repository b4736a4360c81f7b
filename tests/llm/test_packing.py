"""Test chunking against the tokenizer's output and packing against a brute-force reference."""

import json
import os
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gleanery.llm import packing
from gleanery.llm.packing import (
    PackingConfig,
    assemble_sequences,
    tokenize_and_chunk,
    pack_pieces,
)
from gleanery.llm.tokens import Encoder
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    add_duplicates_and_null_ids,
)
from tests.plain.data import group_by_key
from tests.support import assert_rows_equal, collect_rows

SMALL_PACKING = PackingConfig(capacity=64, pieces_per_shard=500)
TEXT_FRAGMENTS = [
    *"aZ9.'é€字 \n\t\r\x1c\x85\xa0 　᠎",
    "  ",
    "'s",
    "'ll",
    "<|endoftext|>",
]


@cache
def default_tokenizer(name=packing.DEFAULT_TOKENIZER):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@cache
def encoder(name):
    return Encoder(default_tokenizer(name).to_str())


def assert_contiguous_packing(rows, capacity):
    """Assert each sequence is contiguous from 0 and within capacity; return the sequence count."""
    sequences = group_by_key(rows, "sequence_id")
    for pieces in sequences.values():
        end = 0
        for row in sorted(pieces, key=lambda row: row["offset"]):
            assert row["offset"] == end
            end += row["length"]
        assert end <= capacity
    return len(sequences)


def test_edge_case_documents_round_trip_through_packing(spark):
    boundary_texts = ["a" + " a" * n for n in (61, 62, 63, 126)]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        *["a copy"] * 60,
        *(generate_prose(n, n) for n in range(60)),
    ]
    docs = add_duplicates_and_null_ids(
        documents(spark, texts, "piece", "length", "ids")
    )
    pieces = tokenize_and_chunk(docs, packing=SMALL_PACKING).selectExpr(
        "*", "'x' AS offset", "'x' AS shard"
    )
    packed = pack_pieces(pieces, SMALL_PACKING).drop("shard")
    rows = collect_rows(packed)
    expected = plain.pieces(dict(enumerate(texts)), default_tokenizer(), 64)
    assert_rows_equal(
        pa.Table.from_pylist(rows).drop(["sequence_id", "offset"]), expected
    )

    sequences = {
        row["sequence_id"]: row for row in collect_rows(assemble_sequences(packed))
    }
    assert assert_contiguous_packing(rows, 64) == len(sequences)
    for row in rows:
        sequence = sequences[row["sequence_id"]]
        assert sequence["ids"][4 * row["offset"] :].startswith(row["ids"])
        assert (
            sequence["doc_ids"][sequence["offsets"].index(row["offset"])]
            == row["doc_id"]
        )
    assert_rows_equal(
        pack_pieces(
            tokenize_and_chunk(docs.repartition(5), packing=SMALL_PACKING),
            SMALL_PACKING,
        ),
        rows,
    )


def test_multi_megabyte_text_is_chunked_without_truncation(spark):
    pieces = tokenize_and_chunk(documents(spark, ["word" + " word" * 700_000]))
    lengths = [
        row["length"] for row in collect_rows(pieces.orderBy("piece").select("length"))
    ]
    assert lengths == [700_002 % 1024, *[1024] * (700_002 // 1024)]


@pytest.mark.parametrize("name", [packing.DEFAULT_TOKENIZER, "word_bpe_49k.json"])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), max_size=5
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    ids, offsets = encoder(name).encode(pa.array(texts, pa.string()))
    for text, start, end in zip(texts, offsets, offsets[1:], strict=False):
        expected = default_tokenizer(name).encode(text, add_special_tokens=False)
        assert ids[start:end].tolist() == expected.ids, json.dumps(text)


def test_encoder_matches_tokenizer_on_all_adjacent_vocabulary_pairs():
    token_pairs = default_tokenizer().decode_batch([[n, n + 1] for n in range(50_255)])
    text = " ".join(token_pairs) + "".join(
        default_tokenizer().decode([n, 198]) for n in range(50_256)
    )
    ids, _ = encoder(packing.DEFAULT_TOKENIZER).encode(pa.array([text]))
    assert (
        ids.tolist() == default_tokenizer().encode(text, add_special_tokens=False).ids
    )


@given(st.lists(st.integers(1, 9), max_size=60))
def test_sum_of_squares_packing_matches_reference(lengths):
    sequence_ids = packing.pack_sum_of_squares(np.array(lengths, np.int64), 9)
    assert sorted(
        9 - np.bincount(sequence_ids, lengths)
    ) == plain.pack_by_sum_of_squares(lengths, 9)


@given(st.lists(st.integers(1, 40), max_size=200))
def test_repacking_respects_capacity_and_never_adds_sequences(lengths):
    lengths = np.array(lengths, np.int64)
    sequence_lengths = np.bincount(packing.pack_best_of_two(lengths, 40), lengths)
    assert len(sequence_lengths) <= len(set(packing.pack_sum_of_squares(lengths, 40)))
    assert ((0 < sequence_lengths) & (sequence_lengths <= 40)).all()


def test_packing_finds_exact_fits_that_best_fit_misses():
    # Best-fit packing would pair up the length-3 pieces and need 1,167 sequences.
    lengths = np.array([3] * 1000 + [2] * 2000)
    assert packing.pack_best_of_two(lengths, 7).max() < 1010


def test_oversized_piece_raises_value_error():
    with pytest.raises(ValueError, match="from 1 to 9"):
        packing.pack_sum_of_squares(np.array([3, 10]), 9)
