"""Test suffix ordering and substring deduplication against brute-force window sorting and counting."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gleanery.llm.prefix_free import (
    TRIGGER_BYTES,
    sort_and_compare_windows,
    parse_phrases,
)
from gleanery.llm.repeats import remove_repeats, find_repeated_words
from gleanery.scale import limits
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    add_duplicates_and_null_ids,
)
from tests.support import assert_rows_equal, collect_tuples

_BYTE_FRAGMENTS = [
    b"\0",
    b"\xff",
    b"ab" * 30,
    *(random.Random(n).randbytes(25 * n) for n in range(1, 6)),
]


@settings(database=None, deadline=None, max_examples=60)
@given(
    st.lists(st.sampled_from(_BYTE_FRAGMENTS), min_size=1).map(b"".join),
    st.integers(1, 200),
)
def test_windows_are_sorted_and_duplicates_flagged(text, length):
    length = min(length, len(text))
    starts = np.arange(len(text) - length + 1)
    order, is_equal = sort_and_compare_windows(
        np.frombuffer(text, np.uint8), starts, length
    )
    windows = [text[start : start + length] for start in order]
    assert windows == sorted(text[start : start + length] for start in starts)
    assert is_equal.tolist() == [a == b for a, b in zip([None, *windows], windows)]


def test_repetitive_text_parses_losslessly_into_small_dictionary():
    text = generate_prose(1, 400).encode() * 20
    _, parse = parse_phrases(np.frombuffer(text, np.uint8))
    first, *rest = parse.to_pylist()
    assert first + b"".join(phrase[TRIGGER_BYTES:] for phrase in rest) == text
    assert parse.dictionary.nbytes < len(text) / 10


@pytest.mark.parametrize(("length", "rows_per_task"), [(400, 500), (23, 200_000)])
def test_remove_repeats_matches_reference(spark, configure, length, rows_per_task):
    configure({limits.ROWS_PER_TASK: rows_per_task})
    passage = generate_prose("hot", 150)
    random_hex = random.Random(3).randbytes(900).hex()
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_prose(n, 40)} {passage[n:]} {generate_prose(-n - 0.5, 40)}"
            for n in range(40)
        ),
        *[generate_prose("copied", 100), "short copy"] * 2,
        f"<{random_hex[:length]}> [{random_hex[:length]}]",
        f"<{random_hex[500 : 499 + length]}> [{random_hex[500 : 499 + length]}]",
        random_hex[1000:1300],
        random_hex[1300:1600],
        random_hex[1000:1600],
        "q" * length,
        "r" * (length + 1),
        "é" + "0123456" * length + "ñ",
    ]
    docs = add_duplicates_and_null_ids(
        documents(spark, texts, "spans", "start", "n_bytes")
    )
    assert_rows_equal(
        remove_repeats(docs, length),
        plain.repeated_passages(dict(enumerate(texts)), length),
    )


def test_finds_repeated_short_word_passages_regardless_of_whitespace(spark):
    short_words = [f"w{n}" for n in range(200)]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_prose(n, 9)} {sep.join(short_words[:51])} {generate_prose(-n, 9)}"
            for n, sep in enumerate(" \n", 1)
        ),
        *(f"{n} {' '.join(short_words[100:150])} {n}" for n in range(2)),
        *[generate_prose("copied", 51), generate_prose("too short", 50)] * 2,
    ]
    repeats_df = find_repeated_words(
        add_duplicates_and_null_ids(documents(spark, texts, "spans", "n_words"))
    )
    actual = {
        doc_id: (
            {n for span in spans for n in range(span["start"], span["end"])},
            n_words,
        )
        for doc_id, spans, n_words in collect_tuples(repeats_df)
    }
    expected = plain.find_repeated_word_positions(dict(enumerate(texts)))
    assert actual == {
        n: (positions, len(positions)) for n, positions in expected.items() if positions
    }
    assert [actual.get(n, (0, 0))[1] for n in range(10, 16)] == [51, 51, 0, 0, 51, 0]
