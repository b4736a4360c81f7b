"""Test the prefix trie against brute-force prefix counts. All chat turns are synthetic."""

import math
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from gleanery.llm.prefix_trie import build_prefix_trie
from gleanery.llm.queries import trie_report
from gleanery.llm.ternary_tree import ROOT, TernaryTree
from gleanery.scale import limits
from tests.llm import plain
from tests.llm.corpus import table
from tests.support import LARGE_SCALE_CONF, assert_rows_equal, collect_tuples

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def generate_conversations(seed, n_conversations):
    """Yield turn rows. About a third of conversations are identical; the rest diverge at every depth."""
    rng = random.Random(seed)
    texts = ["hi", "hi there", "", None, "a  b\tc\nd"]
    for conv_id in rng.sample(range(-50, 1000), n_conversations):
        messages = (
            texts[:2] if conv_id % 3 == 0 else rng.choices(texts, k=rng.randint(1, 5))
        )
        for turn, text in enumerate(messages):
            yield conv_id, 2 * turn, ("user", "bot")[turn % 2], text


EDGE_CASE_ROWS = [
    (2000, None, "user", "null comes first"),
    (2000, -7, "user", "hi"),
    (2001, 1, "user", "b"),
    (2001, 1, "user", "a"),
    (2001, 1, "bot", "z"),
    (2002, 1, "bot", "z"),
    (2002, 2, "user", "a"),
    *[(2003, 0, "user", "hi")] * 2,
    (2004, None, None, None),
    (2004, None, "user", "hi"),
    (2005, 0, "", ""),
    (2006, 0, "us", "erhi"),
    (None, 0, "user", "hi"),
    *[(conv_id, 0, "user", "long " * 600_000) for conv_id in (2007, 2008)],
    *[
        (conv_id, turn, "user", "again")
        for conv_id in (2009, 2010)
        for turn in range(40)
    ],
]


@pytest.mark.parametrize(
    "settings",
    [{}, LARGE_SCALE_CONF, {limits.ROWS_PER_TASK: 60}],
    ids=["one", "tiny", "several"],
)
def test_trie_matches_reference_for_any_shard_size(spark, configure, settings):
    configure(settings)
    rows = [*generate_conversations(len(settings), 70), *EDGE_CASE_ROWS]
    turns = table(spark, TURN_SCHEMA, rows).selectExpr(
        "*", "1 AS depth", "'x' AS digest", "0 AS shard"
    )
    conv_ids = table(
        spark, "conv_id long", [(-99,), (3000,), (3000,), (2000,), (None,)]
    )
    expected = plain.prefix_trie(plain.group_conversations(rows) | {-99: [], 3000: []})
    assert_rows_equal(trie_report(build_prefix_trie(turns, conv_ids)), expected)


def test_duplicate_conversation_ids_are_split_into_bounded_chunks(spark, configure):
    configure({limits.ROWS_PER_TASK: 400})
    trie = build_prefix_trie(
        table(spark, TURN_SCHEMA, [(n, 0, "user", "two words") for n in range(500)])
    )
    id_chunks = sorted(conv_ids for (conv_ids,) in collect_tuples(trie.ends, "ended"))
    assert max(map(len, id_chunks)) <= 51 and sum(id_chunks, []) == list(range(500))
    assert collect_tuples(trie.nodes) == [
        (0, 0, None, 500, 1, 1, 998, 0),
        (0, 1, 0, 500, 0, 1, 998, 2),
    ]


def test_empty_input_returns_empty_trie(spark):
    assert trie_report(build_prefix_trie(table(spark, TURN_SCHEMA, []))).isEmpty()


@given(st.lists(st.lists(st.integers(0, 3), max_size=5), max_size=30).map(sorted))
def test_ternary_tree_stores_each_prefix_once(sequences):
    tree = TernaryTree(sequences)
    prefixes = {ROOT: ()}
    for node, parent in tree.walk():
        prefixes[node] = (*prefixes[parent], tree.symbols[node])
    expected = {
        tuple(seq[:depth]) for seq in [[], *sequences] for depth in range(len(seq) + 1)
    }
    assert sorted(prefixes.values()) == sorted(expected)
    assert [list(prefixes[end]) for end in tree.ends] == sequences


def test_ternary_tree_is_balanced_and_avoids_recursion_limit():
    tree = TernaryTree([[n] for n in range(1000)])
    level, height = [tree.onward[ROOT]], 0
    while level:
        level = [
            children[node]
            for node in level
            for children in (tree.lower, tree.higher)
            if children[node]
        ]
        height += 1
    assert height == math.ceil(math.log2(1000))
    assert len(list(TernaryTree([range(50_000)]).walk())) == 50_000
