"""Tests for phrase and proximity search in the positional index."""

import random
import string
from collections import Counter

from gleanery.llm.decontamination import (
    build_index,
    contamination_report,
    find_matches,
    open_index,
)
from gleanery.scale import limits
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    table,
    add_duplicates_and_null_ids,
    words,
)
from tests.support import assert_rows_equal, collect_tuples

ITEM_SCHEMA = "item_id long, text string"


def test_report_matches_brute_force_ngram_scan(spark, configure):
    configure({limits.BROADCAST_ROWS: 8, limits.ROWS_PER_TASK: 2500})
    question = words("question", 30)
    items = [
        (9, " ".join(question)),
        (9, " ".join(question)),
        (10, " ".join(question[5:17])),
        (11, "One"),
        (12, "ab " * 14),
        (13, "the of"),
        (14, "İ ß"),
        (15, "never seen anywhere"),
        (16, "?!"),
        (17, None),
        (None, "the"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_prose(1, 50)} {', '.join(question).upper()}! {'-'.join(question[3:13])}",
        " ".join(question[:9]),
        " ".join(question[9:18]),
        " ".join(question[4:19]),
    ]
    docs = add_duplicates_and_null_ids(
        documents(spark, texts, "term", "position", "n_words")
    )
    index = build_index(docs)
    report = contamination_report(
        index, find_matches(index, table(spark, ITEM_SCHEMA, items))
    )
    expected = plain.benchmark_contamination(dict(enumerate(texts)), items)
    assert_rows_equal(report, [dict(row, near_item_ids=[]) for row in expected])


def test_tokenizer_splits_on_and_lowercases_only_ascii(spark):
    ascii_text = "".join(map(chr, range(128)))
    non_ascii_text = (
        "ÉCOLE \N{KELVIN SIGN}M A\x80B\N{NO-BREAK SPACE}C X\N{GRINNING FACE}\U0010ffff"
    )
    postings = build_index(documents(spark, [ascii_text, non_ascii_text])).postings
    assert collect_tuples(postings.filter("term != ''").drop("shelf")) == [
        (0, 0, string.digits),
        (0, 1, string.ascii_lowercase),
        (0, 2, string.ascii_lowercase),
        (1, 0, "École"),
        (1, 1, "\N{KELVIN SIGN}m"),
        (1, 2, "a\x80b\N{NO-BREAK SPACE}c"),
        (1, 3, "x\N{GRINNING FACE}\U0010ffff"),
    ]


def test_proximity_search_allows_only_shifts_within_slop(spark, tmp_path):
    texts = ["x a b c d e", "a b x c d e", "a c b d e", "a b x x c d e", "a b c x e"]
    build_index(documents(spark, texts), str(tmp_path / "index"))
    index = open_index(spark, str(tmp_path / "index"))
    matches = find_matches(index, table(spark, ITEM_SCHEMA, [(1, "a b c d e")]), slop=1)
    assert collect_tuples(matches, "doc_id", "is_exact") == [
        (0, True),
        (1, False),
        (2, False),
    ]


def test_proximity_search_matches_brute_force(spark):
    rng = random.Random(5)
    texts = [rng.choices("abcdef", [9, 7, 5, 3, 2, 2], k=40) for _ in range(30)]
    phrases = [rng.choices("abcdef", k=n) for n in (1, 2, 3, 4, 4, 5)]
    counts, expected = Counter(sum(texts, [])), []
    for item_id, phrase in enumerate(phrases):
        _, rarest_word, offset = min(
            (counts[word], word, n) for n, word in enumerate(phrase)
        )
        for doc_id, text in enumerate(texts):
            word_by_pos = dict(enumerate(text))
            for start in (
                pos - offset for pos in word_by_pos if word_by_pos[pos] == rarest_word
            ):
                aligned_words = list(enumerate(phrase, start))
                if all(
                    word in map(word_by_pos.get, (n - 1, n, n + 1))
                    for n, word in aligned_words
                ):
                    is_exact = all(
                        word_by_pos.get(n) == word for n, word in aligned_words
                    )
                    expected.append((doc_id, item_id, start, len(phrase), is_exact))
    index = build_index(documents(spark, map(" ".join, texts)))
    items = table(spark, ITEM_SCHEMA, list(enumerate(map(" ".join, phrases))))
    assert sorted(collect_tuples(find_matches(index, items, slop=1))) == sorted(
        expected
    )


def test_term_lookup_scans_small_fraction_of_postings(spark):
    index = build_index(
        documents(spark, [generate_prose(n, 30_000) for n in range(12)] + ["needle"])
    )
    lookup_df = index.shelves_of(table(spark, "term string", [("needle",)])).filter(
        "term = 'needle'"
    )
    assert list(map(tuple, lookup_df.collect())) == [(12, 0, "needle")]
    scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 0.2 * index.postings.count()
