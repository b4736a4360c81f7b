"""Tests for base quality metrics and divergence from per-language profiles."""

import numpy as np
import pytest

from gleanery.llm.quality_rules import (
    jensen_shannon_distance,
    evaluate_quality,
    fit_language_profiles,
)
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose, table, words
from tests.support import assert_rows_equal, collect_tuples


def generate_keyword_text(seed, n_words):
    return " ".join(word for word in words(seed, n_words) if len(word) > 3)


def test_jensen_shannon_distance_ranges_from_zero_to_one():
    distances = jensen_shannon_distance(
        np.array([[7, 0], [3, 3], [0, 2]]), np.array([1.0, 0.0])
    )
    assert distances == pytest.approx([0, 0.557923, 1], abs=1e-6)


def test_base_counts_match_reference(spark):
    repeated = words("twice", 12)
    at_limit = [*repeated, *(f"w{n}" for n in range(56)), *repeated]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            " ".join(tokens)
            for tokens in (at_limit, at_limit[:30] + at_limit[31:], repeated, repeated)
        ),
        *(generate_prose(n, n) for n in (19, 20)),
        "a <b>\n\n\na <b>\n \n \na <b>\r\n#*$%&|\na <b>",
    ]
    expected = list(plain.quality_verdicts(dict(enumerate(texts))))
    assert [row["base_failed"] for row in expected[10:12]] == [False, True]
    docs = documents(spark, texts, "n_words", "kept")
    assert_rows_equal(
        evaluate_quality(docs.union(docs)).select(*expected[0]), expected * 2
    )


def test_rejects_low_quality_text_and_keeps_prose_for_any_language_label(spark):
    # The low-quality text is synthetic.
    cases = [
        *(("xx", generate_prose(n, 20 + 3 * n), None) for n in range(80)),
        ("xx", " | ".join(words(1, 200)), "characters"),
        ("xx", generate_prose(2, 200).upper(), "characters"),
        ("xx", " ".join(word for word in words(3, 900) if len(word) > 3), "words"),
        ("xx", " ".join([word for word in words(4, 90) if len(word) > 3][:30]), None),
        ("xx", "spam " * 50, "repetitive"),
        ("xx", None, "short"),
        (None, generate_prose(5.5, 200), None),
        (None, "$$$ ".join(words(6, 200)), "characters"),
        ("rare", " ".join(f"слово{n}" for n in range(99)), "characters"),
        (
            "rare",
            " ".join(f"сло{a}{b}" for a in "бвгджзклмнп" for b in "аеиоуыэюя"),
            "words",
        ),
        (
            "rarer",
            generate_prose(9, 99).translate(str.maketrans("aeiot", "аеиот")),
            None,
        ),
        ("XX", generate_prose(7, 200), None),
        ("XX", generate_prose(8, 200).upper(), "characters"),
    ]
    docs = table(spark, "lang string, text string, expected string", cases)
    for expected, reason, kept in collect_tuples(
        evaluate_quality(docs), "expected", "reason", "kept"
    ):
        assert (reason, kept) == (expected, expected is None)


def test_small_language_verdicts_are_unaffected_by_language_skew(spark):
    # The low-quality text is synthetic.
    cases = [
        *(
            ("small", generate_prose(n, 200).replace("e", "ø").replace("o", "y"), None)
            for n in range(10)
        ),
        ("small", " | ".join(words(1, 50)), "characters"),
        ("small", " ".join(word for word in words(3, 600) if len(word) > 3), "words"),
    ]
    schema = "lang string, text string, expected string"
    small_df = table(spark, schema, cases)
    large_df = spark.range(600).crossJoin(
        table(spark, schema, [("huge", generate_prose("huge", 5000), "")])
    )
    for docs in (small_df, small_df.union(large_df.drop("id"))):
        verdicts = collect_tuples(
            evaluate_quality(docs).filter("lang = 'small'"), "expected", "reason"
        )
        assert verdicts == sorted(((case[2], case[2]) for case in cases), key=repr)


def test_fits_a_profile_for_each_of_many_languages(spark):
    text_df = table(spark, "text string", [(generate_prose(1, 2000),)])
    docs = spark.range(1100).selectExpr("string(id) AS lang").crossJoin(text_df)
    assert len(fit_language_profiles(docs)) == 1100


def test_rejects_entirely_low_quality_language_groups_of_any_size(spark):
    # The low-quality text is synthetic.
    cases = [("xx", generate_prose(n, 200), None) for n in range(30)]
    cases += [
        ("xx", generate_prose(31, 200).upper(), "characters"),
        ("xx", generate_keyword_text(32, 900), "words"),
    ]
    for size in (1, 9, 10, 60):
        cases += [
            (f"shouted {size}", generate_prose(n, 200).upper(), "characters")
            for n in range(size)
        ]
        cases += [
            (f"salad {size}", generate_keyword_text(n, 400), "words")
            for n in range(size)
        ]
        cases += [
            (f"prose {size}", generate_prose(n, 200).replace("e", "ø"), None)
            for n in range(size)
        ]
    docs = table(spark, "lang string, text string, expected string", cases)
    for expected, reason in collect_tuples(
        evaluate_quality(docs), "expected", "reason"
    ):
        assert reason == expected
    assert (
        evaluate_quality(docs.filter("expected IS NOT NULL")).filter("kept").isEmpty()
    )


def test_distances_and_verdicts_match_reference(spark):
    # The noise is synthetic, in amounts that fall on both sides of each threshold.
    texts = [
        f"{generate_prose(n, 100)} {' '.join(map(str, range(n)))}"
        for n in range(0, 60, 3)
    ]
    texts += [
        f"{generate_keyword_text(-n, 300)} {generate_prose(n + 0.5, n)}"
        for n in range(150)
    ]
    profiles = fit_language_profiles(
        documents(spark, [generate_prose(n, 200) for n in range(9)])
    )
    expected = list(plain.classify_by_divergence(dict(enumerate(texts)), profiles[""]))
    assert {row["reason"] for row in expected} == {None, "characters", "words"}
    actual = evaluate_quality(documents(spark, texts), profiles=profiles)
    assert_rows_equal(actual.select(*expected[0]), expected)
