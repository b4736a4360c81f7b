"""Tests for detecting and redacting PII and disclosing terms. All names and numbers are fictitious."""

import math
import random
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gleanery.llm.identifiers import find_identifiers
from gleanery.llm.sanitization import SanitizationPolicy, find_disclosures, sanitize
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    add_duplicates_and_null_ids,
)
from tests.support import LARGE_SCALE_CONF, collect_rows, collect_tuples

_TEXT_FRAGMENTS = [
    *"a_ñ@.-+ (1",
    "256",
    "0255",
    "1.2.",
    "a@b.c",
    "+1 (202) 555",
    "4111 1111 1111 1111",
]
SENSITIVE_TEXTS = [
    f"{generate_prose(n, 9)} Zyxia, Orkney 90210, ada@example.org {generate_prose(-n, 9)}"
    for n in range(1, 7)
]
BACKGROUND_TEXTS = [f"{generate_prose(n + 0.5, 20)} Skye 90215" for n in range(60)]
DUPLICATE_TEXTS = ["Quuxite wrote from 10.0.0.1 again"] * 9


def find_disclosing_terms(docs, policy=SanitizationPolicy()):
    disclosures = find_disclosures(docs, policy)
    return disclosures.pairs.join(disclosures.entities, "entity_class").join(
        disclosures.terms, "term_class"
    )


@settings(database=None, deadline=None, max_examples=400)
@given(st.lists(st.sampled_from(_TEXT_FRAGMENTS)).map("".join))
def test_identifiers_match_reference_patterns(text):
    assert find_identifiers(text) == plain.identifiers(text)


@pytest.mark.parametrize("unit", ["a", "1", "1.", "a@", "+1 ", "1-"])
def test_adversarial_input_is_scanned_in_linear_time(unit):
    start_time = time.perf_counter()
    find_identifiers(f"@ +1 {unit * 200_000}.1.1.1")
    assert time.perf_counter() - start_time < 5


def test_disclosure_is_fraction_of_information_revealed_by_term(spark):
    texts = [*SENSITIVE_TEXTS, *BACKGROUND_TEXTS, *DUPLICATE_TEXTS, "Zyxia alone"]
    scores = dict(
        collect_tuples(
            find_disclosing_terms(documents(spark, texts)), "term", "disclosure"
        )
    )
    zyxia_score = math.log(len(texts) / 7) / math.log(len(texts) / 6)
    assert scores == pytest.approx({"zyxia": zyxia_score, "orkney": 1, "90210": 1})


@pytest.mark.parametrize("everywhere", [False, True])
def test_disclosing_terms_are_generalised_or_removed(spark, everywhere):
    overlapping = "\N{GRINNING FACE} +1.2.3.4 567890 and Dr. LEE"
    texts = [
        *SENSITIVE_TEXTS,
        *BACKGROUND_TEXTS,
        *DUPLICATE_TEXTS,
        *EDGE_CASE_TEXTS,
        "x",
        "Zyxia alone",
        overlapping,
    ]
    taxonomy = {
        "orkney": "island",
        "skye": "island",
        "island": "place",
        "place": "island",
    }
    policy = SanitizationPolicy(
        0.8, names=("dr. lee",), taxonomy=taxonomy, everywhere=everywhere
    )
    docs = add_duplicates_and_null_ids(documents(spark, texts, "spans", "term"))

    expected = {text: text for text in texts} | {
        overlapping: "\N{GRINNING FACE} [PHONE] and [NAME]",
        DUPLICATE_TEXTS[0]: "Quuxite wrote from [IP] again",
        "Zyxia alone": "[REMOVED] alone" if everywhere else "Zyxia alone",
    }
    rows = collect_rows(sanitize(docs, policy))
    assert len(rows) == docs.count()
    for row in rows:
        expected_text = expected[row["text"]]
        if row["text"] in SENSITIVE_TEXTS:
            expected_text = expected_text.replace("ada@example.org", "[EMAIL]")
            if row["doc_id"] is not None:
                expected_text = expected_text.replace(
                    "Zyxia, Orkney 90210", "[REMOVED], island 9021*"
                )
        assert (row["sanitized"], row["term"]) == (expected_text, "clash")
    spans = next(row["spans"] for row in rows if row["text"] == overlapping)
    spans = [tuple(span.values()) for span in spans]
    assert spans == [("phone", 2, 17), ("ip", 3, 10), ("name", 22, 29)]


@pytest.mark.parametrize(("n_near", "limits"), [(3, {}), (0, LARGE_SCALE_CONF)])
def test_term_is_scored_and_redacted_at_any_distance_from_entity(
    spark, configure, n_near, limits
):
    configure(limits)
    texts = [
        f"{generate_prose(n, 9)} ada@example.org {generate_prose(-n, 0 if n <= n_near else 30)} Zyxia"
        for n in range(1, 5)
    ]
    docs = documents(spark, [*texts, *BACKGROUND_TEXTS])
    assert dict(
        collect_tuples(find_disclosing_terms(docs), "term", "disclosure")
    ) == pytest.approx({"zyxia": 1})
    masked = [text.replace("ada@example.org", "[EMAIL]") for text in texts]
    expected = [
        *(text.replace("Zyxia", "[REMOVED]") for text in masked),
        *BACKGROUND_TEXTS,
    ]
    assert dict(collect_tuples(sanitize(docs), "doc_id", "sanitized")) == dict(
        enumerate(expected)
    )


def test_disclosures_match_brute_force_over_all_entity_term_pairs(spark):
    rng = random.Random(3)
    emails = [f"p{n}@example.org" for n in range(6)]
    texts = [
        rng.sample([*emails, *"abcdefghijkl"], rng.randint(1, 9)) for _ in range(14)
    ]
    texts += [*texts[:4], *(["a", "z"] for _ in range(9))]
    expected = []
    for email, term in ((email, term) for email in emails for term in "abcdefghijkl"):
        n_email, n_term = (
            sum(word in text for text in texts) for word in (email, term)
        )
        cooccurrences = [text for text in texts if email in text and term in text]
        if (
            len(
                {
                    tuple(word for word in text if word not in emails)
                    for text in cooccurrences
                }
            )
            >= 3
        ):
            score = 1 + math.log(len(cooccurrences) / n_term) / math.log(
                len(texts) / n_email
            )
            expected += [(term, round(score, 9))] * (score >= 0.3)
    actual = find_disclosing_terms(
        documents(spark, map(" ".join, texts)), SanitizationPolicy(threshold=0.3)
    )
    actual = actual.selectExpr("term", "round(disclosure, 9)")
    assert len(expected) > 20 and sorted(collect_tuples(actual)) == sorted(expected)


def test_large_contact_list_is_scored_as_one_equivalence_class_pair(spark):
    entries = [f"Name{n} p{n}@example.org" for n in range(400)]
    shuffled_texts = [
        "\n".join(random.Random(seed).sample(entries, 400)) for seed in range(3)
    ]
    disclosures = find_disclosures(
        documents(spark, [*shuffled_texts, *BACKGROUND_TEXTS])
    )
    assert [df.count() for df in disclosures] == [1, 400, 400, 3 * 400]
