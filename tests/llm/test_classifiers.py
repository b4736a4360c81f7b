"""Tests for the line quality and toxicity models. The junk text and insults are synthetic."""

import random
import re
from itertools import pairwise, product

import numpy as np
import pytest

from gleanery.llm.learning import SampleSize, sample_labelled_docs
from gleanery.llm.line_quality import fit_line_model, forward_backward, score_quality
from gleanery.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_prose,
    table,
    add_duplicates_and_null_ids,
    words,
)
from tests.support import collect_rows


def make_labelled_docs(spark, texts, labels):
    rows = [*enumerate(labels), (0, labels[0]), (1, None), (None, 1), (10**9, 1)]
    docs = add_duplicates_and_null_ids(documents(spark, texts, "label"))
    return docs, table(spark, "doc_id long, label int", rows)


def generate_junk_text(seed, n_lines):
    return "\n".join("$$$ ".join(words(f"{seed}/{n}", 20)) for n in range(n_lines))


def test_forward_backward_matches_brute_force_marginals():
    rng = np.random.default_rng(1)
    chain_ids = np.repeat([4, 2, 7], [7, 1, 3])
    emissions = 2 * rng.normal(size=len(chain_ids))
    transitions = rng.normal(size=(2, 2))
    p_good = np.zeros(len(chain_ids))
    pair_marginals = np.zeros((2, 2, len(chain_ids)))
    transition_positions = [
        n for n, (a, b) in enumerate(pairwise(chain_ids), 1) if a == b
    ]
    total = 0
    for states in product((0, 1), repeat=len(chain_ids)):
        weight = np.exp(
            emissions @ states
            + sum(transitions[states[n - 1], states[n]] for n in transition_positions)
        )
        total = total + weight
        p_good = p_good + weight * np.array(states)
        for n in transition_positions:
            pair_marginals[states[n - 1], states[n], n] += weight
    actual = forward_backward(emissions, transitions, chain_ids)
    assert actual[0] == pytest.approx(p_good / total) and actual[1] == pytest.approx(
        pair_marginals / total
    )


def test_forward_backward_is_numerically_stable_on_long_chains():
    emissions = np.tile([80.0, -80.0], 50_000)
    p_good, _ = forward_backward(
        emissions, np.array([[9.0, -9], [-9, 9]]), np.zeros(len(emissions))
    )
    assert ((p_good >= 0) & (p_good <= 1)).all()


def test_sample_respects_size_limits_and_deduplicates(spark):
    texts = [
        *(generate_prose(n, 10) for n in range(40)),
        *["copy"] * 30,
        generate_prose("long", 900),
        "",
        None,
    ]
    docs, labels = make_labelled_docs(spark, texts, [0] * 40 + [1] * 33)
    sample = collect_rows(
        sample_labelled_docs(docs, labels, SampleSize(max_documents=20, max_bytes=4000))
    )
    assert [row["text"] for row in sample if row["label"]] == ["copy"] and len(
        sample
    ) == 11
    assert sum(row["weight"] for row in sample) == pytest.approx(11)


def test_lines_are_labelled_and_weighted_by_length(spark):
    texts = [
        (
            generate_prose(n, 30 + n)
            if n % 3
            else f"{generate_prose(n, 6)}\n{generate_junk_text(n, 4)}"
        )
        for n in range(90)
    ]
    model = fit_line_model(
        *make_labelled_docs(spark, texts, [int(n % 3 > 0) for n in range(90)])
    )
    lines = [
        *generate_prose("new", 96).split("\n"),
        "",
        *generate_junk_text("new", 4).split("\n"),
    ]
    scored_df = score_quality(
        documents(spark, ["\n".join(lines), *EDGE_CASE_TEXTS], "score"), model
    )

    mixed_row, *edge_case_rows = collect_rows(scored_df.orderBy("doc_id"))
    predictions = {line["line_no"]: line["is_good"] for line in mixed_row["lines"]}
    assert [predictions.get(n) for n in (1, 2, 3, 5, 7, 8, 9)] == [
        *[True] * 3,
        None,
        *[False] * 3,
    ]
    good_length = sum(
        line["p_good"] * len(lines[line["line_no"] - 1]) for line in mixed_row["lines"]
    )
    assert mixed_row["score"] == pytest.approx(good_length / sum(map(len, lines)))
    assert [row["score"] for row in edge_case_rows[:4]] == [0] * 4 and edge_case_rows[
        -1
    ]["score"] > 0.9
    assert all(0 <= row["score"] <= 1 for row in edge_case_rows)


def test_learns_toxic_sentences_from_document_labels(spark):
    def generate_toxic_text(seed, suffix):
        return f"{generate_prose(seed, 40)} You grobnik{suffix}!\n{generate_prose(-seed, 30)}"

    texts = [
        (
            generate_prose(n, 80)
            if n % 4
            else generate_toxic_text(n + 1, SYLLABLES[n % 15])
        )
        for n in range(200)
    ]
    model = fit_toxicity_model(
        *make_labelled_docs(spark, texts, [int(n % 4 == 0) for n in range(200)])
    )
    new_texts = [
        generate_toxic_text(0.5, "zzz"),
        "Grobnik. Fine. Grobniks",
        *EDGE_CASE_TEXTS,
    ]
    scored_df = score_toxicity(documents(spark, new_texts, "score"), model)

    unseen_suffix_row, two_insults_row, *edge_case_rows = collect_rows(
        scored_df.orderBy("doc_id")
    )
    for row, expected in (
        (unseen_suffix_row, ["You grobnikzzz!"]),
        (two_insults_row, ["Grobnik.", "Grobniks"]),
    ):
        assert [
            row["text"][span["start"] : span["end"]] for span in row["offending"]
        ] == expected
        p_non_toxic = np.prod([1 - span["score"] for span in row["offending"]])
        assert row["score"] == pytest.approx(
            1 - (1 - model.leak) * p_non_toxic, abs=0.01
        )
    assert edge_case_rows[0]["score"] == pytest.approx(model.leak)
    assert all(row["score"] < 0.5 and not row["offending"] for row in edge_case_rows)


def test_false_negative_cost_shifts_score_of_ambiguous_word(spark):
    texts = [f"Note {n * 7919 % 701}. {'Grobnik!' * (n < 100)}" for n in range(700)]
    examples = make_labelled_docs(spark, texts, [int(n < 42) for n in range(700)])
    for miss_cost, expected in ((1, 42 / 100), (2, 84 / 142)):
        model = fit_toxicity_model(*examples, miss_cost=miss_cost)
        (row,) = collect_rows(score_toxicity(documents(spark, ["Grobnik!"]), model))
        assert row["score"] == pytest.approx(expected, abs=0.05)


def test_scores_match_reference_noisy_or_and_tied_sentences_are_all_reported(spark):
    weights = {" grob": 1.3, "bnik ": 0.9, " ugh ": 1.2}
    model = ToxicityModel(tuple(weights), np.array([*weights.values()]), leak=0.02)
    rng = random.Random(4)
    vocabulary = ["Grobnik", "grob", "ugh,", "picnik!", "fine.", "so\n", "a?"]
    texts = [
        "Ugh. Fine. Ugh. Ugh. Ugh.",
        *(" ".join(rng.choices(vocabulary, k=n)) for n in range(40)),
    ]
    rows = collect_rows(
        score_toxicity(documents(spark, texts), model).orderBy("doc_id")
    )
    for text, row in zip(texts, rows):
        p_non_toxic = 1 - model.leak
        for sentence in re.split(r"\n|[.!?] ", text):
            terms = [word.strip(".,!?") for word in sentence.lower().split()]
            features = {
                feature
                for t in terms
                for feature in (f" {t} ", f" {t[:-1][:4]}", f"{t[1:][-4:]} ")
            }
            weight_sum = sum(
                weight for feature, weight in weights.items() if feature in features
            )
            p_non_toxic *= (1 + np.exp(-2)) / (1 + np.exp(weight_sum - 2))
        assert row["score"] == pytest.approx(1 - p_non_toxic)
    assert [span["start"] for span in rows[0]["offending"]] == [0, 11, 16, 21]


def test_models_fitted_without_labels_still_score(spark):
    docs, labels = make_labelled_docs(spark, ["a b", None], [None, None])
    quality_df = score_quality(docs, fit_line_model(docs, labels))
    assert {row["score"] for row in collect_rows(quality_df)} == {0, 0.5}
    toxicity_df = score_toxicity(docs, fit_toxicity_model(docs, labels))
    assert all(0 <= row["score"] < 0.1 for row in collect_rows(toxicity_df))
