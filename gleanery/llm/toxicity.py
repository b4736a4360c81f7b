"""Sentence-level toxicity detection, trained on document labels (multiple-instance learning).

A document is a bag of sentences, and is toxic if any of them is. Each sentence has a logistic
score, and the scores combine by noisy-or: P(toxic) = 1 - (1 - leak) (1 - p1) (1 - p2) ...
Maximising the likelihood of the document labels lets a single sentence explain a label, so the
model learns which sentence is responsible. The *leak* is the probability of a toxic label that no
sentence explains.

A sentence's features are its *cues*: the words, prefixes and suffixes that are significantly more
frequent in toxic documents. A sentence without cues scores 0, so length alone never raises a score.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.llm import blocks
from gleanery.llm.frames import annotate
from gleanery.llm.learning import (
    SampleSize,
    minimize_adam,
    sample_labelled_docs,
    sigmoid,
)

DEFAULT_SAMPLE_SIZE = SampleSize(max_documents=12_000, max_bytes=48 << 20)
_START_LENGTHS = (3, 4, 5, 6, 7)
_END_LENGTHS = (4, 5)
# Cue selection thresholds: minimum toxic-to-clean frequency ratio, and minimum G statistic.
_MIN_LIFT, _MIN_EVIDENCE = 4, 10
_L1_PENALTY = 1.0
# Fixed intercept of the sentence-level logistic model, in log-odds.
_BIAS = -2.0
_SCORES_SCHEMA = (
    "score double, offending array<struct<start: long, end: long, score: double>>"
)


class Sentences(NamedTuple):
    """Sentences that concatenate to the input texts, and the source text index of each."""

    texts: pa.Array
    owner: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """A noisy-or model with one weight per cue. A space in a cue marks a word boundary."""

    cues: tuple[str, ...]
    weights: np.ndarray
    leak: float


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    size: SampleSize = DEFAULT_SAMPLE_SIZE,
    miss_cost: float = 2.0,
) -> ToxicityModel:
    """Fit a model on a sample, capped at ``size``, of documents with ``label`` 1 (toxic) or 0.

    A false negative costs ``miss_cost`` times as much as a false positive, so the scores are
    probabilities only when ``miss_cost`` is 1.

    Every cue in the sample gets a weight, so the sample size also bounds the model size. If either
    class is missing, no cues are selected and every document's score equals the leak probability.
    """
    sample_df = sample_labelled_docs(docs, labels, size)
    cues = _select_cues(sample_df)
    schema = "draw long, label int, weight double, hits array<struct<sentence: long, cue: long>>"
    bags = (
        sample_df.mapInArrow(partial(_build_sentence_bags, cues=cues), schema)
        .toArrow()
        .sort_by("draw")
    )
    weights, leak = _fit_noisy_or(bags, len(cues), miss_cost)
    selected = np.flatnonzero(weights > 0.01)
    return ToxicityModel(
        tuple(cues[index] for index in selected), weights[selected], leak
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, min_score: float = 0.5
) -> DataFrame:
    """Annotate each row with a toxicity ``score`` from 0 to 1 and its ``offending`` sentences.

    Offending sentences are those scoring at least ``min_score``. If only the combined score reaches
    that threshold, the highest-scoring sentence is reported, including ties. Each has a ``start``
    and an exclusive ``end`` in code points. A null or empty text scores the leak probability.
    """

    def score_batch(texts: pa.Array) -> dict:
        sentences = split_sentences(texts)
        text_idx = sentences.owner
        sentence_idx, cue_idx = _find_cue_hits(sentences.texts, model.cues)
        hazard = _hazard(
            np.bincount(sentence_idx, model.weights[cue_idx], len(text_idx))
        )
        sentence_scores = -np.expm1(-hazard)
        doc_scores = 1 - (1 - model.leak) * np.exp(
            -np.bincount(text_idx, hazard, len(texts))
        )

        max_scores = np.zeros(len(texts))
        np.maximum.at(max_scores, text_idx, sentence_scores)
        thresholds = np.where(
            doc_scores >= min_score, np.minimum(max_scores, min_score), min_score
        )
        flagged = np.flatnonzero(
            (sentence_scores >= thresholds[text_idx]) & (sentence_scores > 0)
        )
        lengths = pc.utf8_length(sentences.texts).to_numpy().astype(np.int64)
        offsets = np.cumsum(lengths) - lengths
        start = offsets[flagged] - offsets[np.searchsorted(text_idx, text_idx[flagged])]
        trimmed_length = pc.utf8_length(
            pc.utf8_rtrim_whitespace(sentences.texts.take(flagged))
        ).to_numpy()
        offending = blocks.build_struct_lists(
            text_idx[flagged],
            len(texts),
            start=start,
            end=start + trimmed_length,
            score=sentence_scores[flagged],
        )
        return {"score": doc_scores, "offending": offending}

    return annotate(docs, score_batch, _SCORES_SCHEMA)


def split_sentences(texts: pa.Array) -> Sentences:
    """Split texts after each line feed, and after each space that follows ``.``, ``!`` or ``?``."""
    data, text_offsets = blocks.byte_view(texts)
    is_terminator = (data == ord(".")) | (data == ord("!")) | (data == ord("?"))
    is_sentence_end = data == ord("\n")
    is_sentence_end[1:] |= is_terminator[:-1] & (data[1:] == ord(" "))
    text_starts = text_offsets[text_offsets < len(data)]
    is_sentence_end[text_starts] = data[text_starts] == ord("\n")
    sentence_offsets = np.union1d(np.flatnonzero(is_sentence_end) + 1, text_offsets)
    text_idx = np.searchsorted(text_offsets, sentence_offsets[:-1], "right") - 1
    return Sentences(
        blocks.split_bytes(data, sentence_offsets).view(pa.string()), text_idx
    )


def _extract_term_features(terms: pa.Array) -> pa.Array:
    """Return the full terms, followed by their proper prefixes and suffixes at each length."""

    def add_boundaries(left: str, values: pa.Array, right: str) -> pa.Array:
        return pc.binary_join_element_wise(left, values, right, "")

    terms = terms.cast(pa.string())
    substring = pc.utf8_slice_codeunits
    heads = add_boundaries(" ", substring(terms, 0, -1), "")
    tails = add_boundaries("", substring(terms, 1), " ")
    prefixes = [substring(heads, 0, length + 1) for length in _START_LENGTHS]
    suffixes = [substring(tails, -length - 1) for length in _END_LENGTHS]
    return pa.concat_arrays([add_boundaries(" ", terms, " "), *prefixes, *suffixes])


def _text_feature_pairs(
    terms: blocks.Words, feature_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, feature id) pairs.

    ``feature_ids`` holds an id for each output of ``_extract_term_features``, or -1 to skip it.
    """
    features_by_term = feature_ids.reshape(-1, max(len(terms.vocabulary), 1))
    has_feature = (features_by_term >= 0).any(axis=0)[terms.ids]
    text_idx, term_ids = blocks.distinct_pairs(
        terms.owner[has_feature], terms.ids[has_feature]
    )
    text_idx = np.tile(text_idx, len(features_by_term))
    feature_ids = features_by_term[:, term_ids].ravel()
    return blocks.distinct_pairs(
        text_idx[feature_ids >= 0], feature_ids[feature_ids >= 0]
    )


def _find_cue_hits(
    sentences: pa.Array, cues: tuple[str, ...]
) -> tuple[np.ndarray, np.ndarray]:
    terms = blocks.normalize_words(blocks.split_words(sentences))
    cue_idx = pc.index_in(
        _extract_term_features(terms.vocabulary), pa.array(cues, pa.string())
    )
    return _text_feature_pairs(terms, cue_idx.fill_null(-1).to_numpy())


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks.iter_text_blocks(batches):
        terms = blocks.normalize_words(blocks.split_words(block["text"]))
        features = _extract_term_features(terms.vocabulary).dictionary_encode()
        text_idx, feature_ids = _text_feature_pairs(terms, features.indices.to_numpy())
        labels = block["label"].to_numpy()[text_idx]
        n_clean, n_toxic = blocks.crosstab(
            labels, feature_ids, 2, len(features.dictionary)
        )
        yield pa.record_batch(
            {"cue": features.dictionary, "clean": n_clean, "toxic": n_toxic}
        )


def _select_cues(sample_df: DataFrame) -> tuple[str, ...]:
    """Select features that are significantly more frequent in toxic documents (lift and G-test)."""
    class_sizes = dict(sample_df.groupBy("label").count().collect())
    if len(class_sizes) < 2:
        return ()
    counts_df = sample_df.mapInArrow(
        _count_features, "cue string, clean long, toxic long"
    )
    counts_df = counts_df.groupBy("cue").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    clean, toxic = F.col("clean"), F.col("toxic")
    pooled_rate = (clean + toxic) / (class_sizes[0] + class_sizes[1])

    def g_test_term(observed: Column, expected: Column) -> Column:
        return F.when(
            observed > 0, 2 * observed * F.log(observed / expected)
        ).otherwise(0)

    g_statistic = sum(
        g_test_term(observed, size * pooled_rate)
        + g_test_term(size - observed, size * (1 - pooled_rate))
        for observed, size in ((clean, class_sizes[0]), (toxic, class_sizes[1]))
    )
    high_lift_df = counts_df.filter(
        toxic * class_sizes[0] >= _MIN_LIFT * clean * class_sizes[1]
    )
    return tuple(
        sorted(
            row.cue
            for row in high_lift_df.filter(g_statistic >= _MIN_EVIDENCE).collect()
        )
    )


def _build_sentence_bags(
    batches: Iterator[pa.RecordBatch], cues: tuple[str, ...]
) -> Iterator[pa.RecordBatch]:
    for block in blocks.iter_text_blocks(batches):
        sentences = split_sentences(block["text"])
        sentence_idx, cue_idx = _find_cue_hits(sentences.texts, cues)
        hits = blocks.build_struct_lists(
            sentences.owner[sentence_idx],
            len(block),
            sentence=sentence_idx,
            cue=cue_idx,
        )
        yield block.select(["draw", "label", "weight"]).append_column("hits", hits)


def _hazard(weight_sums: np.ndarray) -> np.ndarray:
    """Return each sentence's -log(1 - p) minus the no-cue baseline. Noisy-or sums these values."""
    return np.logaddexp(0, _BIAS + weight_sums) - np.logaddexp(0, _BIAS)


def _fit_noisy_or(
    bags: pa.Table, n_cues: int, miss_cost: float
) -> tuple[np.ndarray, float]:
    """Fit the leak and non-negative, L1-regularised cue weights by maximum likelihood."""
    is_toxic = bags["label"].to_numpy() == 1
    sample_weight = bags["weight"].to_numpy() * np.where(is_toxic, miss_cost, 1)
    hits = bags["hits"].combine_chunks()
    bag_idx = pc.list_parent_indices(hits).to_numpy()
    cue_idx = hits.flatten().field("cue").to_numpy()
    is_new_sentence = blocks.run_start_mask(
        bag_idx, hits.flatten().field("sentence").to_numpy()
    )
    sentence_idx, bag_idx = np.cumsum(is_new_sentence) - 1, bag_idx[is_new_sentence]

    def gradient(params: np.ndarray) -> np.ndarray:
        leak_logit = params[0]
        weight_sums = np.bincount(sentence_idx, params[1:][cue_idx], len(bag_idx))
        bag_hazard = np.logaddexp(0, leak_logit) + np.bincount(
            bag_idx, _hazard(weight_sums), len(sample_weight)
        )
        bag_grad = sample_weight * np.where(
            is_toxic, -1 / np.expm1(np.minimum(bag_hazard, 50)), 1
        )
        sentence_grad = bag_grad[bag_idx] * sigmoid(_BIAS + weight_sums)
        cue_grad = (
            np.bincount(cue_idx, sentence_grad[sentence_idx], n_cues) + _L1_PENALTY
        )
        return np.append(bag_grad.sum() * sigmoid(leak_logit), cue_grad)

    initial_params = np.append(-4.0, np.full(n_cues, 0.5))
    lower_bounds = np.append(-12.0, np.zeros(n_cues))
    params = minimize_adam(
        gradient, initial_params, n_steps=400, step_size=0.1, lowest=lower_bounds
    )
    return params[1:], float(sigmoid(params[0]))
