"""Document quality from a linear-chain conditional random field over lines (Lafferty et al., 2001).

Each line is classified as good or bad. Emission scores use surface features of the line and its
two neighbours, and transition weights encourage adjacent lines to share a label. Forward-backward
gives each line's marginal probability of being good, and the document score is their
length-weighted mean.

Only documents are labelled. Lines initially inherit the document label, but a bad document often
has a clean heading or footer. A first-pass model therefore scores lines independently and
pseudo-labels the best lines of bad documents as good. The CRF is then fitted to those labels by
maximum conditional likelihood.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gleanery.llm import blocks
from gleanery.llm.frames import annotate
from gleanery.llm.learning import (
    SampleSize,
    minimize_adam,
    sample_labelled_docs,
    sigmoid,
)

DEFAULT_SAMPLE_SIZE = SampleSize(max_documents=3000, max_bytes=8 << 20)
# Maximum fraction of a bad document's length that is pseudo-labelled as good for training.
_PSEUDO_LABEL_FRACTION = 0.3
_L2_PENALTY = 1e-4
_SCORES_SCHEMA = (
    "score double, lines array<struct<line_no: long, p_good: double, is_good: boolean>>"
)


class Lines(NamedTuple):
    """Non-blank lines of a text batch, in order, with current, previous and next line features."""

    owner: np.ndarray
    number: np.ndarray
    length: np.ndarray
    features: np.ndarray


@dataclass(frozen=True)
class LineModel:
    """CRF parameters. Emission logits are ``features @ weights + bias``; state 0 is bad, 1 good."""

    weights: np.ndarray
    bias: float
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, sequence_ids: np.ndarray) -> np.ndarray:
        return forward_backward(
            features @ self.weights + self.bias, self.transitions, sequence_ids
        )[0]


def fit_line_model(
    docs: DataFrame, labels: DataFrame, size: SampleSize = DEFAULT_SAMPLE_SIZE
) -> LineModel:
    """Fit the model on a sample, bounded by ``size``, of documents labelled 1 (good) or 0 (bad).

    If there are no labelled lines, the model predicts a probability of 0.5 for every line.
    """
    sample = sample_labelled_docs(docs, labels, size).toArrow().sort_by("draw")
    lines = featurize_lines(sample["text"].combine_chunks())
    if not len(lines.owner):
        return LineModel(np.zeros(lines.features.shape[1]), 0.0, np.zeros((2, 2)))
    is_good = sample["label"].to_numpy()[lines.owner] == 1
    # A document's total weight grows sublinearly, with the square root of its line count.
    sample_weight = sample["weight"].to_numpy()[lines.owner]
    sample_weight /= np.sqrt(np.bincount(lines.owner))[lines.owner]

    line_features = lines.features[:, : lines.features.shape[1] // 3]
    singleton_ids = np.arange(len(is_good))
    p_good = _fit_crf(line_features, is_good, sample_weight, singleton_ids).marginals(
        line_features, singleton_ids
    )
    return _fit_crf(
        lines.features,
        is_good | _select_best_lines(lines, p_good),
        sample_weight,
        lines.owner,
    )


def score_quality(docs: DataFrame, model: LineModel) -> DataFrame:
    """Annotate each row with a quality ``score`` from 0 to 1 and per-line predictions in ``lines``.

    Line numbers are 1-based, and blank lines are omitted. A line is good if its probability is at
    least 0.5. A null, empty or blank text scores 0.
    """

    def score_batch(texts: pa.Array) -> dict:
        lines = featurize_lines(texts)
        p_good = model.marginals(lines.features, lines.owner)
        good_length = np.bincount(lines.owner, p_good * lines.length, len(texts))
        total_length = np.bincount(lines.owner, lines.length, len(texts))
        return {
            "score": np.minimum(good_length / np.maximum(total_length, 1), 1.0),
            "lines": blocks.build_struct_lists(
                lines.owner,
                len(texts),
                line_no=lines.number,
                p_good=p_good,
                is_good=p_good >= 0.5,
            ),
        }

    return annotate(docs, score_batch, _SCORES_SCHEMA)


def featurize_lines(texts: pa.Array) -> Lines:
    """Split on line feeds and extract features. A missing neighbour reuses the line's features."""
    raw_lines = pc.split_pattern(texts, "\n")
    n_lines = raw_lines.value_lengths().to_numpy()
    lines = pc.utf8_trim_whitespace(raw_lines.flatten())
    length = pc.utf8_length(lines).to_numpy()
    non_blank = np.flatnonzero(length)
    doc_idx = np.repeat(np.arange(len(texts)), n_lines)[non_blank]
    line_features = _compute_line_features(lines.take(non_blank), doc_idx)
    is_first = blocks.run_start_mask(doc_idx)
    line_idx = np.arange(len(doc_idx))
    features = np.hstack(
        [
            line_features,
            line_features[line_idx - ~is_first],
            line_features[line_idx + ~np.roll(is_first, -1)],
        ]
    )
    return Lines(
        doc_idx,
        blocks.concat_ranges(1, n_lines)[non_blank],
        length[non_blank],
        features,
    )


def forward_backward(
    logits: np.ndarray, transitions: np.ndarray, sequence_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's marginal probability of being good, and the pairwise marginals.

    Entry [i, j, line] of the latter is the probability of a transition from state i to j.
    Consecutive lines with equal ``sequence_ids`` form a sequence, whose first line has no incoming
    transition. Matrix products use a parallel prefix scan, so a million lines take twenty passes.
    """
    is_first = blocks.run_start_mask(sequence_ids)
    emissions = sigmoid(np.clip(logits, -30, 30))
    # A first line's matrix has identical rows, making it independent of the previous sequence.
    potentials = np.where(is_first, 1, np.exp(transitions)[:, :, None]) * np.stack(
        [1 - emissions, emissions]
    )
    prefix = potentials.copy()
    suffix = potentials.copy()
    stride = 1
    max_length = blocks.find_runs(sequence_ids)[1].max(initial=0)
    while stride < max_length:
        prefix[..., stride:] = _scaled_matmul(
            prefix[..., :-stride], prefix[..., stride:]
        )
        suffix[..., :-stride] = _scaled_matmul(
            suffix[..., :-stride], suffix[..., stride:]
        )
        stride *= 2
    forward = prefix.sum(axis=0)
    backward = np.roll(suffix.sum(axis=1), -1, axis=1)
    pairwise = np.roll(forward, 1, axis=1)[:, None] * potentials * backward
    pairwise /= pairwise.sum(axis=(0, 1))
    return np.minimum(pairwise[:, 1].sum(axis=0), 1), pairwise * ~is_first


def _scaled_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply 2 x 2 matrices batched along the last axis, normalising to avoid underflow."""
    product = left[:, :1] * right[0] + left[:, 1:] * right[1]
    return product / product.sum(axis=(0, 1))


def _compute_line_features(lines: pa.Array, doc_idx: np.ndarray) -> np.ndarray:
    """Return one row of vocabulary-independent features per line."""
    words = blocks.split_words(lines)
    class_counts = blocks.count_character_classes(lines)
    n_chars = class_counts.sum(axis=1)
    n_words = np.maximum(words.counts, 1)
    class_ratios = class_counts / n_chars[:, None]
    word_ids = words.ids.astype(np.int64)
    vocabulary = words.vocabulary
    word_length = pc.utf8_length(vocabulary).to_numpy()[word_ids]
    bigram_hash = (
        blocks.splitmix64(word_ids << 32 | np.roll(word_ids, 1))
        + blocks.splitmix64(doc_idx)[words.owner]
    )
    has_previous = ~blocks.run_start_mask(words.owner)
    is_repeated_bigram = np.zeros(len(word_ids), bool)
    is_repeated_bigram[has_previous] = (
        pd.Series(bigram_hash[has_previous]).duplicated(keep=False).to_numpy()
    )
    word_flags = [
        word_length <= 3,
        word_length >= 15,
        pc.utf8_is_alpha(vocabulary).to_numpy(False)[word_ids],
        pc.equal(pc.utf8_trim(vocabulary, blocks.PUNCTUATION), "").to_numpy(False)[
            word_ids
        ],
        ~blocks.run_start_mask(words.owner, word_ids),
        is_repeated_bigram,
    ]
    word_ratios = [
        np.bincount(words.owner, flag, len(lines)) / n_words for flag in word_flags
    ]
    n_distinct = np.bincount(
        blocks.distinct_pairs(words.owner, word_ids)[0], minlength=len(lines)
    )
    features = [
        class_ratios,
        np.sqrt(class_ratios),
        *word_ratios,
        n_distinct / n_words,
        np.log(np.minimum(n_chars, 2000)),
        np.log(np.minimum(n_chars / n_words, 50)),
        pc.match_substring_regex(lines, r"^\p{Lu}").to_numpy(False),
        pc.match_substring_regex(lines, r"[^.!?][.!?]$").to_numpy(False),
    ]
    return np.column_stack(features).astype(np.float32)


def _select_best_lines(lines: Lines, p_good: np.ndarray) -> np.ndarray:
    """Flag lines predicted good, best first, up to a fixed fraction of each document's length."""
    order = np.lexsort((-p_good, lines.owner))
    doc_lengths = np.bincount(lines.owner, lines.length)
    cumulative_length = np.empty(len(order))
    cumulative_length[order] = (
        np.cumsum(lines.length[order])
        - (np.cumsum(doc_lengths) - doc_lengths)[lines.owner]
    )
    return (p_good > 0.5) & (
        cumulative_length <= _PSEUDO_LABEL_FRACTION * doc_lengths[lines.owner]
    )


def _fit_crf(
    features: np.ndarray,
    is_good: np.ndarray,
    sample_weight: np.ndarray,
    sequence_ids: np.ndarray,
) -> LineModel:
    """Fit an L2-regularised CRF. The log-loss gradient is expected minus observed feature counts."""
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 0.05
    scaled = np.column_stack(
        [(features - mean) / scale, np.ones(len(sequence_ids), np.float32)]
    )
    sample_weight = sample_weight / sample_weight.sum()
    states = np.stack([~is_good, is_good])
    transition_mask = (
        np.roll(states, 1, axis=1)[:, None]
        & states
        & ~blocks.run_start_mask(sequence_ids)
    )
    observed_transitions = transition_mask @ sample_weight

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        logits = (scaled @ params[4:].astype(np.float32)).astype(float)
        p_good, pairwise = forward_backward(
            logits, params[:4].reshape(2, 2), sequence_ids
        )
        errors = (sample_weight * (p_good - is_good)).astype(np.float32)
        return (
            np.append(pairwise @ sample_weight - observed_transitions, errors @ scaled)
            + _L2_PENALTY * params
        )

    params = minimize_adam(
        compute_gradient, np.zeros(4 + scaled.shape[1]), n_steps=80, step_size=0.15
    )
    weights = params[4:-1] / scale
    return LineModel(
        weights, float(params[-1] - mean @ weights), params[:4].reshape(2, 2)
    )
