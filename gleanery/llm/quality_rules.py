"""Reject documents whose character or common-word distribution matches no language profile.

A language's *profile* is estimated from the corpus: the median frequency of each character class,
which is robust to outliers, and the frequencies of its most common words. A profile is used as a
reference only if it resembles prose, regardless of how much text it was fitted on. A document's two
histograms are compared with a profile's by Jensen-Shannon distance, from 0 (identical) to 1
(disjoint). Every word has equal weight in both, so one long number or address cannot skew a score.

Short texts deviate from any profile through sampling noise. Each check therefore has a minimum
length, and its threshold is widened by the distance expected at that sample size.
"""

from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleanery.llm import blocks
from gleanery.llm.frames import annotate, save, valid_utf8_text

SYMBOLS = "#*$%&|<>"
_SHARE_BINS = 1000
_LETTERS_ONLY_DISTRIBUTION = np.array(
    [char_class == "letter" for char_class in blocks.CHARACTER_CLASSES], float
)
_QUALITY_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, char_distance double, word_distance double, reason string, kept boolean
"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter.

    A document needs at least ``min_words`` words, and at most ``max_repeat_percent`` of them may be
    in repeated n-grams of ``repeat_window`` words. The check on the ``n_common_words`` most common
    words only applies to documents with at least ``min_words_for_common`` words.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_char_distance: float = 0.3
    max_word_distance: float = 0.22
    n_common_words: int = 24
    min_words_for_common: int = 40


class LanguageProfile(NamedTuple):
    """Relative frequencies of ``blocks.CHARACTER_CLASSES``, and of common words among all words."""

    characters: tuple[float, ...]
    words: Mapping[str, float]


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    profiles: Mapping[str, LanguageProfile] | None = None,
) -> DataFrame:
    """Annotate each row with quality metrics, a ``kept`` flag and the rejection ``reason``.

    Words are split on ASCII whitespace. The reason is the first failed check among ``short``,
    ``repetitive``, ``characters`` and ``words``; the first two also set ``base_failed``. A document
    exactly at a threshold passes. A null or empty text fails as ``short`` and has null distances.

    Distances are measured to the nearest of ``profiles``, or are 1 if there are none, so a
    document's own ``lang`` is ignored and may be null or wrong. By default, profiles are fitted on
    ``docs``; supply additional ones for scripts that do not separate words with spaces.
    """
    if profiles is None:
        profiles = fit_language_profiles(docs, rules)
    return annotate(
        docs,
        partial(_evaluate_block, rules=rules, profiles=[*profiles.values()]),
        _QUALITY_SCHEMA,
    )


def fit_language_profiles(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> dict[str, LanguageProfile]:
    """Fit a profile per ``lang`` from the documents that pass the base rules. Null maps to ``""``.

    To keep low-quality text from becoming its own reference, only documents close to a letters-only
    distribution are used. A language also gets no common words unless they recur often enough that
    a text without them would exceed ``max_word_distance``.
    """
    texts = docs.select(valid_utf8_text(), _language_column(docs))
    counts = texts.mapInArrow(
        partial(_count_profile_features, rules=rules),
        "lang string, term string, bin long, n long",
    )
    counts = save(counts.groupBy("lang", "term", "bin").agg(F.sum("n").alias("n")))
    n_words_by_lang = dict(
        counts.where("term IS NOT NULL").groupBy("lang").sum("n").collect()
    )

    rank_window = Window.partitionBy("lang").orderBy(F.desc("n"), "term")
    ranked = counts.where("term != ''").withColumn(
        "rank", F.row_number().over(rank_window)
    )
    top_terms = defaultdict(dict)
    for row in sorted(
        ranked.where(F.col("rank") <= rules.n_common_words).drop("bin").collect()
    ):
        top_terms[row.lang][row.term] = row.n

    medians = (
        counts.where("bin IS NOT NULL")
        .groupBy("lang", F.expr(f"bin div {_SHARE_BINS + 1}"))
        .agg(F.expr(f"percentile(bin % {_SHARE_BINS + 1}, 0.5, n)"))
    )
    medians_by_lang = {
        lang: np.zeros(len(blocks.CHARACTER_CLASSES)) for lang in n_words_by_lang
    }
    for lang, class_idx, median in medians.collect():
        medians_by_lang[lang][class_idx] = median
    return {
        lang: LanguageProfile(
            characters=tuple((class_medians / max(class_medians.sum(), 1)).tolist()),
            words=_select_common_words(top_terms[lang], n_words_by_lang[lang], rules),
        )
        for lang, class_medians in sorted(medians_by_lang.items())
    }


def jensen_shannon_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the distance from each row's histogram in ``counts`` to a ``reference`` distribution."""

    def entropy(p: np.ndarray) -> np.ndarray:
        return -(p * np.log2(np.where(p > 0, p, 1))).sum(axis=-1)

    observed = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    divergence = (
        entropy((observed + reference) / 2)
        - (entropy(observed) + entropy(reference)) / 2
    )
    return np.sqrt(np.clip(divergence, 0, 1))


def _language_column(docs: DataFrame) -> Column:
    return (
        F.coalesce("lang", F.lit("")) if "lang" in docs.columns else F.lit("")
    ).alias("lang")


def _character_class_histograms(words: blocks.Words) -> np.ndarray:
    """Return one character-class histogram per text, giving each word a total weight of 1."""
    class_counts = blocks.count_character_classes(words.vocabulary)
    class_freqs = (class_counts / class_counts.sum(axis=1, keepdims=True)).T
    n_texts = len(words.counts)
    return np.column_stack(
        [np.bincount(words.owner, freqs[words.ids], n_texts) for freqs in class_freqs]
    )


def _count_repeated_words(words: blocks.Words, window_size: int) -> np.ndarray:
    starts = np.flatnonzero(blocks.count_remaining_words(words) >= window_size)
    hashes = blocks.window_hashes(words, window_size)[starts]
    hashes += blocks.splitmix64(np.arange(len(words.counts)))[words.owner[starts]]
    starts = starts[pd.Series(hashes).duplicated(keep=False).to_numpy()]
    # Clip each repeated window at the start of the next so overlapping words are counted once.
    n_covered = np.minimum(np.diff(starts, append=len(words.ids)), window_size)
    return np.bincount(words.owner[starts], n_covered, len(words.counts)).astype(
        np.int64
    )


def _check_base_rules(
    n_words: np.ndarray, n_repeated: np.ndarray, rules: QualityRules
) -> list[np.ndarray]:
    return [
        n_words < rules.min_words,
        100 * n_repeated > rules.max_repeat_percent * n_words,
    ]


def _count_profile_features(
    batches: Iterator[pa.RecordBatch], rules: QualityRules
) -> Iterator[pa.RecordBatch]:
    """Yield per-language counts of each ``term`` and each character-class frequency ``bin``."""
    for block in blocks.iter_text_blocks(batches):
        words = blocks.split_words(block["text"])
        failures = _check_base_rules(
            words.counts, _count_repeated_words(words, rules.repeat_window), rules
        )
        terms = blocks.normalize_words(words)
        histograms = _character_class_histograms(words)
        failures.append(
            jensen_shannon_distance(histograms, _LETTERS_ONLY_DISTRIBUTION)
            > rules.max_char_distance
        )
        quantized_freqs = np.rint(
            _SHARE_BINS
            * histograms
            / np.maximum(histograms.sum(axis=1, keepdims=True), 1)
        )
        bins = quantized_freqs.astype(np.int64) + (_SHARE_BINS + 1) * np.arange(
            histograms.shape[1]
        )
        languages = block["lang"].dictionary_encode()
        lang_ids = np.where(np.any(failures, axis=0), -1, languages.indices.to_numpy())

        def count_by_language(
            doc_idx: np.ndarray, values: np.ndarray
        ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
            keys = lang_ids[doc_idx].astype(np.int64) << 32 | values
            keys, counts = np.unique(keys[keys >= 0], return_counts=True)
            return languages.dictionary.take(keys >> 32), keys & 0xFFFFFFFF, counts

        lang, term_ids, n = count_by_language(terms.owner, terms.ids)
        null_bins = pa.nulls(len(n), pa.int64())
        yield pa.record_batch(
            {
                "lang": lang,
                "term": terms.vocabulary.take(term_ids),
                "bin": null_bins,
                "n": n,
            }
        )
        lang, bin_ids, n = count_by_language(
            np.arange(bins.size) // bins.shape[1], bins.ravel()
        )
        null_terms = pa.nulls(len(n), terms.vocabulary.type)
        yield pa.record_batch(
            {"lang": lang, "term": null_terms, "bin": bin_ids, "n": n}
        )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _select_common_words(
    counts: Mapping[str, int], n_words: int, rules: QualityRules
) -> dict[str, float]:
    """Return the words' relative frequencies, or an empty dict if they are not discriminative.

    The check discounts each word's first occurrence, which is no evidence that the word is common.
    """
    discounted_freqs = _append_oov_bin([(n - 1) / n_words for n in counts.values()])
    is_discriminative = (
        jensen_shannon_distance(np.eye(len(discounted_freqs))[-1:], discounted_freqs)[0]
        > rules.max_word_distance
    )
    return {word: n / n_words for word, n in counts.items() if is_discriminative}


def _append_oov_bin(freqs: Collection[float]) -> np.ndarray:
    """Append an out-of-vocabulary bin that holds the remaining probability mass."""
    return np.array([*freqs, max(1 - sum(freqs), 0)])


def _word_distances(
    terms: blocks.Words, profiles: Collection[LanguageProfile]
) -> Iterator[np.ndarray]:
    """Yield the texts' word distances to each profile, counting terms once for all profiles."""
    common_words = pa.array(
        [word for profile in profiles for word in profile.words], terms.vocabulary.type
    )
    term_ids = pc.index_in(common_words, terms.vocabulary).fill_null(-1).to_numpy()
    keys = (terms.ids.astype(np.int64) << 32 | terms.owner)[
        np.isin(terms.ids, term_ids)
    ]
    keys, key_counts = np.unique(keys, return_counts=True)
    starts, ends = np.searchsorted(keys >> 32, [term_ids, term_ids + 1])
    offset = 0
    for profile in profiles:
        bins = np.arange(len(profile.words))
        lengths = ends[offset + bins] - starts[offset + bins]
        match_idx = blocks.concat_ranges(starts[offset + bins], lengths)
        counts = np.zeros((len(terms.counts), len(bins) + 1), np.int64)
        counts[keys[match_idx] & 0xFFFFFFFF, np.repeat(bins, lengths)] = key_counts[
            match_idx
        ]
        counts[:, -1] = terms.counts - counts.sum(axis=1)
        offset += len(bins)
        yield jensen_shannon_distance(counts, _append_oov_bin(profile.words.values()))


def _distance_threshold(
    max_distance: float, n_bins: int, sample_size: np.ndarray
) -> np.ndarray:
    """Widen ``max_distance`` to allow for sampling noise.

    A sample's expected divergence from its source distribution is (bins - 1) / (8 n ln 2). The
    threshold allows twice that.
    """
    return np.sqrt(
        max_distance**2 + (n_bins - 1) / (4 * np.log(2) * np.maximum(sample_size, 1))
    )


def _evaluate_block(
    texts: pa.Array, rules: QualityRules, profiles: Collection[LanguageProfile]
) -> dict:
    words = blocks.split_words(texts)
    terms = blocks.normalize_words(words)
    histograms = _character_class_histograms(words)
    n_repeated = _count_repeated_words(words, rules.repeat_window)
    char_distance, word_distance = np.ones((2, len(texts)))
    for class_freqs, _ in profiles:
        char_distance = char_distance.clip(
            max=jensen_shannon_distance(histograms, np.array(class_freqs))
        )
    for distance in _word_distances(
        terms, [profile for profile in profiles if profile.words]
    ):
        word_distance = word_distance.clip(max=distance)
    char_distance[words.counts < max(rules.min_words, 1)] = np.nan
    word_distance[words.counts < max(rules.min_words_for_common, 1)] = np.nan

    base_failures = _check_base_rules(words.counts, n_repeated, rules)
    failures = [
        *base_failures,
        char_distance
        > _distance_threshold(
            rules.max_char_distance, histograms.shape[1], words.counts
        ),
        word_distance
        > _distance_threshold(
            rules.max_word_distance, rules.n_common_words + 1, words.counts
        ),
    ]
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
    utf8_texts = texts.cast(pa.large_binary()).to_pylist()
    return {
        "n_words": words.counts,
        "word_chars": np.bincount(words.owner, word_lengths, len(texts)).astype(
            np.int64
        ),
        "n_symbols": [
            len(text) - len(text.translate(None, SYMBOLS.encode()))
            for text in utf8_texts
        ],
        "n_dup_lines": list(map(_count_duplicate_lines, utf8_texts)),
        "n_repeat_words": n_repeated,
        "base_failed": np.logical_or(*base_failures),
        "char_distance": pa.array(char_distance, from_pandas=True),
        "word_distance": pa.array(word_distance, from_pandas=True),
        "reason": np.select(
            failures, ["short", "repetitive", "characters", "words"], None
        ).tolist(),
        "kept": ~np.any(failures, axis=0),
    }
