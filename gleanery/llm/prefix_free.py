"""Sort the suffixes of one corpus partition using prefix-free parsing (Boucher et al., 2019).

A *trigger* is a short byte window whose rolling hash is below a threshold. A *phrase* runs from one
trigger through the next, so no phrase suffix longer than a trigger is a proper prefix of another.
Two text suffixes can therefore be compared by the remainder of their phrases, with ties broken by
the phrases that follow. Only the dictionary and the parse need suffix arrays, and for repetitive
text both are much smaller than the text itself.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gleanery.llm.blocks import byte_view, run_start_mask, split_bytes, concat_ranges

TRIGGER_BYTES = 8
MEAN_PHRASE_BYTES = 32
# Base of the polynomial hash: an odd multiplier with well-mixed bits.
_HASH_BASE = 0x9E3779B97F4A7C15
_KEY_BYTES = 7
_COMPARED_BYTES = 1 << 19


def rolling_hashes(text: np.ndarray, width: int) -> np.ndarray:
    """Compute the polynomial hash of every ``width``-byte window of ``text`` by doubling."""
    hashes = (text + np.uint64(1)) * np.uint64(_HASH_BASE)
    hashed_width = 1
    while hashed_width < width:
        step = min(hashed_width, width - hashed_width)
        hashes = (
            hashes[:-step] * np.uint64(pow(_HASH_BASE, hashed_width, 1 << 64))
            + hashes[step:]
        )
        hashed_width += step
    return hashes


def sort_and_compare_windows(
    text: np.ndarray, starts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the windows of ``length`` bytes that begin at ``starts``.

    Returns the sort order and a mask, in that order, of the windows equal to their predecessor.
    """
    phrase_starts, parse = parse_phrases(text)
    phrase_idx = np.searchsorted(phrase_starts, starts, "right") - 1
    dictionary_ids = parse.indices.to_numpy()
    suffix_rank, suffix_length = _rank_dictionary_suffixes(
        parse.dictionary,
        dictionary_ids[phrase_idx],
        starts - phrase_starts[phrase_idx],
        length,
    )
    symbols = pc.rank(parse.dictionary).to_numpy()[dictionary_ids]
    parse_rank = suffix_ranks(symbols, np.arange(len(phrase_starts), 0, -1), 1, length)
    next_parse_rank = np.append(parse_rank + 1, 0)[phrase_idx + 1]
    order = np.argsort(suffix_rank * (len(phrase_starts) + 1) + next_parse_rank)

    is_equal = ~run_start_mask(suffix_rank[order]) | (suffix_length[order] >= length)
    is_equal[:1] = False
    windows = _sliding_view(text, f"V{length}")
    candidates = np.flatnonzero(is_equal)
    for batch in np.array_split(
        candidates, len(candidates) * length // _COMPARED_BYTES + 1
    ):
        current, previous = (
            windows[starts[order[batch - lag]]].view(np.uint8) for lag in (0, 1)
        )
        is_equal[batch] = (current == previous).reshape(-1, length).all(axis=1)
    return order, is_equal


def parse_phrases(text: np.ndarray) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Split ``text`` into phrases, returning their offsets and the dictionary-encoded phrases."""
    is_trigger = rolling_hashes(text, TRIGGER_BYTES) < np.uint64(
        (1 << 64) // MEAN_PHRASE_BYTES
    )
    starts = np.append(0, np.flatnonzero(is_trigger[1:]) + 1)
    lengths = np.append(starts[1:] + TRIGGER_BYTES, len(text)) - starts
    phrases = split_bytes(
        text[concat_ranges(starts, lengths)], np.append(0, np.cumsum(lengths))
    )
    return starts, phrases.dictionary_encode()


def suffix_ranks(
    keys: np.ndarray, suffix_lengths: np.ndarray, prefix_length: int, max_depth: int
) -> np.ndarray:
    """Compute each suffix's rank in the suffix array by prefix doubling.

    ``keys`` are sort keys for the first ``prefix_length`` symbols of each suffix. Equal suffixes
    share a rank, and suffixes that match in their first ``max_depth`` symbols may share one too.
    """
    rank = np.zeros(len(keys), np.int64)
    tied = np.arange(len(keys))
    while len(tied):
        order = np.argsort(keys)
        tied = tied[order]
        is_group_start = run_start_mask(keys[order])
        positions = np.arange(len(tied))
        old_group_start = np.maximum.accumulate(positions * run_start_mask(rank[tied]))
        rank[tied] += (
            np.maximum.accumulate(positions * is_group_start) - old_group_start
        )
        if prefix_length >= max_depth:
            break
        is_singleton = is_group_start & np.append(is_group_start[1:], True)
        tied = tied[~is_singleton & (suffix_lengths[tied] >= prefix_length)]
        next_rank = (rank.take(tied + prefix_length, mode="clip") + 1) * (
            suffix_lengths[tied] > prefix_length
        )
        keys = rank[tied] * (len(rank) + 1) + next_rank
        prefix_length = 2 * prefix_length
    return rank


def _rank_dictionary_suffixes(
    dictionary: pa.Array,
    dictionary_ids: np.ndarray,
    suffix_offsets: np.ndarray,
    max_depth: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rank and length of each phrase suffix, given its dictionary id and offset."""
    is_used = np.bincount(dictionary_ids, minlength=len(dictionary)) > 0
    data, phrase_offsets = byte_view(dictionary.filter(is_used))
    suffix_lengths = np.repeat(phrase_offsets[1:], np.diff(phrase_offsets)) - np.arange(
        len(data)
    )
    # Each sort key packs a suffix's leading bytes, with their count in the lowest byte.
    n_bytes = np.minimum(suffix_lengths, _KEY_BYTES).astype(np.uint64)
    unused_bits = 64 - 8 * n_bytes
    leading_bytes = _sliding_view(np.pad(data, (0, _KEY_BYTES)), ">u8").astype(
        np.uint64
    )
    keys = leading_bytes >> unused_bits << unused_bits | n_bytes
    suffix_idx = (
        phrase_offsets[(np.cumsum(is_used) - 1)[dictionary_ids]] + suffix_offsets
    )
    return (
        suffix_ranks(keys, suffix_lengths, _KEY_BYTES, max_depth)[suffix_idx],
        suffix_lengths[suffix_idx],
    )


def _sliding_view(text: np.ndarray, dtype: str) -> np.ndarray:
    """Return a zero-copy view with a ``dtype`` value at every byte offset where a full one fits."""
    return np.ndarray(
        (len(text) - np.dtype(dtype).itemsize + 1,), dtype, text, strides=(1,)
    )
