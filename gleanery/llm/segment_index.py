"""Task-side segment index for the Jaccard similarity join (Deng, Li, Wen and Feng, VLDB 2015).

Sets are grouped into *bands* by size, and each band hash-partitions all shingles into *segments*.
Two similar sets differ in at most H shingles. Allocate H + 1 units to a set's segments, at most two
each: by the pigeonhole principle, any match differs in fewer shingles than units in some segment.
There it has the same subset or, with two units, the same subset up to one deletion. Subsets and
their one-deletion neighbours key the inverted lists, and each set allocates its units to the
segments with the shortest lists.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from gleanery.llm.blocks import (
    Words,
    distinct_pairs,
    splitmix64,
    concat_ranges,
    find_runs,
    split_words,
    window_hashes,
    count_remaining_words,
)
from gleanery.llm.parcels import RecordLayout

# The lowest bit of a key distinguishes a one-deletion neighbour from a full subset.
DELETION_FLAG = np.uint64(1)
SUBSET_LAYOUT = RecordLayout(key="u4", doc_id="i8", size="i4", band="u1", is_shared="?")
UNSHARED_LAYOUT = RecordLayout(doc_id="i8", size="i4", band="u1", count="i4")
ENTRY_LAYOUT = RecordLayout(
    key="u8", block="i4", count="i4", lowest="i8", n_lowest="i4"
)
LIST_SUMMARY_LAYOUT = RecordLayout(
    subset="u8", count="(2,)i8", lowest="(2,)i8", n_lowest="(2,)i8"
)


@dataclass(frozen=True)
class SimilarityRule:
    """Match sets of ``words``-word shingles with a Jaccard similarity of at least ``percent``."""

    words: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the percentage lies in 1 to 100."
            )

    def max_distance(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the maximum size of the symmetric difference of two matching sets."""
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)

    def max_partner(self, size: np.ndarray) -> np.ndarray:
        """Return the size of the largest set that can match a set of the given size."""
        return size * 100 // self.percent

    def n_bands(self, size: np.ndarray) -> np.ndarray:
        """Count the bands that index a set: its own, and each higher one that can hold a match."""
        return np.where(
            size > 0, size_band(self.max_partner(size)) - size_band(size) + 1, 0
        )

    def n_segments(self, band: np.ndarray) -> np.ndarray:
        """Return the number of segments in a band.

        This exceeds the pigeonhole minimum so that sets can avoid empty and frequent subsets.
        """
        return self.max_distance(2 << band, 2 << band) * 7 // 4 + 1


def size_band(size: np.ndarray) -> np.ndarray:
    """Return the band of each set size. Band b covers the sizes in [2^b, 2^(b + 1))."""
    return np.frexp(size)[1].astype(np.int64) - 1


class ShingleSets(NamedTuple):
    """The distinct shingle hashes of each text in a batch, sorted by text index (``owner``)."""

    shingles: np.ndarray
    owner: np.ndarray
    sizes: np.ndarray


class Segments(NamedTuple):
    """Each set's segments in each of its bands, and the one-deletion neighbour for each shingle."""

    subset: np.ndarray
    owner: np.ndarray
    band: np.ndarray
    neighbour: np.ndarray
    neighbour_of: np.ndarray

    def postings(self, with_deletions: bool) -> tuple[np.ndarray, np.ndarray]:
        """Return the inverted index postings as parallel arrays of keys and set indices."""
        if not with_deletions:
            return self.subset, self.owner
        keys = np.append(self.subset, self.neighbour | DELETION_FLAG)
        return keys, np.append(self.owner, self.owner[self.neighbour_of])


class ListSummaries(NamedTuple):
    """The length, minimum label and number of sets with that label, for each inverted list."""

    count: np.ndarray
    lowest: np.ndarray
    n_lowest: np.ndarray

    def cost(self, label: np.ndarray) -> np.ndarray:
        """Return the cost of probing each list, which is zero if it contains no other label.

        A large group nearly always has the minimum id on its lists, so its own members are
        excluded from its cost.
        """
        return self.count - self.n_lowest * (self.lowest == label)


def build_shingle_sets(texts: pa.Array, rule: SimilarityRule) -> ShingleSets:
    """Build the set of shingle hashes for each text.

    A text shorter than a shingle yields one shingle, and a text without words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    is_start = _shingle_starts(words, rule)
    shingles = window_hashes(words, rule.words)[is_start]
    text_idx = words.owner[is_start]
    is_first = (
        ~pd.Series(shingles + splitmix64(np.arange(len(texts)))[text_idx])
        .duplicated()
        .to_numpy()
    )
    text_idx = text_idx[is_first]
    return ShingleSets(
        splitmix64(shingles[is_first]) & ~DELETION_FLAG,
        text_idx,
        np.bincount(text_idx, minlength=len(texts)),
    )


def build_exact_shingle_sets(texts: pa.Array, rule: SimilarityRule) -> ShingleSets:
    """Like ``build_shingle_sets``, but use collision-free shingle ids instead of hashes."""
    words = split_words(pc.ascii_lower(texts))
    starts = np.flatnonzero(_shingle_starts(words, rule))
    n_remaining = count_remaining_words(words)
    shingle_ids = np.zeros(len(starts), np.int64)
    for offset in range(rule.words):
        word_ids = (words.ids.take(starts + offset, mode="clip") + 1) * (
            n_remaining[starts] > offset
        )
        shingle_ids = pd.factorize(
            shingle_ids * (len(words.vocabulary) + 1) + word_ids
        )[0]
    text_idx, shingles = distinct_pairs(words.owner[starts], shingle_ids)
    return ShingleSets(shingles, text_idx, np.bincount(text_idx, minlength=len(texts)))


def _shingle_starts(words: Words, rule: SimilarityRule) -> np.ndarray:
    return (
        count_remaining_words(words)
        >= np.minimum(words.counts, rule.words)[words.owner]
    )


def build_segments(sets: ShingleSets, rule: SimilarityRule) -> Segments:
    """Split each set into segments and compute the subset and one-deletion neighbour keys.

    A subset's key is a sum over its shingle hashes, so deleting a shingle is a subtraction.
    """
    n_bands = rule.n_bands(sets.sizes)
    set_idx = np.repeat(np.arange(len(n_bands)), n_bands)
    band = concat_ranges(size_band(sets.sizes), n_bands)
    n_segments = rule.n_segments(band)
    sizes = sets.sizes[set_idx]

    shingles = sets.shingles[
        concat_ranges((np.cumsum(sets.sizes) - sets.sizes)[set_idx], sizes)
    ]
    segment_idx = (shingles >> np.uint64(32)).astype(np.int64) * np.repeat(
        n_segments, sizes
    ) >> 32
    segment_idx += np.repeat(np.cumsum(n_segments) - n_segments, sizes)
    band = np.repeat(band, n_segments)
    subset_keys = splitmix64(concat_ranges(0, n_segments) << 8 | band) & ~DELETION_FLAG
    np.add.at(subset_keys, segment_idx, shingles)
    return Segments(
        subset_keys,
        np.repeat(set_idx, n_segments),
        band,
        subset_keys[segment_idx] - shingles,
        segment_idx,
    )


def partition_subsets(
    block: pa.RecordBatch, rule: SimilarityRule, n_buckets: int
) -> pa.Table:
    """Partition a block's non-empty subsets into buckets by key.

    A subset that is duplicated within the block is emitted once, with ``is_shared`` set.
    """
    sets = build_shingle_sets(block["text"], rule)
    segments = build_segments(sets, rule)
    non_empty = np.flatnonzero(np.bincount(segments.neighbour_of))
    codes, keys = pd.factorize(segments.subset[non_empty])
    segment_idx = np.empty(len(keys), np.int64)
    segment_idx[codes] = non_empty
    set_idx = segments.owner[segment_idx]
    return SUBSET_LAYOUT.pack(
        _assign_buckets(keys, n_buckets),
        key=keys >> np.uint64(1),
        doc_id=block["doc_id"].to_numpy()[set_idx],
        size=sets.sizes[set_idx],
        band=segments.band[segment_idx],
        is_shared=np.bincount(codes) > 1,
    )


def count_unshared(n_buckets: int, key, doc_id, size, band, is_shared) -> pa.Table:
    """Count a bucket's subsets that occur in only one set. Key collisions only lower the count."""
    unshared = np.flatnonzero(
        ~is_shared & ~pd.Series(key).duplicated(keep=False).to_numpy()
    )
    starts, count = find_runs(doc_id[unshared], band[unshared])
    doc_id, size, band = (column[unshared[starts]] for column in (doc_id, size, band))
    bucket = _assign_buckets(splitmix64(doc_id), n_buckets)
    return UNSHARED_LAYOUT.pack(
        bucket, doc_id=doc_id, size=size, band=band, count=count
    )


def judge_isolation(rule: SimilarityRule, **counts: np.ndarray) -> pa.Table:
    """Flag a set as ``is_isolated`` if, in each of its bands, unshared subsets cover all units."""
    band_counts = (
        pd.DataFrame(counts).groupby(["doc_id", "size", "band"], as_index=False).sum()
    )
    doc_id, size, band, count = band_counts.to_numpy(np.int64).T
    max_match_size = np.minimum(rule.max_partner(size), (2 << band) - 1)
    is_isolated_in_band = count > rule.max_distance(size, max_match_size)
    starts, _ = find_runs(doc_id)
    n_bands = rule.n_bands(size[starts])
    return pa.table(
        {
            "doc_id": doc_id[starts],
            "n_shingles": size[starts],
            "n_unshared": np.add.reduceat(count, starts) // n_bands,
            "is_isolated": np.add.reduceat(is_isolated_in_band, starts) == n_bands,
        }
    )


def partition_entries(
    keys: np.ndarray, labels: np.ndarray, block: int, n_buckets: int
) -> pa.Table:
    """Pre-aggregate a block's postings into one summary per key, and partition them by key."""
    codes, keys = pd.factorize(keys)
    ones = np.ones(len(codes), np.int64)
    summaries = _merge_summaries(codes, len(keys), ListSummaries(ones, labels, ones))
    block = np.full(len(keys), block)
    return ENTRY_LAYOUT.pack(
        _assign_buckets(keys, n_buckets), key=keys, block=block, **summaries._asdict()
    )


def answer_entries(key, block, **parts) -> pa.Table:
    """Merge a bucket's summaries and route those with multiple labels back to their source blocks.

    Each result covers both inverted lists of a subset: exact matches and one-deletion matches.
    """
    codes, subsets = pd.factorize(key & ~DELETION_FLAG)
    list_idx = 2 * codes + (key & DELETION_FLAG).astype(np.int64)
    merged = _merge_summaries(list_idx, 2 * len(subsets), ListSummaries(**parts))
    by_subset = ListSummaries(*(column.reshape(-1, 2) for column in merged))
    has_multiple_labels = by_subset.cost(np.minimum(*by_subset.lowest.T)[:, None]).any(
        axis=1
    )[codes]
    codes = codes[has_multiple_labels]
    results = {name: column[codes] for name, column in by_subset._asdict().items()}
    return LIST_SUMMARY_LAYOUT.pack(
        block[has_multiple_labels], subset=subsets[codes], **results
    )


class ProbeResults:
    """Lookup of the list summaries returned to a block. A missing list contains no other label."""

    def __init__(self, packed: pa.Table):
        results = LIST_SUMMARY_LAYOUT.unpack(packed)
        is_first = ~pd.Series(results["subset"]).duplicated().to_numpy()
        self._subsets = pd.Index(results["subset"][is_first])
        self._lists = ListSummaries(
            *(
                np.append(results[name][is_first], [0, 0])
                for name in ListSummaries._fields
            )
        )

    def __getitem__(self, keys: np.ndarray) -> ListSummaries:
        """Look up summaries by key. A missing subset gets index -1: the two empty sentinel lists."""
        list_idx = 2 * self._subsets.get_indexer(keys & ~DELETION_FLAG) + (
            keys & DELETION_FLAG
        ).astype(np.int64)
        return ListSummaries(*(column[list_idx] for column in self._lists))


def allocate_probes(
    sets: ShingleSets,
    labels: np.ndarray,
    probe_results: ProbeResults,
    rule: SimilarityRule,
    with_deletions: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily allocate each set's units to its lowest-cost segments.

    Returns the keys of the inverted lists to probe, and the index of the set that probes each.
    These lists contain every match that is no larger than the set and has a different label.
    """
    segments = build_segments(sets, rule)
    n_segments = len(segments.subset)
    first_units = np.flatnonzero(segments.band == size_band(sets.sizes)[segments.owner])
    keys = segments.subset[first_units]
    probe_unit = first_units
    if with_deletions:
        neighbour_idx = np.flatnonzero(
            np.isin(segments.neighbour_of, first_units, kind="table")
        )
        keys = np.concatenate(
            [keys, keys | DELETION_FLAG, segments.neighbour[neighbour_idx]]
        )
        probe_unit = np.append(
            probe_unit,
            np.append(probe_unit, segments.neighbour_of[neighbour_idx]) + n_segments,
        )
    probe_set_idx = segments.owner[probe_unit % max(n_segments, 1)]
    probe_cost = probe_results[keys].cost(labels[probe_set_idx])

    # A segment's second unit never costs less than its first, so a stable sort keeps them in order.
    unit_cost = np.bincount(probe_unit, probe_cost, 2 * n_segments).reshape(2, -1)
    unit_cost = np.maximum.accumulate(unit_cost).ravel()
    units = (
        np.append(first_units, first_units + n_segments)
        if with_deletions
        else first_units
    )
    unit_set_idx = segments.owner[units % max(n_segments, 1)]
    order = np.lexsort((unit_cost[units], unit_set_idx))
    rank = concat_ranges(0, find_runs(unit_set_idx[order])[1])
    is_allocated = np.zeros(2 * n_segments, bool)
    is_allocated[units[order]] = (
        rank <= rule.max_distance(sets.sizes, sets.sizes)[unit_set_idx[order]]
    )
    should_probe = is_allocated[probe_unit] & (probe_cost > 0)
    return keys[should_probe], probe_set_idx[should_probe]


def _merge_summaries(
    list_idx: np.ndarray, n_lists: int, parts: ListSummaries
) -> ListSummaries:
    merged = ListSummaries(
        *(np.full(n_lists, initial) for initial in (0, np.iinfo(np.int64).max, 0))
    )
    np.add.at(merged.count, list_idx, parts.count.astype(np.int64))
    np.minimum.at(merged.lowest, list_idx, parts.lowest)
    is_lowest = parts.lowest == merged.lowest[list_idx]
    np.add.at(merged.n_lowest, list_idx, parts.n_lowest.astype(np.int64) * is_lowest)
    return merged


def _assign_buckets(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    return (keys >> np.uint64(33)).astype(np.int64) * n_buckets >> 31
