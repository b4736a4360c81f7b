"""Exact near-duplicate clustering with a partition-based Jaccard similarity join on word shingles.

See ``segment_index`` for the pigeonhole argument. Each stage reduces the input to the next:

1. Count the subsets of every document. A set with enough unshared subsets cannot have a match.
   This prunes most of a corpus while shuffling only a few bytes per word and no text.
2. Each remaining set allocates its probes by posting list length and is verified against the most
   central sets on those lists. This connects a cluster with about one comparison per member.
3. Sets that could still match another cluster reallocate their probes, now with one-deletion
   neighbours, and are verified against every set on their lists that is outside their cluster.

Posting lists are never truncated, so no link between clusters is missed, and no stage enumerates
all pairs within a cluster.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.llm import segment_index as index
from gleanery.llm.blocks import concat_ranges, find_runs, iter_text_blocks
from gleanery.llm.frames import (
    annotate,
    find_exact_duplicates,
    join_docs_by_id,
    deduplicate_by_key,
    save,
    valid_utf8_text,
)
from gleanery.llm.segment_index import ProbeResults, ShingleSets, SimilarityRule
from gleanery.scale import limits
from gleanery.scale.components import find_connected_components
from gleanery.scale.joins import (
    find_hot_keys,
    salted_join,
    prefilter_by_keys,
    tiled_join,
)
from gleanery.scale.ordering import with_running_total
from gleanery.scale.scratch import get_row_bound

_LINKS_SCHEMA = "doc_a long, doc_b long, similarity double"
# Per-set overhead in addition to the text size. Bounds the number of sets in a block.
_SET_BYTES = 250


class NearDuplicates(NamedTuple):
    """Near-duplicate clusters and the links that connect them.

    ``documents`` has ``doc_id``, ``n_shingles`` and ``component_id``, the cluster's minimum id.
    ``links`` has ``doc_a``, ``doc_b`` and their ``similarity``, for enough pairs of distinct texts
    to connect each cluster. Each distinct text is identified by its minimum id.
    """

    documents: DataFrame
    links: DataFrame


def find_near_duplicates(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> NearDuplicates:
    """Cluster documents that match under ``rule``, directly or transitively.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer words
    than the shingle size forms a single shingle. Null texts and texts without words never match.
    The threshold is inclusive. This operator compares documents, so input is deduplicated by id.
    """
    texts = deduplicate_by_key(docs, "text").select("doc_id", valid_utf8_text())
    exact_duplicates = find_exact_duplicates(texts)
    isolation = save(
        _find_isolated_sets(texts, _sum_column(exact_duplicates, "n_bytes"), rule)
    )
    originals = exact_duplicates.where("doc_id = original").join(
        isolation, "doc_id", "left"
    )
    assignments = _assign_blocks(
        originals.where("is_isolated IS NOT TRUE").fillna(0), "n_unshared"
    )
    count_shingles = partial(_count_shingles, rule=rule)
    sets = save(
        annotate(join_docs_by_id(texts, assignments), count_shingles, "n_shingles long")
    )

    links = _link_to_central_sets(sets, rule)
    groups = _compute_components(links)
    if (cross_group_links := _find_cross_group_links(sets, groups, rule)) is not None:
        links = links.unionByName(cross_group_links)
        groups = _compute_components(links)

    sizes = isolation.where("is_isolated").select("doc_id", "n_shingles")
    sizes = sizes.union(sets.select(sizes.columns))
    text_groups = sizes.join(groups, "doc_id", "left").withColumnRenamed(
        "doc_id", "original"
    )
    documents = salted_join(exact_duplicates, text_groups, "original").selectExpr(
        "doc_id",
        "n_shingles",
        "if(n_shingles = 0, doc_id, coalesce(group, original)) AS component_id",
    )
    return NearDuplicates(documents, links)


def _estimate_block_bytes(df: DataFrame) -> int:
    """Estimate the bytes of text one task can index, counting each word as one row."""
    return 5 * limits.rows_per_task(df.sparkSession)


def _sum_column(df: DataFrame, column: str) -> int:
    return df.agg(F.sum(column)).first()[0] or 0


def _find_isolated_sets(
    texts: DataFrame, n_bytes: int, rule: SimilarityRule
) -> DataFrame:
    """Return sets with unshared subsets, flagging those whose best allocation probes no list."""
    n_buckets = n_bytes // (10 * _estimate_block_bytes(texts)) + 1

    def emit_subsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            yield from index.partition_subsets(block, rule, n_buckets).to_batches()

    subsets = texts.mapInArrow(emit_subsets, index.SUBSET_LAYOUT.schema)
    count_unshared = partial(index.count_unshared, n_buckets)
    unshared = index.SUBSET_LAYOUT.deliver(
        subsets, count_unshared, index.UNSHARED_LAYOUT.schema
    )
    schema = "doc_id long, n_shingles long, n_unshared long, is_isolated boolean"
    return index.UNSHARED_LAYOUT.deliver(
        unshared, partial(index.judge_isolation, rule), schema
    )


def _assign_blocks(docs: DataFrame, order_by: str) -> DataFrame:
    """Add each document's cumulative size in sort order (``place``) and derive its ``block``."""
    with_offsets = with_running_total(
        docs.select(order_by, "doc_id", "n_bytes"),
        [order_by, "doc_id"],
        f"n_bytes + {_SET_BYTES}",
        "place",
    )
    return save(
        with_offsets.withColumn(
            "block", F.expr(f"place div {_estimate_block_bytes(docs)}")
        )
    )


def _count_shingles(texts: pa.Array, rule: SimilarityRule) -> dict:
    return {"n_shingles": index.build_shingle_sets(texts, rule).sizes}


def _probe_index(
    sets: DataFrame,
    label_col: str,
    rule: SimilarityRule,
    postings_fn: Callable,
    block_fn: Callable,
    schema: str,
) -> DataFrame:
    """Summarise the posting lists of all sets, then call ``block_fn`` per block with the summaries.

    ``postings_fn`` returns the index keys of a batch of sets. Postings are pre-aggregated within
    each block, so even a hot key shared by a third of the corpus costs one entry per block.
    """
    n_buckets = _sum_column(sets, "n_bytes") // _estimate_block_bytes(sets) + 1

    def parse_block(block: pa.Table) -> tuple[ShingleSets, np.ndarray]:
        return (
            index.build_shingle_sets(block["text"].combine_chunks(), rule),
            block[label_col].to_numpy(),
        )

    def emit_entries(block: pa.Table) -> pa.Table:
        shingles, labels = parse_block(block)
        keys, set_idx = postings_fn(shingles, rule)
        return index.partition_entries(
            keys, labels[set_idx], block["block"][0].as_py(), n_buckets
        )

    def process_block(block: pa.Table, answers: pa.Table) -> pa.Table:
        return block_fn(block, *parse_block(block), ProbeResults(answers), rule)

    blocks = sets.groupBy("block")
    entries = blocks.applyInArrow(emit_entries, index.ENTRY_LAYOUT.schema)
    summaries = index.ENTRY_LAYOUT.deliver(
        entries, index.answer_entries, index.LIST_SUMMARY_LAYOUT.schema
    )
    return blocks.cogroup(summaries.groupBy("bucket")).applyInArrow(
        process_block, schema
    )


def _subsets(sets: ShingleSets, rule: SimilarityRule) -> tuple[np.ndarray, np.ndarray]:
    return index.build_segments(sets, rule).postings(with_deletions=False)


def _subset_and_deletion_postings(
    sets: ShingleSets, rule: SimilarityRule
) -> tuple[np.ndarray, np.ndarray]:
    return index.build_segments(sets, rule).postings(with_deletions=True)


def _shingle_postings(
    sets: ShingleSets, rule: SimilarityRule
) -> tuple[np.ndarray, np.ndarray]:
    return sets.shingles, sets.owner


def _link_to_central_sets(sets: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Link each set to the heads of its posting lists, which have the fewest unshared subsets."""
    pairs = save(
        _probe_index(
            sets, "place", rule, _subsets, _pair_with_list_heads, "a long, b long"
        )
    )
    hot_keys = find_hot_keys(
        pairs, "a", per_task=limits.rows_per_task(sets.sparkSession) // 100 + 1
    )
    joined = pairs
    for side in "ba":
        texts = prefilter_by_keys(sets, "place", pairs, side).select(
            "place", "doc_id", "n_shingles", "text"
        )
        texts = texts.toDF(side, f"doc_{side}", f"size_{side}", f"text_{side}")
        joined = salted_join(
            joined, texts, side, "inner", hot_keys if side == "a" else {}
        )

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            ids = np.append(block["doc_a"], block["doc_b"])
            ids, first_idx, inverse = np.unique(
                ids, return_index=True, return_inverse=True
            )
            texts = pa.concat_arrays([block["text_a"], block["text"]]).take(first_idx)
            heads, members = inverse.reshape(2, -1)
            starts, _ = find_runs(heads)
            candidates = zip(heads[starts], np.split(members, starts[1:]))
            yield _verify_candidates(texts, ids, ids, candidates, rule)

    size_filtered = joined.where(
        f"100 * least(size_a, size_b) >= {rule.percent} * greatest(size_a, size_b)"
    )
    return save(
        size_filtered.withColumnRenamed("text_b", "text").mapInArrow(
            verify_batches, _LINKS_SCHEMA
        )
    )


def _pair_with_list_heads(
    block: pa.Table,
    sets: ShingleSets,
    places: np.ndarray,
    answers: ProbeResults,
    rule: SimilarityRule,
) -> pa.Table:
    """Pair each set ``b`` with the two most frequent heads ``a`` of the posting lists it probes."""
    keys, set_idx = index.allocate_probes(
        sets, places, answers, rule, with_deletions=False
    )
    candidates = pd.DataFrame({"a": answers[keys].lowest, "b": places[set_idx]})
    pair_counts = (
        candidates[candidates.a < candidates.b]
        .groupby(["a", "b"], as_index=False)
        .size()
    )
    pairs = (
        pair_counts.sort_values("size", ascending=False, kind="stable")
        .groupby("b")
        .head(2)
    )
    return pa.table({side: pairs[side].to_numpy(np.int64) for side in "ab"})


def _find_cross_group_links(
    sets: DataFrame, groups: DataFrame, rule: SimilarityRule
) -> DataFrame | None:
    """Return enough links to merge all ``groups`` that share a match, or None if none do."""
    grouped = sets.join(groups, "doc_id", "left").withColumn(
        "group", F.coalesce("group", "doc_id")
    )
    schema = "group long, doc_id long, n_bytes long"
    linkable_sets = save(
        _probe_index(
            grouped, "group", rule, _shingle_postings, _find_linkable_sets, schema
        )
    )
    if not get_row_bound(linkable_sets):
        return None
    sets = save(
        join_docs_by_id(
            sets.select("doc_id", "text"), _assign_blocks(linkable_sets, "group")
        )
    )
    schema = "is_read boolean, key long, block long, lowest long, highest long, ids array<long>"
    postings = save(
        _probe_index(
            sets,
            "group",
            rule,
            _subset_and_deletion_postings,
            _build_block_postings,
            schema,
        )
    )
    if postings.where("is_read").isEmpty():
        return None

    tile_cols = ["block", "other_block"]
    candidates = save(
        _join_candidate_blocks(postings)
        .select(*tile_cols, "ids", "other_ids")
        .distinct()
    ).groupBy(tile_cols)
    distinct_ids = F.expr(
        "array_distinct(flatten(collect_list(ids || other_ids))) AS ids"
    )
    members = save(
        candidates.agg(distinct_ids).select(
            *tile_cols, F.explode("ids").alias("doc_id")
        )
    )
    members = salted_join(
        members, sets.select("doc_id", "group", "text"), "doc_id", "inner"
    )
    links = candidates.cogroup(members.groupBy(tile_cols)).applyInArrow(
        lambda candidate_lists, texts: _verify_block_pair(candidate_lists, texts, rule),
        _LINKS_SCHEMA,
    )
    return links if get_row_bound(links := save(links)) else None


def _find_linkable_sets(
    block: pa.Table,
    sets: ShingleSets,
    groups: np.ndarray,
    answers: ProbeResults,
    rule: SimilarityRule,
) -> pa.Table:
    """Return the sets that share enough shingles with other groups to possibly match one."""
    is_shared = answers[sets.shingles].cost(groups[sets.owner]) > 0
    n_shared = np.bincount(sets.owner[is_shared], minlength=len(groups))
    is_linkable = (n_shared > 0) & (100 * n_shared >= rule.percent * sets.sizes)
    return block.select(["group", "doc_id", "n_bytes"]).filter(is_linkable)


def _build_block_postings(
    block: pa.Table,
    sets: ShingleSets,
    groups: np.ndarray,
    answers: ProbeResults,
    rule: SimilarityRule,
) -> pa.Table:
    """For each key spanning several groups, list the block's probing sets and its indexed sets."""

    def group_by_key(is_probe: bool, keys: np.ndarray, set_idx: np.ndarray) -> pa.Table:
        order = np.lexsort((set_idx, groups[set_idx], keys))
        (starts, lengths), set_idx = find_runs(keys[order]), set_idx[order]
        offsets = np.append(starts, len(set_idx)).astype(np.int32)
        return pa.table(
            {
                "is_read": np.full(len(starts), is_probe),
                "key": keys[order[starts]].view(np.int64),
                "block": np.full(len(starts), block["block"][0].as_py()),
                "lowest": groups[set_idx[starts]],
                "highest": groups[set_idx[starts + lengths - 1]],
                "ids": pa.ListArray.from_arrays(
                    offsets, block["doc_id"].to_numpy()[set_idx]
                ),
            }
        )

    keys, set_idx = _subset_and_deletion_postings(sets, rule)
    is_shared = answers[keys].count > 0
    probes = group_by_key(
        True, *index.allocate_probes(sets, groups, answers, rule, with_deletions=True)
    )
    return pa.concat_tables(
        [probes, group_by_key(False, keys[is_shared], set_idx[is_shared])]
    )


def _join_candidate_blocks(postings: DataFrame) -> DataFrame:
    """Join each block's probes for a key to every block's postings for that key.

    Group ranges are joined before blocks, so a large group never scans its own postings.
    """
    range_cols = ["key", "lowest", "highest"]
    other_range_cols = ["key", "other_lowest", "other_highest"]
    probes = save(postings.where("is_read").drop("is_read"))
    renames = {name: f"other_{name}" for name in probes.columns if name != "key"}
    indexed = prefilter_by_keys(
        postings.where("NOT is_read").drop("is_read"), "key", probes
    )
    indexed = save(indexed.withColumnsRenamed(renames))
    range_pairs = tiled_join(
        probes.select(range_cols).distinct(),
        indexed.select(other_range_cols).distinct(),
        "key",
    )
    cross_group = save(
        range_pairs.where(
            "least(lowest, other_lowest) < greatest(highest, other_highest)"
        )
    )
    return tiled_join(
        probes, save(tiled_join(cross_group, indexed, other_range_cols)), range_cols
    )


def _verify_block_pair(
    candidate_lists: pa.Table, members: pa.Table, rule: SimilarityRule
) -> pa.Table:
    """Verify candidate pairs between two blocks, deduplicating pairs that share several lists."""
    ids = members["doc_id"].to_numpy()
    groups = members["group"].to_numpy()

    def get_row_indices(column: str) -> list[np.ndarray]:
        id_lists = candidate_lists[column].combine_chunks()
        ends = np.cumsum(id_lists.value_lengths().to_numpy())
        return np.split(
            pd.Index(ids).get_indexer(id_lists.flatten().to_numpy()), ends[:-1]
        )

    is_candidate = np.zeros((len(ids), len(ids)), bool)
    for probe_rows, indexed_rows in zip(
        get_row_indices("ids"), get_row_indices("other_ids")
    ):
        is_candidate[probe_rows[:, None], indexed_rows] = True
    candidates = enumerate(map(np.flatnonzero, is_candidate))
    return pa.table(
        _verify_candidates(
            members["text"].combine_chunks(), ids, groups, candidates, rule
        )
    )


def _verify_candidates(
    texts: pa.Array,
    ids: np.ndarray,
    groups: np.ndarray,
    candidates: Iterator[tuple[int, np.ndarray]],
    rule: SimilarityRule,
) -> pa.RecordBatch:
    """Compute each text's exact similarity to its candidates and emit one link per merged group."""
    sets = index.build_exact_shingle_sets(texts, rule)
    groups = groups.copy()
    starts = np.cumsum(sets.sizes) - sets.sizes
    in_query = np.zeros(len(sets.shingles), bool)
    links = [(ids[:0], ids[:0], np.empty(0))]
    for query, others in candidates:
        if not len(others := others[groups[others] != groups[query]]):
            continue
        query_shingles = sets.shingles[
            starts[query] : starts[query] + sets.sizes[query]
        ]
        sizes = sets.sizes[others]
        in_query[query_shingles] = True
        is_common = in_query[sets.shingles[concat_ranges(starts[others], sizes)]]
        in_query[query_shingles] = False
        intersection = np.add.reduceat(is_common, np.cumsum(sizes) - sizes)
        union = len(query_shingles) + sizes - intersection
        matches = np.flatnonzero(100 * intersection >= rule.percent * union)
        merged_groups, first_idx = np.unique(groups[others[matches]], return_index=True)
        groups[np.isin(groups, merged_groups)] = groups[query]
        matches = matches[first_idx]
        links.append(
            (
                np.full(len(matches), ids[query]),
                ids[others[matches]],
                (intersection / union)[matches],
            )
        )
    return pa.record_batch(
        list(map(np.concatenate, zip(*links))), ["doc_a", "doc_b", "similarity"]
    )


def _compute_components(links: DataFrame) -> DataFrame:
    return save(
        find_connected_components(links, "doc_a", "doc_b").withColumnRenamed(
            "node", "doc_id"
        )
    )
