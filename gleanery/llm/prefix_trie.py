"""Build a prefix trie over conversation turns and count the tokens that prefix sharing would save.

Turns are dictionary-encoded to avoid shuffling text. The id sequences are sorted and
range-partitioned into shards of bounded size, so a common prefix, or even a group of identical
conversations, is spread over as many tasks as needed. Each shard builds a ternary search tree and
aggregates it bottom-up.

Only *boundary* nodes, those on the path to a shard's first or last conversation, can also occur in
other shards. Each shard also receives the conversation just before its range, which identifies the
nodes an earlier shard has already counted. This makes all metrics additive, so a single aggregation
merges them.
"""

import hashlib
from itertools import takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gleanery.llm.frames import (
    WORD_PATTERN,
    broadcast_or_skew_join,
    save,
    valid_utf8_text,
)
from gleanery.llm.ternary_tree import ROOT, TernaryTree
from gleanery.scale import limits
from gleanery.scale.joins import split_by_key_filter
from gleanery.scale.ordering import with_running_total
from gleanery.scale.scratch import get_row_bound

_SUM_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_PARTIAL_NODES_SCHEMA = f"""
    key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_words long,
    {", ".join(f"{name} long" for name in _SUM_COLUMNS)}, ended array<long>
"""


class PrefixTrie(NamedTuple):
    """A trie whose nodes are keyed by their minimum ``conv_id`` and their ``depth`` in turns.

    ``nodes`` holds each node's ``parent_conv_id``, the ``n_words`` of its last turn, the number of
    conversations sharing its prefix (``n_convs``) and ``n_children``. It also has two totals over
    the subtree, including the node itself: the leaf count (``n_leaves``), and the words that
    conversations after the first need not repeat (``saved_tokens``).

    ``ends`` lists the conversations that end at each node, as ascending ``ended`` arrays. A node
    with very many of them has several arrays with non-overlapping ranges.
    """

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    turns: DataFrame, conv_ids: DataFrame | None = None
) -> PrefixTrie:
    """Build a prefix trie from a DataFrame of ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns match if their role and full text are equal, treating null as empty in both. They are
    ordered by ``turn``, nulls first, with ties broken by role and text. Duplicate rows count as
    repeated turns. Rows with a null ``conv_id`` and extra columns are ignored. Words are split on
    ASCII whitespace.

    ``conv_ids`` may list additional conversations, which have no turns and end at the root. With no
    conversations, the trie has no nodes. A conversation takes 16 bytes per turn and must fit in a
    single task.
    """
    sequences = _build_turn_sequences(_encode_turns(turns), conv_ids)
    partial_nodes = save(
        _assign_shards(sequences)
        .groupBy("shard")
        .applyInArrow(_build_shard_nodes, _PARTIAL_NODES_SCHEMA)
    )

    boundary_nodes = partial_nodes.filter("key IS NOT NULL")
    sum_exprs = [F.sum(name).alias(name) for name in _SUM_COLUMNS]
    merged = boundary_nodes.groupBy("key", "parent_key", "depth", "n_words")
    merged = save(merged.agg(F.min("conv_id").alias("conv_id"), *sum_exprs))
    boundary_ids = save(merged.selectExpr("key", "conv_id AS name"))

    def resolve_boundary_ids(df: DataFrame, key_col: str, id_col: str) -> DataFrame:
        """Where ``key_col`` references a boundary node, set ``id_col`` to its global minimum id."""
        resolved = df.filter(f"{key_col} IS NOT NULL").withColumn("key", F.col(key_col))
        resolved = broadcast_or_skew_join(resolved, boundary_ids, "key").withColumn(
            id_col, F.col("name")
        )
        return df.filter(f"{key_col} IS NULL").unionByName(resolved.drop("name"))

    nodes = (
        partial_nodes.filter("key IS NULL")
        .drop("ended")
        .unionByName(merged, allowMissingColumns=True)
    )
    ends = partial_nodes.filter("size(ended) > 0").select(
        "key", "conv_id", "depth", "ended"
    )
    return PrefixTrie(
        resolve_boundary_ids(nodes, "parent_key", "parent_conv_id").select(
            "conv_id", "depth", "parent_conv_id", *_SUM_COLUMNS, "n_words"
        ),
        resolve_boundary_ids(ends, "key", "conv_id").drop("key"),
    )


def _encode_turns(turns: DataFrame) -> DataFrame:
    """Dictionary-encode turns, returning each one's sort order, ``n_words`` and ``turn_id``.

    ``turn_id`` is the lowest row number among identical turns, so the dictionary only needs entries
    for turns that occur more than once.
    """
    turns = turns.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        valid_utf8_text(),
    )
    hashed_turns = save(
        _with_tie_breaks(turns).select(
            "conv_id",
            F.struct("turn", "tie_break").alias("order"),
            F.expr(
                "unhex(sha2(octet_length(role) || ':' || role || text, 256)) AS digest"
            ),
            F.regexp_count("text", F.lit(WORD_PATTERN)).cast("long").alias("n_words"),
            F.monotonically_increasing_id().alias("row_no"),
        )
    )
    dictionary = hashed_turns.groupBy("digest").agg(
        F.min("row_no").alias("id"), F.count("*").alias("n")
    )
    encoded = broadcast_or_skew_join(
        hashed_turns, save(dictionary.filter("n > 1").drop("n")), "digest", "left"
    )
    return encoded.selectExpr(
        "conv_id", "order", "coalesce(id, row_no) AS turn_id", "n_words"
    )


def _with_tie_breaks(turns: DataFrame) -> DataFrame:
    """Add a ``tie_break`` rank per ``conv_id`` and ``turn``, avoiding a text sort of untied rows."""
    duplicate_keys = save(
        turns.groupBy("conv_id", "turn").count().filter("count > 1").drop("count")
    )
    if not get_row_bound(duplicate_keys):
        return turns.withColumn("tie_break", F.lit(1))
    maybe_tied, untied = split_by_key_filter(
        turns, "struct(conv_id, turn)", duplicate_keys
    )
    rank = F.rank().over(Window.partitionBy("conv_id", "turn").orderBy("role", "text"))
    return untied.withColumn("tie_break", F.lit(1)).union(
        maybe_tied.withColumn("tie_break", rank)
    )


def _build_turn_sequences(
    encoded_turns: DataFrame, conv_ids: DataFrame | None
) -> DataFrame:
    steps = encoded_turns.selectExpr(
        "conv_id", "struct(order, turn_id, n_words) AS step"
    )
    if conv_ids is not None:
        extra_ids = conv_ids.select(F.col("conv_id").cast("long")).dropna()
        steps = steps.unionByName(extra_ids, allowMissingColumns=True)
    conversations = steps.groupBy("conv_id").agg(
        F.sort_array(F.collect_list("step")).alias("steps")
    )
    return save(
        conversations.selectExpr(
            "conv_id", "steps.turn_id AS turn_ids", "steps.n_words AS words"
        )
    )


def _assign_shards(sequences: DataFrame) -> DataFrame:
    """Range-partition the sequences by adding a ``shard`` column.

    Each shard's last sequence is also replicated to the next shard, flagged with ``is_before``.
    """
    shard_size = limits.rows_per_task(sequences.sparkSession) // 4 + 1
    weight = "size(turn_ids) + 1"
    with_offsets = with_running_total(
        sequences, ["turn_ids", "conv_id"], weight, "place"
    )
    home_shard = f"place div {shard_size}"
    next_shard = f"(place + {weight}) div {shard_size}"
    sharded = with_offsets.selectExpr(
        "*", f"explode(array_distinct(array({home_shard}, {next_shard}))) AS shard"
    )
    return sharded.withColumn("is_before", F.expr(f"shard > {home_shard}"))


def _build_shard_nodes(shard: pa.Table) -> pa.Table:
    """Build one shard's trie and return the partial aggregates for each node."""
    shard = shard.sort_by("place")
    sequences = shard["turn_ids"].to_pylist()
    conv_ids = shard["conv_id"].to_pylist()
    predecessor = None
    if shard["is_before"][0].as_py():
        predecessor = sequences[0]
        sequences = sequences[1:]
        conv_ids = conv_ids[1:]
    if not sequences:
        return pa.table({})

    tree = TernaryTree(sequences)
    flattened = (
        shard[name].combine_chunks().flatten().to_pylist()
        for name in ("turn_ids", "words")
    )
    n_words_by_turn = dict(zip(*flattened))
    n_words = [n_words_by_turn.get(symbol, 0) for symbol in tree.symbols]
    edges = list(tree.walk())
    parents = [ROOT] * len(tree)
    depths = [0] * len(tree)
    for node, parent in edges:
        parents[node], depths[node] = parent, depths[parent] + 1

    first_path, last_path = (
        _path_from_root(tree.ends[idx], parents) for idx in (0, -1)
    )
    seen_nodes = (
        []
        if predecessor is None
        else first_path[: _common_prefix_length(predecessor, sequences[0]) + 1]
    )
    # The previous shard counted its last conversation's end node as a leaf. If this shard shares
    # that node it may add children, so undo that count.
    overcounted_leaves = seen_nodes[len(predecessor) :] if seen_nodes else []
    metrics = _aggregate_subtrees(
        tree, edges, conv_ids, n_words, set(seen_nodes), overcounted_leaves
    )

    digests = _compute_prefix_digests(first_path, tree) | _compute_prefix_digests(
        last_path, tree
    )
    node_keys = pa.array([digests.get(node) for node in range(len(tree))], pa.binary())
    parent_idx = pa.array([None, *parents[1:]], pa.int64())
    end_order = np.argsort(tree.ends, kind="stable")
    offsets = np.searchsorted(np.array(tree.ends)[end_order], np.arange(len(tree) + 1))
    return pa.table(
        {
            **metrics,
            "key": node_keys,
            "parent_key": node_keys.take(parent_idx),
            "depth": depths,
            "parent_conv_id": pa.array(metrics["conv_id"]).take(parent_idx),
            "n_words": n_words,
            "ended": pa.ListArray.from_arrays(
                offsets.astype(np.int32), np.array(conv_ids)[end_order]
            ),
        }
    )


def _aggregate_subtrees(
    tree: TernaryTree,
    edges: list[tuple[int, int]],
    conv_ids: list[int],
    n_words: list[int],
    seen_nodes: set[int],
    overcounted_leaves: list[int],
) -> dict[str, list[int]]:
    """Compute each node's minimum ``conv_id`` and additive metrics bottom-up.

    For ``seen_nodes``, an earlier shard has already counted the node's first conversation and
    counted the node as a child of its parent.
    """
    min_conv_id = [max(conv_ids)] * len(tree)
    n_convs, n_children, n_leaves, saved_tokens = sums = [
        [0] * len(tree) for _ in _SUM_COLUMNS
    ]
    for conv_id, node in zip(conv_ids, tree.ends):
        min_conv_id[node] = min(min_conv_id[node], conv_id)
        n_convs[node] += 1
        n_leaves[node] = int(not tree.onward[node])
    for node in overcounted_leaves:
        n_leaves[node] -= 1
    for node, parent in reversed(edges):
        is_new = node not in seen_nodes
        saved_tokens[node] += (n_convs[node] - is_new) * n_words[node]
        min_conv_id[parent] = min(min_conv_id[parent], min_conv_id[node])
        n_convs[parent] += n_convs[node]
        n_children[parent] += is_new
        n_leaves[parent] += n_leaves[node]
        saved_tokens[parent] += saved_tokens[node]
    return dict(zip(_SUM_COLUMNS, sums), conv_id=min_conv_id)


def _common_prefix_length(left: list[int], right: list[int]) -> int:
    return sum(takewhile(bool, map(int.__eq__, left, right)))


def _path_from_root(node: int, parents: list[int]) -> list[int]:
    path = [node]
    while path[-1] != ROOT:
        path.append(parents[path[-1]])
    return path[::-1]


def _compute_prefix_digests(path: list[int], tree: TernaryTree) -> dict[int, bytes]:
    """Hash each prefix along a path from the root to get node keys that match across shards."""
    hasher, digests = hashlib.sha256(), {}
    for node in path:
        hasher.update(f"{tree.symbols[node]},".encode())
        digests[node] = hasher.digest()
    return digests
