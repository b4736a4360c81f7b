"""Distributed greedy deduplication on two keys, equivalent to a sequential pass.

A row is kept (a *winner*) unless an earlier winner has either of its keys. Dropped rows do not
exclude later ones, so a row's outcome can depend on a long chain of other rows, and no fixed number
of window functions gives the exact result.

Four parallel strategies each find guaranteed winners. After each step, the winners and the rows
that conflict with them are removed from the undecided rows, until the remainder fits in one task:

* keep rows that come first for both keys, which resolves nearly all rows of a real crawl;
* scan consecutive *blocks* in parallel, resolving the rows that do not depend on earlier blocks;
* resolve *chains*, in which each row conflicts with one earlier row, by pointer jumping;
* scan each small *connected component* of rows that share keys independently.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import count, repeat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.scale import limits
from gleanery.scale.components import find_connected_components
from gleanery.scale.joins import HotKeys, find_hot_keys, salted_join
from gleanery.scale.ordering import numbered
from gleanery.scale.scratch import materialize, release, get_row_bound, write_scratch

_KEYS = ("key_a", "key_b")
_DIGESTS = ("digest_a", "digest_b")


def greedy_deduplicate(
    rows: DataFrame, keys: tuple[str, str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate on either key and return the ``order`` columns of the kept rows.

    Keys must be non-null, and ``order`` must uniquely identify a row.
    """
    key_exprs = [f"{key} AS {name}" for key, name in zip(keys, _KEYS)]
    waiting = materialize(
        rows.selectExpr(*key_exprs, f"struct({', '.join(order)}) AS turn")
    )
    hot_keys = find_hot_keys(waiting, *_KEYS)
    block_size = limits.rows_per_task(rows.sparkSession)
    winners = [waiting.limit(0)]
    strategies = _iter_strategies()
    while get_row_bound(waiting) > block_size:
        winners.append(write_scratch(next(strategies)(waiting, block_size, hot_keys)))
        waiting = _drop_conflicting_claims(waiting, winners[-1], hot_keys)
    if get_row_bound(waiting):
        winners.append(_scan_blocks(_as_independent_blocks(waiting, "0L").coalesce(1)))
    return reduce(DataFrame.unionByName, winners).select("turn.*")


def _iter_strategies() -> Iterator[Callable[[DataFrame, int, HotKeys], DataFrame]]:
    """Yield the strategies in execution order, doubling the number of block scans each round.

    Only block scans guarantee steady progress on any large conflict graph.
    """
    yield _find_first_on_both_keys
    for round_index in count():
        yield from repeat(_find_winners_by_block, 2**round_index)
        yield from (_find_winners_by_pointer_jumping, _find_winners_by_component)


def _drop_conflicting_claims(
    waiting: DataFrame, winners: DataFrame, hot: HotKeys
) -> DataFrame:
    for key in _KEYS:
        waiting = salted_join(waiting, winners.select(key), key, "left_anti", hot)
    # Among rows with the same key pair, only the first can be kept.
    return write_scratch(waiting.groupBy(*_KEYS).agg(F.min("turn").alias("turn")))


def _find_first_on_both_keys(waiting: DataFrame, size: int, hot: HotKeys) -> DataFrame:
    first_a, first_b = (
        waiting.groupBy(key).agg(F.min("turn").alias("turn")) for key in _KEYS
    )
    return first_a.join(first_b, "turn")


def _find_winners_by_block(waiting: DataFrame, size: int, hot: HotKeys) -> DataFrame:
    """Split rows into consecutive blocks, record each key's first block, and scan in parallel."""
    blocks = numbered(waiting, ["turn"], "place", start=0)
    blocks = annotated = blocks.selectExpr(*_KEYS, "turn", f"place div {size} AS block")
    for key, name in zip(_KEYS, ("first_block_a", "first_block_b")):
        annotated = salted_join(
            annotated, blocks.groupBy(key).agg(F.min("block").alias(name)), key, hot=hot
        )
    return _scan_blocks(annotated.repartition("block"))


def _find_winners_by_pointer_jumping(
    waiting: DataFrame, size: int, hot: HotKeys
) -> DataFrame:
    """Find the winners in conflict chains by pointer jumping.

    A row with no earlier conflict is kept, and a row with exactly one has the opposite outcome to
    that row, its parent (``rival``). Each pass points every row at its grandparent, so a chain of
    n rows takes log n passes. Rows that depend on a row with several conflicts stay undecided.
    """
    links = _find_single_conflicts(waiting, hot).selectExpr(
        "*", "rival IS NOT NULL AS is_opposite"
    )
    links = write_scratch(links)
    while not links.filter("rival IS NOT NULL").isEmpty():
        parents = links.toDF("rival", "next_rival", "is_flipped")
        jumped = salted_join(
            links.filter("rival IS NOT NULL"), parents, "rival", "inner"
        )
        jumped = jumped.selectExpr("turn", "next_rival", "is_opposite != is_flipped")
        previous_links = links
        links = write_scratch(links.filter("rival IS NULL").union(jumped))
        release(previous_links)
    return waiting.join(links.filter("NOT is_opposite"), "turn", "left_semi")


def _find_single_conflicts(waiting: DataFrame, hot: HotKeys) -> DataFrame:
    """Return the sort key (``turn``) of each row that conflicts with at most one earlier row.

    ``rival`` is the sort key of that earlier row, or null if there is none.
    """
    candidates = waiting
    for key in _KEYS:
        first_rows = waiting.groupBy(key).agg(F.min("turn").alias("first"))
        later_rows = salted_join(waiting, first_rows, key, hot=hot).filter(
            "turn > first"
        )
        first_two = later_rows.groupBy(key).agg(
            F.expr(f"min(struct(first, turn AS second)) AS {key}_head")
        )
        candidates = salted_join(candidates, first_two, key, hot=hot).filter(
            f"(turn > {key}_head.second) IS NOT TRUE"
        )
    conflict_a, conflict_b = (f"nullif({key}_head.first, turn)" for key in _KEYS)
    chain_rows = candidates.filter(f"{conflict_a} IS NULL OR {conflict_b} IS NULL")
    return chain_rows.selectExpr(
        "turn", f"coalesce({conflict_a}, {conflict_b}) AS rival"
    )


def _find_winners_by_component(
    waiting: DataFrame, size: int, hot: HotKeys
) -> DataFrame:
    """Scan each connected component of at most ``size`` rows independently.

    Nodes are key hashes. A collision can only merge two components, so the result stays correct.
    """
    edges = waiting.selectExpr(
        "*", "xxhash64(key_a) | 1 AS node", "xxhash64(key_b) & -2 AS other"
    )
    labelled = write_scratch(
        salted_join(
            edges, find_connected_components(edges, "node", "other"), "node", "inner"
        )
    )
    large_components = (
        labelled.groupBy("group").count().filter(f"count > {size}").select("group")
    )
    small_components = salted_join(labelled, large_components, "group", "left_anti")
    return _scan_blocks(
        _as_independent_blocks(small_components, "group").repartition("block")
    )


def _as_independent_blocks(rows: DataFrame, block: str) -> DataFrame:
    """Assign rows to blocks by the SQL expression ``block``. The blocks must not share keys."""
    block_cols = ("block", "first_block_a", "first_block_b")
    return rows.selectExpr(
        *_KEYS, "turn", *(f"{block} AS {name}" for name in block_cols)
    )


def _scan_blocks(blocks: DataFrame) -> DataFrame:
    """Scan each block in order and return its guaranteed winners.

    Keys are tracked by their SHA-256 digest, so memory use does not depend on key length.
    """
    schema = blocks.select(*_KEYS, "turn").schema
    digests = (
        F.expr(f"unhex(sha2(concat_ws(':', '{key}', string({key})), 256))")
        for key in _KEYS
    )
    sorted_blocks = blocks.sortWithinPartitions("block", "turn")
    return sorted_blocks.withColumns(dict(zip(_DIGESTS, digests))).mapInArrow(
        _certain_winners, schema
    )


def _certain_winners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the rows of each block that are kept regardless of the outcome of earlier blocks.

    A row stays undecided if it shares a key with an earlier block or an undecided row. The first
    block has no such dependencies, so every scan fully resolves at least that block.
    """
    current_block = None
    for batch in batches:
        keep_mask = []
        columns = batch.select(
            ["block", *_DIGESTS, "first_block_a", "first_block_b"]
        ).to_pydict()
        for block, digest_a, digest_b, *first_blocks in zip(*columns.values()):
            if block != current_block:
                current_block = block
                kept_keys = set()
                undecided_keys = set()
            row_keys = {digest_a, digest_b}
            is_conflict_free = kept_keys.isdisjoint(row_keys)
            is_decided = min(first_blocks) == block and undecided_keys.isdisjoint(
                row_keys
            )
            if is_conflict_free:
                (kept_keys if is_decided else undecided_keys).update(row_keys)
            keep_mask.append(is_conflict_free and is_decided)
        yield batch.select([*_KEYS, "turn"]).filter(pa.array(keep_mask, pa.bool_()))
