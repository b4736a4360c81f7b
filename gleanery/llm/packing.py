"""Pack documents into training sequences by sum-of-squares bin packing (Csirik et al., JACM 2006).

Let N(g) be the number of open sequences with a gap of g unused tokens. Each piece (a chunk of a
document) is placed so as to minimize the sum of N(g) squared. This keeps gaps of every size
available, so most pieces find an exact fit.

Pieces are hash-partitioned into shards of bounded size, so every shard has the same length
distribution regardless of sources and copies. This step shuffles only piece keys and lengths.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.llm.blocks import (
    split_bytes,
    splitmix64,
    concat_ranges,
    find_runs,
    iter_text_blocks,
)
from gleanery.llm.frames import deduplicate_by_key, save, valid_utf8_text
from gleanery.llm.tokens import encoder_for
from gleanery.scale.scratch import get_known_row_bound, get_row_bound

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
_NO_SEQUENCE = 1 << 60


@dataclass(frozen=True)
class PackingConfig:
    """Settings for sequence packing.

    Sequences hold up to ``capacity`` tokens, and each document ends with the EOS token ``end_id``.
    Each shard packs about ``pieces_per_shard`` pieces and wastes at most a few sequences.
    """

    capacity: int = 1024
    end_id: int = 2
    pieces_per_shard: int = 50_000


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    packing: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize each text and split it into pieces that fit in a sequence.

    Only a document's first piece can be shorter than the capacity. Returns ``doc_id``, the
    zero-based ``piece`` index, its token offset in the document (``start``), ``length``, and the
    token ``ids`` as little-endian 32-bit integers. A null or empty text yields only the EOS token.
    As in all operators that compare documents, rows are deduplicated by id and null ids are dropped.

    The tokenizer is a ``tokenizers`` JSON file on the driver, by default in ``TOKENIZER_DIR``.
    """
    path = tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    capacity = packing.capacity

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            ids, offsets = encoder_for(tokenizer_json).encode(block["text"])
            ids = np.insert(ids, offsets[1:], packing.end_id)
            doc_lengths = np.diff(offsets) + 1
            n_pieces = -(-doc_lengths // capacity)
            doc_idx = np.repeat(np.arange(len(doc_lengths)), n_pieces)
            piece_idx = concat_ranges(0, n_pieces)
            end = doc_lengths[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * capacity
            length = np.minimum(end, capacity)
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": end - length,
                    "length": length,
                    "ids": split_bytes(
                        ids.astype("<u4"), 4 * np.append(0, np.cumsum(length))
                    ),
                }
            )

    texts = deduplicate_by_key(docs, "text").select("doc_id", valid_utf8_text())
    return texts.mapInArrow(
        chunk_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(
    pieces: DataFrame, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset`` in that sequence, replacing existing columns.

    Pieces are keyed by ``doc_id`` and ``piece``, and ``length`` must be between 1 and the capacity.
    Ties in length are broken by key, so the result is deterministic. Other columns are shuffled
    once. Empty input produces no sequences.
    """
    if get_known_row_bound(pieces) is None:
        pieces = save(pieces)
    n_shards = max(-(-get_row_bound(pieces) // packing.pieces_per_shard), 1)
    key_cols = ["doc_id", "piece"]

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([(key, "ascending") for key in key_cols])
        lengths = shard["length"].to_numpy().astype(np.int64)
        local_ids = pack_best_of_two(lengths, packing.capacity)
        global_ids = pa.array(local_ids * n_shards + shard["shard"][0].as_py())
        assigned = shard.select(key_cols).append_column("sequence_id", global_ids)
        return assigned.append_column(
            "offset", pa.array(_compute_offsets(local_ids, lengths))
        )

    sharded = pieces.select(
        *key_cols, "length", F.pmod(F.xxhash64(*key_cols), n_shards).alias("shard")
    )
    schema = pieces.select(key_cols).schema.toDDL() + ", sequence_id long, offset long"
    assignments = sharded.groupBy("shard").applyInArrow(pack_shard, schema)
    return pieces.drop("sequence_id", "offset").join(assignments, key_cols)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate each sequence's ``ids``, keeping piece ``offsets`` and ``doc_ids`` for masking."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (before, ids) -> concat(before, ids)) AS ids",
            "parts.offset AS offsets",
            "parts.doc_id AS doc_ids",
        )
    )


def pack_sum_of_squares(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Pack pieces in input order and return their sequence ids. Ties go to the smallest gap."""
    if len(lengths) and not 1 <= lengths.min() <= lengths.max() <= capacity:
        raise ValueError(f"A piece must have from 1 to {capacity} tokens.")
    sequences_by_gap: list[list[int]] = [[] for _ in range(capacity)]
    # Change in the sum of squares from removing or adding a sequence at each gap size. Empty and
    # full sequences are not open, so they cost nothing.
    remove_cost = np.full(capacity + 1, _NO_SEQUENCE)
    add_cost = np.ones(capacity + 1, np.int64)
    remove_cost[capacity] = add_cost[0] = 0

    def update_costs(gap: int) -> None:
        n = len(sequences_by_gap[gap])
        remove_cost[gap], add_cost[gap] = 1 - 2 * n if n else _NO_SEQUENCE, 2 * n + 1

    sequence_ids, n_opened = [], 0
    for length in lengths.tolist():
        new_gap = int((remove_cost[length:] + add_cost[:-length]).argmin())
        if new_gap + length == capacity:
            sequence_id, n_opened = n_opened, n_opened + 1
        else:
            sequence_id = sequences_by_gap[new_gap + length].pop()
            update_costs(new_gap + length)
        if new_gap:
            sequences_by_gap[new_gap].append(sequence_id)
            update_costs(new_gap)
        sequence_ids.append(sequence_id)
    return np.array(sequence_ids, np.int64)


def pack_best_of_two(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Run ``pack_sum_of_squares`` in two orders and return the packing with fewer sequences.

    Longest-first order works best for varied lengths, and pseudorandom order works best when a few
    lengths dominate. Sequence ids start at 0.
    """
    longest_first = np.argsort(-lengths, kind="stable")
    candidates = []
    for order in (longest_first, np.argsort(splitmix64(np.arange(len(lengths))))):
        sequence_ids = np.empty_like(order)
        sequence_ids[order] = pack_sum_of_squares(lengths[order], capacity)
        sequence_ids[longest_first] = _repack_underfilled(
            sequence_ids[longest_first], lengths[longest_first], capacity
        )
        candidates.append(sequence_ids)
    return min(candidates, key=lambda candidate: candidate.max(initial=0))


def _repack_underfilled(
    sequence_ids: np.ndarray, lengths: np.ndarray, capacity: int
) -> np.ndarray:
    """Repack underfilled sequences to reclaim the gaps still open at the end of the input.

    Successive passes take the sequences with a gap over 0, 1, 3, 7 ... tokens and repack their
    pieces with the same algorithm. A pass is discarded if it needs more sequences.
    """
    gap_threshold = 0
    while gap_threshold < capacity // 2:
        gaps = capacity - np.bincount(sequence_ids, lengths)
        repack_idx = np.flatnonzero(gaps[sequence_ids] > gap_threshold)
        n_underfilled = len(np.unique(sequence_ids[repack_idx]))
        if lengths[repack_idx].sum() > (n_underfilled - 1) * capacity:
            break
        repacked_ids = pack_sum_of_squares(lengths[repack_idx], capacity)
        if repacked_ids.max() < n_underfilled:
            sequence_ids[repack_idx] = repacked_ids + len(gaps)
        gap_threshold = 2 * gap_threshold + 1
    return np.unique(sequence_ids, return_inverse=True)[1]


def _compute_offsets(sequence_ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    order = np.argsort(sequence_ids, kind="stable")
    prefix_sums = np.cumsum(lengths[order]) - lengths[order]
    starts, counts = find_runs(sequence_ids[order])
    offsets = np.empty_like(prefix_sums)
    offsets[order] = prefix_sums - np.repeat(prefix_sums[starts], counts)
    return offsets
