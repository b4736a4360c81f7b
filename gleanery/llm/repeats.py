"""Exact substring deduplication of a corpus using sharded suffix sorting.

A *window* is a substring of the minimum repeat length. Its *minimizer* (the ``home`` column) is
the smallest rolling hash inside it. Equal windows have the same minimizer, so each minimizer's
windows can be sorted independently. Adjacent windows usually share a minimizer and are shuffled
together as a *fragment*. Minimizers with a single fragment that cannot repeat within itself are
dropped before any text is shuffled, which leaves each shard with highly repetitive text.
``prefix_free`` sorts that text so that equal windows are adjacent.

A skewed minimizer with too much data for one task is salted into slices. Each slice is sorted like
a shard and emits a 128-bit digest per distinct window, which is used to match across slices.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.llm.blocks import (
    BLOCK_BYTES,
    byte_view,
    split_bytes,
    concat_ranges,
    find_runs,
    split_words,
    iter_text_blocks,
    window_hashes,
)
from gleanery.llm.frames import (
    annotate,
    find_exact_duplicates,
    join_docs_by_id,
    deduplicate_by_key,
    save,
    exclude_docs,
)
from gleanery.llm.parcels import RecordLayout
from gleanery.llm.prefix_free import sort_and_compare_windows, rolling_hashes
from gleanery.scale import limits
from gleanery.scale.joins import salted_join, split_by_key_filter

_WINDOWS_PER_FRAGMENT = 4096
_CODE_BYTES = 4
_FRAGMENTS_SCHEMA = "doc_id long, start long, n_bytes long, home long, recurs boolean"
_SHARD_RESULT_SCHEMA = "doc_id long, start long, end long, digests binary"
_WINDOW_LAYOUT = RecordLayout(digest="(2,)u8", doc_id="i8", start="i8")
_SPANS_TYPE = "array<struct<start: long, end: long>>"


def remove_repeats(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once.

    Returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (UTF-8 byte offsets, end
    exclusive) and the ``kept`` bytes, which may be cut mid-character. All occurrences are removed,
    including the first. They may overlap or be in the same document, but never cross a document
    boundary. Null text is treated as empty. This operator compares documents rather than rows, so
    a duplicate row does not count as a repeat of itself.
    """
    if min_bytes < 1:
        raise ValueError("A repeat has at least one byte.")
    unique_docs = deduplicate_by_key(docs, "text")
    texts = unique_docs.selectExpr("doc_id", "binary(coalesce(text, '')) AS text")
    duplicates = find_exact_duplicates(unique_docs).where(
        f"n_copies > 1 AND n_bytes >= {min_bytes}"
    )

    fragments = texts.mapInArrow(
        partial(_plan_fragments, length=min_bytes), _FRAGMENTS_SCHEMA
    )
    fragments = exclude_docs(save(fragments), duplicates.where("doc_id != original"))
    spans = _find_repeated_spans(texts, fragments, min_bytes).unionByName(
        duplicates.selectExpr("doc_id", "0L AS start", "n_bytes AS end")
    )
    spans = save(
        spans.groupBy("doc_id").agg(F.expr("collect_set(struct(start, end)) AS spans"))
    )

    candidates, unaffected = split_by_key_filter(texts, "doc_id", spans)
    schema = f"doc_id long, n_bytes long, spans {_SPANS_TYPE}, kept binary"
    return unaffected.selectExpr(
        "doc_id",
        "bigint(length(text)) AS n_bytes",
        f"cast(array() AS {_SPANS_TYPE}) AS spans",
        "text AS kept",
    ).unionByName(
        candidates.join(spans, "doc_id", "left").mapInArrow(_remove_spans, schema)
    )


def find_repeated_words(docs: DataFrame, min_words: int = 51) -> DataFrame:
    """Find the words in passages of at least ``min_words`` words that occur more than once.

    This catches passages that byte-level matching misses because their words are too short or
    their whitespace differs. Words are split on ASCII whitespace and sorted as 32-bit hashes
    instead of raw bytes. Returns each affected ``doc_id``, its repeated word count ``n_words`` and
    its ``spans`` as word offsets. Nulls and duplicate rows are handled as in ``remove_repeats``.
    """
    encoded = annotate(deduplicate_by_key(docs, "text"), _encode_words, "text binary")
    word_span_expr = f"struct(ceil(s.start / {_CODE_BYTES}) AS start, s.end div {_CODE_BYTES} AS end)"
    return (
        remove_repeats(save(encoded), _CODE_BYTES * min_words)
        .where("size(spans) > 0")
        .selectExpr("doc_id", f"transform(spans, s -> {word_span_expr}) AS spans")
        .withColumn(
            "n_words", F.expr("aggregate(spans, 0L, (n, s) -> n + s.end - s.start)")
        )
    )


def _encode_words(texts: pa.Array) -> dict:
    words = split_words(texts)
    codes = window_hashes(words, 1).astype(f"u{_CODE_BYTES}")
    return {
        "text": split_bytes(codes, _CODE_BYTES * np.append(0, np.cumsum(words.counts)))
    }


def _find_repeated_spans(
    texts: DataFrame, fragments: DataFrame, length: int
) -> DataFrame:
    """Return spans (``doc_id``, ``start``, ``end``) that together cover all repeated windows."""
    shard_bytes = 8 * limits.rows_per_task(texts.sparkSession)
    minimizers = save(
        fragments.groupBy("home")
        .agg(
            F.sum("n_bytes").alias("home_bytes"),
            F.expr("count(*) > 1 OR any(recurs) AS repeats"),
        )
        .where("repeats")
        .selectExpr(
            "home",
            "home_bytes",
            f"greatest(home_bytes div {shard_bytes}, 1) AS n_slices",
        )
    )
    totals = minimizers.selectExpr(
        "sum(home_bytes)", "sum(home_bytes) FILTER (WHERE n_slices > 1)"
    )
    total_bytes, sliced_bytes = totals.first()
    salted_shard = F.xxhash64("home", F.pmod(F.xxhash64("doc_id", "start"), "n_slices"))
    hashed_shard = F.pmod(
        F.xxhash64("home"), F.lit((total_bytes or 0) // shard_bytes + 1)
    )
    is_slice = F.col("n_slices") > 1
    route = F.struct(
        "start",
        "n_bytes",
        F.when(is_slice, salted_shard).otherwise(hashed_shard).alias("shard"),
        is_slice.alias("is_slice"),
    )
    candidates = salted_join(
        fragments, minimizers, "home", "inner", None if sliced_bytes else {}
    )
    routes = save(
        candidates.groupBy("doc_id").agg(F.collect_list(route).alias("routes"))
    )
    fragment_texts = join_docs_by_id(texts, routes).mapInArrow(
        _extract_fragments,
        "shard long, is_slice boolean, doc_id long, start long, text binary",
    )
    shard_results = save(
        fragment_texts.groupBy("shard", "is_slice").applyInArrow(
            lambda shard: _find_shard_repeats(shard, length), _SHARD_RESULT_SCHEMA
        )
    )

    spans = shard_results.where("digests IS NULL").drop("digests")
    if not sliced_bytes:
        return spans
    partition_fn = partial(
        _partition_digests, n_buckets=sliced_bytes // shard_bytes + 1
    )
    windows = shard_results.where("digests IS NOT NULL").mapInArrow(
        partition_fn, _WINDOW_LAYOUT.schema
    )
    match_fn = partial(_find_duplicate_digests, length)
    return spans.union(_WINDOW_LAYOUT.deliver(windows, match_fn, spans.schema.toDDL()))


def _plan_fragments(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of windows sharing a minimizer. ``recurs`` flags possible repeats within a run."""
    for batch in batches:
        data, offsets = byte_view(batch["text"])
        doc_ids = batch["doc_id"].to_numpy()
        for chunk_start in range(0, len(data) - length + 1, BLOCK_BYTES // 4):
            chunk = data[chunk_start : chunk_start + BLOCK_BYTES // 4 + length - 1]
            minimizers, is_prefix_hash = _compute_window_shard_keys(chunk, length)
            # Even segments hold a document's windows; odd segments hold those crossing its end.
            crossing_starts = np.maximum(offsets[1:] - length + 1, offsets[:-1])
            boundaries = (
                np.append(np.column_stack([offsets[:-1], crossing_starts]), offsets[-1])
                - chunk_start
            )
            segment_sizes = np.diff(np.clip(boundaries, 0, len(minimizers)))
            segment_ids = np.repeat(np.arange(len(segment_sizes)), segment_sizes)
            run_starts, n_windows = find_runs(minimizers, segment_ids)
            # A run continues after its minimizer's bytes leave the window only if they occur again.
            is_prefix_hash[run_starts + n_windows - 1] = False
            may_repeat = np.logical_or.reduceat(is_prefix_hash, run_starts)

            n_fragments = np.where(
                segment_ids[run_starts] % 2, 0, -(-n_windows // _WINDOWS_PER_FRAGMENT)
            )
            run_idx = np.repeat(np.arange(len(run_starts)), n_fragments)
            offset_in_run = concat_ranges(0, n_fragments) * _WINDOWS_PER_FRAGMENT
            doc_idx = segment_ids[run_starts[run_idx]] // 2
            n_windows = np.minimum(
                n_windows[run_idx] - offset_in_run, _WINDOWS_PER_FRAGMENT
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[doc_idx],
                    "start": chunk_start
                    + run_starts[run_idx]
                    + offset_in_run
                    - offsets[doc_idx],
                    "n_bytes": n_windows + length - 1,
                    "home": minimizers[run_starts[run_idx]].view(np.int64),
                    "recurs": may_repeat[run_idx],
                }
            )


def _compute_window_shard_keys(
    text: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's minimizer and whether it is the hash of the window's prefix."""
    ngram_bytes = -(-length // 4)
    hashes = rolling_hashes(text, ngram_bytes)
    width = length - ngram_bytes + 1
    tiles = np.pad(hashes, (0, -len(hashes) % width), "edge").reshape(-1, width)
    prefix_min = np.minimum.accumulate(tiles, axis=1).ravel()
    suffix_min = np.minimum.accumulate(tiles[:, ::-1], axis=1)[:, ::-1].ravel()
    n_windows = len(text) - length + 1
    minimizers = np.minimum(suffix_min[:n_windows], prefix_min[width - 1 : len(hashes)])
    return minimizers, minimizers == hashes[:n_windows]


def _extract_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        data, offsets = byte_view(block["text"])
        routes = block["routes"].flatten()
        doc_idx = np.repeat(
            np.arange(len(block)), block["routes"].value_lengths().to_numpy()
        )
        starts = offsets[doc_idx] + routes.field("start").to_numpy()
        sizes = routes.field("n_bytes").to_numpy()
        fragments = [
            data[start : start + size]
            for start, size in zip(starts.tolist(), sizes.tolist())
        ]
        yield pa.record_batch(
            {
                "shard": routes.field("shard"),
                "is_slice": routes.field("is_slice"),
                "doc_id": block["doc_id"].take(doc_idx),
                "start": routes.field("start"),
                "text": split_bytes(
                    np.concatenate(fragments), np.append(0, np.cumsum(sizes))
                ),
            }
        )


def _find_shard_repeats(shard: pa.Table, length: int) -> pa.Table:
    """Return a shard's repeated spans and, for a slice, the digests of its distinct windows."""
    text, offsets = byte_view(shard["text"])
    n_windows = np.diff(offsets) - length + 1
    starts = concat_ranges(offsets[:-1], n_windows)
    order, equals_previous = sort_and_compare_windows(text, starts, length)

    def build_spans(windows: np.ndarray, with_digests: bool) -> pa.Table:
        windows = np.sort(starts[order[windows]])
        run_starts, run_lengths = find_runs(windows - np.arange(len(windows)))
        fragment_idx = np.searchsorted(offsets, windows[run_starts], "right") - 1
        start = (
            shard["start"].to_numpy()[fragment_idx]
            + windows[run_starts]
            - offsets[fragment_idx]
        )
        digests = pa.nulls(len(run_starts), pa.binary())
        view = memoryview(text)
        if with_digests:
            digest_bytes = b"".join(
                xxhash.xxh3_128_digest(view[pos : pos + length])
                for pos in windows.tolist()
            )
            digests = split_bytes(
                np.frombuffer(digest_bytes, np.uint8),
                16 * np.append(run_starts, len(windows)),
            )
        doc_id = shard["doc_id"].to_numpy()[fragment_idx]
        end = start + run_lengths + length - 1
        return pa.table(
            {"doc_id": doc_id, "start": start, "end": end, "digests": digests}
        )

    spans = build_spans(
        equals_previous | np.append(equals_previous[1:], False), with_digests=False
    )
    if not shard["is_slice"][0].as_py():
        return spans
    return pa.concat_tables([spans, build_spans(~equals_previous, with_digests=True)])


def _partition_digests(
    batches: Iterator[pa.RecordBatch], n_buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = byte_view(batch["digests"])
        digests = np.frombuffer(data, np.uint64).reshape(-1, 2)
        n_windows = np.diff(offsets) // 16
        yield from _WINDOW_LAYOUT.pack(
            digests[:, 0] % np.uint64(n_buckets),
            digest=digests,
            doc_id=np.repeat(batch["doc_id"].to_numpy(), n_windows),
            start=concat_ranges(batch["start"].to_numpy(), n_windows),
        ).to_batches()


def _find_duplicate_digests(length: int, digest, doc_id, start) -> pa.Table:
    is_repeated = pd.DataFrame(digest).duplicated(keep=False).to_numpy()
    return pa.table({"doc_id": doc_id, "start": start, "end": start + length}).filter(
        is_repeated
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    for block in iter_text_blocks(batches):
        texts = block["text"].to_pylist()
        spans = [
            _merge_spans(doc_spans or []) for doc_spans in block["spans"].to_pylist()
        ]
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_bytes": pa.array(map(len, texts), pa.int64()),
                "spans": pa.array(spans, span_type),
                "kept": pa.array(map(_bytes_outside_spans, texts, spans), pa.binary()),
            }
        )


def _merge_spans(spans: list[dict]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted((span["start"], span["end"]) for span in spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def _bytes_outside_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    boundaries = [0, *(offset for span in spans for offset in span), len(text)]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
