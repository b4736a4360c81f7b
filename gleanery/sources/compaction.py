"""Compact tables written in many small batches into a few large files."""

from collections.abc import Sequence

from gleanery.scale import limits
from gleanery.sources.store import DataFolder, Store, get_latest_versions
from gleanery.tables import Table

FILE_BYTES = 128 << 20
MAX_FOLDERS = 32


def compact(store: Store, *tables: Table) -> None:
    """Rewrite each table as a single folder of its current rows, unless it is already compact."""
    for table in tables:
        folders = store.parts(table)
        if len(folders) > 1 or folders and _has_small_files(store, table, folders[0]):
            _merge_folders(store, table, folders)


def compact_if_due(store: Store, *tables: Table) -> None:
    """Merge the smaller folders of each table with more than ``MAX_FOLDERS``, ignoring adopted ones.

    Compaction is size-tiered: a large folder is included only if the merge at least doubles its
    size, so each row is rewritten about log n times.
    """
    for table in tables:
        folders = [folder for folder in store.parts(table) if not folder.is_adopted]
        if len(folders) <= MAX_FOLDERS:
            continue
        by_size = sorted((store.size_of(folder), folder) for folder in folders)
        n_to_merge = cumulative_bytes = 0
        for rank, (n_bytes, _) in enumerate(by_size, 1):
            if n_bytes <= max(cumulative_bytes, FILE_BYTES):
                n_to_merge = rank
            cumulative_bytes += n_bytes
        if n_to_merge > 1:
            _merge_folders(store, table, [folder for _, folder in by_size[:n_to_merge]])


def _has_small_files(store: Store, table: Table, folder: DataFolder) -> bool:
    df = store.read_parts(table, folder.path)
    max_files = max(2 * (limits.scanned_bytes(df) // FILE_BYTES) + 1, folder.n_buckets)
    return len(df.inputFiles()) > max_files


def _merge_folders(store: Store, table: Table, folders: Sequence[DataFolder]) -> None:
    df = store.read_parts(table.versioned, *(folder.path for folder in folders))
    n_files = limits.scanned_bytes(df) // FILE_BYTES + 1
    if table.key:
        df = get_latest_versions(df, table)
    if table.order and not table.buckets:
        df = df.repartitionByRange(n_files, *table.order).sortWithinPartitions(
            *table.order
        )
    else:
        df = df.coalesce(n_files)
    latest_batch = max(folder.batch for folder in folders)
    store.publish(store.write_all({table: df}), replaced=folders, batch=latest_batch)
