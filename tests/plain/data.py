"""Load a directory of Parquet tables as lists of dictionaries."""

from collections import defaultdict
from functools import cached_property
from operator import itemgetter

import pyarrow.parquet as pq

_SORT_KEYS = {
    "listing_sources": ["source_id"],
    "captures": ["fetched_at", "capture_id"],
    "staged_items": ["source_id", "listing_offset", "link_pos", "sighting_id"],
    "metadata_rows": ["item_url", "row_no"],
    "catalog_rows": ["item_index"],
    "stored_assets": ["path"],
    "sheet_rows": ["source_id", "row_no"],
    "metadata_files": ["path"],
    "pages": ["page_id"],
}


def group_by_key(rows, *key_columns):
    groups = defaultdict(list)
    for row in rows:
        groups[itemgetter(*key_columns)(row)].append(row)
    return dict(groups)


class InputTables:
    """Expose each input table as an attribute, deduplicated and ordered by its sort key."""

    def __init__(self, folder):
        for name, sort_columns in _SORT_KEYS.items():
            rows_by_key = group_by_key(
                pq.read_table(f"{folder}/{name}.parquet").to_pylist(), *sort_columns
            )
            setattr(self, name, [rows_by_key[key][0] for key in sorted(rows_by_key)])

    @cached_property
    def attempts(self):
        return group_by_key(self.captures, "url")

    @cached_property
    def kept(self):
        return {c["url"]: c for c in reversed(self.captures) if c["error"] is None}

    @cached_property
    def records(self):
        return group_by_key(self.metadata_rows, "item_url")

    @cached_property
    def titled(self):
        return [
            sighting for sighting in self.staged_items if sighting["title"] is not None
        ]
