"""Round-trip tests for standalone files and worksheets."""

import csv

import pytest
from gleanery.plans import migration
from gleanery.plans.metadata_store import load_record_files
from gleanery.queries import stores
from gleanery.tables import (
    CATALOG,
    DOCUMENTS,
    MALFORMED_FILES,
    METADATA_FILES,
    METADATA_STORE,
    MIGRATED_ITEMS,
    SHEET_QUARANTINE,
    SHEET_ROWS,
)
from tests import site
from tests.expected import load_data
from tests.plain.files import to_sheet_cells
from tests.support import make_df, collect_rows, collect_tuples


def test_sheet_export_contains_all_catalog_rows_in_order(spark, odd_dir, as_if_large):
    expected = [to_sheet_cells(row) for row in load_data(odd_dir).catalog_rows]
    exported = [
        row["cells"]
        for row in collect_rows(
            stores.export_catalog_sheet(spark, odd_dir).orderBy("row_no")
        )
    ]
    assert exported[0][0] == "Indice" and exported[1:] == expected
    wide_rows = collect_rows(stores.catalog_wide(spark, odd_dir).orderBy("Indice"))
    assert [
        ["" if value is None else str(value) for value in row.values()]
        for row in wide_rows
    ] == expected


def test_migration_attaches_files_to_matching_items_in_one_batch(spark, store):
    paths = dict(
        Alone="a",
        Owner="shared",
        Twin="shared",
        Cut="cut",
        Void="void",
        Lost="x",
        No="",
    )
    cells = [
        to_sheet_cells(
            site.make_catalog_row(
                1, name, f"//h/{name}", metadata_path=path, attachments=[]
            )
        )
        for name, path in paths.items()
    ]
    rows = [
        dict(source_id=1, row_no=n, cells=row_cells)
        for n, row_cells in enumerate([*cells, ["9"]])
    ]
    # One of these synthetic files is deliberately truncated.
    contents = dict(
        a="x|y|es\r\n\r\n", shared="dc.title|Owner|", cut='a|"b', void="", stray="z"
    )
    files_df = make_df(
        spark, METADATA_FILES, [dict(path=p, content=c) for p, c in contents.items()]
    )
    for n_added in (7, 0):
        assert (
            migration.migrate(make_df(spark, SHEET_ROWS, rows), files_df, store)
            == n_added
        )
        assert store.next_batch == 2
    states = [
        state
        for _, state in collect_tuples(
            store.read(MIGRATED_ITEMS), "item_index", "state"
        )
    ]
    assert states == [
        "attached",
        "attached",
        "foreign",
        "malformed",
        "empty",
        "missing",
        "no_path",
    ]
    assert collect_tuples(store.read(METADATA_STORE).drop("origin")) == [
        ("//h/Alone", 1, "h", "x", "y", "es"),
        ("//h/Alone", 2, "h", None, None, None),
        ("//h/Owner", 1, "h", "dc.title", "Owner", None),
    ]
    assert collect_tuples(migration.get_unattached_files(store)) == [
        ("cut",),
        ("stray",),
        ("void",),
    ]
    assert collect_tuples(store.read(MALFORMED_FILES)) == [("cut", "unclosed_quote")]
    assert collect_tuples(store.read(SHEET_QUARANTINE), "reason") == [("width",)]
