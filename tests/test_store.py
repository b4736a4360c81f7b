"""Tests for schema validation, atomic batch commits and upserts."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gleanery.operators.captures import Crawl
from gleanery.operators.frontier import build_listing_frontier
from gleanery.plans.metadata_store import refresh_records, init_metadata_store
from gleanery.sources.compaction import compact, compact_if_due
from gleanery.sources.inputs import BadInputError, read_catalog, read_table
from gleanery.sources.paths import Location
from gleanery.sources.store import Store, ConcurrentCommitError
from gleanery.tables import (
    CAPTURES,
    CATALOG,
    LISTING_SOURCES,
    LONG,
    METADATA_ROWS,
    METADATA_STORE,
    PAGE_STORE,
    Table,
)
from tests import site
from tests.support import make_df, collect_tuples

NUMBERS = Table("numbers", dict(id=LONG))
OTHERS = Table("others", dict(id=LONG))
KEYED_TABLE = Table("keyed", dict(key=LONG, id=LONG), key=("key",))


def test_missing_catalog_reads_as_empty_with_full_schema(spark, store, tmp_path):
    for catalog in (read_catalog(spark, str(tmp_path / "none")), store.read(CATALOG)):
        assert catalog.schema == CATALOG.schema and catalog.isEmpty()


def test_schema_mismatch_reports_every_difference(spark, tmp_path):
    path = str(tmp_path / "catalog")
    changes = {"item_index": F.lit("1"), "note": F.lit(1)}
    make_df(spark, CATALOG, [{}]).drop("title").withColumns(changes).write.parquet(path)
    with pytest.raises(
        BadInputError,
        match="item_index should be bigint but is string.*title.*missing.*note",
    ):
        read_table(spark, path, CATALOG)


def test_commit_is_atomic_across_tables(spark, store):
    store.commit({NUMBERS: spark.range(1)})
    with pytest.raises(PySparkException):
        store.commit(
            {
                NUMBERS: spark.range(5),
                OTHERS: spark.range(1).selectExpr("1 div id AS id"),
            },
            "second",
        )
    reopened = Store(spark, store.root)
    assert collect_tuples(reopened.read(NUMBERS)) == [(0,)] and not reopened.has(
        "second"
    )


def test_stale_writer_cannot_commit(spark, store):
    stale_store = Store(spark, store.root)
    store.commit({NUMBERS: spark.range(1)})
    with pytest.raises(ConcurrentCommitError):
        stale_store.commit({NUMBERS: spark.range(5)})
    stale_store.refresh()
    assert collect_tuples(stale_store.read(NUMBERS)) == [(0,)]


def test_only_one_concurrent_writer_commits(spark, tmp_path):
    for attempt in range(10):
        marker = Location(spark, f"{tmp_path}/{attempt}")
        with ThreadPoolExecutor(6) as pool:
            succeeded = list(pool.map(marker.publish_text, "012345"))
        assert sum(succeeded) == 1 and marker.read_text() == str(succeeded.index(True))
    assert len(list(tmp_path.iterdir())) == 10


def test_compaction_bounds_folder_count_and_reopen_reads_only_latest_commit(
    spark, store, monkeypatch
):
    monkeypatch.setattr("gleanery.sources.compaction.MAX_FOLDERS", 2)
    for number in range(14):
        store.commit({NUMBERS: spark.range(number, number + 1)}, f"save-{number}")
        compact_if_due(store, NUMBERS)
    assert len(store.folders(NUMBERS)) == 2

    # Corrupt the earlier commit markers so that any attempt to read them fails.
    for marker in sorted(Path(store.root, "_commits").iterdir())[:-1]:
        marker.write_text("")
    reopened = Store(spark, store.root)
    assert [reopened.has(f"save-{n}") for n in (0, 13, 14, "07")] == [
        True,
        True,
        False,
        False,
    ]
    for _ in range(2):
        compact(reopened, NUMBERS, OTHERS)
        reopened.commit({NUMBERS: spark.range(3, 4)}, "save-3")
    (folder,) = reopened.folders(NUMBERS)
    assert len(list(Path(folder).glob("*.parquet"))) == 1
    assert reopened.next_batch == store.next_batch + 1
    assert sorted(collect_tuples(reopened.read(NUMBERS))) == [
        (number,) for number in range(14)
    ]


def test_upsert_replaces_all_rows_for_matching_keys_and_survives_compaction(
    spark, store
):
    store.commit({KEYED_TABLE: spark.range(4).selectExpr("id % 2 AS key", "id")})
    snapshot_df = store.read(KEYED_TABLE)
    store.commit({KEYED_TABLE: spark.range(7, 9).selectExpr("id - 6 AS key", "id")})
    assert collect_tuples(store.read(KEYED_TABLE)) == [(0, 0), (0, 2), (1, 7), (2, 8)]
    compact(store, KEYED_TABLE)
    assert collect_tuples(store.read_versions(KEYED_TABLE), "key", "id") == [
        (0, 0),
        (0, 2),
        (1, 7),
        (2, 8),
    ]
    assert snapshot_df.count() == 4


def test_external_table_can_be_registered_only_once(spark, store, tmp_path):
    path = str(tmp_path / "old numbers")
    spark.range(2).write.parquet(path)
    store.adopt({NUMBERS: path})
    with pytest.raises(BadInputError):
        store.adopt({NUMBERS: path})
    assert store.read(NUMBERS).count() == 2


def test_refresh_records_is_idempotent(spark, store):
    pages = {"http://h/list": site.render_listing_page(["/old", "/new"])}
    for name in ("old", "new"):
        pages[f"http://h/{name}"] = site.item_page(name, record="?full")
        pages[f"http://h/{name}?full"] = site.record_page([("dc.title", name)])
    existing_rows = [
        dict(item_url=f"http://h/{name}", row_no=n, host="h")
        for name, n in [("old", 1), ("old", 2), ("other", 1)]
    ]
    init_metadata_store(make_df(spark, METADATA_ROWS, existing_rows * 2), store)
    sources = make_df(
        spark,
        LISTING_SOURCES,
        [dict(source_id=1, url_template="http://h/list", last_offset=0)],
    )
    for _ in range(2):
        refresh_records(
            build_listing_frontier(sources),
            Crawl(make_df(spark, CAPTURES, site.make_captures(pages))),
            store,
        )
        assert collect_tuples(
            store.read(METADATA_STORE), "item_url", "host", "value", "lang", "origin"
        ) == [
            ("http://h/new", "h", "new", "es", "inserted"),
            ("http://h/old", "h", "old", "es", "replaced"),
            ("http://h/other", "h", None, None, "kept"),
        ]
