"""A batch reads only the data for its own keys, regardless of the size of the store or crawl."""

import os
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from gleanery.operators.admission import drop_existing_items
from gleanery.operators.captures import Crawl
from gleanery.plans.ledger import Ledger
from gleanery.scale import limits
from gleanery.scale.scratch import materialize, write_scratch
from gleanery.sources.compaction import compact
from gleanery.sources.store import Store
from gleanery.streaming.pages import load_incremental_crawl
from gleanery.streaming.runner import read_file_stream
from gleanery.streaming.sightings import DOWNLOAD_PROGRESS, track_download_progress
from gleanery.tables import (
    CAPTURES,
    CATALOG,
    DOCUMENTS,
    HARVEST_TABLES,
    LISTING_SOURCES,
    PAGE_STORE,
    STAGED_ITEMS,
    TAKEN_KEYS,
)
from tests import site
from tests.odd_tables import write_table
from tests.support import make_df, collect_tuples

TITLE = "'Título ' || sha2(string(id), 256)"
URL = "'http://h' || id % 7 || '/' || id"


@pytest.fixture
def bytes_read(spark, configure):
    """Return a context manager that records the bytes read from files by all tasks."""
    configure({"parquet.hadoop.vectored.io.enabled": False})
    hadoop_fs = getattr(spark._jvm, "org.apache.hadoop.fs.FileSystem")

    @contextmanager
    def measure(byte_counts):
        before = hadoop_fs.getGlobalStorageStatistics().get("file").getLong("bytesRead")
        yield
        byte_counts.append(
            hadoop_fs.getGlobalStorageStatistics().get("file").getLong("bytesRead")
            - before
        )

    return measure


def generate_table(spark, table, n_rows, **columns):
    values = (
        F.expr(columns.get(name, "NULL")).cast(data_type)
        for name, data_type in table.types.items()
    )
    return spark.range(n_rows).select(*values).toDF(*table.columns)


def generate_captures(spark, n_urls):
    """Generate two identical captures per URL, with incompressible HTML and body."""
    noise = "array_join(transform(sequence(1, 9), n -> sha2(id || '/' || n, 512)), '')"
    html = (
        f"""'<h2 class="page-header first-page-header">' || id || '</h2>' || {noise}"""
    )
    response_columns = dict(fetched_at="0", http_status="200", html=html, body=noise)
    captures = generate_table(
        spark, CAPTURES, n_urls, capture_id="id", url=URL, **response_columns
    )
    return write_scratch(captures.union(captures))


def some(spark, ids):
    df = spark.range(1).selectExpr(f"explode(array({', '.join(map(str, ids))})) AS id")
    return materialize(df.selectExpr("id", f"{TITLE} AS title", f"{URL} AS item_url"))


def test_key_lookup_io_stays_flat_as_catalog_grows(
    spark, configure, tmp_path, bytes_read
):
    configure({limits.ROWS_PER_TASK: 2000})
    byte_counts = []
    for n_rows in (8_000, 80_000):
        store = Store(spark, str(tmp_path / f"it's {n_rows}"))
        columns = dict(
            item_index="id", source_id="1", title=TITLE, item_url=URL, listing_url="''"
        )
        store.commit({CATALOG: generate_table(spark, CATALOG, n_rows, **columns)})
        existing = Ledger(store).holdings
        batch = some(spark, [5, 7000, -1, -2, -3])
        with bytes_read(byte_counts):
            assert collect_tuples(drop_existing_items(batch, existing), "id") == [
                (-1,),
                (-2,),
                (-3,),
            ]
    assert byte_counts[1] < 1.5 * byte_counts[0], byte_counts
    assert byte_counts[1] < 0.1 * store.size_of(*store.parts(TAKEN_KEYS))


def test_repeated_page_lookups_do_not_rescan_crawl(spark, configure, bytes_read):
    configure({limits.ROWS_PER_TASK: 400, limits.BROADCAST_ROWS: 100})
    byte_counts, lookup_df = [], some(spark, [70, -1])
    for n_urls in (150, 1_500):
        crawl = Crawl(generate_captures(spark, n_urls))
        crawl.expect(n_urls)
        crawl.pages(lookup_df, "item_url", ["title"])
        with bytes_read(byte_counts):
            assert collect_tuples(
                crawl.pages(lookup_df, "item_url", ["title"]), "title"
            ) == [("70",)]
    assert byte_counts[1] < 1.5 * byte_counts[0], byte_counts


def test_incremental_crawl_reads_each_file_once(spark, configure, tmp_path):
    input_dir = tmp_path / "inbox"
    lookup_df = some(spark, [7, 14, -7])

    def load_titles():
        crawl = load_incremental_crawl(spark, str(input_dir), f"{tmp_path}/checkpoint")
        return collect_tuples(crawl.pages(lookup_df, "item_url", ["title"]), "title")

    generate_captures(spark, 600).write.parquet(str(input_dir))
    assert load_titles() == [("14",), ("7",)] and not (tmp_path / "checkpoint").exists()
    configure({limits.ROWS_PER_TASK: 2000})
    assert load_titles() == [("14",), ("7",)]

    # Corrupt the processed files so that any attempt to reread them fails.
    for file in input_dir.glob("part*"):
        file.write_bytes(b"gone")
    rows = [
        site.make_capture(1000 + n, f"http://h0/{n}", html=site.item_page(title))
        | dict(fetched_at=fetched_at)
        for n, fetched_at, title in (
            (7, -5, "earlier"),
            (14, 5, "later"),
            (-7, 0, "new"),
        )
    ]
    write_table(input_dir, CAPTURES, rows)
    os.utime(input_dir / "captures.parquet", (1e9, 1e9))
    assert load_titles() == [("14",), ("earlier",), ("new",)]


def test_progress_tracking_io_stays_flat_as_history_grows(
    spark, configure, tmp_path, bytes_read
):
    def ingest(store, items_df, captures_df):
        streams = []
        for table, df in ((STAGED_ITEMS, items_df), (CAPTURES, captures_df)):
            df.write.mode("append").parquet(input_dir := f"{store.root}-{table.name}")
            streams.append(read_file_stream(spark, input_dir, table))
        track_download_progress(
            *streams, store, f"{store.root}-checkpoint"
        ).awaitTermination()

    def generate_staged_items(n_rows, sighting_id):
        columns = dict(
            sighting_id=sighting_id, title="''", primary_links=f"array({TITLE})"
        )
        return generate_table(spark, STAGED_ITEMS, n_rows, **columns)

    configure({limits.ROWS_PER_TASK: 1000})
    capture_columns = dict(capture_id="1", url=TITLE, fetched_at="0", http_status="200")
    capture_df = generate_table(spark, CAPTURES, 1, **capture_columns)
    byte_counts = []
    for n_rows in (6_000, 60_000):
        store = Store(spark, f"{tmp_path}/{n_rows}")
        ingest(
            store, generate_staged_items(n_rows, "xxhash64(id)"), capture_df.limit(0)
        )
        with bytes_read(byte_counts):
            ingest(store, generate_staged_items(2, "id"), capture_df)
        progress = (
            store.read(DOWNLOAD_PROGRESS).groupBy("n_downloaded", "is_ready").count()
        )
        assert collect_tuples(progress) == [(0, False, n_rows), (1, True, 2)]
    assert byte_counts[1] < 1.5 * byte_counts[0], byte_counts


def test_rows_committed_by_other_jobs_are_indexed_once(spark, store):
    def commit(*rows):
        store.commit({CATALOG: make_df(spark, CATALOG, rows)})

    commit(site.make_catalog_row(7, "a", "u", listing_url="?offset=40"))
    assert Ledger(store).next_index == 8
    commit(
        site.make_catalog_row(3, "b", "v"),
        site.make_catalog_row(9, "", "w", source_id=2),
    )
    compact(store, *HARVEST_TABLES)
    key_index = Ledger(store)
    compact(store, *HARVEST_TABLES)
    n_batches = store.next_batch
    assert Ledger(store).next_index == 10 and store.next_batch == n_batches
    assert collect_tuples(key_index.resume_points()) == [(1, 7, 40), (2, 9, 0)]
    titles = make_df(
        spark, CATALOG, [dict(title=title) for title in ("a", "b", "", "u", "A")]
    )
    assert collect_tuples(
        drop_existing_items(titles, key_index.holdings, ["title"]), "title"
    ) == [("A",), ("u",)]
