"""Test harvesting a small site: output values, failure recovery, reruns and stream replays."""

from pathlib import Path

import pytest

from gleanery.operators.captures import Crawl
from gleanery.plans.harvest import run_harvest
from gleanery.plans.ledger import Ledger
from gleanery.plans.restart import Retry, harvest_in_batches
from gleanery.scale.scratch import get_shared_folder
from gleanery.sources.inputs import BadInputError
from gleanery.sources.store import Store
from gleanery.streaming.harvest import start_harvest_stream
from gleanery.streaming.runner import read_file_stream
from gleanery.tables import (
    CAPTURES,
    CATALOG,
    DISPLACED_RECORDS,
    DOCUMENTS,
    FAILED_DOWNLOADS,
    LISTING_PAGES,
    LISTING_SOURCES,
    RECORD_TEXTS,
    REJECTS,
)
from tests import site
from tests.odd_tables import write_table
from tests.site import BASE_URL
from tests.support import make_df, collect_rows, collect_tuples

HARVEST_TABLES = (
    CATALOG,
    DOCUMENTS,
    RECORD_TEXTS,
    DISPLACED_RECORDS,
    FAILED_DOWNLOADS,
    REJECTS,
)


def snapshot_store(store):
    store.refresh()
    return {
        table.name: collect_tuples(store.read(table).drop("stored_at"))
        for table in HARVEST_TABLES
    }


@pytest.fixture(scope="module")
def inputs(tmp_path_factory):
    folder = tmp_path_factory.mktemp("site")
    write_table(folder, LISTING_SOURCES, site.SMALL_SOURCES)
    write_table(folder, CAPTURES, site.make_captures(site.SMALL_SITE) * 2)
    return f"{folder}/listing_sources.parquet", f"{folder}/captures.parquet"


@pytest.fixture(scope="module")
def harvested(spark, inputs, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("harvest"))
    assert run_harvest(spark, *inputs, root) == 2
    return Store(spark, root)


def test_catalog_row_has_all_expected_fields(harvested):
    assert collect_rows(harvested.read(CATALOG).filter("item_index = 1")) == [
        dict(
            item_index=1,
            source_id=1,
            identifier="10.1|23",
            title="Ríos del sur",
            authors="Munoz Jose A- O'Brien-Diaz Ana",
            abstract="Resumen\nAgua & suelo.",
            collections="Tesis, Geología",
            date_issued="2019-06",
            listing_url=f"{BASE_URL}/browse?offset=0",
            item_url=f"{BASE_URL}/handle/7",
            uri=None,
            metadata_path="metadato/10123.csv",
            attachments=[
                dict(
                    ordinal=1,
                    path="doc/10123_doc_1",
                    ext=".pdf",
                    url=f"{BASE_URL}/f/a%20b.pdf?sequence=1",
                    status="1.50 MB descargados de tamaño desconocido",
                ),
                dict(
                    ordinal=2,
                    path="no se pudo descargar el archivo",
                    ext="",
                    url="",
                    status="Error en la descarga",
                ),
            ],
        )
    ]


def test_stem_collision_does_not_overwrite_paths_of_first_item(harvested):
    assert collect_tuples(harvested.read(DOCUMENTS), "path", "item_url") == [
        ("doc/10123_doc_1", f"{BASE_URL}/handle/7"),
        ("doc/10123_doc_2", f"{BASE_URL}/handle/8"),
    ]
    assert collect_tuples(harvested.read(RECORD_TEXTS), "content") == [
        ("dc.date.issued|2019circa-06|es\r\ndc.identifier.uri|10.1/23|es\r\n",)
    ]
    assert collect_tuples(harvested.read(DISPLACED_RECORDS)) == [
        ("metadato/10123.csv", f"{BASE_URL}/handle/8")
    ]


def test_records_rejects_and_failed_downloads(harvested):
    assert collect_tuples(harvested.read(REJECTS), "stage", "reason", "url") == [
        ("item", "no_page", f"{BASE_URL}/handle/gone"),
        ("item", "no_title", f"{BASE_URL}/handle/9"),
        ("listing", "no_page", f"{BASE_URL}/browse?offset=40"),
        ("store", "shared_stem", f"{BASE_URL}/handle/8"),
    ]
    assert collect_tuples(harvested.read(FAILED_DOWNLOADS), "ordinal", "url") == [
        (2, f"{BASE_URL}/f/gone.zip")
    ]


def test_rerun_writes_no_new_files(spark, inputs, harvested):
    files_before = set(Path(harvested.root).rglob("*"))
    assert run_harvest(spark, *inputs, harvested.root) == 0
    assert set(Path(harvested.root).rglob("*")) == files_before


def test_restart_recovers_from_failure_after_document_write(
    spark, inputs, harvested, store
):
    class FailOnSecondBatchStore(Store):
        def write(self, table, rows):
            if table is CATALOG and self.folders(CATALOG):
                raise OSError("disk full")
            return super().write(table, rows)

    sources_df, captures_df = map(spark.read.parquet, inputs)
    with pytest.raises(OSError):
        harvest_in_batches(
            sources_df,
            Crawl(captures_df),
            FailOnSecondBatchStore(spark, store.root),
            "march",
            3,
        )
    assert len(list(Path(store.root, DOCUMENTS.name).iterdir())) == 2
    assert len(snapshot_store(store)[DOCUMENTS.name]) == 1

    assert harvest_in_batches(sources_df, Crawl(captures_df), store, "march", 3) == 1
    assert snapshot_store(store) == snapshot_store(harvested)
    n_batches = store.next_batch
    assert harvest_in_batches(sources_df, Crawl(captures_df), store, "march", 7) == 0
    assert store.next_batch == n_batches


def test_streaming_harvest_matches_batch_regardless_of_checkpoint(
    spark, inputs, harvested, store, tmp_path
):
    input_dir = str(tmp_path / "inbox")
    scratch_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    scratch_before = set(scratch_dir.iterdir())

    def run_stream(checkpoint):
        pages_df = read_file_stream(spark, input_dir, LISTING_PAGES)
        crawl = Crawl(spark.read.parquet(inputs[1]))
        start_harvest_stream(
            pages_df, lambda: crawl, store, str(tmp_path / checkpoint)
        ).awaitTermination()

    for offset, page in zip((0, 20), site.make_captures(site.SMALL_SITE)):
        batch_rows = [dict(page, source_id=1, listing_offset=offset)] * 2
        make_df(spark, LISTING_PAGES, batch_rows).write.mode("append").parquet(
            input_dir
        )
        run_stream("first")
    run_stream("fresh")
    expected = snapshot_store(harvested)
    expected[REJECTS.name] = [
        row for row in expected[REJECTS.name] if "listing" not in row
    ]
    assert (
        snapshot_store(store) == expected
        and set(scratch_dir.iterdir()) <= scratch_before
    )


def test_key_index_rejects_catalog_with_duplicate_index_and_null_title(spark, store):
    rows = [site.make_catalog_row(1, "a", "u"), site.make_catalog_row(1, None, "v")]
    store.commit({CATALOG: make_df(spark, CATALOG, rows)})
    with pytest.raises(BadInputError, match="1 rows repeat an index, and 1 lack"):
        Ledger(store)


@pytest.mark.parametrize(("failure", "n_waits"), [(OSError, 822), (BadInputError, 0)])
def test_retries_are_bounded_and_invalid_input_is_not_retried(
    monkeypatch, failure, n_waits
):
    def failing_job():
        raise failure

    waits = []
    monkeypatch.setattr("gleanery.plans.restart.sleep", waits.append)
    with pytest.raises(failure):
        Retry().run(failing_job)
    assert waits == [420] * n_waits
