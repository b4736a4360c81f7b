"""Check what jobs shuffle and read by inspecting their query plans."""

import uuid

import pytest

from gleanery.operators.captures import Crawl, extract_page_fields
from gleanery.plans.harvest import run_harvest
from gleanery.queries.common import load, create_store_from_tables, table_path
from gleanery.reports.documents import with_size
from gleanery.reports.pages import changed_items
from gleanery.scale.scratch import materialize
from gleanery.tables import CAPTURES, CATALOG, DOCUMENTS, LISTING_SOURCES
from tests.support import make_df, shuffles_payload_columns, collect_tuples


@pytest.fixture
def captures(spark, data_dir):
    return load(spark, data_dir, CAPTURES)


def test_small_batch_does_not_shuffle_payloads(captures):
    urls_df = materialize(captures.select("url").limit(50))
    assert not shuffles_payload_columns(
        Crawl(captures).pages(urls_df, "url", ["title"])
    )
    assert not shuffles_payload_columns(changed_items(captures))
    assert shuffles_payload_columns(
        captures.dropDuplicates(["url"]).repartition("host")
    )


def test_scan_with_many_splits_does_not_shuffle_payloads(captures, configure):
    configure({"spark.sql.files.maxPartitionBytes": "32k"})
    assert not shuffles_payload_columns(extract_page_fields(captures, ["title"]))
    urls_df = materialize(captures.select("url"))
    assert not shuffles_payload_columns(
        Crawl(captures).pages(urls_df, "url", ["title"])
    )


def test_stored_size_is_not_recomputed(spark, store):
    rows = [
        dict(path="noted", content=b"x", n_bytes=7),
        dict(path="adopted", content=b"xy"),
    ]
    store.commit({DOCUMENTS: make_df(spark, DOCUMENTS, rows)})
    assert collect_tuples(with_size(store.read(DOCUMENTS)), "path", "n_bytes") == [
        ("adopted", 2),
        ("noted", 7),
    ]


@pytest.mark.parametrize(
    ("uses_one_task", "most"), [(True, (43, 17)), (False, (85, 26))]
)
def test_harvest_and_rerun_stay_within_job_count_limits(
    spark, data_dir, monkeypatch, uses_one_task, most
):
    if not uses_one_task:
        monkeypatch.setattr("gleanery.scale.limits.few_rows", lambda spark: 0)
    root = create_store_from_tables(spark, data_dir, CATALOG, DOCUMENTS).root
    sc = spark.sparkContext
    inputs = table_path(data_dir, LISTING_SOURCES), table_path(data_dir, CAPTURES)
    n_jobs = []
    for job_group in (uuid.uuid4().hex, uuid.uuid4().hex):
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        run_harvest(spark, *inputs, root)
        sc.setLocalProperty("spark.jobGroup.id", None)
        n_jobs.append(len(sc.statusTracker().getJobIdsForGroup(job_group)))
    assert n_jobs[0] <= most[0] and n_jobs[1] <= most[1], n_jobs
