"""Tests that a large micro-batch is not concentrated in a few tasks."""

import pytest
from gleanery.scale.scratch import write_scratch
from gleanery.streaming import pages
from gleanery.streaming.runner import read_file_stream
from gleanery.tables import CAPTURES, PAGE_STORE
from tests.site import make_captures
from tests.support import make_df

PAGES = {f"http://h/{n}": f"page {n}" for n in range(9)}
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@pytest.fixture
def captures(spark):
    return make_df(spark, CAPTURES, make_captures(PAGES) * 2)


def test_stateless_stream_does_not_cap_shuffle_partitions_at_core_count(
    spark, captures, store, tmp_path, configure, monkeypatch
):
    configure({SHUFFLE_PARTITIONS_KEY: 3})
    spark.conf.unset(SHUFFLE_PARTITIONS_KEY)
    observed_partitions = []

    def record_shuffle_partitions(batch, store):
        observed_partitions.append(batch.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY))

    monkeypatch.setattr(pages, "merge_captures", record_shuffle_partitions)
    captures.write.parquet(input_dir := str(tmp_path / "arrivals"))
    stream_df = read_file_stream(spark, input_dir, CAPTURES)
    pages.track_pages(stream_df, store, str(tmp_path / "checkpoint")).awaitTermination()
    assert observed_partitions == [spark.conf.get(SHUFFLE_PARTITIONS_KEY)]
