"""Tests for replaying a large recorded crawl."""

import pytest

from gleanery.scale import limits
from gleanery.scale.scratch import materialize, write_scratch
from gleanery.sources import transports
from gleanery.sources.transports import NOT_RECORDED, ReplayTransport
from gleanery.tables import CAPTURES
from tests.site import make_capture
from tests.support import make_df, sorts_payload_columns, collect_tuples


@pytest.mark.parametrize(
    ("attempt", "flaky"), [(1, (None, "reset")), (2, ("second", None))]
)
def test_selects_capture_without_sorting_payloads(spark, as_if_large, attempt, flaky):
    rows = [
        make_capture(1, "http://h/flaky", 0, error="reset"),
        make_capture(2, "http://h/flaky", 1, html="second"),
        make_capture(3, "http://h/flaky", 2, html="third"),
        make_capture(4, "http://h/plain", 0, html="only"),
        make_capture(5, "http://h/unwanted", 0, html="other"),
    ]
    transport = ReplayTransport(write_scratch(make_df(spark, CAPTURES, rows * 2)))
    urls = [(f"http://h/{name}",) for name in ("flaky", "plain", "unknown")]
    replayed_df = transport.prepare(
        materialize(spark.createDataFrame(urls, ["url"])), "page", attempt
    )
    assert not sorts_payload_columns(replayed_df)
    assert collect_tuples(replayed_df, "url", "html", "error") == [
        ("http://h/flaky", *flaky),
        ("http://h/plain", "only", None),
        ("http://h/unknown", None, NOT_RECORDED),
    ]


def test_small_retry_batch_scans_large_crawl_once(spark, monkeypatch):
    monkeypatch.setattr(limits, "is_light", lambda df: False)
    monkeypatch.delattr(transports, "materialize")
    rows = [make_capture(n, f"http://h/{n}", html=f"page {n}") for n in range(3)]
    urls_df = materialize(spark.createDataFrame([("http://h/1",)], ["url"]))
    replayed_df = ReplayTransport(make_df(spark, CAPTURES, rows)).prepare(
        urls_df, "page", 2
    )
    assert collect_tuples(replayed_df, "url", "html") == [("http://h/1", "page 1")]
