"""A live run parses each page once and distributes the parsing across tasks."""

from dataclasses import replace

from gleanery.plans.live_crawl import LiveCrawl, Patience
from gleanery.plans.restart import Retry
from gleanery.profiles import REPOSITORY_PROFILE
from gleanery.scale import limits
from gleanery.sources import compaction
from gleanery.sources.fetch import UNPACED
from gleanery.sources.store import Store
from gleanery.sources.transports import ReplayTransport
from gleanery.tables import CAPTURES
from tests import site
from tests.support import make_df, collect_tuples


def extract_titles(store, captures, profile=REPOSITORY_PROFILE, attempts=1):
    """Return the titles that a newly started live crawl extracts from ``captures``."""
    captures_df = make_df(store.spark, CAPTURES, captures)
    retry_policy = Patience(url=Retry(attempts))
    crawl = LiveCrawl(
        Store(store.spark, store.root),
        ReplayTransport(captures_df),
        UNPACED,
        retry_policy,
        profile,
    )
    pages_df = crawl.pages(
        captures_df.selectExpr("url AS link_url"), "link_url", ["title"]
    )
    return [title for (title,) in collect_tuples(pages_df, "title")]


def test_single_host_pages_are_parsed_once_across_multiple_tasks(
    store, configure, monkeypatch, tmp_path
):
    def spy_outlines(pages):
        from pyspark import TaskContext

        from gleanery.operators.extraction import _outlines

        with open(tmp_path / "read", "a") as log_file:
            log_file.write(f"{TaskContext.get().taskAttemptId()}\n" * len(pages))
        return _outlines(pages)

    monkeypatch.setattr("gleanery.operators.extraction._outlines", spy_outlines)
    configure({limits.ROWS_PER_TASK: 2000})
    captures = site.make_captures(
        {f"http://h/{n}": site.item_page(f"{n:03}") for n in range(400)}
    )
    for n_pages in (390, 400, 400):
        assert extract_titles(store, captures[:n_pages]) == [
            f"{n:03}" for n in range(n_pages)
        ]
    task_ids = (tmp_path / "read").read_text().split()
    assert len(task_ids) == 400 and max(map(task_ids.count, task_ids)) < 200


def test_page_is_reparsed_after_successful_retry_or_selector_change(store, monkeypatch):
    monkeypatch.setattr(compaction, "MAX_FOLDERS", 1)
    failed_capture = site.make_capture(
        1, "http://h/1", html=site.item_page("Busy"), http_status=503
    )
    ok_capture = site.make_capture(
        1, "http://h/1", html=site.item_page("Lagos") + "<h1>Sitio</h1>"
    )
    assert extract_titles(store, [failed_capture]) == ["Busy"]
    assert extract_titles(store, [ok_capture], attempts=2) == ["Lagos"]
    assert extract_titles(
        store, [ok_capture], replace(REPOSITORY_PROFILE, title="h1")
    ) == ["Sitio"]
