"""A live harvest commits completed items while some hosts are down. No network port is opened."""

from pathlib import Path
from urllib.parse import urlsplit

import pytest

from gleanery.operators.captures import Crawl
from gleanery.plans.live import HostsDownError, harvest_live
from gleanery.plans.live_crawl import Patience
from gleanery.plans.restart import Retry, harvest_in_batches
from gleanery.sources.fetch import UNPACED
from gleanery.sources.store import Store
from gleanery.sources.transports import FetchResponse, Client, Transport
from gleanery.tables import (
    CAPTURES,
    CATALOG,
    DOCUMENTS,
    LISTING_SOURCES,
    METADATA_STORE,
)
from tests import site
from tests.support import make_df, collect_tuples
from tests.test_fetch import kept

SOURCES = [
    dict(source_id=source_id, url_template=f"http://{host}/list", last_offset=0)
    for source_id, host in enumerate(["a", "b"])
]
# The file for /twin maps to an already stored path, so the first item to block is the next one.
PAGES = {
    "http://a/list": site.render_listing_page(
        ["/ready", "/twin", "/blocked", "/behind"]
    ),
    "http://a/ready": site.item_page("Ready", record="?full", files=["/1.pdf"]),
    "http://a/ready?full": site.record_page([("dc.type", "Thesis")]),
    "http://a/twin": site.item_page("Ready?", files=["http://media/twin.pdf"]),
    "http://a/blocked": site.item_page("Blocked", files=["http://media/2.pdf"]),
    "http://a/behind": site.item_page("Behind", files=["/3.pdf"]),
    "http://b/list": site.render_listing_page(
        ["/again", "/later", "http://c/elsewhere"]
    ),
    "http://b/again": site.item_page("Blocked"),
    "http://b/later": site.item_page("Later", files=["/4.pdf"]),
    "http://c/elsewhere": site.item_page("Elsewhere"),
    **{
        f"http://{name}.pdf": name.encode() for name in ("a/1", "media/2", "a/3", "b/4")
    },
}


class FakeClient(Client):
    def __init__(self, down_hosts, log_path):
        self.down, self.log = down_hosts, log_path

    def get(self, request, timeout):
        if urlsplit(url := request["url"]).hostname in self.down:
            raise TimeoutError
        if url not in PAGES:
            return FetchResponse(http_status=404)
        with open(self.log, "a") as log_file:
            log_file.write(f"{url}\n")
        return FetchResponse(
            http_status=200, **{"body" if url.endswith(".pdf") else "html": PAGES[url]}
        )


class FakeTransport(Transport):
    def __init__(self, down_hosts, log_path, on_wait):
        self.down = down_hosts
        self.log = log_path
        self.on_wait = on_wait

    def client(self):
        return FakeClient(set(self.down), self.log)

    def wait(self, seconds):
        self.on_wait()


def test_commits_ready_items_during_outage_and_resumes_after_recovery(
    spark, store, tmp_path
):
    sources = make_df(spark, LISTING_SOURCES, SOURCES)
    log_path = str(tmp_path / "log")
    snapshots = []

    def take_snapshot():
        current_store = Store(spark, store.root)
        tables = (CATALOG, "title"), (METADATA_STORE, "value"), (DOCUMENTS, "content")
        snapshots.append(
            [
                collect_tuples(current_store.read(table), column)
                for table, column in tables
            ]
        )
        snapshots.append(set(PAGES) - set(Path(log_path).read_text().split()))

    def run(transport):
        options = dict(
            pace=UNPACED, patience=Patience(host=Retry(2)), run_retry=Retry(1)
        )
        harvest_live(sources, Store(spark, store.root), "march", transport, **options)

    with pytest.raises(HostsDownError, match="waiting for c, media. All 2") as exc_info:
        run(FakeTransport({"media", "c"}, log_path, take_snapshot))
    assert collect_tuples(exc_info.value.hosts, "host") == [("c",), ("media",)]
    assert snapshots == [
        [[("Ready",), ("Ready?",)], [("Thesis",)], [(b"a/1",)]],
        {"http://media/2.pdf", "http://c/elsewhere"},
    ]

    down_hosts = {"c"}
    run(FakeTransport(down_hosts, log_path, down_hosts.clear))
    assert sorted(Path(log_path).read_text().split()) == sorted(PAGES)
    baseline_store = Store(spark, str(tmp_path / "calm"))
    harvest_in_batches(
        sources,
        Crawl(make_df(spark, CAPTURES, site.make_captures(PAGES))),
        baseline_store,
        "x",
        1,
    )
    assert kept(Store(spark, store.root)) == kept(baseline_store)
