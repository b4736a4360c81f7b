"""Test fetching with fake transports that open no network ports."""

import hashlib
import io
import time
import urllib.request
from collections import Counter
from dataclasses import replace
from email import message_from_string
from itertools import pairwise
from pathlib import Path
from urllib.response import addinfourl

import pytest

from gleanery.operators.captures import Crawl
from gleanery.plans.downloads import (
    download_files,
    get_download_results,
    repair_documents,
)
from gleanery.plans.live import harvest_live
from gleanery.plans.live_crawl import Patience
from gleanery.plans.restart import Retry, harvest_in_batches
from gleanery.reports.documents import with_size_and_digest
from gleanery.sources.compaction import compact
from gleanery.sources.fetch import UNPACED, Pace, fetch_urls
from gleanery.sources.store import Store
from gleanery.sources.transports import FetchResponse, Client, HttpTransport, Transport
from gleanery.tables import (
    CAPTURES,
    CATALOG,
    DOCUMENTS,
    FAILED_DOWNLOADS,
    LISTING_SOURCES,
    METADATA_STORE,
    RECORD_TEXTS,
    REJECTS,
)
from tests import site
from tests.plain.data import group_by_key
from tests.support import make_df, collect_rows, collect_tuples

RETRY_ONCE = Retry(attempts=2, wait=0)


def make_fake_transport(pages, log_path, flaky_urls=(), busy_urls=(), outages=()):
    """Build a fake transport that serves ``pages`` and logs each request to ``log_path``.

    Home pages return 404 and unknown URLs time out. On their first request, ``flaky_urls`` time
    out and ``busy_urls`` return 500. ``outages`` maps each kind of URL to the number of retry
    waits for which the host stays down when that kind is first requested.
    """

    class FakeTransport(Transport, Client):
        def __init__(self):
            self.kind = None
            self.waits_left = Counter(outages)

        def prepare(self, requests, kind, attempt):
            self.kind = kind
            return requests

        def wait(self, seconds):
            self.waits_left[self.kind] -= 1

        def client(self):
            return self

        def get(self, request, timeout):
            url = request["url"]
            is_down = self.waits_left[self.kind] > 0
            with open(log_path, "a") as log_file:
                log_file.write(f"{url}\n")
            is_first_request = Path(log_path).read_text().split().count(url) == 1
            if (
                is_down
                and self.kind in ("record", "file")
                or url in busy_urls
                and is_first_request
            ):
                return FetchResponse(http_status=500, html="")
            if url.endswith("/") and not is_down:
                return FetchResponse(http_status=404)
            if is_down or url not in pages or url in flaky_urls and is_first_request:
                raise TimeoutError(f"no answer in {timeout:g} s")
            return FetchResponse(
                http_status=200,
                **{"html" if isinstance(pages[url], str) else "body": pages[url]},
            )

    return FakeTransport()


def make_stub_http_transport(log_path=None):
    """Build an HttpTransport with stubbed responses but real urllib redirect and error handling."""
    responses = {
        "/moved": (302, "Location: /latin", b""),
        "/away": (302, "Location: http://gate/file", b""),
        "/latin": (200, "Content-Type: text/html; charset=latin-1", b"a\xf1o"),
        "/a%C3%B1o%201": (
            200,
            "Content-Type: text/html",
            b"<meta charset=latin-1>\xf1",
        ),
        "/file": (200, "Content-Type: application/pdf\nContent-Length: 5", b"%PDF-"),
        "/empty": (200, "", b""),
        "/reset": (200, "", b"partly there"),
        "/gone": (404, "Content-Type: text/html", b"no"),
        "/busy": (503, "", b""),
    }

    class ConnectionResetStream(io.BytesIO):
        def read1(self, size=-1):
            if chunk := super().read1(size):
                return chunk
            raise ConnectionResetError("reset")

    class StubHttpHandler(urllib.request.HTTPHandler):
        def http_open(self, request):
            if log_path:
                with open(log_path, "a") as log_file:
                    log_file.write(f"{request.host} {time.monotonic()}\n")
            status, headers, content = responses[request.selector]
            body = (
                ConnectionResetStream if request.selector == "/reset" else io.BytesIO
            )(content)
            response = addinfourl(
                body, message_from_string(headers), request.full_url, status
            )
            response.msg = ""
            return response

    return HttpTransport(StubHttpHandler(), urllib.request.ProxyHandler({}))


def make_urls_df(spark, urls):
    return make_df(spark, CAPTURES, [dict(url=url) for url in urls])


def run_harvest(spark, store, transport, **options):
    sources_df = make_df(spark, LISTING_SOURCES, site.SMALL_SOURCES)
    defaults = dict(
        saves=1, pace=UNPACED, patience=Patience(url=RETRY_ONCE), run_retry=RETRY_ONCE
    )
    harvest_live(sources_df, store, "march", transport, **defaults | options)


def kept(store):
    tables = CATALOG, METADATA_STORE, RECORD_TEXTS, REJECTS, FAILED_DOWNLOADS
    documents_df = with_size_and_digest(store.read(DOCUMENTS)).drop("stored_at")
    return [
        *(collect_tuples(store.read(table)) for table in tables),
        collect_tuples(documents_df),
    ]


@pytest.fixture(scope="module")
def undisturbed(spark, tmp_path_factory):
    store = Store(spark, str(tmp_path_factory.mktemp("undisturbed")))
    crawl = Crawl(make_df(spark, CAPTURES, site.make_captures(site.SMALL_SITE)))
    harvest_in_batches(
        make_df(spark, LISTING_SOURCES, site.SMALL_SOURCES), crawl, store, "calm", 1
    )
    return kept(store)


def test_fetch_rate_limits_hosts_across_waves_and_deduplicates_urls(
    spark, store, tmp_path
):
    log_path = tmp_path / "log"
    urls = [
        f"http://{host}/{number}" for host in ("a", "A:80", "b") for number in range(4)
    ]
    transport = make_fake_transport(dict.fromkeys(urls[1:], "page"), log_path)
    urls_df = make_urls_df(spark, [*urls, *urls, None])
    assert (
        fetch_urls(
            urls_df, store, transport, Pace(pause=0.1, timeout=5, urls_per_wave=4)
        )
        == 12
    )

    captures = collect_rows(store.read(CAPTURES).orderBy("fetched_at"))
    _, second_wave = store.folders(CAPTURES)
    assert set(collect_tuples(spark.read.parquet(second_wave), "host")) == {("a",)}
    assert len({capture["capture_id"] for capture in captures}) == 12
    for host_captures in group_by_key(captures, "host").values():
        intervals = [
            (b["fetched_at"] - a["fetched_at"]).total_seconds()
            for a, b in pairwise(host_captures)
        ]
        assert min(intervals) >= 0.1
    assert collect_tuples(
        store.read(CAPTURES).filter("html IS NULL"), "url", "error"
    ) == [(urls[0], "no answer in 5 s")]
    assert sorted(log_path.read_text().split()) == sorted(urls)


def test_redirects_are_rate_limited_by_target_host(spark, store, tmp_path):
    urls = [f"http://host{number}/away" for number in range(5)]
    fetch_urls(
        make_urls_df(spark, urls),
        store,
        make_stub_http_transport(tmp_path / "log"),
        Pace(pause=0.1),
    )
    assert collect_tuples(store.read(CAPTURES), "url", "host", "final_url", "body") == [
        (url, url.split("/")[2], "http://gate/file", b"%PDF-") for url in urls
    ]
    requests = map(str.split, (tmp_path / "log").read_text().splitlines())
    timestamps = [float(seconds) for host, seconds in requests if host == "gate"]
    assert len(timestamps) == 5 and min(b - a for a, b in pairwise(timestamps)) >= 0.1


def test_live_harvest_recovers_from_fetch_errors_and_write_failure(
    spark, store, tmp_path, undisturbed
):
    class FailOnceStore(Store):
        stops = [OSError("lost")]

        def write(self, table, rows):
            if table is CATALOG and self.stops:
                raise self.stops.pop()
            return super().write(table, rows)

    log_path = tmp_path / "log"
    flaky_url = f"{site.BASE_URL}/handle/7"
    busy_url = f"{site.BASE_URL}/f/x.png"
    failing_store = FailOnceStore(spark, store.root)
    run_harvest(
        spark,
        failing_store,
        make_fake_transport(site.SMALL_SITE, log_path, [flaky_url], [busy_url]),
    )

    assert kept(failing_store) == undisturbed
    requests = log_path.read_text().split()
    request_counts = {url: requests.count(url) for url in site.SMALL_SITE}
    assert request_counts == dict.fromkeys(site.SMALL_SITE, 1) | {
        flaky_url: 2,
        busy_url: 2,
    }


def test_download_is_complete_only_when_all_chunks_are_stored(spark, store):
    urls_df = make_urls_df(
        spark, [f"http://h/{name}" for name in ("empty", "file", "gone", "reset")]
    )
    fetch_config = replace(UNPACED, chunk_bytes=2)
    for n_requests in (4, 2):
        assert (
            download_files(urls_df, store, make_stub_http_transport(), fetch_config)
            == n_requests
        )
        results_df = get_download_results(store)
        assert collect_tuples(
            results_df, "url", "http_status", "n_chunks", "n_bytes", "sha256"
        ) == [
            ("http://h/empty", 200, 0, 0, hashlib.sha256().hexdigest()),
            ("http://h/file", 200, 3, 5, hashlib.sha256(b"%PDF-").hexdigest()),
            ("http://h/gone", 404, None, None, None),
            ("http://h/reset", None, None, None, None),
        ]


def test_repair_refetches_only_empty_or_missing_documents(spark, store, tmp_path):
    links = [
        dict(path=f"doc/{name}", url=f"http://h/{name}")
        for name in ("ok", "empty", "lost")
    ]
    stored_documents = [
        dict(path="doc/ok", content=b"old"),
        dict(path="doc/empty", content=b""),
    ]
    catalog_df = make_df(
        spark, CATALOG, [site.make_catalog_row(1, "a", "u", attachments=links)]
    )
    store.commit(
        {CATALOG: catalog_df, DOCUMENTS: make_df(spark, DOCUMENTS, stored_documents)}
    )
    transport = make_fake_transport(
        {link["url"]: b"new" for link in links}, tmp_path / "log"
    )
    for _ in range(2):
        repair_documents(store, transport, UNPACED)
        assert collect_tuples(store.read(DOCUMENTS), "path", "content") == [
            ("doc/empty", b"new"),
            ("doc/lost", b"new"),
            ("doc/ok", b"old"),
        ]
        compact(store, DOCUMENTS)
    assert sorted((tmp_path / "log").read_text().split()) == [
        "http://h/empty",
        "http://h/lost",
    ]


def get(url, is_file=False):
    response = make_stub_http_transport().get(dict(url=url, is_file=is_file), timeout=1)
    return response._replace(body=response.body and b"".join(response.body))


def test_http_transport_parses_responses():
    assert get("http://h/moved") == FetchResponse("http://h/latin", 200, html="año")
    assert get("http://h/away") == FetchResponse(moved_to="http://gate/file")
    assert get("http://h/año 1#top") == FetchResponse(
        "http://h/año 1#top", 200, html="<meta charset=latin-1>ñ"
    )
    assert get("http://h/file") == FetchResponse("http://h/file", 200, 5, body=b"%PDF-")
    assert get("http://h/gone") == FetchResponse("http://h/gone", 404, html="no")
    assert get("http://h/busy") == FetchResponse("http://h/busy", 503, body=b"")
    assert get("http://h/latin", is_file=True).body == b"a\xf1o"


def test_http_transport_rejects_file_urls():
    with pytest.raises(ValueError, match="scheme"):
        get(Path(__file__).as_uri())
