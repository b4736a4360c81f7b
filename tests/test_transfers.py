"""Tests for interrupted transfers, using Python's HTTP parser on in-memory responses (no sockets)."""

import hashlib
import io
import random
import urllib.request
from dataclasses import dataclass, field, replace
from http.client import HTTPResponse
from types import SimpleNamespace

import pytest

from gleanery.plans.downloads import download_files, get_download_results
from gleanery.sources.fetch import UNPACED
from gleanery.sources.transfers import MAX_RESTARTS, TransferRestarted, Transfer
from gleanery.sources.transports import HttpTransport
from tests.support import collect_tuples

OLD = random.Random(1).randbytes(250)
NEW = random.Random(2).randbytes(330)
LAST_MODIFIED_TEMPLATE = "Last-Modified: Fri, 01 Mar 2024 10:00:0{} GMT"


@dataclass
class FakeRemoteFile:
    """Fake remote file that serves truncated HTTP responses.

    ``bodies`` holds the file content for each successive request, and ``cuts`` the number of
    body bytes sent before that response is truncated. The last entry of each is reused for
    any further requests.
    """

    bodies: tuple[bytes, ...] = (OLD,)
    cuts: tuple[int, ...] = (100,)
    validator: str = 'ETag: "{}"'
    is_chunked: bool = False
    knows_range: bool = True
    knows_if_range: bool = True
    asked: list = field(default_factory=list)

    def answer(self, headers):
        version, cut_index = (
            min(len(self.asked), len(values) - 1) for values in (self.bodies, self.cuts)
        )
        body = self.bodies[version]
        validator = self.validator.format(version)
        self.asked.append(headers.get("Range"))
        header_lines = ["HTTP/1.1 200 OK", validator]
        start = int(headers.get("Range", "bytes=0-")[6:-1])
        if_range_passes = (
            validator.endswith(f": {headers.get('If-range')}")
            or not self.knows_if_range
        )
        if start and self.knows_range and if_range_passes:
            header_lines[0] = f"HTTP/1.1 {206 if start < len(body) else 416} Partial"
            header_lines.append(
                f"Content-Range: bytes {start}-{len(body) - 1}/{len(body)}"
            )
            body = body[start:]
        payload = body[: self.cuts[cut_index]]
        if self.is_chunked:
            terminator = b"\r\n0\r\n\r\n" if len(body) < self.cuts[cut_index] else b""
            payload = b"%x\r\n" % len(body) + payload + terminator
            header_lines.append("Transfer-Encoding: chunked")
        else:
            header_lines.append(f"Content-Length: {len(body)}")
        return "\r\n".join([*header_lines, "", ""]).encode() + payload


class Server(urllib.request.HTTPHandler):
    def __init__(self, **files):
        super().__init__()
        self.files = files

    def http_open(self, request):
        raw_response = self.files[request.selector[1:]].answer(
            dict(request.header_items())
        )
        response = HTTPResponse(
            SimpleNamespace(makefile=lambda mode: io.BytesIO(raw_response))
        )
        response.begin()
        response.url, response.msg = request.full_url, response.reason
        return response


def make_file_transport(**files):
    return HttpTransport(Server(**files), urllib.request.ProxyHandler({}))


def download_file(remote_file, pause=0):
    transfer = Transfer(
        make_file_transport(f=remote_file),
        dict(url="http://h/f", is_file=True),
        1,
        pause,
    )
    transfer.start()
    while True:
        try:
            return b"".join(transfer.pieces()), transfer.bytes_received
        except TransferRestarted:
            continue


@pytest.mark.parametrize("is_chunked", [False, True])
@pytest.mark.parametrize(
    "validator", [FakeRemoteFile.validator, LAST_MODIFIED_TEMPLATE]
)
def test_interrupted_transfer_resumes_from_offset_after_pause(
    monkeypatch, validator, is_chunked
):
    pauses = []
    remote_file = FakeRemoteFile(validator=validator, is_chunked=is_chunked)
    monkeypatch.setattr("gleanery.sources.transfers.sleep", pauses.append)
    assert download_file(remote_file, pause=3) == (OLD, len(OLD))
    assert remote_file.asked == [None, "bytes=100-", "bytes=200-"] and pauses == [3, 3]


@pytest.mark.parametrize("knows_if_range", [True, False])
def test_transfer_restarts_when_remote_file_changes(knows_if_range):
    assert download_file(FakeRemoteFile((OLD, NEW), knows_if_range=knows_if_range)) == (
        NEW,
        100 + len(NEW),
    )


@pytest.mark.parametrize(
    "fault",
    [
        dict(validator="Server: x"),
        dict(validator='ETag: W/"1"'),
        dict(knows_range=False),
    ],
)
def test_non_resumable_transfer_restarts_up_to_limit(fault):
    assert download_file(FakeRemoteFile(cuts=(100, 999), **fault)) == (
        OLD,
        100 + len(OLD),
    )
    always_truncated_file = FakeRemoteFile(**fault)
    with pytest.raises(ConnectionError, match="150 bytes early"):
        download_file(always_truncated_file)
    assert len(always_truncated_file.asked) == MAX_RESTARTS + 2


def test_chunked_body_without_terminator_is_downloaded_again():
    assert download_file(FakeRemoteFile(cuts=(250, 999), is_chunked=True)) == (
        OLD,
        2 * len(OLD),
    )


def test_truncated_page_raises_connection_error():
    page = FakeRemoteFile(validator="Content-Type: text/html")
    with pytest.raises(ConnectionError, match="early"):
        make_file_transport(f=page).get(dict(url="http://h/f", is_file=False), 1)


def test_stores_only_complete_files_and_retries_only_failed_downloads(spark, store):
    transport = make_file_transport(
        changed=FakeRemoteFile((OLD, OLD, NEW)),
        resumed=FakeRemoteFile(is_chunked=True),
        stuck=FakeRemoteFile(cuts=(100, 30, 0)),
    )
    names_expr = "explode(array('changed', 'missing', 'resumed', 'stuck')) AS name"
    urls_df = (
        spark.range(1).selectExpr(names_expr).selectExpr("'http://h/' || name AS url")
    )
    for n_requested in (4, 2):
        assert (
            download_files(urls_df, store, transport, replace(UNPACED, chunk_bytes=64))
            == n_requested
        )
        assert collect_tuples(
            get_download_results(store).drop("http_status", "n_chunks", "n_bytes")
        ) == [
            (
                "http://h/changed",
                "stored",
                None,
                6,
                530,
                hashlib.sha256(NEW).hexdigest(),
            ),
            ("http://h/missing", "unreachable", "'missing'", 1, 0, None),
            (
                "http://h/resumed",
                "stored",
                None,
                3,
                250,
                hashlib.sha256(OLD).hexdigest(),
            ),
            (
                "http://h/stuck",
                "broken",
                "the transfer ended 120 bytes early",
                3,
                130,
                None,
            ),
        ]
