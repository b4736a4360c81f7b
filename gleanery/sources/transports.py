"""Transports that execute requests over HTTP or replay the captures of an earlier crawl."""

import copy
import re
import time
import urllib.request
from collections.abc import Iterable, Iterator
from email.message import Message
from typing import Any, BinaryIO, NamedTuple
from urllib.error import HTTPError
from urllib.parse import quote, urljoin, urlsplit

from pyspark.sql import DataFrame

from gleanery import __version__
from gleanery.operators.captures import join_captures_by_position, with_place
from gleanery.scale import limits
from gleanery.scale.joins import prefilter_by_keys
from gleanery.scale.ordering import first_per_key
from gleanery.scale.scratch import materialize, get_row_bound
from gleanery.tables import CAPTURE_ORDER

# HTTP statuses that indicate rate limiting or a transient server error.
RETRY_STATUSES = (429, 500, 502, 503, 504)
PAGE_TYPES = ("text/html", "application/xhtml+xml")
PROBE_PATHS = ("/", "/robots.txt")
NOT_RECORDED = "not recorded"
_URL_SYNTAX = "%/:=&?~+!$,;'@()*[]"


class FetchResponse(NamedTuple):
    """An HTTP response with any status code.

    Pages set ``html``. Files set ``body``, either as bytes or as lazily streamed chunks, and their
    ``version`` changes whenever the content does. For status 206, the body starts at ``offset``.
    A cross-host redirect sets only ``moved_to``.
    """

    final_url: str | None = None
    http_status: int | None = None
    content_length: int | None = None
    html: str | None = None
    body: bytes | Iterable[bytes] | None = None
    moved_to: str | None = None
    version: str | None = None
    offset: int = 0


class Transport:
    """Base transport. Subclasses implement ``client`` and may add columns in ``prepare``."""

    def prepare(self, requests: DataFrame, kind: str, attempt: int) -> DataFrame:
        """Add the columns the client needs to the requests for one ``kind`` of URL."""
        return requests

    def client(self) -> "Client":
        raise NotImplementedError

    def wait(self, seconds: float) -> None:
        """Sleep before the next attempt."""
        time.sleep(seconds)


class Client:
    """The part of a transport that is serialized and sent to the executors."""

    def get(self, request: dict[str, Any], timeout: float) -> FetchResponse:
        """Execute one request row, raising on failure. A truncated body raises while being read.

        If the request has an ``offset`` and a ``version``, send a conditional range request.
        """
        raise NotImplementedError

    def is_up(self, url: str, timeout: float) -> bool:
        """Return whether the host of ``url`` responds on any of ``PROBE_PATHS``. A 404 counts."""
        return any(self._answers(url, path, timeout) for path in PROBE_PATHS)

    def _answers(self, url: str, path: str, timeout: float) -> bool:
        try:
            response = self.get(dict(url=urljoin(url, path), is_file=False), timeout)
        except ValueError:
            # A malformed URL has no host to wait for, so do not report an outage.
            return True
        except Exception:
            return False
        return response.http_status not in RETRY_STATUSES


class HttpTransport(Transport, Client):
    """Sends live HTTP requests, following same-host redirects and verifying TLS certificates."""

    def __init__(
        self, *handlers: urllib.request.BaseHandler, user_agent: str | None = None
    ):
        self._handlers = handlers
        self._headers = {"User-Agent": user_agent or f"gleanery/{__version__}"}
        self._opener: urllib.request.OpenerDirector | None = None

    def client(self) -> Client:
        """Return a fresh copy, since an instance that has made a request cannot be serialized."""
        return HttpTransport(
            *copy.deepcopy(self._handlers), user_agent=self._headers["User-Agent"]
        )

    def get(self, request: dict[str, Any], timeout: float) -> FetchResponse:
        url = request["url"]
        parts = urlsplit(url)
        # Links come from untrusted pages and must not be able to read local files.
        if parts.scheme not in ("http", "https") or not parts.hostname:
            raise ValueError(f"no host, or an unsupported scheme: {parts.scheme}")
        path = quote(parts.path, _URL_SYNTAX)
        query = quote(parts.query, _URL_SYNTAX)
        encoded_url = parts._replace(path=path, query=query).geturl()
        self._opener = self._opener or urllib.request.build_opener(
            _SameHostRedirectHandler, *self._handlers
        )
        http_request = urllib.request.Request(encoded_url, headers=self._headers)
        if "offset" in request:
            http_request.add_header("Range", f"bytes={request['offset']}-")
            http_request.add_header("If-Range", request["version"])
        try:
            response = self._opener.open(http_request, timeout=timeout)
        except _CrossHostRedirect as redirect:
            return FetchResponse(moved_to=str(redirect))
        except HTTPError as http_error:
            response = http_error
        headers = response.headers
        status = response.status
        length_match = re.fullmatch(
            "[0-9]{1,18}", headers.get("Content-Length", "").strip()
        )
        final_url = url if response.url == encoded_url else response.url
        result = FetchResponse(
            final_url,
            status,
            length_match and int(length_match[0]),
            version=_get_range_validator(headers),
        )
        enforce_length = status == 200 and "Transfer-Encoding" not in headers
        expected_bytes = result.content_length if enforce_length and length_match else 0
        if status == 206:
            offset, expected_bytes = _parse_content_range(headers)
            result = result._replace(offset=offset)
        if request["is_file"] or headers.get_content_type() not in PAGE_TYPES:
            return result._replace(body=_iter_body_chunks(response, expected_bytes))
        content = b"".join(_iter_body_chunks(response, expected_bytes))
        return result._replace(
            html=_decode_page(content, headers.get_content_charset())
        )


class _CrossHostRedirect(Exception):
    """Raised on a redirect to another host. The message is the target URL."""


class _SameHostRedirectHandler(urllib.request.HTTPRedirectHandler):
    """Raises on cross-host redirects, because each host has its own rate limit and task."""

    def redirect_request(self, request, response, status, message, headers, target_url):
        if urlsplit(target_url).hostname != urlsplit(request.full_url).hostname:
            response.close()
            raise _CrossHostRedirect(target_url)
        return super().redirect_request(
            request, response, status, message, headers, target_url
        )


def _get_range_validator(headers: Message) -> str | None:
    """Return the ``If-Range`` validator: a strong ETag, or Last-Modified if there is no ETag."""
    validator = headers.get("ETag", headers.get("Last-Modified"))
    return None if not validator or validator.startswith("W/") else validator


def _parse_content_range(headers: Message) -> tuple[int, int]:
    """Return a partial response's start offset and the bytes from there to the end of the file."""
    match = re.fullmatch(
        r"bytes (\d+)-(\d+)/(?:(\d+)|\*)", headers.get("Content-Range", "").strip()
    )
    if not match:
        raise ConnectionError("a partial answer names no range")
    return int(match[1]), int(match[3] or int(match[2]) + 1) - int(match[1])


def _iter_body_chunks(response: BinaryIO, remaining_bytes: int) -> Iterator[bytes]:
    """Yield every chunk received, then raise if the body was truncated."""
    with response:
        # Unlike ``read``, ``read1`` does not accumulate bytes that would be lost on an error.
        while chunk := response.read1(1 << 20):
            remaining_bytes -= len(chunk)
            yield chunk
    if remaining_bytes > 0:
        raise ConnectionError(f"the transfer ended {remaining_bytes} bytes early")


def _decode_page(content: bytes, charset: str | None) -> str:
    if not charset and (
        meta := re.search(rb"""(?i)<meta[^>]*charset=["']?([\w-]+)""", content)
    ):
        charset = meta[1].decode()
    try:
        return content.decode(charset or "utf-8", "replace")
    except LookupError:
        return content.decode("utf-8", "replace")


class ReplayTransport(Transport):
    """Replays a recorded crawl to test profiles and retry settings offline.

    The first attempt at a URL returns its earliest capture, even a failed one. Retries return the
    first successful capture if there is one; with ``settled``, so does the first attempt. Hosts are
    always reported as up, and ``wait`` is a no-op.
    """

    def __init__(self, captures: DataFrame, settled: bool = False):
        self._captures, self._settled = captures, settled

    def prepare(self, requests: DataFrame, kind: str, attempt: int) -> DataFrame:
        successful_first = ["error IS NOT NULL"] if self._settled or attempt > 1 else []
        return self._played(requests, [*successful_first, *CAPTURE_ORDER]).selectExpr(
            *requests.columns,
            *_ReplayClient.FIELDS,
            f"if(capture_id IS NULL, '{NOT_RECORDED}', error) AS error",
        )

    def client(self) -> Client:
        return _ReplayClient()

    def wait(self, seconds: float) -> None:
        pass

    def _played(self, requests: DataFrame, order: list[str]) -> DataFrame:
        """Join each URL to its first capture. Large inputs are ranked without their payloads."""
        has_few_requests = get_row_bound(requests) < limits.few_rows(
            requests.sparkSession
        )
        if has_few_requests or limits.is_light(self._captures):
            candidates = prefilter_by_keys(self._captures.drop("host"), "url", requests)
            first_captures = first_per_key(candidates, "url", order)
            return requests.join(first_captures.hint("merge"), "url", "left")
        positioned_captures = with_place(self._captures).drop("host")
        capture_metadata = prefilter_by_keys(
            positioned_captures.select("url", "place", "error", *CAPTURE_ORDER),
            "url",
            requests,
        )
        positions = first_per_key(capture_metadata, "url", order).select("url", "place")
        return join_captures_by_position(
            materialize(requests.join(positions, "url", "left")), positioned_captures
        )


class _ReplayClient(Client):
    FIELDS = ("final_url", "http_status", "content_length", "html", "body")

    def get(self, request: dict[str, Any], timeout: float) -> FetchResponse:
        if request["error"] is not None:
            raise ConnectionError(request["error"])
        return FetchResponse(**{name: request[name] for name in self.FIELDS})

    def is_up(self, url: str, timeout: float) -> bool:
        return True
