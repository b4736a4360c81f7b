"""Download a complete response body, resuming after any number of dropped connections."""

from collections.abc import Iterator
from time import sleep
from typing import Any

from gleanery.sources.transports import FetchResponse, Client

# Maximum number of times a download may restart from the first byte before it fails.
MAX_RESTARTS = 3


class TransferRestarted(Exception):
    """The download restarted. Discard the bytes received and call ``Transfer.pieces`` again."""


class Transfer:
    """A resumable download: an initial request plus range requests, ``pause`` seconds apart.

    A download resumes only from the same version of the file. It restarts if the file has changed,
    or if the server provides no validator or does not support range requests.
    """

    def __init__(
        self, client: Client, request: dict[str, Any], timeout: float, pause: float
    ):
        self._client = client
        self._request = request
        self._timeout = timeout
        self._pause = pause
        self.answer = FetchResponse()
        self.n_requests = self.bytes_received = self._n_restarts = 0

    def start(self) -> FetchResponse:
        self.answer = self._ask()
        return self.answer

    def pieces(self) -> Iterator[bytes]:
        """Yield the body of ``answer`` in chunks. Re-raise if a retry makes no progress."""
        response, offset = self.answer, 0
        while True:
            try:
                for chunk in (
                    [response.body]
                    if isinstance(response.body, bytes)
                    else response.body or ()
                ):
                    offset += len(chunk)
                    self.bytes_received += len(chunk)
                    yield chunk
                return
            except Exception as error:
                is_stalled = offset == response.offset and self.n_requests > 1
                if is_stalled or self.answer.http_status != 200:
                    raise
                response = self._rest(offset, error)

    def _rest(self, offset: int, error: Exception) -> FetchResponse:
        version = self.answer.version
        response = (
            self._ask(offset=offset, version=version)
            if version and offset
            else self._ask()
        )
        if response.http_status == 206 and (
            response.offset,
            response.version or version,
        ) == (offset, version):
            return response
        if response.http_status in (206, 416):
            response = self._ask()
        if response.http_status != 200 or self._n_restarts == MAX_RESTARTS:
            raise error
        self.answer, self._n_restarts = response, self._n_restarts + 1
        raise TransferRestarted

    def _ask(self, **range_params: int | str) -> FetchResponse:
        if self.n_requests:
            sleep(self._pause)
        self.n_requests += 1
        return self._client.get(self._request | range_params, self._timeout)
