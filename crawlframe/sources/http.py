"""HTTP transports and clocks used by fetch tasks to send and schedule requests."""

import io
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable
from contextlib import closing
from http.client import HTTPConnection, HTTPException, HTTPResponse
from socket import socket
from string import punctuation
from typing import Any, NamedTuple, Protocol


class Request(NamedTuple):
    url: str
    attempt: int
    user_agent: str
    timeout_s: float


class Response(NamedTuple):
    """An HTTP response. Status 200 with an `error` means the body could not be read completely."""

    status_code: int | None
    body: bytes | None = None
    content_type: str | None = None
    error: str | None = None
    #: The `(status_code, location)` of each redirect in the chain.
    redirects: tuple[tuple[int, str], ...] = ()


# A transport may raise, which counts as an attempt with no status code. It must be thread-safe. If it is a context
# manager, each task enters it before its first request and exits it after its last.
Transport = Callable[[Request], Response]


class Clock(Protocol):
    def wait_until(self, timestamp_ms: int) -> int:
        """Block until at least `timestamp_ms`, then return the current time in epoch milliseconds."""


class SystemClock:
    """A clock that uses wall-clock time."""

    def wait_until(self, timestamp_ms: int) -> int:
        time.sleep(max(0.0, timestamp_ms / 1000 - time.time()))
        return max(timestamp_ms, time.time_ns() // 1_000_000)


class InstantClock:
    """A simulated clock that returns the requested time immediately, for transports that contact no real host."""

    def wait_until(self, timestamp_ms: int) -> int:
        return timestamp_ms


class HttpTransport:
    """Sends GET requests using the standard library. Follows redirects only to HTTP and HTTPS URLs.

    The timeout covers the whole request: each redirect and each read gets only the remaining time.
    """

    def __init__(self):
        self._opener: urllib.request.OpenerDirector | None = None

    def __call__(self, request: Request) -> Response:
        http_request = urllib.request.Request(
            _to_ascii_url(request.url), headers={"User-Agent": request.user_agent}
        )
        http_request.hops, http_request.deadline = (
            [],
            time.monotonic() + request.timeout_s,
        )
        # Initialize lazily in the task: the CA certificates are slow to load and cannot be pickled.
        self._opener = self._opener or _build_http_opener()
        try:
            with self._opener.open(http_request) as response:
                result = (
                    _read_response(response)
                    if response.status == 200
                    else Response(response.status)
                )
        except urllib.error.HTTPError as http_error:
            http_error.close()
            result = Response(http_error.code)
        return result._replace(redirects=tuple(http_request.hops))


class SessionTransport:
    """Sends GET requests through a caller-supplied client with a connection pool, so tasks reuse connections.

    `open_session` is called once per task and must return a `requests.Session`-compatible object; that class itself
    can be passed. The client applies the timeout per operation, and the full body must also arrive within it.
    """

    def __init__(self, open_session: Callable[[], Any]):
        self._open_session = open_session
        self._session = None

    def __enter__(self) -> None:
        self._session = self._open_session()

    def __exit__(self, *failure: object) -> None:
        self._session.close()

    def __call__(self, request: Request) -> Response:
        deadline = time.monotonic() + request.timeout_s
        headers = {"User-Agent": request.user_agent}
        stream = self._session.get(
            _to_ascii_url(request.url),
            headers=headers,
            timeout=request.timeout_s,
            stream=True,
        )
        with closing(stream) as response:
            redirects = tuple(
                (redirect.status_code, redirect.headers.get("Location"))
                for redirect in response.history
            )
            if response.status_code != 200:
                return Response(response.status_code, redirects=redirects)
            content_type = response.headers.get("Content-Type")
            chunks = []
            try:
                for chunk in response.iter_content(1 << 14):
                    _time_left(deadline)
                    chunks.append(chunk)
            except OSError as error:
                return Response(
                    200, None, content_type, str(error) or repr(error), redirects
                )
            return Response(200, b"".join(chunks), content_type, None, redirects)


class _RecordingRedirectHandler(urllib.request.HTTPRedirectHandler):
    """Records each redirect in `hops`. All requests in a redirect chain share that list and the `deadline`."""

    def redirect_request(self, request, stream, code, message, headers, new_url):
        next_request = super().redirect_request(
            request, stream, code, message, headers, new_url
        )
        next_request.hops, next_request.deadline = request.hops, request.deadline
        next_request.hops.append((code, new_url))
        return next_request


class _DeadlineReader(io.RawIOBase):
    """A socket reader that times out at a fixed deadline, even if data is still arriving slowly."""

    def __init__(self, sock: socket, deadline: float):
        self._socket = sock
        self._stream = sock.makefile("rb")
        self._deadline = deadline

    def makefile(self, mode: str) -> io.BufferedReader:
        return io.BufferedReader(self)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        self._socket.settimeout(_time_left(self._deadline))
        chunk = self._stream.read1(len(buffer))
        buffer[: len(chunk)] = chunk
        return len(chunk)

    def close(self) -> None:
        self._stream.close()
        super().close()


def _with_deadline(
    handler: type[urllib.request.AbstractHTTPHandler],
) -> type[urllib.request.AbstractHTTPHandler]:
    class DeadlineHandler(handler):
        def do_open(self, http_class, request, **options):
            def create_response(sock: socket, **kwargs) -> HTTPResponse:
                return HTTPResponse(_DeadlineReader(sock, request.deadline), **kwargs)

            def create_connection(host: str, **kwargs) -> HTTPConnection:
                connection = http_class(host, **kwargs)
                connection.response_class = create_response
                return connection

            request.timeout = _time_left(request.deadline)
            return super().do_open(create_connection, request, **options)

    return DeadlineHandler


def _time_left(deadline: float) -> float:
    if (remaining_s := deadline - time.monotonic()) <= 0:
        raise TimeoutError("timed out")
    return remaining_s


def _build_http_opener() -> urllib.request.OpenerDirector:
    opener = urllib.request.OpenerDirector()
    for handler in (
        urllib.request.ProxyHandler,
        urllib.request.UnknownHandler,
        _with_deadline(urllib.request.HTTPHandler),
        _with_deadline(urllib.request.HTTPSHandler),
        urllib.request.HTTPDefaultErrorHandler,
        _RecordingRedirectHandler,
        urllib.request.HTTPErrorProcessor,
    ):
        opener.add_handler(handler())
    return opener


def _to_ascii_url(url: str) -> str:
    """Encode a URL as ASCII for the request, dropping the user info and fragment."""
    parts = urllib.parse.urlsplit(url)
    host = parts.netloc.rpartition("@")[2].encode("idna").decode()
    return urllib.parse.quote(
        parts._replace(netloc=host, fragment="").geturl(), safe=punctuation
    )


def _read_response(response: HTTPResponse) -> Response:
    content_type = response.headers.get("Content-Type")
    chunks = []
    try:
        while chunk := response.read1(1 << 16):
            chunks.append(chunk)
        if response.length:
            raise ConnectionError("the body ended before its declared length")
    except (OSError, HTTPException) as error:
        return Response(200, None, content_type, str(error) or repr(error))
    return Response(200, b"".join(chunks), content_type)
