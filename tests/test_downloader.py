"""Tests for bulk downloads and the HTTP transport. All HTTP responses are mocked; no test opens a connection."""

import http.client
import io
import os
import threading
import time
from itertools import pairwise
from types import SimpleNamespace
from unittest.mock import patch
from urllib.error import URLError
from uuid import uuid4

import pyarrow as pa
import pytest
from pyspark import TaskContext

from crawlframe.operators.backlog import DownloadStore
from crawlframe.operators.downloader import ClientConfig, fetch_urls
from crawlframe.plans.web import LiveWeb
from crawlframe.sources.http import (
    HttpTransport,
    InstantClock,
    Response,
    Request,
    SessionTransport,
    SystemClock,
)
from tests.helpers import (
    broadcast_columns,
    make_df,
    collect_rows,
    stored_bytes,
    stored_rows,
)
from tests.sites import BODIES, HOME, LoggingTransport

REQUESTS_SCHEMA = "url string, host string, delay_ms bigint"


def test_crawl_delay_is_enforced_across_retries_and_passes(
    spark, tmp_path, tiny_chunks
):
    request_rows = [(url, "a.test", 1500) for url in (*BODIES, HOME, f"{HOME}busy")]
    request_rows += [
        ("http://unreachable.test/", "unreachable.test", 1000),
        ("file:///etc/hosts", "", 1000),
    ]
    transport = LoggingTransport(tmp_path)
    downloads = DownloadStore(spark)
    for _ in range(2):
        attempts = fetch_urls(
            make_df(spark, REQUESTS_SCHEMA, request_rows),
            ClientConfig(transport, InstantClock(), "bot/2"),
            downloads,
        )
    rows = collect_rows(
        attempts.orderBy("start_ms").select("host", "start_ms", "status_code", "error")
    )

    assert downloads.note("n_passes") == 2
    assert len(transport.requests()) == len(rows) == len(BODIES) + 3 + 3
    assert {request[2:] for request in transport.requests()} == {("bot/2", 5.0)}
    assert all(
        b - a >= 1500 for a, b in pairwise(row[1] for row in rows if row[0] == "a.test")
    )
    first, second, third = (row for row in rows if row[0] == "unreachable.test")
    assert first[2:] == (None, "refused")
    assert 1000 <= second[1] - first[1] < 1500 and 2000 <= third[1] - second[1] < 3000


def test_idle_wait_is_capped_at_max_idle():
    assert ClientConfig(clock=InstantClock()).begin_pass(3_600_000) == 3_600_000
    assert [
        ClientConfig(clock=InstantClock(), max_idle_s=60).begin_pass(due_ms)
        for due_ms in (500, 3_600_000)
    ] == [500, 60_000]


def test_backoff_is_per_url_and_urls_are_fetched_in_depth_order(spark):
    requests_df = make_df(
        spark,
        f"{REQUESTS_SCHEMA}, depth int",
        [(f"http://a.test/{n}", "a.test", 1000, -n) for n in range(100)],
    )
    attempts = fetch_urls(
        requests_df,
        ClientConfig(lambda request: Response(503), InstantClock()),
        DownloadStore(spark),
    )
    rows = collect_rows(
        attempts.orderBy("start_ms").select("url", "attempt", "start_ms")
    )
    assert len(rows) == 300 and rows[-1][2] < 305_000
    assert [url for url, attempt, _ in rows if not attempt] == [
        f"http://a.test/{n}" for n in reversed(range(100))
    ]


def test_pass_is_time_limited_and_carries_over_pending_requests(spark, tmp_path):
    request_rows = [(url, "a.test", 1000) for url in BODIES] + [
        ("http://slow.test/", "slow.test", 3_600_000)
    ]
    requests_df = make_df(spark, REQUESTS_SCHEMA, request_rows)
    downloads = DownloadStore(spark)
    client = ClientConfig(LoggingTransport(tmp_path), InstantClock())
    assert fetch_urls(
        requests_df, client, downloads, "first", max_passes=1
    ).count() == len(BODIES)
    remaining_attempts = fetch_urls(
        requests_df.where("host = 'slow.test'"), client, downloads, "second"
    )
    assert sorted(collect_rows(remaining_attempts.select("attempt", "start_ms"))) == [
        (n, n * 3_600_000) for n in range(3)
    ]
    assert len(client.transport.requests()) == len(BODIES) + 3 and downloads.is_empty(
        "unsettled"
    )


def test_bytes_written_per_pass_do_not_grow_with_backlog(spark):
    client = ClientConfig(lambda request: Response(200, b""), InstantClock())
    bytes_written = []
    for n_urls in (6_000, 60_000):
        columns = (
            "concat('http://a.test/', md5(string(id))) AS url",
            "'a.test' AS host",
            "1000L AS delay_ms",
        )
        downloads = DownloadStore(spark)
        assert (
            fetch_urls(
                spark.range(n_urls).selectExpr(*columns),
                client,
                downloads,
                max_passes=2,
            ).count()
            == 1200
        )
        assert (
            stored_rows(downloads.folder, "backlog") == n_urls - 1200
            and len(downloads.paths("backlog")) <= 64
        )
        bytes_written.append(
            stored_bytes(f"{downloads.folder}/commit-{downloads.version() - 1:09d}")
        )
    assert bytes_written[1] < 1.1 * bytes_written[0]


def test_no_urls_are_lost_when_host_falls_behind_schedule(spark):
    def flaky_transport(request: Request) -> Response:
        return (
            Response(200, b"")
            if request.attempt or "slow" in request.url
            else Response(503)
        )

    # The slow host is scheduled beyond the range of passes that have their own partition.
    request_rows = [(f"http://a.test/{n}", "a.test", 1000) for n in range(8)]
    request_rows += [(f"http://slow.test/{n}", "slow.test", 500_000) for n in range(2)]
    downloads = DownloadStore(spark)
    client = ClientConfig(flaky_transport, InstantClock(), pass_s=6)
    attempts = fetch_urls(
        make_df(spark, REQUESTS_SCHEMA, request_rows), client, downloads
    )
    rows = collect_rows(attempts.select("start_ms", "url", "attempt"))
    expected = [
        (url, attempt)
        for url, host, _ in request_rows
        for attempt in range(2 if host == "a.test" else 1)
    ]
    assert sorted(row[1:] for row in rows) == expected
    assert all(
        b - a >= 1000
        for a, b in pairwise(
            sorted(start for start, url, _ in rows if "slow" not in url)
        )
    )
    assert (
        stored_rows(downloads.folder, "backlog")
        == stored_rows(downloads.folder, "unsettled")
        == 0
    )


def test_task_reuses_one_pooled_session_for_all_requests(spark, tmp_path):
    class FakeSession(list):
        def get(
            self, url: str, headers: dict, timeout: float, stream: bool
        ) -> SimpleNamespace:
            def iter_content(size: int):
                yield headers["User-Agent"].encode()
                if url.endswith("/0"):
                    raise ConnectionError("cut off")

            self.append(timeout)
            redirects = [SimpleNamespace(status_code=301, headers={"Location": "/new"})]
            return SimpleNamespace(
                status_code=200,
                history=redirects,
                headers={},
                iter_content=iter_content,
                close=lambda: None,
            )

        def close(self) -> None:
            (tmp_path / uuid4().hex).write_text(repr(self))

    requests_df = make_df(
        spark,
        REQUESTS_SCHEMA,
        [(f"http://a.test/{n}", "a.test", 1000) for n in range(20)],
    )
    attempts = fetch_urls(
        requests_df,
        ClientConfig(SessionTransport(FakeSession), InstantClock(), "bot/2"),
        DownloadStore(spark),
    )
    responses = collect_rows(
        attempts.orderBy("url").selectExpr("body", "error", "redirects[0].location")
    )
    assert responses == [(None, "cut off", "/new")] + [(b"bot/2", None, "/new")] * 19
    assert [path.read_text() for path in tmp_path.iterdir()] == [repr([5.0] * 20)]


def test_worker_crash_does_not_duplicate_stored_attempts(spark):
    def crashing_transport(request: Request) -> Response:
        if request.url.endswith("/9") and TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        return Response(200, b"")

    request_rows = [
        (f"http://h{n % 2}.test/{n}", f"h{n % 2}.test", 1000) for n in range(1200)
    ]
    attempts = fetch_urls(
        make_df(spark, REQUESTS_SCHEMA, request_rows),
        ClientConfig(crashing_transport, InstantClock()),
        DownloadStore(spark),
    )
    assert sorted(collect_rows(attempts.select("url"))) == sorted(
        row[:1] for row in request_rows
    )


def test_host_delays_elapse_concurrently_with_system_clock(spark):
    request_rows = [
        (f"http://h{host}.test/{page}", f"h{host}.test", 400)
        for host in range(80)
        for page in range(2)
    ]
    client = ClientConfig(
        lambda request: Response(200, str(time.time()).encode()), SystemClock()
    )
    attempts = fetch_urls(
        make_df(spark, REQUESTS_SCHEMA, request_rows), client, DownloadStore(spark)
    )
    send_times = [
        float(body) for body, in collect_rows(attempts.orderBy("url").select("body"))
    ]
    wait_intervals = list(zip(send_times[::2], send_times[1::2]))
    assert all(end - start > 0.2 for start, end in wait_intervals)
    assert (
        max(
            sum(start <= timestamp < end for start, end in wait_intervals)
            for timestamp in send_times
        )
        > 8
    )


class FakeSocket:
    """Socket stub that records sent bytes and returns queued responses in order."""

    def __init__(self):
        self.answers, self.sent = [], b""

    def sendall(self, data: bytes) -> None:
        self.sent += data

    def settimeout(self, seconds: float) -> None:
        assert seconds > 0

    def makefile(self, mode: str) -> io.BufferedReader:
        response = self.answers.pop(0)
        return io.BufferedReader(
            io.BytesIO(response) if isinstance(response, bytes) else response
        )

    def close(self) -> None:
        pass


@pytest.fixture
def wire(monkeypatch) -> FakeSocket:
    socket = FakeSocket()
    monkeypatch.setattr(
        http.client.HTTPConnection,
        "connect",
        lambda connection: setattr(connection, "sock", socket),
    )
    monkeypatch.setenv("no_proxy", "*")
    return socket


def get(url: str) -> Response:
    return HttpTransport()(Request(url, 0, "bot/2", 5.0))


def test_transport_follows_redirects(wire):
    wire.answers.append(b"HTTP/1.1 301 Moved\r\nLocation: /new\r\n\r\n")
    wire.answers.append(b"HTTP/1.1 200 OK\r\nContent-Type: a/b\r\n\r\n\xff")
    redirects = ((301, "http://a.test/new"),)
    assert get("http://guest@a.test/für %41?q=ü#top") == Response(
        200, b"\xff", "a/b", None, redirects
    )
    assert (
        wire.sent.startswith(b"GET /f%C3%BCr%20%41?q=%C3%BC HTTP/1.1\r\n")
        and b"GET /new " in wire.sent
    )
    assert (
        wire.sent.count(b"User-Agent: bot/2\r\n")
        == wire.sent.count(b"Host: a.test\r\n")
        == 2
    )


def test_transport_reports_status_codes_and_truncated_bodies(wire):
    wire.answers += [b"HTTP/1.1 404 No\r\n\r\n", b"HTTP/1.1 204 Empty\r\n\r\n"]
    wire.answers += [b"HTTP/1.1 200 OK\r\nContent-Length: 9\r\n\r\ncut"]
    assert [get("http://a.test/") for _ in range(2)] == [Response(404), Response(204)]
    assert get("http://a.test/") == Response(
        200, error="the body ended before its declared length"
    )


class SlowResponse(io.BytesIO):
    """Response stream throttled to 100 bytes per second."""

    def readinto(self, buffer: memoryview) -> int:
        time.sleep(0.01)
        return super().readinto(buffer[:1])


def test_timeout_covers_headers_redirects_and_bodies(wire):
    redirect = b"HTTP/1.1 302 X\r\nLocation: /\r\n\r\n"
    request = Request("http://a.test/", 0, "bot/2", 0.8)
    for responses in (
        [b"HTTP/1.1 200 OK\r\n" + b"X: y\r\n" * 90 + b"\r\n"],
        [redirect] * 3 + [b"HTTP/1.1 200 OK\r\n\r\n"],
    ):
        wire.answers, start_time = list(map(SlowResponse, responses)), time.monotonic()
        with pytest.raises(TimeoutError):
            HttpTransport()(request)
        assert time.monotonic() - start_time < 2
    wire.answers = [SlowResponse(b"HTTP/1.1 200 OK\r\n\r\n" + b"x" * 500)]
    assert HttpTransport()(request) == Response(200, error="timed out")


def test_transport_rejects_non_http_schemes(wire):
    wire.answers.append(b"HTTP/1.1 302 Found\r\nLocation: file:///etc/hosts\r\n\r\n")
    assert get("http://a.test/") == Response(302)
    with pytest.raises(URLError):
        get("file:///etc/hosts")


def test_http_transport_can_be_serialized_to_executors(spark):
    transport = HttpTransport()

    def fetch_with_fake_socket(request: Request) -> Response:
        socket = FakeSocket()
        socket.answers += [
            b"HTTP/1.1 308 Moved\r\nLocation: /new\r\n\r\n",
            b"HTTP/1.1 200 OK\r\n\r\npage",
        ]
        with patch.object(
            http.client.HTTPConnection,
            "connect",
            lambda connection: setattr(connection, "sock", socket),
        ):
            return transport(request)

    requests_df = make_df(spark, REQUESTS_SCHEMA, [("http://a.test/", "a.test", 1000)])
    attempts = fetch_urls(
        requests_df, ClientConfig(fetch_with_fake_socket), DownloadStore(spark)
    ).select("body", "error", "redirects")
    assert collect_rows(attempts) == [
        (b"page", None, [{"status_code": 308, "location": "http://a.test/new"}])
    ]


def run_download_task(transport, hosts: str) -> list[dict]:
    """Run a single download task with one request per character in `hosts` and return its attempts."""
    schedule_fields = {"attempt": 0, "delay_ms": 1000, "free_ms": 0}
    requests = [
        {"url": f"http://{host}.test/{n}", "host": host, **schedule_fields}
        for n, host in enumerate(hosts)
    ]
    batches = ClientConfig(transport, InstantClock()).fetch_partition(
        0, [pa.RecordBatch.from_pylist(requests)]
    )
    return [attempt for batch in batches for attempt in batch.to_pylist()]


def test_last_remaining_host_is_fetched_on_task_thread():
    attempts = run_download_task(
        lambda request: Response(200, b"%d" % threading.get_ident()), "aaab"
    )
    actual = sorted(
        (row["host"], row["start_ms"], int(row["body"]) == threading.get_ident())
        for row in attempts
    )
    assert actual == [
        ("a", 0, False),
        ("a", 1000, True),
        ("a", 2000, True),
        ("b", 0, False),
    ]


def test_task_fails_when_transport_returns_none():
    with pytest.raises(AttributeError):
        run_download_task(lambda request: None, "abc")


def test_downloaded_bodies_are_not_broadcast(spark):
    web = LiveWeb(
        ClientConfig(lambda request: Response(200, b"page"), InstantClock()),
        DownloadStore(spark),
    )
    visits = web.visit(
        make_df(
            spark, f"{REQUESTS_SCHEMA}, allowed boolean", [(HOME, "a.test", 1000, True)]
        ),
        "only",
    )
    assert [row.body for row in visits.collect()] == [
        b"page"
    ] and not broadcast_columns(visits)
