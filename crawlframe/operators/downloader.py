"""Bulk download of a table of URLs, with per-host rate limiting and retries with backoff."""

import math
import random
from collections import deque
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, closing, nullcontext
from dataclasses import dataclass, field
from functools import partial
from heapq import heappop, heappush
from itertools import batched, count, groupby, islice
from operator import itemgetter
from queue import Empty, SimpleQueue

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import from_arrow_schema

from crawlframe.functions import urls
from crawlframe.operators.attempts import FIRST_BACKOFF_MS, MAX_ATTEMPTS, MAX_BACKOFF_MS
from crawlframe.operators.backlog import ATTEMPT_SCHEMA, DownloadStore
from crawlframe.operators.robots import USER_AGENT
from crawlframe.operators.skew import chunk_rows, get_target_parallelism
from crawlframe.sources.http import (
    Clock,
    HttpTransport,
    Response,
    Request,
    SystemClock,
    Transport,
)
from crawlframe.sources.scratch import materialize_with_metrics, scratch_scope

# Number of attempts, including response bodies, that a task buffers per output batch.
_ATTEMPTS_PER_BATCH = 256


@dataclass(frozen=True)
class ClientConfig:
    """HTTP client settings. Each task fetches from up to `hosts_at_once` hosts, with one in-flight request per host."""

    transport: Transport = field(default_factory=HttpTransport)
    clock: Clock = field(default_factory=SystemClock)
    user_agent: str = USER_AGENT
    timeout_s: float = 5.0
    max_attempts: int = MAX_ATTEMPTS
    hosts_at_once: int = 32
    #: Time limit for a task to start new requests. Remaining requests carry over to the next pass.
    pass_s: float = 600.0
    #: Maximum wait before a pass when no request is due yet. Services cap this so they can poll for new URLs.
    max_idle_s: float = math.inf

    def begin_pass(self, due_ms: int) -> int:
        """Wait up to `max_idle_s` for the first request to become due, then return the current time."""
        return self.clock.wait_until(
            int(min(due_ms, self.clock.wait_until(0) + 1000 * self.max_idle_s))
        )

    def fetch_partition(
        self, pass_start_ms: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Run one pass over a partition and yield its attempts. Input must be sorted by host, then fetch order."""
        requests = (request for batch in batches for request in batch.to_pylist())
        host_queues = {
            host: _HostQueue(list(group))
            for host, group in groupby(requests, itemgetter("host"))
        }
        with (
            self.transport
            if host_queues and isinstance(self.transport, AbstractContextManager)
            else nullcontext()
        ):
            for attempts in batched(
                self._serve(host_queues, self.clock.wait_until(pass_start_ms)),
                _ATTEMPTS_PER_BATCH,
            ):
                yield pa.RecordBatch.from_pylist(attempts, ATTEMPT_SCHEMA)

    def _serve(
        self, host_queues: dict[str, "_HostQueue"], now_ms: int
    ) -> Iterator[dict]:
        """Dispatch due requests and yield their attempts. Waiting for a host's delay never blocks a worker thread."""
        deadline_ms = now_ms + 1000 * self.pass_s
        idle_hosts = sorted(
            (queue.due_ms(), host) for host, queue in host_queues.items()
        )
        with closing(_RequestPool(self._attempt, self.hosts_at_once)) as pool:
            while True:
                due_ms = (
                    max(idle_hosts[0][0], now_ms)
                    if idle_hosts and pool.n_open < self.hosts_at_once
                    else None
                )
                can_start = due_ms is not None and due_ms <= deadline_ms
                if can_start and (due_ms == now_ms or not pool.n_open):
                    now_ms = self.clock.wait_until(due_ms)
                    request = host_queues[heappop(idle_hosts)[1]].take(now_ms)
                    pool.start(
                        request, now_ms, is_alone=not idle_hosts and not pool.n_open
                    )
                    continue
                if not pool.n_open:
                    return
                if attempt := pool.finished(
                    min((due_ms - now_ms) / 1000, 60) if can_start else None
                ):
                    queue = host_queues[attempt["host"]]
                    queue.record(attempt)
                    if queue.fresh or queue.retries:
                        heappush(idle_hosts, (queue.due_ms(), attempt["host"]))
                    yield attempt
                now_ms = self.clock.wait_until(now_ms)

    def _attempt(self, request: dict, now_ms: int) -> dict:
        url = request["url"]
        attempt_no = request["attempt"]
        start_ms = self.clock.wait_until(now_ms)
        try:
            response = self.transport(
                Request(url, attempt_no, self.user_agent, self.timeout_s)
            )
        except Exception as error:
            response = Response(None, error=str(error) or repr(error))
        end_ms = self.clock.wait_until(start_ms)
        is_final = response.status_code == 200 or attempt_no + 1 >= self.max_attempts
        retry_ms = None if is_final else end_ms + _backoff_ms(url, attempt_no)
        timing = {
            "start_ms": start_ms,
            "duration_ms": end_ms - start_ms,
            "retry_ms": retry_ms,
        }
        return request | response._asdict() | timing


class _RequestPool:
    """Thread pool for in-flight requests. Uses queues because a future per request costs more than a fast response."""

    def __init__(self, attempt: Callable[[dict, int], dict], max_workers: int):
        self._attempt = attempt
        self._pool = ThreadPoolExecutor(max_workers)
        self._started = SimpleQueue()
        self._finished = SimpleQueue()
        self.n_open = self._n_threads = 0

    def start(self, request: dict, now_ms: int, is_alone: bool) -> None:
        """Start a request. If `is_alone`, there is no other host to block, so it runs on the calling thread."""
        self.n_open += 1
        if is_alone:
            self._finished.put(self._attempt(request, now_ms))
            return
        if self._n_threads < self.n_open:
            self._n_threads += 1
            self._pool.submit(self._work)
        self._started.put((request, now_ms))

    def finished(self, timeout_s: float | None) -> dict | None:
        """Return the next completed attempt, or None on timeout."""
        try:
            attempt = self._finished.get(timeout=timeout_s)
        except Empty:
            return None
        self.n_open -= 1
        if isinstance(attempt, BaseException):
            raise attempt
        return attempt

    def close(self) -> None:
        for _ in range(self._n_threads):
            self._started.put(None)
        self._pool.shutdown()

    def _work(self) -> None:
        for request, now_ms in iter(self._started.get, None):
            try:
                self._finished.put(self._attempt(request, now_ms))
            except BaseException as error:
                self._finished.put(error)


class _HostQueue:
    """Request queue for one host. Retries do not block other URLs during backoff, and take priority once due."""

    def __init__(self, requests: list[dict]):
        self.free_ms = requests[0]["free_ms"]
        self.fresh = deque(request for request in requests if not request["attempt"])
        self.retries = sorted(
            (request["retry_ms"], request["url"], request)
            for request in requests
            if request["attempt"]
        )

    def due_ms(self) -> int:
        return self.free_ms if self.fresh else max(self.free_ms, self.retries[0][0])

    def take(self, now_ms: int) -> dict:
        return (
            heappop(self.retries)[2]
            if self.retries and self.retries[0][0] <= now_ms
            else self.fresh.popleft()
        )

    def record(self, attempt: dict) -> None:
        self.free_ms = attempt["start_ms"] + attempt["delay_ms"]
        if attempt["retry_ms"] is not None:
            heappush(
                self.retries,
                (
                    attempt["retry_ms"],
                    attempt["url"],
                    attempt | {"attempt": attempt["attempt"] + 1},
                ),
            )


def fetch_urls(
    requests: DataFrame,
    client: ClientConfig,
    store: DownloadStore,
    batch: str = "default",
    max_passes: int | None = None,
    lane: str = "default",
    all_new: bool = False,
) -> DataFrame:
    """Fetch each HTTP URL in the `(url, host, delay_ms)` rows and return the attempts for completed URLs.

    Each host's URLs are scheduled by `depth`, if that column exists, then by URL. Only one task at a time can enforce
    a host's delay, so requests run in passes of bounded duration and size until all complete or `max_passes` is
    reached. Remaining requests stay queued in `lane` and are completed by later calls, under those calls' batches.
    Set `all_new` only if none of the requests is already queued there.

    Each pass is persisted before the next begins, so neither reading the result nor calling again with the same
    `batch` repeats a request. If an executor is lost, the requests of its tasks in that pass are repeated.
    """
    optional_aggs = (
        F.min(name if name in requests.columns else lit(None)).alias(name)
        for name in ("depth", "origin")
    )
    valid_requests = requests.where(urls.has_http_scheme("url")).where("host != ''")
    unique_requests = valid_requests.groupBy("url", "host").agg(
        F.max("delay_ms").alias("delay_ms"), *optional_aggs
    )
    with scratch_scope(store.spark):
        store.submit(unique_requests, lane, batch, client.pass_s, all_new)
    run_passes(client, store, lane, batch, max_passes)
    return store.attempts(batch)


def run_passes(
    client: ClientConfig,
    store: DownloadStore,
    lane: str,
    batch: str,
    max_passes: int | None = None,
) -> None:
    """Run the pending requests in `lane` until it is empty or `max_passes` is reached."""
    for _ in islice(count(), max_passes):
        if not store.lane_folders(lane):
            break
        with scratch_scope(store.spark):
            _run_pass(client, store, lane, batch)


def _run_pass(
    client: ClientConfig, store: DownloadStore, lane: str, batch: str
) -> None:
    due_requests, due_metrics = materialize_with_metrics(
        store.due(lane), n_urls="count(*)", due_ms="min(greatest(free_ms, retry_ms))"
    )
    n_partitions = max(
        get_target_parallelism(store.spark),
        math.ceil(due_metrics["n_urls"] / chunk_rows(store.spark)),
    )
    attempts = (
        due_requests.repartition(n_partitions, "host")
        .sortWithinPartitions("host", "depth", "url")
        .mapInArrow(
            partial(client.fetch_partition, client.begin_pass(due_metrics["due_ms"])),
            from_arrow_schema(ATTEMPT_SCHEMA),
        )
    )
    results, result_metrics = materialize_with_metrics(
        attempts, n_settled="count_if(retry_ms IS NULL)"
    )
    store.finish_pass(
        results,
        lane,
        batch,
        client.pass_s,
        is_complete=result_metrics["n_settled"] == due_metrics["n_urls"],
    )


def _backoff_ms(url: str, attempt: int) -> int:
    base_ms = min(FIRST_BACKOFF_MS << attempt, MAX_BACKOFF_MS)
    return base_ms + random.Random(f"{url}:{attempt}").randrange(base_ms // 2)
