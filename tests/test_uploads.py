"""A failed upload affects only that page in the fetch stage, the fetch service, and batch and streaming crawls."""

import time
from hashlib import sha256

from crawlframe.operators.outcomes import STORE_FAILED_REASON
from crawlframe.plans import crawl, stages
from crawlframe.plans.state import CrawlState
from crawlframe.reports.uploads import build_upload_report
from crawlframe.sources.bucket import FolderStore, open_bucket, read_bucket
from crawlframe.sources.store import Store
from crawlframe.sources.tables import SCHEMAS
from crawlframe.streaming.crawl import StreamingCrawl
from crawlframe.streaming.services import FetchService
from tests.helpers import assert_same_rows, at, broadcast_columns, make_df, collect_rows
from tests.sites import BODIES, HOME, make_captured_site

REJECTED_URL = f"{HOME}index.html"
# Only the rejected page links to `deep`.
EXPECTED_OUTCOMES = [
    (HOME, "fetched"),
    (f"{HOME}next", "fetched"),
    (REJECTED_URL, "store_failed"),
]
EXPECTED_OUTCOMES += [
    (f"{HOME}private", "robots_blocked"),
    (f"{HOME}gone", "fetch_failed"),
]


class SlowFailingStore(FolderStore):
    """Object store that fails after a delay when saving the body of `REJECTED_URL`."""

    def save(self, key: str, body: bytes) -> None:
        if body == BODIES[REJECTED_URL]:
            time.sleep(0.5)
            raise ConnectionError("refused")
        super().save(key, body)


def test_crawl_dead_letters_failed_upload_and_logs_upload_durations(spark, tmp_path):
    state = CrawlState(spark)
    store = SlowFailingStore(str(tmp_path))
    outcomes = crawl.crawl(
        make_df(spark, "start_urls", [(1, HOME)]),
        make_captured_site(spark),
        state,
        object_store=store,
    )
    assert_same_rows(outcomes.select("url", "outcome"), EXPECTED_OUTCOMES)
    assert_same_rows(
        state.read("claim_checks").select("url"), [(HOME,), (f"{HOME}next",)]
    )
    assert (REJECTED_URL, STORE_FAILED_REASON) in collect_rows(
        state.read("dead_letters").select("url", "reason")
    )
    uploads = (
        state.read("crawl_log")
        .where("op = 'upload'")
        .selectExpr("ok", "ok OR duration_ms >= 500")
    )
    assert_same_rows(uploads, [(True, True), (True, True), (False, True)])
    assert store.load("a.test/index.html") == BODIES[HOME]


def test_streaming_services_accept_object_store(spark, tmp_path):
    source = Store(spark, None, SCHEMAS)
    store = SlowFailingStore(str(tmp_path))
    frontier = make_df(
        spark,
        "frontier",
        [(1, HOME, 0, at(0)), (2, REJECTED_URL, 1, at(0)), (3, REJECTED_URL, 2, at(0))],
    )
    source.commit(
        append={
            "frontier": frontier,
            "start_urls": make_df(spark, "start_urls", [(1, HOME)]),
        }
    )
    service = FetchService(spark)
    web = make_captured_site(spark)
    service.start(
        source.read_stream("frontier"), web, object_store=store
    ).awaitTermination()
    assert collect_rows(service.read("claim_checks").select("url")) == [(HOME,)]
    assert_same_rows(
        service.read("dead_letters").select("url", "depth"),
        [(REJECTED_URL, 1), (REJECTED_URL, 2)],
    )

    outcomes = StreamingCrawl(spark).run_until_idle(
        source.read_stream("start_urls"), web, object_store=store
    )
    assert_same_rows(outcomes.select("url", "outcome"), EXPECTED_OUTCOMES)


def test_fetch_with_unescaped_keys_isolates_failures_and_is_idempotent(spark, tmp_path):
    # The first two URLs share a storage key. The other keys cannot be written as files.
    urls = [
        "https://a.test/p",
        "http://a.test/p",
        "http://a.test/taken",
        "http://a.test/../../up",
        HOME + "x" * 300,
    ]
    (tmp_path / "bucket" / "a.test" / "taken").mkdir(parents=True)
    web = make_captured_site(spark, {url: url.encode() for url in urls})
    state = CrawlState(spark)
    frontier = make_df(
        spark,
        "frontier",
        [(position, url, 0, at(0)) for position, url in enumerate([*urls, urls[0]])],
    )
    for _ in range(2):
        stages.fetch(
            web,
            state,
            frontier,
            open_bucket(spark, str(tmp_path / "bucket"), escaped=False),
        )
    assert collect_rows(read_bucket(spark, str(tmp_path), escaped=False)) == [
        ("bucket/a.test/p", b"http://a.test/p")
    ]
    assert_same_rows(state.read("claim_checks").select("url"), zip(urls[:2]))
    assert_same_rows(state.read("dead_letters").select("url"), zip(urls[2:]))


def test_upload_report_does_not_broadcast_stored_objects(spark, tmp_path):
    store = FolderStore(str(tmp_path))
    store.save("a.test/index.html", b"page")
    claim_checks = make_df(
        spark,
        "url string, depth int, store_key string",
        [(HOME, 0, "a.test/index.html")],
    )
    report = build_upload_report(
        claim_checks, make_df(spark, "url string, depth int, reason string", []), store
    )
    assert [row.object_sha256 for row in report.collect()] == [
        sha256(b"page").hexdigest()
    ]
    assert not broadcast_columns(report)
