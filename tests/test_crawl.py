"""Tests for the batch jobs: persisted state, crash recovery and idempotency."""

from uuid import uuid4

import pytest

from crawlframe.operators.downloader import ClientConfig
from crawlframe.plans import crawl, refresh, repair, stages
from crawlframe.plans.export import export_tables
from crawlframe.plans.state import CrawlState
from crawlframe.queries import linking, monitoring, parsing
from crawlframe.sources.files import FileSystem
from crawlframe.sources.http import InstantClock, Response, Request
from tests.helpers import (
    assert_same_rows,
    at,
    make_df,
    collect_rows,
    rows_scanned,
    stored_rows,
)
from tests.sites import (
    BODIES,
    FETCHED_URLS,
    HOME,
    EXPECTED_OUTCOMES,
    LoggingTransport,
    make_captured_site,
)


def seeds(spark):
    return make_df(spark, "start_urls", [(1, f"{HOME},,{HOME}"), (2, None)])


def crash_on_commit(monkeypatch, path_suffix: str) -> None:
    """Inject a one-time failure into the rename that publishes the commit whose path ends in `path_suffix`."""
    original_rename = FileSystem.rename

    def failing_rename(fs: FileSystem, source: str, target: str) -> None:
        if target.endswith(path_suffix):
            monkeypatch.undo()
            raise OSError("crash")
        original_rename(fs, source, target)

    monkeypatch.setattr(FileSystem, "rename", failing_rename)


def assert_site_is_crawled(state: CrawlState) -> None:
    assert state.is_empty("frontier") and state.is_empty("parser_queue")
    assert_same_rows(
        state.read("outcomes").select("url", "depth", "outcome"), EXPECTED_OUTCOMES
    )
    assert_same_rows(
        state.read("visited").select("url", "depth"),
        [row[:2] for row in EXPECTED_OUTCOMES],
    )
    assert_same_rows(
        state.read("pages").select("url", "body"),
        [(url, BODIES[url]) for url in FETCHED_URLS],
    )
    assert_same_rows(
        state.read("claim_checks").select("url"), [(url,) for url in FETCHED_URLS]
    )
    assert_same_rows(
        state.read("dead_letters").select("url", "depth"), [(f"{HOME}gone", 1)]
    )


def test_crawl_resumes_after_crash_or_pause(spark, tmp_path, monkeypatch):
    web = make_captured_site(spark)
    state_dir = str(tmp_path / "state")
    assert (
        crawl.crawl(
            seeds(spark), web, CrawlState(spark, state_dir), max_waves=1
        ).count()
        == 1
    )
    crash_on_commit(
        monkeypatch, f"commit-{CrawlState(spark, state_dir).version() + 1:09d}"
    )
    with pytest.raises(OSError, match="crash"):
        crawl.resume(web, CrawlState(spark, state_dir))
    crawl.crawl(seeds(spark), web, CrawlState(spark, state_dir))
    assert_site_is_crawled(CrawlState(spark, state_dir))
    assert stored_rows(state_dir, "frontier") == 0


def test_each_wave_is_committed_and_not_reparsed(spark, tmp_path, monkeypatch):
    def logging_parser(content: bytes) -> tuple[str, list[str]]:
        (tmp_path / f"{uuid4().hex}.parsed").write_bytes(content)
        return str(1 / content.count(b"<a")), [
            href.decode() for href in content.split(b"'")[1::2]
        ]

    state = CrawlState(spark, str(tmp_path / "state"))
    crash_on_commit(monkeypatch, "commit-000000003")
    with pytest.raises(OSError, match="crash"):
        crawl.crawl(
            seeds(spark), make_captured_site(spark), state, parser=logging_parser
        )
    expected_counts = {
        "outcomes": 5,
        "pages": 3,
        "claim_checks": 3,
        "dead_letters": 1,
        "texts": 3,
        "crawl_log": 18,
    }
    assert {
        table: state.read(table).count() for table in expected_counts
    } == expected_counts

    crawl.crawl(
        seeds(spark),
        make_captured_site(spark),
        CrawlState(spark, state.folder),
        parser=logging_parser,
    )
    assert_site_is_crawled(state)
    # Only `deep` is parsed twice, because it is the only page in the wave that crashed.
    expected_bodies = sorted(BODIES[url] for url in [*FETCHED_URLS, f"{HOME}deep"])
    assert (
        sorted(path.read_bytes() for path in tmp_path.glob("*.parsed"))
        == expected_bodies
    )
    ((url, error),) = collect_rows(
        state.read("parse_errors").select("url", "parse_error")
    )
    assert url == f"{HOME}deep" and "ZeroDivisionError" in error
    ordered_events_df = (
        state.read("crawl_log").where(f"url = '{url}'").orderBy("ts").select("op", "ok")
    )
    assert collect_rows(ordered_events_df) == [
        (op, op != "parse") for op in ("robots", "fetch", "upload", "download", "parse")
    ]


def test_overlapping_waves_record_every_push_before_its_pop(spark):
    state = CrawlState(spark)
    crawl.crawl(seeds(spark), make_captured_site(spark), state)
    events_df = (
        state.read("queue_events")
        .where("queue_name = 'frontier'")
        .select("entry_id", "delta", "ts")
    )
    event_times = {
        (entry_id, delta): ts for entry_id, delta, ts in collect_rows(events_df)
    }
    assert len(event_times) == 2 * len(EXPECTED_OUTCOMES)
    assert all(
        event_times[entry_id, 1] < event_times[entry_id, -1]
        for entry_id, _ in event_times
    )


def test_slow_host_does_not_block_other_hosts(spark):
    def fake_transport(request: Request) -> Response:
        if request.url.endswith("robots.txt"):
            return (
                Response(200, b"User-agent: *\nCrawl-delay: 3600")
                if "slow" in request.url
                else Response(404)
            )
        return Response(
            200,
            (
                b"<a href=/deep>"
                if request.url.endswith("/a")
                else b"<a href=/a><a href=/b>"
            ),
        )

    seeds_df = make_df(
        spark, "start_urls", [(1, "http://slow.test/,http://fast.test/")]
    )
    state = CrawlState(spark)
    client = ClientConfig(fake_transport, InstantClock())
    host_counts_df = (
        crawl.crawl_live(seeds_df, client, state.folder, max_waves=3)
        .groupBy("host")
        .count()
    )
    assert_same_rows(host_counts_df, [("fast.test", 4), ("slow.test", 1)])
    assert_same_rows(
        state.queued().select("url"), [("http://slow.test/a",), ("http://slow.test/b",)]
    )
    assert (
        stored_rows(state.folder, "frontier")
        + stored_rows(state.downloads().folder, "backlog")
        == 2
    )
    slow_host_df = crawl.crawl_live(seeds_df, client, state.folder).where(
        "host = 'slow.test'"
    )
    assert_same_rows(
        slow_host_df.select("depth", "origin"),
        [(0, "seed"), (1, "link"), (1, "link"), (2, "link")],
    )


def test_second_refresh_stores_and_enqueues_nothing(spark):
    stored_bodies = {
        HOME: b"outdated",
        f"{HOME}next": BODIES[f"{HOME}next"],
        f"{HOME}gone": b"",
        f"{HOME}private": b"",
    }
    state = CrawlState(spark)
    future_dated_rows = [
        (0, "key", url, at(10**9), body) for url, body in stored_bodies.items()
    ]
    state.take_over(pages=make_df(spark, "page_store", future_dated_rows))
    for change, n_new_links in [("changed", 1), ("unchanged", 0)]:
        revisits_df = refresh.refresh_archive(make_captured_site(spark), state).select(
            "change", "n_captures", "n_new_links"
        )
        assert_same_rows(
            revisits_df,
            [
                (change, 2, n_new_links),
                ("unchanged", 1, 0),
                ("gone", 1, 0),
                ("unknown", 1, 0),
            ],
        )
    assert (
        collect_rows(state.read("frontier"))
        == collect_rows(state.read("visited"))
        == [(f"{HOME}index.html", 1, "link")]
    )
    assert (
        collect_rows(state.read("gone_pages").select("url")) == [(f"{HOME}gone",)]
        and state.read("pages").count() == 5
    )


def test_running_stages_sequentially_matches_full_crawl(spark):
    web = make_captured_site(spark)
    state = CrawlState(spark)
    assert collect_rows(stages.seed(seeds(spark), state)) == [(HOME, 0, 2, True)]
    assert collect_rows(stages.seed(seeds(spark), state)) == [(HOME, 0, 2, False)]
    while not state.is_empty("frontier"):
        stages.fetch(web, state)
        stages.parse(state)
    assert_site_is_crawled(state)
    counts = dict(
        collect_rows(
            state.read("counts").where("value > 0").groupBy("counter").sum("value")
        )
    )
    assert counts == {
        "fetched": 4,
        "failed": 1,
        "blocked": 1,
        "pages_parsed": 4,
        "links_found": 8,
    }


def test_stages_are_idempotent(spark):
    web = make_captured_site(spark)
    state = CrawlState(spark)
    queue_df = make_df(
        spark,
        "visited",
        [(HOME, 0), (HOME, 3), (f"{HOME}gone", 0), (f"{HOME}private", 0), ("%", 0)],
    )
    claims_df = make_df(
        spark,
        "url string, store_key string, depth int",
        [(HOME, "a.test/index.html", 0), ("u", "lost", 0)],
    )
    for n_new in (2, 0):
        stages.fetch(web, state, queue_df)
        assert (
            stages.parse(state, claims=claims_df, archive=state.read("pages")).count()
            == n_new
        )
    expected_counts = {
        "outcomes": 4,
        "pages": 1,
        "parser_queue": 1,
        "dead_letters": 1,
        "frontier": 2,
        "visited": 6,
    }
    assert {
        table: state.read(table).count() for table in expected_counts
    } == expected_counts
    assert collect_rows(state.read("download_errors")) == [("u", "lost", 0)]
    assert collect_rows(
        state.read("counts").where("counter = 'pages_parsed'").groupBy().sum("value")
    ) == [(1,)]
    first_start, second_start = sorted(
        start for start, in collect_rows(state.read("schedule").select("start_at"))
    )
    assert (second_start - first_start).total_seconds() == 2


def test_crawl_from_imported_frontier_finds_minimum_depth(spark):
    # `deep` links directly to `target`, at depth 10; `shallow` reaches it two waves later.
    links = {"shallow": "a", "a": "b", "b": "target", "deep": "target", "target": "end"}
    web = make_captured_site(
        spark,
        {f"{HOME}{page}": f"<a href={href}>".encode() for page, href in links.items()},
    )
    state = CrawlState(spark)
    state.take_over(
        frontier=make_df(spark, "visited", [(f"{HOME}shallow", 0), (f"{HOME}deep", 9)])
    )
    depths = {
        url.removeprefix(HOME): depth
        for url, depth in collect_rows(crawl.resume(web, state).select("url", "depth"))
    }
    assert depths == {"shallow": 0, "a": 1, "b": 2, "target": 3, "end": 4, "deep": 9}
    assert state.read("visited").count() == state.read("outcomes").count() == 6


def test_small_wave_avoids_full_scan_of_large_visited_set(spark):
    session = spark.newSession()
    state, n_urls = CrawlState(session), 1_000_000
    visited_url_expr = "concat('http://h', id % 1000, '.test/', id DIV 1000) AS url"
    state.take_over(
        visited=session.range(0, n_urls, 1, 2).selectExpr(
            visited_url_expr, "0 AS depth"
        )
    )
    unseen_rows = [
        ("http://h7.test/new",),
        ("http://h70.test/it's \\ ü😀",),
        ("mailto:x",),
        ("",),
    ]
    candidates_df = make_df(
        session,
        "url string",
        [*unseen_rows, ("http://h7.test/0",), ("http://h70.test/999",)],
    )
    n_scanned = rows_scanned(state.near("visited", candidates_df))
    state.compact("visited")
    assert (
        rows_scanned(state.near("visited", candidates_df)) <= n_scanned <= n_urls / 10
    )

    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for n_visited in (0, 300, 30_000):
        assert_same_rows(
            state.unseen(
                "visited",
                candidates_df.union(
                    session.range(1000, 1000 + n_visited).selectExpr(visited_url_expr)
                ),
            ),
            unseen_rows,
        )
    assert collect_rows(state.unseen("visited", candidates_df.limit(0))) == []


def test_tables_can_be_imported_incrementally(spark):
    state = CrawlState(spark)
    claims_df = make_df(spark, "claim_checks", [(1, "u", "k", 0, at(0))])
    for _ in range(2):
        state.take_over(visited=make_df(spark, "visited", [("u", None)]))
        state.take_over(
            frontier=make_df(spark, "visited", [("u", 2), ("v", 3), ("v", 1)]),
            claims=claims_df,
        )
    assert_same_rows(state.read("visited").drop("origin"), [("u", None), ("v", 1)])
    assert_same_rows(state.read("frontier").drop("origin"), [("u", 2), ("v", 1)])
    assert state.read("parser_queue").count() == 1


def test_live_crawl_does_not_repeat_requests_after_crash(spark, tmp_path, monkeypatch):
    transport = LoggingTransport(tmp_path)
    state_dir = str(tmp_path / "state")
    client = ClientConfig(transport, InstantClock())
    crash_on_commit(monkeypatch, "state/commit-000000002")
    with pytest.raises(OSError, match="crash"):
        crawl.crawl_live(seeds(spark), client, state_dir)
    crawl.crawl_live(seeds(spark), client, state_dir)
    assert_site_is_crawled(CrawlState(spark, state_dir))
    expected = [(url, 0) for url in (*FETCHED_URLS, f"{HOME}robots.txt")] + [
        (f"{HOME}gone", n) for n in range(3)
    ]
    assert [request[:2] for request in transport.requests()] == sorted(expected)


def test_reports_run_on_exported_live_crawl(spark, tmp_path):
    state_dir = str(tmp_path / "state")
    data_dir = str(tmp_path / "tables")
    client = ClientConfig(LoggingTransport(tmp_path), InstantClock())
    crawl.crawl_live(seeds(spark), client, state_dir)
    assert repair.replay_dead_letters(CrawlState(spark, state_dir)).count() == 1
    assert (
        crawl.crawl_live(seeds(spark), client, state_dir)
        .where(f"url = '{HOME}gone'")
        .count()
        == 2
    )
    assert (
        sum(request.url == f"{HOME}gone" for request in client.transport.requests())
        == 6
    )

    export_tables(spark, state_dir, data_dir)
    assert collect_rows(parsing.broken_links(spark, data_dir)) == [
        (HOME, f"{HOME}gone", 503, None, 1, True)
    ]
    assert collect_rows(monitoring.politeness_audit(spark, data_dir)) == [
        ("a.test", 2000, 6, 0, 0, 2000)
    ]
    assert collect_rows(monitoring.robots_blocked(spark, data_dir)) == [
        ("a.test", 7, 1, 1 / 7)
    ]
    assert collect_rows(monitoring.parse_yield(spark, data_dir).groupBy().sum()) == [
        (4, 8, 1)
    ]
    backlog_df = (
        monitoring.queue_wait_times(spark, data_dir)
        .groupBy("queue_name")
        .sum("n_entries", "n_waiting")
    )
    assert_same_rows(
        backlog_df, [("frontier", 6, 0), ("parser_queue", 4, 0), ("dlq", 2, 1)]
    )
    assert collect_rows(linking.host_graph(spark, data_dir)) == [
        ("a.test", "b.test", 1, 1, False, 1, 1)
    ]
    assert collect_rows(parsing.orphan_pages(spark, data_dir)) == []


def test_replay_requeues_only_transient_failures(spark):
    schema = (
        "letter_no bigint, url string, depth int, reason string, recorded_at timestamp"
    )
    not_found_reason = "non-200 status code: 404"
    dead_letters = [
        (1, f"{HOME}a", 1, not_found_reason, None),
        (2, f"{HOME}a", 2, "timeout", None),
        (3, f"{HOME}b", 1, not_found_reason, at(0)),
    ]
    state = CrawlState(spark)
    state.take_over(letters=make_df(spark, schema, dead_letters))
    assert collect_rows(repair.replay_dead_letters(state)) == [
        (f"{HOME}a", 2, "transport", 2)
    ]
    assert collect_rows(repair.replay_dead_letters(state)) == []
    assert collect_rows(state.read("frontier")) == [(f"{HOME}a", 2, "replay")]
    assert collect_rows(state.read("dead_letters")) == dead_letters[2:]


def test_requeue_lost_is_idempotent(spark):
    state = CrawlState(spark)
    unfetched_df = make_df(spark, "visited", [("u", 1)])
    unparsed_df = make_df(
        spark,
        "url string, store_key string, depth int, saved_at timestamp",
        [("v", "k", 2, at(0))],
    )
    for _ in range(2):
        repair.requeue_lost(unfetched_df, unparsed_df, state)
    assert collect_rows(state.read("frontier")) == [("u", 1, "recovery")]
    assert collect_rows(state.read("parser_queue")) == [("v", "k", 2, at(0))]
