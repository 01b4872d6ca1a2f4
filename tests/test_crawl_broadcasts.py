"""Tests that data that grows with the crawl is not broadcast via the driver at each step. All hosts and pages are synthetic."""

from hashlib import sha512
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from crawlframe.operators.discovery import parse_objects
from crawlframe.plans.crawl import crawl
from crawlframe.plans.state import CrawlState
from crawlframe.queries import crawling, streams
from crawlframe.queries.inputs import load_bucketed_web
from crawlframe.sources import keyed
from crawlframe.sources.keyed import KeyedStore
from tests.helpers import (
    assert_same_rows,
    at,
    broadcast_columns,
    make_df,
    physical_plan,
    collect_rows,
    write_tables,
)

HOME = "http://h0.test/"


@pytest.fixture
def many_hosts(tmp_path: Path) -> str:
    """Write input tables with one page to crawl and about a megabyte of robots.txt rules."""
    robots_bodies = (
        f"User-agent: *\nDisallow: /{sha512(bytes(n)).hexdigest()}" for n in range(3000)
    )
    return write_tables(
        tmp_path,
        start_urls=[(1, HOME)],
        robots_files=[
            (n, f"h{n}.test", at(0), 200, body) for n, body in enumerate(robots_bodies)
        ],
        responses=[
            (
                1,
                HOME,
                0,
                at(0),
                5,
                200,
                "text/html",
                [],
                b"<html><title>Home</title></html>",
                None,
            )
        ],
    )


def broadcasts_no_rules(steps: list[DataFrame]) -> bool:
    return bool(steps) and not any("rules" in broadcast_columns(step) for step in steps)


@pytest.mark.parametrize("limit, is_small", [("10m", True), ("1m", False)])
def test_megabyte_sized_table_is_not_broadcast(spark, limit, is_small):
    session = spark.newSession()
    url_expr = "sha2(string(id), 512) AS url"
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    store = KeyedStore(session, None, {"seen": "url string"}, {"seen": "url"})
    store.commit(append={"seen": session.range(15_000).selectExpr(url_expr)})
    assert store.is_small("seen") == is_small
    candidates_df = session.range(14_900, 15_100).selectExpr(url_expr, "id")
    unseen_df = store.unseen("seen", candidates_df)
    seen_df = candidates_df.join(
        store.for_join("seen", candidates_df), "url", "left_semi"
    )
    assert sorted(row.id for row in unseen_df.collect()) == list(range(15_000, 15_100))
    assert sorted(row.id for row in seen_df.collect()) == list(range(14_900, 15_000))
    assert (
        not broadcast_columns(unseen_df)
        and not broadcast_columns(seen_df)
        and "Bucketed: true" in physical_plan(unseen_df)
    )


def test_batch_links_are_not_broadcast(spark):
    pages_df = make_df(
        spark, "url string, body binary", [(HOME, b'<a href="/next">next</a>')]
    )
    parsed_df = parse_objects(
        pages_df.select("url"), pages_df, cross_domain=False, by="url"
    )
    assert [row.targets for row in parsed_df.collect()] == [
        [f"{HOME}next"]
    ] and not broadcast_columns(parsed_df)


def test_stream_crawl_does_not_broadcast_policies(spark, many_hosts, steps):
    assert collect_rows(streams.stream_crawl(spark, many_hosts)) == [
        (HOME, 0, "fetched")
    ]
    assert broadcasts_no_rules(steps)


def test_crawl_does_not_broadcast_policies(spark, many_hosts, steps):
    assert_same_rows(crawling.crawl(spark, many_hosts), [(HOME, 0, "fetched", 1)])
    assert broadcasts_no_rules(steps)


def test_record_crawl_events_does_not_broadcast_policies(spark, many_hosts, steps):
    assert collect_rows(crawling.record_crawl_events(spark, many_hosts))
    assert broadcasts_no_rules(steps)


def test_crawl_with_parser_does_not_broadcast_policies(spark, many_hosts, steps):
    assert collect_rows(
        crawling.crawl_with_parser(spark, many_hosts).select("url", "text")
    ) == [(HOME, "Home")]
    assert broadcasts_no_rules(steps)


def test_mixed_depth_waves_do_not_broadcast_urls(spark, tmp_path, steps, monkeypatch):
    monkeypatch.setattr(keyed, "_MOST_BROADCAST_BYTES", 0)
    links = {"": "a", "a": "b", "late": "b"}
    responses = [
        (
            n,
            HOME + path,
            0,
            at(0),
            5,
            200,
            "text/html",
            [],
            f'<a href="/{target}">on</a>'.encode(),
            None,
        )
        for n, (path, target) in enumerate(links.items())
    ]
    web = load_bucketed_web(spark, write_tables(tmp_path, responses=responses), None)
    state = CrawlState(spark)
    crawl(make_df(spark, "start_urls", [(1, HOME)]), web, state, max_waves=2)
    outcomes_df = crawl(make_df(spark, "start_urls", [(2, f"{HOME}late")]), web, state)
    expected_depths = {"": 0, "late": 0, "a": 1, "b": 1}
    assert_same_rows(
        outcomes_df.select("url", "depth"),
        [(HOME + path, depth) for path, depth in expected_depths.items()],
    )
    assert steps and not any(
        {"url", "scope"} & broadcast_columns(step) for step in steps
    )


def test_highly_compressible_shared_rules_are_not_broadcast(spark, tmp_path, steps):
    robots_body = "User-agent: *\n" + "".join(
        f"Disallow: /section-{n}/\n" for n in range(200)
    )
    data_dir = write_tables(
        tmp_path,
        start_urls=[(1, f"{HOME}section-7/")],
        robots_files=[(n, f"h{n}.test", at(0), 200, robots_body) for n in range(50)],
    )
    counts_df = crawling.record_crawl_events(spark, data_dir).select(
        "kind", "ok", "n_events"
    )
    assert_same_rows(
        counts_df,
        [("frontier_push", True, 1), ("frontier_pop", True, 1), ("robots", False, 1)],
    )
    assert broadcasts_no_rules(steps)


def test_parsed_text_is_not_broadcast(spark, many_hosts):
    outcomes_df = crawling.crawl_with_parser(spark, many_hosts)
    assert [tuple(row) for row in outcomes_df.collect()] == [
        (HOME, 0, "fetched", False, "Home", 0)
    ]
    assert not broadcast_columns(outcomes_df)
