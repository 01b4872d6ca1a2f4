"""Tests for graph algorithms on challenging topologies: chains, cycles, stars and planted communities."""

import random
from itertools import pairwise

import pytest

from crawlframe.graph import communities, components, paths, ranking
from crawlframe.graph.edges import Graph
from tests.brute_force import graphs
from tests.helpers import assert_same_rows, broadcast_columns, make_df, collect_rows


def make_graph(spark, edges: set) -> Graph:
    return Graph.of(make_df(spark, "source string, target string", sorted(edges)))


def make_chain_edges(prefix: str, length: int) -> set:
    return set(pairwise(f"{prefix}{n}" for n in range(length)))


def test_connected_components_of_long_chain_and_star(spark):
    edges = (
        make_chain_edges("c", 2000)
        | {(f"leaf{n}", "hub") for n in range(1000)}
        | {("x", "y")}
    )
    assert_same_rows(
        components.connected_components(make_graph(spark, edges)),
        graphs.connected_components(edges),
    )


def test_strongly_connected_components_of_bow_tie_graph(spark):
    core = make_chain_edges("a", 60) | {("a59", "a0")}
    same_size_cycle = make_chain_edges("b", 60) | {("b59", "b0")}
    bridges = {("in3", "a7"), ("a9", "b5"), ("in0", "tendril")}
    edges = (
        core
        | same_size_cycle
        | make_chain_edges("in", 4)
        | bridges
        | {("x", "y"), ("y", "x")}
    )
    expected = graphs.strong_components(edges)
    assert {role for *_, role in expected} == {"core", "in", "out", "other"}
    assert_same_rows(
        components.strongly_connected_components(make_graph(spark, edges)), expected
    )


def test_shared_hub_does_not_merge_planted_communities(spark):
    rng = random.Random(0)
    groups = [[f"{name}{n}" for n in range(12)] for name in "abcdef"]
    edges = {
        (a, b)
        for group in groups
        for a in group
        for b in group
        if a != b and rng.random() < 0.5
    }
    edges |= {("hub", host) for group in groups for host in group} | {
        (a[0], b[1]) for a, b in pairwise(groups)
    }
    detected = dict(
        collect_rows(
            communities.detect_communities(make_graph(spark, edges)).select(
                "name", "community"
            )
        )
    )
    assert [{detected[host] for host in group} for group in groups] == [
        {group[0]} for group in groups
    ]


def test_large_sparse_communities_are_not_fragmented(spark):
    rng = random.Random(0)
    n_nodes = 9000
    community_size = 1500

    def sample_target(node: int) -> int:
        return (
            node // community_size * community_size + rng.randrange(community_size)
            if rng.random() < 0.95
            else rng.randrange(n_nodes)
        )

    edges = {
        (str(node), str(target))
        for node in range(n_nodes)
        for _ in range(3)
        if (target := sample_target(node)) != node
    }
    detected = dict(
        collect_rows(
            communities.detect_communities(make_graph(spark, edges)).select(
                "name", "community"
            )
        )
    )
    planted = {str(node): node // community_size for node in range(n_nodes)}
    assert graphs.modularity(edges, detected) >= 0.95 * graphs.modularity(
        edges, planted
    )


def test_click_depth_uses_few_jobs_for_long_chain_in_large_site(spark, monkeypatch):
    home = "https://a.test/"
    sections = [f"https://a.test/section/{n}" for n in range(400)]
    calendar = [sections[0], *(f"https://a.test/day/{n}" for n in range(500))]
    links = [
        *((home, url) for url in sections),
        *pairwise(sections),
        *pairwise(calendar),
    ]
    links += [(url, target) for url in calendar for target in (home, f"{url}.ics")]
    expected = [(home, 0, None), *((url, 1, home) for url in sections)]
    expected += [
        (url, n + 2, parent) for n, (parent, url) in enumerate(pairwise(calendar))
    ]
    expected += [(f"{parent}.ics", n + 2, parent) for n, parent in enumerate(calendar)]
    unseen_calls, original_unseen = [], paths.unseen
    monkeypatch.setattr(paths, "chunk_rows", lambda spark: 600)
    monkeypatch.setattr(
        paths,
        "unseen",
        lambda *tables: unseen_calls.append(1) or original_unseen(*tables),
    )
    assert_same_rows(
        paths.click_depth(make_df(spark, "parent_url string, url string", links)).drop(
            "host"
        ),
        expected,
    )
    assert len(unseen_calls) == 1


@pytest.mark.parametrize("max_links", [1000, 495])
def test_click_depth_has_no_limit(spark, monkeypatch, max_links):
    monkeypatch.setattr(paths, "chunk_rows", lambda spark: max_links)
    pages = ["https://a.test/", *(f"https://a.test/page/{n}" for n in range(1, 500))]
    links = make_df(
        spark,
        "parent_url string, url string",
        [*pairwise(pages), ("https://a.test/?x", pages[9])],
    )
    expected = [(url, n, pages[n - 1] if n else None) for n, url in enumerate(pages)]
    assert_same_rows(
        paths.click_depth(links).drop("host"),
        [*expected, ("https://a.test/?x", None, None)],
    )


def test_hubs_and_authorities_iterations_do_not_broadcast(spark, steps):
    graph = make_graph(
        spark, {(hub, authority) for hub in "ab" for authority in "wxyz"}
    )
    steps.clear()
    scores = ranking.hubs_and_authorities(graph, iterations=5)
    assert_same_rows(
        scores,
        [(name, 0.5, 0.0) for name in "ab"] + [(name, 0.0, 0.25) for name in "wxyz"],
    )
    assert steps and not any(map(broadcast_columns, steps))
