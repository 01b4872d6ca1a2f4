"""Shortest paths from each site's home page, using breadth-first search (BFS)."""

from collections import defaultdict
from itertools import compress, count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, pmod, xxhash64

from crawlframe.graph.edges import get_links_with_hosts
from crawlframe.operators.frontier import unseen
from crawlframe.operators.skew import chunk_rows, skew_join, get_target_parallelism
from crawlframe.sources.scratch import materialize, materialize_with_metrics

_ROUTE_SCHEMA = pa.schema(
    {
        "url": pa.string(),
        "host": pa.string(),
        "clicks": pa.int32(),
        "via_url": pa.string(),
    }
)
_IS_HOME_PAGE = r"RLIKE '\\A[^/]*//[^/?#]*/?\\z'"

# Materialize the union of BFS levels at least this often to keep the query plan small for deep sites.
_MAX_LEVELS_PER_BATCH = 16


def click_depth(candidates: DataFrame) -> DataFrame:
    """Return `(url, host, clicks, via_url)` using same-host links; `clicks` is null for unreachable pages.

    Paths never leave a host, so small sites are hashed into bins and searched in a single pass regardless of
    depth. Large sites use a join-based BFS, one level at a time, until the remaining links are few enough for a
    local BFS. Cost therefore grows gradually, and a long chain such as a calendar crawler trap takes one pass.
    """
    max_links = chunk_rows(candidates.sparkSession)
    links, link_metrics = materialize_with_metrics(
        _get_internal_links(candidates), n_links="count(*)"
    )
    large_hosts, host_metrics = materialize_with_metrics(
        _find_large_hosts(max_links, links), n_hosts="count(*)"
    )
    n_bins = max(
        get_target_parallelism(candidates.sparkSession),
        link_metrics["n_links"] // max_links,
    )
    if not host_metrics["n_hosts"]:
        return _run_binned_bfs(links, n_bins)

    large_host_links = skew_join(links, large_hosts, "host", "left_semi")
    parent_depths = _compute_linking_page_depths(
        large_host_links, max_links, n_bins
    ).selectExpr("url AS parent_url", "clicks")
    candidate_paths = skew_join(
        large_host_links, parent_depths, "parent_url", "left"
    ).selectExpr(
        "host",
        """stack(2, parent_url, if(from_start, 0, NULL), NULL, url, if(to_start, 0, clicks + 1),
            if(to_start, NULL, parent_url)) AS (url, clicks, via_url)""",
    )
    shortest_path_expr = (
        "min(struct(clicks, via_url)) FILTER (WHERE clicks IS NOT NULL) AS route"
    )
    paths = (
        candidate_paths.groupBy("url", "host")
        .agg(expr(shortest_path_expr))
        .select("url", "host", "route.*")
    )
    return paths.unionByName(
        _run_binned_bfs(skew_join(links, large_hosts, "host", "left_anti"), n_bins)
    )


def _get_internal_links(candidates: DataFrame) -> DataFrame:
    return (
        get_links_with_hosts(candidates)
        .where("src_host = dst_host")
        .selectExpr("src_host AS host", "parent_url", "url")
        .distinct()
        .selectExpr(
            "*",
            f"parent_url {_IS_HOME_PAGE} AS from_start",
            f"url {_IS_HOME_PAGE} AS to_start",
        )
    )


def _find_large_hosts(max_links: int, links: DataFrame) -> DataFrame:
    return links.groupBy("host").count().where(f"count > {max_links}").select("host")


def _compute_linking_page_depths(
    links: DataFrame, max_links: int, n_bins: int
) -> DataFrame:
    """Return `(url, clicks)` for reachable pages with outlinks. Most pages have none, so no path passes through them."""
    visited = frontier = materialize(
        links.where("from_start")
        .selectExpr("parent_url AS url", "0 AS clicks")
        .distinct()
    )
    pending_links = skew_join(
        links, links.selectExpr("parent_url AS url").distinct(), "url", "left_semi"
    )
    depth = 0
    for batch_index in count():
        pending_links = materialize(
            skew_join(pending_links, visited.select("url"), "url", "left_anti")
        )
        if _find_large_hosts(max_links, pending_links).isEmpty():
            seeds = frontier.selectExpr("url AS parent_url", "true AS from_start")
            remaining_paths = _run_binned_bfs(
                skew_join(
                    pending_links.drop("from_start"), seeds, "parent_url", "left"
                ),
                n_bins,
            )
            return visited.union(
                remaining_paths.where("clicks > 0").selectExpr(
                    "url", f"clicks + {depth}"
                )
            )
        for _ in range(min(2**batch_index, _MAX_LEVELS_PER_BATCH)):
            depth += 1
            outlinks = skew_join(
                pending_links,
                frontier.selectExpr("url AS parent_url"),
                "parent_url",
                "left_semi",
            )
            neighbors = outlinks.selectExpr("url", f"{depth} AS clicks").distinct()
            frontier, metrics = materialize_with_metrics(
                unseen(neighbors, visited), n_urls="count(*)"
            )
            if not metrics["n_urls"]:
                return visited
            visited = visited.union(frontier)
        if depth >= _MAX_LEVELS_PER_BATCH:
            visited = materialize(visited)


def _run_binned_bfs(links: DataFrame, n_bins: int) -> DataFrame:
    bins = links.withColumn("bin", pmod(xxhash64("host"), n_bins)).groupBy("bin")
    return bins.applyInArrow(
        _run_local_bfs, "url string, host string, clicks int, via_url string"
    )


def _run_local_bfs(sites: pa.Table) -> pa.Table:
    links = sites.to_pydict()
    adjacency = defaultdict(list)
    for parent_url, url in zip(links["parent_url"], links["url"]):
        adjacency[parent_url].append(url)
    endpoints = links["parent_url"] + links["url"]
    frontier = set(compress(endpoints, links["from_start"] + links["to_start"]))
    depths = dict.fromkeys(frontier, 0)
    predecessors = {}
    while frontier:
        next_frontier = set()
        for via_url in sorted(frontier):
            for url in adjacency[via_url]:
                if url not in depths:
                    depths[url], predecessors[url] = depths[via_url] + 1, via_url
                    next_frontier.add(url)
        frontier = next_frontier
    host_by_url = dict(zip(endpoints, 2 * links["host"]))
    columns = (
        host_by_url,
        host_by_url.values(),
        map(depths.get, host_by_url),
        map(predecessors.get, host_by_url),
    )
    return pa.table([list(column) for column in columns], schema=_ROUTE_SCHEMA)
