"""Link graphs built from crawl frontier candidates, where `parent_url` links to `url`."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, monotonically_increasing_id, xxhash64

from crawlframe.functions import urls
from crawlframe.functions.sql import evaluate_once
from crawlframe.operators.similarity import find_similar_sets
from crawlframe.operators.skew import skew_join
from crawlframe.sources.scratch import materialize, materialize_with_metrics


@dataclass(frozen=True)
class Graph:
    """A directed graph stored in materialized tables, using numeric ids to reduce shuffle size per iteration.

    `nodes` has `(id, name, out_degree)` and `edges` has `(src, dst, src_degree, dst_degree)`, where both degrees
    are out-degrees. Id order is unrelated to name order.
    """

    nodes: DataFrame
    edges: DataFrame
    n_nodes: int

    @classmethod
    def of(cls, edges: DataFrame) -> Graph:
        """Build a graph from distinct pairs of node names, with the source column first and the target second."""
        edges = materialize(edges.toDF("src_name", "dst_name"))
        endpoints = edges.selectExpr(
            "stack(2, src_name, 1, dst_name, 0) AS (name, is_source)"
        )
        out_degrees = endpoints.groupBy("name").agg(
            F.sum("is_source").alias("out_degree")
        )
        indexed_nodes = out_degrees.sortWithinPartitions(xxhash64("name")).withColumn(
            "id", monotonically_increasing_id()
        )
        nodes, metrics = materialize_with_metrics(indexed_nodes, n_nodes="count(*)")
        for side in ("src", "dst"):
            id_lookup = nodes.selectExpr(
                f"name AS {side}_name", f"id AS {side}", f"out_degree AS {side}_degree"
            )
            edges = skew_join(edges, id_lookup, f"{side}_name").drop(f"{side}_name")
        return cls(nodes, materialize(edges), metrics["n_nodes"])

    def name_groups(self, labels: DataFrame) -> DataFrame:
        """Add the node's `name` and its group's `group_name` (minimum name) and `size` to `(id, label)` rows."""
        named_labels = labels.join(self.nodes.select("id", "name"), "id")
        groups = named_labels.groupBy("label").agg(
            F.min("name").alias("group_name"), count("*").alias("size")
        )
        return skew_join(named_labels, groups, "label")


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each `(src, dst)` edge and its reverse."""
    return edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")


def join_node_attribute(edges: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """Inner join `nodes` to both edge endpoints, adding `column` as `src_<column>` and `dst_<column>`."""
    for side in ("src", "dst"):
        edges = skew_join(
            edges,
            nodes.selectExpr(f"id AS {side}", f"{column} AS {side}_{column}"),
            side,
        )
    return edges


def build_page_edges(candidates: DataFrame) -> DataFrame:
    """Return the distinct links between `http://` or `https://` URLs, excluding self-links."""
    is_link = (
        "parent_url != url AND parent_url RLIKE '^https?://' AND url RLIKE '^https?://'"
    )
    return candidates.where(is_link).select("parent_url", "url").distinct()


def get_links_with_hosts(candidates: DataFrame) -> DataFrame:
    """Return `(parent_url, url, src_host, dst_host)` for links where both URLs have a host, keeping duplicates."""
    links = candidates.select("parent_url", "url").where("parent_url IS NOT NULL")
    links_with_hosts = evaluate_once(
        links, src_host=urls.host("parent_url"), dst_host=urls.host("url")
    )
    return links_with_hosts.where("src_host != '' AND dst_host != ''")


def get_cross_host_links(candidates: DataFrame) -> DataFrame:
    """Return the rows of `get_links_with_hosts` whose source and destination hosts differ."""
    # Most links are internal and can be filtered out before URL parsing, as the host ends before the third slash.
    prefiltered = candidates.where(
        "substring_index(parent_url, '/', 3) != substring_index(url, '/', 3)"
    )
    return get_links_with_hosts(prefiltered).where("src_host != dst_host")


def host_edges(candidates: DataFrame) -> DataFrame:
    """Return the distinct `(src_host, dst_host)` pairs of cross-host links."""
    return get_cross_host_links(candidates).select("src_host", "dst_host").distinct()


def host_graph(candidates: DataFrame) -> DataFrame:
    """Return host edges with link and source page counts, `is_mutual`, source out-degree and target in-degree."""
    links = get_cross_host_links(candidates).distinct()
    edges = materialize(
        links.groupBy("src_host", "dst_host").agg(
            expr("count(*) AS n_links"),
            expr("count(DISTINCT parent_url) AS n_src_pages"),
        )
    )
    reversed_edges = edges.selectExpr(
        "dst_host AS src_host", "src_host AS dst_host", "true AS is_mutual"
    )
    out_degrees = edges.groupBy("src_host").agg(count("*").alias("src_out_degree"))
    in_degrees = edges.groupBy("dst_host").agg(count("*").alias("dst_in_degree"))
    flagged_edges = edges.join(reversed_edges, ["src_host", "dst_host"], "left").fillna(
        {"is_mutual": False}
    )
    return skew_join(
        skew_join(flagged_edges, out_degrees, "src_host"), in_degrees, "dst_host"
    ).select(*flagged_edges.columns, "src_out_degree", "dst_in_degree")


def related_hosts(
    candidates: DataFrame, min_similarity: float = 0.25, min_common: int = 3
) -> DataFrame:
    """Find pairs of hosts with similar sets of referring hosts, with no false negatives."""
    referrers = host_edges(candidates).selectExpr(
        "dst_host AS name", "src_host AS element"
    )
    pairs = find_similar_sets(referrers, min_similarity, min_shared=min_common)
    return pairs.toDF("host_a", "host_b", "n_common", "similarity")
