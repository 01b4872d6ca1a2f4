"""Community detection using a parallel variant of the Louvain method (Blondel et al., 2008).

With plain label propagation, a few hubs spread one label across the entire graph. Moving nodes by modularity
gain penalizes large communities, which keeps topics and link farms separate.
"""

from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, lit

from crawlframe.graph.components import label_connected_components
from crawlframe.graph.edges import Graph, symmetrize_edges, join_node_attribute
from crawlframe.operators.skew import skew_join
from crawlframe.sources.scratch import materialize, materialize_with_metrics, release

# Neighbours that move simultaneously can oscillate indefinitely, so only a fraction of nodes may move per sweep.
_INITIAL_MOVE_FRACTION = 0.75


def detect_communities(graph: Graph, tolerance: float = 0.004) -> DataFrame:
    """Assign each node to a community and return `(name, community, size, internal_share)`.

    Each community is connected and named after its smallest member. Nodes move in sweeps while modularity improves
    by more than `tolerance`. Each community is then collapsed into a node of the next level, until a level yields no
    gain. `internal_share` is the fraction of a community's edge endpoints that belong to intra-community edges; a
    value near 1 indicates an isolated cluster such as a link farm.
    """
    edges = symmetrize_edges(graph.edges).withColumn("weight", lit(1))
    assignments = _optimize_modularity(edges, tolerance, refine=True)
    # Moving nodes can leave a community disconnected, so split each one into its connected components.
    internal_edges = join_node_attribute(graph.edges, assignments, "community").where(
        "src_community = dst_community"
    )
    labels = graph.nodes.join(
        label_connected_components(materialize(internal_edges.select("src", "dst"))),
        "id",
        "left",
    ).selectExpr("id", "coalesce(label, id) AS label")
    internal_shares = (
        join_node_attribute(edges, labels, "label")
        .groupBy(col("src_label").alias("label"))
        .agg(expr("count_if(src_label = dst_label) / count(*) AS internal_share"))
    )
    return skew_join(graph.name_groups(labels), internal_shares, "label").selectExpr(
        "name", "group_name AS community", "size", "internal_share"
    )


def _optimize_modularity(
    edges: DataFrame, tolerance: float, refine: bool = False
) -> DataFrame:
    """Run Louvain on symmetric `(src, dst, weight)` edges and return `(id, strength, community)` for each node.

    If `refine` is set, individual nodes may move again at the end to correct poor early merges.
    """
    singletons = edges.groupBy(col("src").alias("id")).agg(
        F.sum("weight").alias("strength")
    )
    singletons, metrics = materialize_with_metrics(
        singletons.selectExpr("*", "id AS community"), total="sum(strength)"
    )
    links = materialize(
        skew_join(
            edges.where("src != dst"),
            singletons.selectExpr("id AS src", "strength"),
            "src",
        )
    )
    level = _LouvainLevel(links, metrics["total"] or 1, tolerance)
    nodes = level.settle(singletons, first_moves="community < id")
    if nodes is singletons:
        return nodes

    community_edges = (
        join_node_attribute(edges, nodes, "community")
        .groupBy("src_community", "dst_community")
        .sum("weight")
    )
    parent_assignments = _optimize_modularity(
        materialize(community_edges.toDF("src", "dst", "weight")), tolerance
    )
    nodes = skew_join(
        nodes.withColumnRenamed("community", "part"),
        parent_assignments.selectExpr("id AS part", "community"),
        "part",
    )
    return (
        level.settle(
            materialize(nodes), _node_sample_predicate(0, _INITIAL_MOVE_FRACTION)
        )
        if refine
        else nodes
    )


class _SweepResult(NamedTuple):
    before: DataFrame
    #: Modularity of `before`, up to a constant.
    modularity: float
    #: Sum of the gains from each node's best move, evaluated independently.
    potential: float
    after: DataFrame


@dataclass(frozen=True)
class _LouvainLevel:
    links: DataFrame
    total_strength: int
    tolerance: float

    def settle(self, nodes: DataFrame, first_moves: str) -> DataFrame:
        """Run sweeps until convergence and return the best assignment, or `nodes` itself if none improves on it.

        Simultaneous moves can cancel out, so the move fraction is halved after a sweep with insufficient gain.
        """
        best = latest = self.sweep(nodes, first_moves)
        move_fraction = _INITIAL_MOVE_FRACTION
        for iteration in count(1):
            if move_fraction * best.potential <= self.tolerance:
                release(latest.after)
                return best.before
            latest = self.sweep(
                latest.after, _node_sample_predicate(iteration, move_fraction)
            )
            if latest.modularity <= best.modularity + self.tolerance:
                move_fraction /= 2
            best, discarded = (
                (latest, best)
                if latest.modularity > best.modularity + 1e-9
                else (best, latest)
            )
            release(discarded.before)

    def sweep(self, nodes: DataFrame, move_predicate: str) -> _SweepResult:
        """Move eligible nodes to the neighbouring community with the highest modularity gain."""
        candidates = (
            skew_join(self.links, nodes.selectExpr("id AS dst", "community"), "dst")
            .selectExpr(
                "src AS id", "strength", "community", "weight", "false AS is_home"
            )
            .unionByName(
                nodes.selectExpr(
                    "id", "strength", "community", "0 AS weight", "true AS is_home"
                )
            )
            .groupBy("id", "strength", "community")
            .agg(F.sum("weight").alias("weight"), bool_or("is_home").alias("is_home"))
        )
        volumes = nodes.groupBy("community").agg(F.sum("strength").alias("volume"))
        gain = f"weight - strength / {self.total_strength} * (volume - if(is_home, strength, 0))"
        best_moves = (
            skew_join(candidates, volumes, "community")
            .groupBy("id", "strength")
            .agg(
                expr(
                    f"max_by(community, struct(is_home OR {move_predicate}, {gain}, is_home, -community)) AS community"
                ),
                expr(
                    f"max({gain}) FILTER (WHERE is_home) / {self.total_strength} AS at_home"
                ),
                expr(f"max({gain}) / {self.total_strength} AS at_best"),
            )
        )
        updated_nodes, metrics = materialize_with_metrics(
            best_moves,
            modularity="coalesce(sum(at_home), 0)",
            potential="coalesce(sum(at_best - at_home), 0)",
        )
        return _SweepResult(before=nodes, after=updated_nodes, **metrics)


def _node_sample_predicate(seed: int, fraction: float) -> str:
    return f"pmod(xxhash64(id, {seed}), 1000000) < {round(fraction * 1_000_000)}"
