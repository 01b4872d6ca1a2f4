"""Link-based ranking: PageRank and Kleinberg's HITS (hubs and authorities)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from crawlframe.graph.edges import Graph
from crawlframe.operators.skew import chunk_rows, skew_join, get_target_parallelism
from crawlframe.sources.scratch import materialize_with_metrics, release

# Scaling commutes with propagation, so HITS scores are only materialized and normalized at this step interval.
_CHECKPOINT_INTERVAL = 8


def page_rank(graph: Graph, iterations: int = 20, damping: float = 0.85) -> DataFrame:
    """Compute PageRank as `(name, out_degree, score)`, redistributing dangling nodes' scores over all nodes.

    Edges are partitioned once and cached, with very high-degree sources split into several shards, so each
    iteration shuffles one row per node. A score is `base + damping * inflow`, where `base` is the same for all
    nodes, so only the inflow is stored.
    """
    spark = graph.edges.sparkSession
    n_nodes = max(graph.n_nodes, 1)
    rows_per_shard = chunk_rows(spark)
    join_keys = ["src", "shard"]
    edges = (
        graph.edges.withColumn(
            "shard", expr(f"pmod(xxhash64(dst), 1 + src_degree DIV {rows_per_shard})")
        )
        .repartition(get_target_parallelism(spark), *join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )
    inflows = graph.nodes.selectExpr("id", "out_degree", "0D AS inflow").limit(0)
    base = 1 / n_nodes
    try:
        for remaining_iterations in reversed(range(iterations)):
            sharded_inflows = inflows.selectExpr(
                "id AS src",
                f"explode(sequence(0L, out_degree DIV {rows_per_shard})) AS shard",
                "inflow",
            )
            contribution_expr = (
                f"({base!r}D + {damping!r}D * coalesce(inflow, 0)) / src_degree"
            )
            # Most URLs are dangling nodes. Only their total matters until the last iteration, so they share one id.
            dst_expr = "if(dst_degree = 0, -1, dst)" if remaining_iterations else "dst"
            next_inflows = (
                edges.join(sharded_inflows, join_keys, "left")
                .groupBy(expr(f"{dst_expr} AS id"), expr("dst_degree AS out_degree"))
                .agg(expr(f"sum({contribution_expr}) AS inflow"))
            )
            previous_inflows = inflows
            inflows, metrics = materialize_with_metrics(
                next_inflows, passed_on="coalesce(sum(inflow), 0)"
            )
            release(previous_inflows)
            base = (1 - damping * metrics["passed_on"]) / n_nodes
    finally:
        edges.unpersist()
    return graph.nodes.join(inflows.drop("out_degree"), "id", "left").selectExpr(
        "name", "out_degree", f"{base!r}D + {damping!r}D * coalesce(inflow, 0) AS score"
    )


def hubs_and_authorities(graph: Graph, iterations: int = 20) -> DataFrame:
    """Compute HITS scores as `(name, hub, authority)`, with each score column normalized to sum to 1."""
    scores = graph.nodes.selectExpr("id", "1D AS score")
    for step in range(1, 2 * iterations - 1):
        scores = _propagate_scores(graph.edges, scores, forward=step % 2 == 1)
        if step % _CHECKPOINT_INTERVAL == 0:
            scores = _normalize_scores(scores)
    authorities = _normalize_scores(
        _propagate_scores(graph.edges, scores, forward=True)
    )
    hubs = _normalize_scores(_propagate_scores(graph.edges, authorities, forward=False))
    return (
        graph.nodes.join(hubs.withColumnRenamed("score", "hub"), "id", "left")
        .join(authorities.withColumnRenamed("score", "authority"), "id", "left")
        .selectExpr(
            "name", "coalesce(hub, 0) AS hub", "coalesce(authority, 0) AS authority"
        )
    )


def _propagate_scores(edges: DataFrame, scores: DataFrame, forward: bool) -> DataFrame:
    """Sum scores along edges, using a shuffle hash join to avoid broadcasting through the driver at every step."""
    oriented_edges = edges.select(["src", "dst"] if forward else ["dst", "src"]).toDF(
        "id", "receiver"
    )
    return (
        skew_join(oriented_edges, scores.hint("shuffle_hash"), "id")
        .groupBy("receiver")
        .sum("score")
        .toDF("id", "score")
    )


def _normalize_scores(scores: DataFrame) -> DataFrame:
    scores, metrics = materialize_with_metrics(scores, total="coalesce(sum(score), 1)")
    return scores.selectExpr("id", f"score / {metrics['total']!r}D AS score")
