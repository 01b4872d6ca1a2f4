"""Connected and strongly connected components using minimum-label propagation.

Each node also adopts its label's label (pointer jumping). Because ids are randomly ordered, long directed chains
and cycles converge in roughly a logarithmic number of iterations. There is no iteration limit.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from crawlframe.graph.edges import Graph, symmetrize_edges, join_node_attribute
from crawlframe.operators.skew import skew_join
from crawlframe.sources.scratch import materialize, materialize_with_metrics, release

# Sentinel label for the core component during role assignment; smaller than every node id.
_CORE_LABEL = -1


def connected_components(graph: Graph) -> DataFrame:
    """Return weakly connected components as `(name, component, size)`, each named after its smallest member."""
    return graph.name_groups(label_connected_components(graph.edges)).selectExpr(
        "name", "group_name AS component", "size"
    )


def label_connected_components(edges: DataFrame) -> DataFrame:
    """Return `(id, label)` for every edge endpoint, with one label per weakly connected component."""
    return _propagate_min_label(symmetrize_edges(edges), undirected=True)


def strongly_connected_components(graph: Graph) -> DataFrame:
    """Return strongly connected components as `(name, component, size, role)`.

    `role` is the node's position in the bow-tie structure around the largest component: `core`, `in` if it can
    reach the core, `out` if it is reachable from the core, or `other`.
    """
    members, metrics = materialize_with_metrics(
        graph.name_groups(_label_strong_components(graph)),
        core="coalesce(min_by(label, struct(-size, group_name)), 0)",
    )
    members = members.withColumn(
        "label", expr(f"if(label = {metrics['core']}, {_CORE_LABEL}, label)")
    )
    condensed_edges = (
        join_node_attribute(graph.edges, members, "label")
        .where("src_label != dst_label")
        .selectExpr("src_label AS src", "dst_label AS dst")
    )
    reachability = _reach(materialize(condensed_edges.distinct())).withColumnRenamed(
        "id", "label"
    )
    role_expr = f"CASE {_CORE_LABEL} WHEN label THEN 'core' WHEN downstream THEN 'in' WHEN upstream THEN 'out' ELSE 'other' END"
    return skew_join(members, reachability, "label", "left").selectExpr(
        "name", "group_name AS component", "size", f"{role_expr} AS role"
    )


def _label_strong_components(graph: Graph) -> DataFrame:
    """Return `(id, label)`, with one label per strongly connected component.

    All members of a component share the same minimum upstream id and minimum downstream id. If the two are
    equal, that id is the component's label. The search repeats on edges that may lie in an unresolved component.
    """
    edges, resolved_labels = graph.edges, []
    while True:
        reachability = _reach(edges)
        resolved_labels.append(
            reachability.where("upstream = downstream").selectExpr(
                "id", "upstream AS label"
            )
        )
        unresolved = reachability.where("upstream != downstream").selectExpr(
            "id", "struct(upstream, downstream) AS reach"
        )
        remaining_edges = (
            join_node_attribute(edges, unresolved, "reach")
            .where("src_reach = dst_reach")
            .select("src", "dst")
        )
        edges, metrics = materialize_with_metrics(remaining_edges, n_edges="count(*)")
        if not metrics["n_edges"]:
            labelled_nodes = graph.nodes.join(
                reduce(DataFrame.union, resolved_labels), "id", "left"
            )
            return labelled_nodes.selectExpr("id", "coalesce(label, id) AS label")


def _reach(edges: DataFrame) -> DataFrame:
    """Return `(id, upstream, downstream)`: the minimum id that reaches each node and the minimum id it reaches.

    Both are computed in one propagation run by giving the graph even ids and the reversed graph odd ids.
    """
    combined_edges = edges.selectExpr(
        "stack(2, 2 * src, 2 * dst, 2 * dst + 1, 2 * src + 1) AS (src, dst)"
    )
    return (
        _propagate_min_label(combined_edges)
        .groupBy(expr("shiftright(id, 1) AS id"))
        .agg(
            expr("min(shiftright(label, 1)) FILTER (WHERE id % 2 = 0) AS upstream"),
            expr("min(shiftright(label, 1)) FILTER (WHERE id % 2 != 0) AS downstream"),
        )
    )


def _propagate_min_label(edges: DataFrame, undirected: bool = False) -> DataFrame:
    """Return `(id, label)`, where `label` is the minimum id that can reach the node, including its own."""
    candidate_labels = edges.selectExpr(
        "stack(2, src, src, src, dst, least(src, dst), dst) AS (id, label, previous)"
    )
    previous_labels = candidate_labels
    while True:
        min_labels = candidate_labels.groupBy("id").agg(
            F.min("label").alias("label"), F.min("previous").alias("previous")
        )
        labels, metrics = materialize_with_metrics(
            min_labels, n_changed="count_if(label != previous)"
        )
        release(previous_labels)
        previous_labels = labels
        if not metrics["n_changed"]:
            return labels.drop("previous")
        augmented_edges = edges.unionByName(
            labels.selectExpr("label AS src", "id AS dst")
        )
        # Use a sort-merge join: a broadcast would rebuild the labels in driver memory on every iteration.
        src_labels = labels.selectExpr("id AS src", "label").hint("merge")
        messages = skew_join(augmented_edges, src_labels, "src").selectExpr(
            "dst AS id", "label"
        )
        if undirected:
            # Send the new label to the previous label's node, so all nodes still pointing to it update next iteration.
            messages = messages.unionByName(
                labels.selectExpr("previous AS id", "label")
            )
        candidate_labels = labels.withColumn("previous", col("label")).unionByName(
            messages, allowMissingColumns=True
        )
