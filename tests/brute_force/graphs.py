"""Reference graph algorithms over a set of `(source, target)` edges."""

from collections import Counter, defaultdict
from collections.abc import Iterable


def nodes(edges: set) -> set:
    return {node for edge in edges for node in edge}


def build_adjacency(edges: Iterable) -> dict:
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
    return adjacency


def shortest_distances(start_nodes: Iterable, adjacency: dict) -> dict:
    distances = dict.fromkeys(start_nodes, 0)
    queue = list(distances)
    for node in queue:
        for target in adjacency[node]:
            if target not in distances:
                distances[target] = distances[node] + 1
                queue.append(target)
    return distances


def page_rank(edges: set) -> list[tuple]:
    all_nodes = nodes(edges)
    out_degree = Counter(source for source, _ in edges)
    score = {node: 1 / len(all_nodes) for node in all_nodes}
    for _ in range(20):
        dangling_mass, inflow = (
            sum(score[node] for node in all_nodes if not out_degree[node]),
            Counter(),
        )
        for source, target in edges:
            inflow[target] += score[source] / out_degree[source]
        score = {
            n: 0.15 / len(all_nodes)
            + 0.85 * (inflow[n] + dangling_mass / len(all_nodes))
            for n in all_nodes
        }
    return [(node, out_degree[node], score[node]) for node in all_nodes]


def hubs_and_authorities(edges: set) -> list[tuple]:
    def propagate_scores(directed_edges: Iterable, score: dict) -> dict:
        inflow = dict.fromkeys(score, 0.0)
        for source, target in directed_edges:
            inflow[target] += score[source]
        total = sum(inflow.values())
        return {node: value / total for node, value in inflow.items()}

    hub = dict.fromkeys(nodes(edges), 1.0)
    for _ in range(20):
        authority = propagate_scores(edges, hub)
        hub = propagate_scores((edge[::-1] for edge in edges), authority)
    return [(node, hub[node], authority[node]) for node in hub]


def connected_components(edges: set) -> list[tuple]:
    adjacency = build_adjacency(edges | {edge[::-1] for edge in edges})
    rows = {}
    for node in sorted(nodes(edges)):
        if node not in rows:
            members = shortest_distances([node], adjacency)
            rows.update({member: (member, node, len(members)) for member in members})
    return list(rows.values())


def strong_components(edges: set) -> list[tuple]:
    forward = build_adjacency(edges)
    backward = build_adjacency(edge[::-1] for edge in edges)
    component = {}
    for node in sorted(nodes(edges)):
        if node not in component:
            members = (
                shortest_distances([node], forward).keys()
                & shortest_distances([node], backward).keys()
            )
            component.update(dict.fromkeys(members, (node, len(members))))
    core = min(component, key=lambda node: (-component[node][1], node), default=None)
    role = dict.fromkeys(shortest_distances([core], forward), "out") | dict.fromkeys(
        shortest_distances([core], backward), "in"
    )
    return [
        (
            node,
            *component[node],
            "core" if component[node][0] == core else role.get(node, "other"),
        )
        for node in component
    ]


def modularity(edges: set, community: dict) -> float:
    volume = Counter(community[node] for edge in edges for node in edge)
    n_internal_edges = sum(
        community[source] == community[target] for source, target in edges
    )
    return n_internal_edges / len(edges) - sum(
        (degree_sum / (2 * len(edges))) ** 2 for degree_sum in volume.values()
    )
