"""Naive reference implementations of the iterative algorithms, for small inputs."""

from collections import Counter


def components(edges: list[tuple]) -> list[tuple]:
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component), len(component))
        for node, component in component_by_node.items()
    ]


def pagerank(nodes, edge_weights: dict[tuple, int], iterations: int) -> dict:
    out_weights = Counter()
    for (src, _), weight in edge_weights.items():
        out_weights[src] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        contributions = dict.fromkeys(
            nodes,
            sum(scores[node] for node in nodes if not out_weights[node]) / len(nodes),
        )
        for (src, dst), weight in edge_weights.items():
            contributions[dst] += weight and scores[src] * weight / out_weights[src]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores


def greedy_max_coverage(sets: dict[str, set], budget: int) -> list[tuple]:
    universe, covered, selected = set().union(*sets.values()), set(), []
    while len(selected) < budget and covered != universe:
        best = min(sets, key=lambda name: (-len(sets[name] - covered), name))
        gain = len(sets[best] - covered)
        covered |= sets[best]
        selected.append(
            (len(selected) + 1, best, gain, len(covered), len(covered) / len(universe))
        )
    return selected
