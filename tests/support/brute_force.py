"""Brute-force reference implementations of the graph and market basket algorithms."""

from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable

Pairs = Iterable[tuple[Hashable, Hashable]]


def group_values_by_key(pairs: Pairs) -> dict:
    values_by_key = defaultdict(set)
    for key, value in pairs:
        values_by_key[key] |= {value} - {None}
    return dict(values_by_key)


def compute_hop_distances(
    links_by_node: dict, source: int
) -> dict[int, tuple[int, int]]:
    """Map each reachable node to its hop distance and the number of links shared with the previous BFS level."""
    visited, frontier, distance = {source: (0, 0)}, [source], 0
    while frontier:
        distance += 1
        frontier_links = set().union(*(links_by_node[node] for node in frontier))
        frontier = [
            node
            for node in links_by_node
            if node not in visited and links_by_node[node] & frontier_links
        ]
        visited |= {
            node: (distance, len(links_by_node[node] & frontier_links))
            for node in frontier
        }
    return visited


def groups(links_by_node: dict) -> list[set[int]]:
    unvisited, components = dict(links_by_node), []
    while unvisited:
        components.append(set(compute_hop_distances(unvisited, next(iter(unvisited)))))
        unvisited = {
            node: links
            for node, links in unvisited.items()
            if node not in components[-1]
        }
    return components


def page_rank(
    edge_weights: dict[tuple, int], iterations: int = 20, damping: float = 0.85
) -> dict[Hashable, tuple]:
    directed_edges = [
        edge
        for (a, b), weight in edge_weights.items()
        for edge in ((a, b, weight), (b, a, weight))
    ]
    weighted_degree = Counter()
    for node, _, weight in directed_edges:
        weighted_degree[node] += weight
    scores = {node: 1 / len(weighted_degree) for node in weighted_degree}
    for _ in range(iterations):
        prev_scores, scores = scores, {
            node: (1 - damping) / len(weighted_degree) for node in weighted_degree
        }
        for node, target, weight in directed_edges:
            scores[target] += (
                damping * prev_scores[node] * weight / weighted_degree[node]
            )
    return {node: (weighted_degree[node], score) for node, score in scores.items()}


def greedy_cover_size(items_by_provider: dict) -> int:
    uncovered, size = set().union(*items_by_provider.values()), 0
    while uncovered:
        uncovered -= items_by_provider[
            min(
                items_by_provider,
                key=lambda provider: (
                    -len(items_by_provider[provider] & uncovered),
                    provider,
                ),
            )
        ]
        size += 1
    return size


def find_frequent_itemsets(
    baskets_by_item: dict, min_support: int, max_size: int | None = None
) -> dict[tuple, int]:
    """Return support counts for itemsets in at least ``min_support`` baskets, keyed by sorted item tuple."""
    frequent_items = sorted(
        item for item in baskets_by_item if len(baskets_by_item[item]) >= min_support
    )
    level, support_counts = {
        (item,): baskets_by_item[item] for item in frequent_items
    }, {}
    while level:
        support_counts |= {itemset: len(baskets) for itemset, baskets in level.items()}
        level = {
            (*itemset, item): shared_baskets
            for itemset, baskets in level.items()
            if len(itemset) != max_size
            for item in frequent_items
            if item > itemset[-1]
            and len(shared_baskets := baskets & baskets_by_item[item]) >= min_support
        }
    return support_counts
