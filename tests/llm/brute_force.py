"""Brute-force reference implementations of the operators."""

from collections import defaultdict


def connected_components(edges):
    """Map each node in `edges` to the smallest node in its connected component."""
    neighbours, component_ids = defaultdict(set), {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return component_ids


def exact_top_k(items, queries, k):
    """Return (query id, rank, item id, score) for each query's top `k` items by dot product.

    `items` and `queries` map ids to vectors. An item with the query's own id is excluded.
    """
    rows = []
    for query_id, query in queries.items():
        scores = {
            item_id: sum(a * b for a, b in zip(query, item))
            for item_id, item in items.items()
        }
        ranked = sorted(
            scores.keys() - {query_id}, key=lambda item_id: (-scores[item_id], item_id)
        )
        rows += [
            (query_id, rank, item_id, scores[item_id])
            for rank, item_id in enumerate(ranked[:k], start=1)
        ]
    return sorted(rows)
