"""A flat, robust-pruned neighbour graph over one shard of unit vectors (Subramanya et al., 2019).

Nodes are inserted in batches: search the current graph for candidates, prune them to a diverse set
of neighbours, then add reverse edges. All steps are vectorised over a batch of queries. Each row of
`neighbours` is padded with the node's own index.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from mailtrail.llm.arrays import run_positions
from mailtrail.llm.spheres import fit_centroids, paired_dot_products

_BATCH_SIZE = 128
_NUM_MEDOIDS = 8
_HOPS_PER_SORT = 4

# Each beam entry is packed into one integer so that a plain sort ranks it. From high bits to low:
# the positive float 2 - cosine, the node index, and a flag set once the node has been expanded.
_NODE_MASK = 2**31 - 1
_EMPTY_SLOT = int(np.float32(np.inf).view(np.int32)) << 32 | 1


@dataclass(frozen=True)
class GraphConfig:
    """Graph parameters: maximum out-degree after pruning (`degree`) and beam width (`beam`).

    An edge is pruned if an already selected neighbour is `alpha` times closer to its target.
    """

    degree: int = 16
    beam: int = 24
    alpha: float = 1.2


def find_medoids(vectors: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Return the medoids of a few clusters, for use as search entry points.

    A single medoid could fall in a cluster of near-duplicates with no edges leading out of it.
    """
    return np.unique(
        (vectors @ fit_centroids(vectors, _NUM_MEDOIDS, rng).T).argmax(axis=0)
    )


def build(
    vectors: np.ndarray, config: GraphConfig, rng: np.random.Generator
) -> np.ndarray:
    """Build the adjacency table. A row may grow to 1.5 * `degree` before it is pruned again."""
    num_nodes = len(vectors)
    neighbours = np.repeat(
        np.arange(num_nodes)[:, None], config.degree * 3 // 2, axis=1
    )
    medoids = find_medoids(vectors, rng)
    order = np.concatenate(
        [medoids, rng.permutation(np.setdiff1d(np.arange(num_nodes), medoids))]
    )
    offset = 0
    while offset < num_nodes:
        batch = order[
            offset : offset + min(max(offset // 2, len(medoids)), _BATCH_SIZE)
        ]
        entry_points = np.broadcast_to(medoids, (len(batch), len(medoids)))
        candidates, cosines = greedy_search(
            vectors, neighbours, vectors[batch], entry_points, config.beam
        )
        selected = robust_prune(
            vectors,
            batch,
            np.where(cosines > -np.inf, candidates, batch[:, None]),
            config,
        )
        neighbours[batch, : config.degree] = selected
        _add_reverse_edges(
            vectors,
            neighbours,
            selected.ravel(),
            np.repeat(batch, config.degree),
            config,
        )
        offset += len(batch)
    return neighbours


def robust_prune(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, config: GraphConfig
) -> np.ndarray:
    """For each node, repeatedly select the nearest candidate and drop those it occludes."""
    rows = np.arange(len(nodes))
    candidate_vectors = vectors.take(candidates, axis=0)
    # Half the squared distance between unit vectors. Set to infinity for dropped candidates.
    distances = 1 - np.vecdot(candidate_vectors, vectors[nodes, None])
    occludes = (
        candidate_vectors @ candidate_vectors.transpose(0, 2, 1).copy()
        >= (1 - distances / config.alpha**2)[:, None]
    )
    distances[candidates == nodes[:, None]] = np.inf
    selected = np.empty((len(nodes), config.degree), candidates.dtype)
    for slot in range(config.degree):
        nearest = distances.argmin(axis=1)
        selected[:, slot] = np.where(
            distances[rows, nearest] < np.inf, candidates[rows, nearest], nodes
        )
        np.putmask(
            distances,
            occludes[rows, nearest] | (candidates == selected[:, slot, None]),
            np.inf,
        )
    return selected


def greedy_search(
    vectors: np.ndarray,
    neighbours: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `beam` nearest visited nodes for each query and their cosine similarities.

    Each query expands its best unexpanded nodes until none remain. Unused slots have cosine -inf.
    """
    unvisited = np.ones(len(queries) * len(vectors), bool)
    beams = np.full((len(queries), beam), _EMPTY_SLOT)
    active = np.arange(len(queries))
    frontiers = [entry_points]
    while len(active):
        unvisited_masks = []
        for candidates in frontiers:
            flat_indices = candidates + active[:, None] * len(vectors)
            unvisited_masks.append(unvisited.take(flat_indices))
            unvisited[flat_indices] = False
        candidates = np.hstack(frontiers)
        new_idx = np.flatnonzero(np.hstack(unvisited_masks))
        nodes = candidates.take(new_idx)
        distances = 2 - paired_dot_products(
            queries, active.take(new_idx // candidates.shape[1]), vectors, nodes
        )
        entries = np.full(candidates.shape, _EMPTY_SLOT)
        entries.put(
            new_idx,
            distances.astype(np.float32).view(np.int32).astype(np.int64) << 32
            | nodes << 1,
        )

        ranked = np.sort(np.hstack([beams[active], entries]))[:, :beam]
        expanded = (ranked & 1).astype(bool)
        unexpanded_first = np.argsort(expanded, kind="stable")
        to_expand = (
            np.arange(len(active))[:, None],
            unexpanded_first[:, :_HOPS_PER_SORT],
        )
        ranked[to_expand] |= 1
        beams[active], unfinished = ranked, ~expanded.all(axis=1)
        active = active[unfinished]
        frontiers = neighbours[ranked[to_expand][unfinished].T >> 1 & _NODE_MASK]
    return beams >> 1 & _NODE_MASK, 2 - (beams >> 32).astype(np.int32).view(np.float32)


class RangeSearch:
    """Range search for nodes whose cosine similarity to a query is at least `min_cosine`.

    `edges` holds the source nodes, then the target nodes. A greedy search finds the initial
    matches. A breadth-first search then follows edges in both directions for as long as it finds
    nodes in range, so the number of results is unbounded.
    """

    def __init__(
        self, vectors: np.ndarray, edges: np.ndarray, min_cosine: float, beam: int
    ):
        self._vectors = vectors
        self._min_cosine = min_cosine
        self._beam = beam
        sources, targets = edges
        self._neighbours = _build_adjacency_table(
            np.arange(len(vectors)), sources, targets
        )
        adjacency = np.zeros((len(vectors), -(-len(vectors) // 64) * 64), bool)
        adjacency[sources, targets] = adjacency[targets, sources] = True
        self._adjacent_bits = np.packbits(adjacency, axis=1).view(np.uint64)

    def from_entries(self, queries: np.ndarray, entry_points: np.ndarray) -> np.ndarray:
        """Search from `entry_points` and return a query-by-node mask of nodes found in range."""
        matches = np.zeros((len(queries), len(self._vectors)), bool)
        for batch in _batch_slices(len(queries)):
            nodes, cosines = greedy_search(
                self._vectors,
                self._neighbours,
                queries[batch],
                entry_points[batch],
                self._beam,
            )
            in_range = cosines >= self._min_cosine
            matches[batch] = self._widen(
                queries[batch], np.nonzero(in_range)[0], nodes[in_range]
            )
        return matches

    def around(self, nodes: np.ndarray) -> np.ndarray:
        """Return the match mask using graph nodes as queries, each as its own initial match."""
        matches = np.zeros((len(nodes), len(self._vectors)), bool)
        for batch in _batch_slices(len(nodes)):
            seeds = nodes[batch]
            matches[batch] = self._widen(
                self._vectors[seeds], np.arange(len(seeds)), seeds
            )
        return matches

    def _widen(
        self, queries: np.ndarray, query_idx: np.ndarray, node_idx: np.ndarray
    ) -> np.ndarray:
        matches = np.zeros((len(queries), len(self._vectors)), bool)
        visited = np.zeros_like(matches)
        while len(query_idx):
            matches[query_idx, node_idx] = visited[query_idx, node_idx] = True
            active, offsets = np.unique(query_idx, return_index=True)
            bits = np.bitwise_or.reduceat(self._adjacent_bits[node_idx], offsets).view(
                np.uint8
            )
            frontier = (
                np.unpackbits(bits, axis=1, count=matches.shape[1]).view(bool)
                & ~visited[active]
            )
            visited[active] |= frontier
            row, node_idx = np.nonzero(frontier)
            in_range = (
                paired_dot_products(queries, active[row], self._vectors, node_idx)
                >= self._min_cosine
            )
            query_idx = active[row[in_range]]
            node_idx = node_idx[in_range]
        return matches


def _batch_slices(count: int) -> list[slice]:
    return [slice(start, start + _BATCH_SIZE) for start in range(0, count, _BATCH_SIZE)]


def _build_adjacency_table(
    nodes: np.ndarray, rows: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Group `targets` by `rows` into one row per node, padded with the node's own index."""
    counts = np.bincount(rows, minlength=len(nodes))
    table = np.repeat(nodes[:, None], counts.max(initial=1), axis=1)
    table[run_positions(counts)] = targets[np.argsort(rows, kind="stable")]
    return table


def _add_reverse_edges(
    vectors: np.ndarray,
    neighbours: np.ndarray,
    targets: np.ndarray,
    sources: np.ndarray,
    config: GraphConfig,
) -> None:
    """Add an edge from each target back to its source, and prune rows that overflow."""
    is_new = (targets != sources) & (neighbours[targets] != sources[:, None]).all(
        axis=1
    )
    nodes, rows = np.unique(targets[is_new], return_inverse=True)
    merged = np.hstack(
        [neighbours[nodes], _build_adjacency_table(nodes, rows, sources[is_new])]
    )
    merged = np.take_along_axis(
        merged, np.argsort(merged == nodes[:, None], kind="stable"), axis=1
    )
    max_degree = neighbours.shape[1]
    overflows = merged[:, max_degree] != nodes
    selected = robust_prune(vectors, nodes[overflows], merged[overflows], config)
    merged[overflows] = nodes[overflows, None]
    merged[overflows, : config.degree] = selected
    neighbours[nodes] = merged[:, :max_degree]
