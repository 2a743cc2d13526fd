"""Ball tree for exact maximum inner product search over one shard of integer vectors.

For a query q, the score of any point within radius r of centre c is at most <q, c> + r |q| (Ram and
Gray, 2012). Nodes are visited in descending order of this upper bound, and a node is pruned for a
query when its bound is below that query's current kth best score.
"""

from __future__ import annotations

import heapq
import io
from typing import NamedTuple

import numpy as np

NO_SCORE = -(2**63) + 1
MAX_SCORE = 2**62
LEAF_SIZE = 128

_QUERY_BATCH_SIZE = 256
_ROUNDING_MARGIN = 1e-9


class Hits(NamedTuple):
    """Top scores and their ids per query, in descending order; scores are `NO_SCORE`-padded."""

    scores: np.ndarray
    ids: np.ndarray
    products: int


class BallTree(NamedTuple):
    """A complete binary tree: node n has children 2n + 1 and 2n + 2, and leaves are stored last."""

    ids: np.ndarray
    points: np.ndarray
    extents: np.ndarray
    centres: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, points: np.ndarray, leaf_size: int = LEAF_SIZE
    ) -> BallTree:
        """Build the tree by repeated median splits along the axis between two distant points."""
        num_internal_nodes = 2 ** ((len(ids) - 1) // max(leaf_size, 2)).bit_length() - 1
        order = np.argsort(ids)
        extents = [(0, len(ids))]
        centres = []
        radii = []
        for node, (start, stop) in enumerate(extents):
            members = points[order[start:stop]].astype(np.float64)
            centres.append(members.mean(axis=0))
            distances = np.linalg.norm(members - centres[-1], axis=1)
            radii.append(distances.max())
            if node < num_internal_nodes:
                pivot = members[distances.argmax()]
                axis = members[np.linalg.norm(members - pivot, axis=1).argmax()] - pivot
                order[start:stop] = order[start:stop][
                    np.argsort(members @ axis, kind="stable")
                ]
                mid = (start + stop) // 2
                extents += [(start, mid), (mid, stop)]
        downcast = points[order].astype(
            np.min_scalar_type(min(points.min(), ~points.max(), -1))
        )
        return cls(
            ids[order], downcast, np.array(extents), np.array(centres), np.array(radii)
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> BallTree:
        """Deserialize a tree written by `to_bytes`."""
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        """Serialize the tree for storage in a binary column."""
        buffer = io.BytesIO()
        np.savez(buffer, **self._asdict())
        return buffer.getvalue()

    def search(
        self, queries: np.ndarray, query_ids: np.ndarray, min_scores: np.ndarray, k: int
    ) -> Hits:
        """Return each query's top `k` points that meet its minimum score; smaller ids win ties.

        Self-matches are excluded by id. `products` is the number of inner products computed.
        """
        scores = np.full((len(queries), k), NO_SCORE)
        ids, num_products = np.zeros_like(scores), 0
        # Batch queries that descend to the same leaf, since they visit nodes in a similar order.
        order = np.argsort(self._first_leaves(queries), kind="stable")
        for batch in np.split(
            order, range(_QUERY_BATCH_SIZE, len(order), _QUERY_BATCH_SIZE)
        ):
            hits = self._branch_and_bound(
                queries[batch], query_ids[batch], min_scores[batch], k
            )
            scores[batch], ids[batch], num_products = (
                hits.scores,
                hits.ids,
                num_products + hits.products,
            )
        return Hits(scores, ids, num_products)

    def _first_leaves(self, queries: np.ndarray) -> np.ndarray:
        nodes = np.zeros(len(queries), np.int64)
        for _ in range(len(self.radii).bit_length() - 1):
            centre_diff = self.centres[2 * nodes + 2] - self.centres[2 * nodes + 1]
            nodes = 2 * nodes + 1 + ((centre_diff * queries).sum(axis=1) > 0)
        return nodes

    def _branch_and_bound(
        self, queries: np.ndarray, query_ids: np.ndarray, min_scores: np.ndarray, k: int
    ) -> Hits:
        float_queries = queries.astype(np.float64)
        norms = np.linalg.norm(float_queries, axis=1)
        point_norm_bound = np.linalg.norm(self.centres[0]) + self.radii[0]
        # float64 multiplication is much faster, and exact as long as no sum can exceed 2**53.
        is_float_exact = norms.max() * point_norm_bound < 2**52
        best_scores = np.full((len(queries), k), NO_SCORE)
        best_ids = np.zeros_like(best_scores)
        num_products = 0

        heap = [(0.0, 0, np.arange(len(queries)), np.inf)]
        while heap:
            _, node, active, bounds = heapq.heappop(heap)
            active = active[np.maximum(bounds, -MAX_SCORE) >= min_scores[active]]
            if not len(active):
                continue
            if 2 * node + 1 < len(self.radii):
                for child in (2 * node + 1, 2 * node + 2):
                    radius = self.radii[child] + point_norm_bound * _ROUNDING_MARGIN
                    bounds = (
                        float_queries[active] @ self.centres[child]
                        + norms[active] * radius
                    )
                    heapq.heappush(heap, (-bounds.max(), child, active, bounds))
                continue

            leaf = slice(*self.extents[node])
            estimates = float_queries[active] @ self.points[leaf].astype(np.float64).T
            scores = estimates.clip(-MAX_SCORE, MAX_SCORE).astype(np.int64)
            if not is_float_exact:
                exact_scores = queries[active] @ self.points[leaf].T
                scores = np.where(np.abs(estimates) < MAX_SCORE, exact_scores, scores)
            num_products += scores.size
            is_hit = (scores >= min_scores[active, None]) & (
                self.ids[leaf] != query_ids[active, None]
            )
            has_hits = is_hit.any(axis=1)
            active = active[has_hits]
            scores = np.where(is_hit[has_hits], scores[has_hits], NO_SCORE)
            ids = np.hstack(
                [best_ids[active], np.broadcast_to(self.ids[leaf], scores.shape)]
            )
            scores = np.hstack([best_scores[active], scores])
            top_idx = np.lexsort((ids, -scores), axis=1)[:, :k]
            best_scores[active] = np.take_along_axis(scores, top_idx, axis=1)
            best_ids[active] = np.take_along_axis(ids, top_idx, axis=1)
            min_scores[active] = np.maximum(min_scores[active], best_scores[active, -1])
        return Hits(best_scores, best_ids, num_products)
