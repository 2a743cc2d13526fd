"""Cosine similarity and clustering of unit vectors within a single task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from mailtrail.llm.arrays import to_padded_matrix

_KMEANS_ITERATIONS = 5
_VALUES_PER_BATCH = 2**16


def normalize_rows(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize vectors in double precision. All vectors must be finite and nonzero."""
    matrix = to_padded_matrix(vectors, np.float64)
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def paired_dot_products(
    left: np.ndarray,
    left_indices: np.ndarray,
    right: np.ndarray,
    right_indices: np.ndarray,
) -> np.ndarray:
    """Compute the dot product of each indexed pair of rows, in batches."""
    dot_products = np.empty(len(left_indices), left.dtype)
    batch_size = max(_VALUES_PER_BATCH // left.shape[1], 1)
    for start in range(0, len(dot_products), batch_size):
        batch = slice(start, start + batch_size)
        pairs = left.take(left_indices[batch], axis=0), right.take(
            right_indices[batch], axis=0
        )
        dot_products[batch] = np.vecdot(*pairs)
    return dot_products


def fit_centroids(
    vectors: np.ndarray, max_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit up to `max_clusters` centroids using spherical k-means with k-means++ initialization."""
    seeds = []
    min_distances = np.full(len(vectors), 2.0)
    while len(seeds) < max_clusters and min_distances.max() > 1e-6:
        seeds.append(
            vectors[rng.choice(len(vectors), p=min_distances / min_distances.sum())]
        )
        min_distances = np.clip(1 - vectors @ seeds[-1], 0, min_distances)
    centroids = np.array(seeds)
    for _ in range(_KMEANS_ITERATIONS):
        sums = (
            (vectors @ centroids.T).argmax(axis=1) == np.arange(len(centroids))[:, None]
        ) @ vectors
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids


def rng_for_key(key: pa.Scalar) -> np.random.Generator:
    """Return an RNG seeded only by the group key, so that task retries are deterministic."""
    return np.random.default_rng(key.as_py() % 2**64)
