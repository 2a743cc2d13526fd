"""Partition vectors into overlapping clusters (cells), each small enough for one task.

Each group of vectors starts as one cell. Oversized cells are split with hierarchical k-means, and
every vector is assigned to the few cells with the nearest centroids. Centroids are fitted on a
sample of about `SAMPLE_ROWS` vectors per cell, but all vectors are assigned. Cells that remain
oversized, such as large clusters of near-duplicates, are salted into parts.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from mailtrail.folders import release_materialized, materialize
from mailtrail.llm.arrays import to_list_array
from mailtrail.llm.spheres import fit_centroids, rng_for_key, normalize_rows
from mailtrail.operators.joins import lookup_join

SAMPLE_ROWS = 8192
MAX_BRANCHES = 256

_ROWS_PER_SALT = 8192


def assign_overlapping_cells(
    points: DataFrame,
    overlap: int,
    cell_rows: int,
    max_cosine: float,
    max_branches: int = MAX_BRANCHES,
) -> DataFrame:
    """Replicate each row of `points` (`id`, `group`, `vector`, ...) into up to `overlap` cells.

    Adds `cell`, `cells` (all the row's cells, nearest first), `parts` (the cell's part count) and
    the row's `part`. The target cell size is `cell_rows`, and a part holds at most about twice that.
    Centroids with cosine similarity of at least `max_cosine` are deduplicated so that cell
    boundaries don't split a cluster of near-duplicates.
    """
    root_cell = struct(lit(0.0).alias("distance"), col("group").alias("cell"))
    assigned = points.withColumn("places", array(root_cell))
    oversized_cells = _find_oversized_cells(assigned, 2 * cell_rows)
    max_size = oversized_cells.agg(F.max("size")).first()[0]
    num_levels = (
        math.ceil(math.log(max_size * overlap / cell_rows, max_branches))
        if max_size
        else 0
    )

    for level in range(num_levels):
        with_sizes = _join_cell_sizes(assigned, oversized_cells)
        # The first split replicates each row `overlap` times; later splits only reassign rows.
        child_rows = cell_rows if level else cell_rows / overlap
        num_children = least(ceil(col("size") / child_rows), lit(max_branches))
        rows_to_split = (
            with_sizes.filter("size IS NOT NULL")
            .withColumn("children", num_children)
            .drop("places")
        )
        current_assignment = array(struct("distance", "cell")).alias("places")
        unchanged_rows = with_sizes.filter("size IS NULL").select(
            *points.columns, current_assignment
        )
        reassigned = unchanged_rows.union(
            _split(rows_to_split, points.columns, overlap, max_cosine)
        )
        if level:
            nearest = F.slice(sort_array(flatten(collect_list("places"))), 1, overlap)
            reassigned = reassigned.groupBy(points.columns).agg(nearest.alias("places"))
        previous = assigned
        assigned = materialize(reassigned, "cells")
        release_materialized(previous, oversized_cells)
        oversized_cells = _find_oversized_cells(assigned, 2 * cell_rows)

    num_parts = coalesce(ceil(col("size") / (2 * cell_rows)), lit(1)).alias("parts")
    part = pmod(xxhash64("id", "cell"), num_parts).alias("part")
    cells = col("places.cell").alias("cells")
    return _join_cell_sizes(assigned, oversized_cells).select(
        *points.columns, "cell", cells, num_parts, part
    )


def _find_oversized_cells(assigned: DataFrame, max_rows: int) -> DataFrame:
    sizes = (
        assigned.select(inline("places")).groupBy("cell").agg(count("*").alias("size"))
    )
    return materialize(sizes.filter(col("size") > max_rows), "crowded")


def _join_cell_sizes(assigned: DataFrame, oversized_cells: DataFrame) -> DataFrame:
    return lookup_join(
        assigned.select("*", inline("places")), oversized_cells, ["cell"], "left"
    )


def _split(
    df: DataFrame, columns: list[str], overlap: int, max_cosine: float
) -> DataFrame:
    """Split cells, returning `columns` plus each row's `overlap` nearest children as `places`."""

    def fit_cell_centroids(key: tuple[pa.Scalar], sample: pa.Table) -> pa.Table:
        vectors = normalize_rows(sample.sort_by("id")["vector"]).astype(np.float32)
        centroids = fit_centroids(
            vectors, sample["children"][0].as_py(), rng_for_key(key[0])
        )
        is_distinct = ~np.tril(centroids @ centroids.T >= max_cosine, -1).any(axis=1)
        cell_metadata = sample.select(["cell", "size"]).slice(0, 1)
        return cell_metadata.append_column(
            "centres", [[centroids[is_distinct].tobytes()]]
        )

    def assign_to_centroids(rows: pa.Table, model: pa.Table) -> pa.Table:
        vectors = normalize_rows(rows["vector"])
        centroids = np.frombuffer(model["centres"][0].as_py(), np.float32)
        distances = (1 - vectors @ centroids.reshape(-1, vectors.shape[1]).T).round(9)
        child_idx = np.argsort(distances, axis=1, kind="stable")[:, :overlap]
        field_arrays = [
            np.take_along_axis(distances, child_idx, axis=1).ravel(),
            child_idx.ravel(),
        ]
        entries = pa.StructArray.from_arrays(field_arrays, ["distance", "child"])
        nearest = to_list_array(entries, np.full(len(rows), child_idx.shape[1]))
        return rows.select([*columns, "cell"]).append_column("nearest", nearest)

    nearest_placeholder = lit(None).cast("array<struct<distance: double, child: long>>")
    schema = df.select(*columns, "cell", nearest_placeholder.alias("nearest")).schema
    num_salts = ceil(col("size") / _ROWS_PER_SALT)
    sample = df.filter(pmod(xxhash64("cell", "id"), "size") < SAMPLE_ROWS)
    models = sample.groupBy("cell").applyInArrow(
        fit_cell_centroids, "cell long, size long, centres binary"
    )
    replicated_models = models.withColumn(
        "lane", explode(sequence(lit(0), num_salts - 1))
    )
    salted = df.withColumn("lane", pmod(xxhash64("id"), num_salts))
    cogrouped = salted.groupBy("cell", "lane").cogroup(
        replicated_models.groupBy("cell", "lane")
    )
    assignments = expr(
        "transform(nearest, x -> struct(x.distance, xxhash64(cell, x.child) AS cell))"
    )
    return cogrouped.applyInArrow(assign_to_centroids, schema).select(
        *columns, assignments.alias("places")
    )
