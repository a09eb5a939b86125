"""Skew-tolerant similarity join within the cells of a vector index.

The query vectors that probe a cell (``visitors``) are compared with those indexed in it (``residents``).
Each cell is partitioned into tiles of bounded size. Vectors are first shuffled as int8 *sketches*, and full
vectors are joined in only for candidates that pass the sketch prefilter. A tile returns one row per linked
vector, with a link count and a spanning edge, so pairs are never materialized. Vectors in the same *ball*
(a tight cluster) are known to be linked and are not compared, which keeps the cost linear for large groups
of near-duplicates.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointfold.llm.batches import to_byte_buffer
from pointfold.llm.multi_index import probe_mask
from pointfold.operators.layout import lookup_join
from pointfold.workspace import materialize

_TILE_RESIDENTS, _TILE_VISITORS = 1024, 2048
_TILE_KEY = ("dim", "cell", "resident_part", "visitor_part")


def normalize_rows(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize vectors of equal dimension. Prescaling by a power of two avoids overflow at no precision loss."""
    matrix = _to_matrix(vectors).astype(np.float64)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def quantize_rows(rows: np.ndarray) -> np.ndarray:
    """Quantize each row to int8, scaling its maximum absolute value to 127."""
    return np.rint(127 * rows / np.abs(rows).max(axis=1, keepdims=True)).astype(np.int8)


def link_similar_vectors(
    assignments: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Link similar vectors and return ``(node, n_links, root)`` rows.

    Summing ``n_links`` per node gives its link count, and the ``(node, root)`` edges connect linked nodes.
    ``assignments`` is ``(node, copies, sketch, cells, ball)``, with the primary cell first in ``cells``, and
    ``vectors`` is ``(node, vector)``. A link to a node is weighted by that node's ``copies``.
    """

    def prefilter(tile: pa.Table) -> pa.Table:
        return tile.drop_columns("sketch").filter(_may_link(tile, threshold))

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, threshold)

    tiles = _build_tiles(assignments)
    candidates = materialize(
        tiles.groupBy(*_TILE_KEY).applyInArrow(prefilter, tiles.drop("sketch").schema)
    )
    candidate_tiles = candidates.join(vectors, "node").groupBy(*_TILE_KEY)
    verified_links = candidate_tiles.applyInArrow(
        compare, "node bigint, n_links bigint, root bigint"
    )
    members = assignments.filter(F.col("ball").isNotNull())
    ball_stats = members.groupBy("ball").agg(
        F.sum("copies").alias("total"), F.min("node").alias("root")
    )
    implied_links = lookup_join(members, ball_stats, ["ball"]).select(
        "node", F.col("total") - F.col("copies"), "root"
    )
    return verified_links.union(implied_links)


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _parts(probes: DataFrame) -> DataFrame:
    """Return each cell's largest ball (``main``) and each side's partition counts ``inside`` and ``outside`` it."""
    sides = {"residents": _TILE_RESIDENTS, "visitors": _TILE_VISITORS}
    ball_counts = probes.groupBy("dim", "cell", "ball").agg(
        F.count_if("at_home").alias("residents"), F.count("*").alias("visitors")
    )
    largest_ball = F.max(
        F.when(F.col("ball").isNotNull(), F.struct(*sides, "ball"))
    ).alias("fullest")
    cell_counts = ball_counts.groupBy("dim", "cell").agg(
        largest_ball, *[F.sum(side).alias(side) for side in sides]
    )

    def count_parts(side: str, rows: int) -> Column:
        n_inside = F.zeroifnull(F.col("fullest")[side])
        counts = (
            F.ceil(n_inside / rows).alias("inside"),
            F.ceil((F.col(side) - n_inside) / rows).alias("outside"),
        )
        return F.struct(*counts).alias(side)

    nonempty = cell_counts.filter("residents > 0")
    return nonempty.select(
        "dim",
        "cell",
        F.col("fullest.ball").alias("main"),
        *map(count_parts, sides, sides.values())
    )


def _build_tiles(assignments: DataFrame) -> DataFrame:
    """Pair each cell's indexed partitions with its query partitions, unless both are in the main ball.

    Every vector also probes its own primary cell. Query-side rows keep only their primary cell in ``cells``.
    """
    probes = assignments.select(
        "*", F.length("sketch").alias("dim"), F.explode("cells").alias("cell")
    )
    probes = probes.withColumn("at_home", F.col("cell") == F.col("cells")[0])
    probes = lookup_join(probes, materialize(_parts(probes)), ["dim", "cell"])
    in_main_ball = F.col("ball") == F.col("main")
    salt = F.xxhash64("node")

    def assign_part(side: Column) -> Column:
        return F.when(in_main_ball, -1 - F.pmod(salt, side["inside"])).otherwise(
            F.pmod(salt, side["outside"])
        )

    def get_target_parts(side: Column) -> Column:
        first_part = F.when(in_main_ball, 0).otherwise(-side["inside"])
        return F.array_remove(F.sequence(first_part, side["outside"]), side["outside"])

    def build_tile(
        indexed_part: Column, query_part: Column, is_indexed: bool
    ) -> Column:
        fields = (indexed_part.alias("resident_part"), query_part.alias("visitor_part"))
        return F.struct(*fields, F.lit(is_indexed).alias("resides"))

    indexed_side = F.col("residents")
    query_side = F.col("visitors")
    query_tiles = F.transform(
        get_target_parts(indexed_side),
        lambda i: build_tile(i, assign_part(query_side), False),
    )
    indexed_tiles = F.transform(
        get_target_parts(query_side),
        lambda i: build_tile(assign_part(indexed_side), i, True),
    )
    tile_cols = F.inline(
        F.when(F.col("at_home"), F.concat(query_tiles, indexed_tiles)).otherwise(
            query_tiles
        )
    )
    tiles = probes.select("dim", "cell", *assignments.columns, tile_cols)
    return tiles.withColumn(
        "cells",
        F.when(F.col("resides"), F.col("cells")).otherwise(F.slice("cells", 1, 1)),
    )


def _may_link(tile: pa.Table, threshold: float) -> np.ndarray:
    """Return a mask of rows that may link to the other side of the tile, with no false negatives.

    Quantization changes each value by at most 0.5, which bounds the angle between a vector and its sketch.
    """
    is_indexed, nodes, balls = (
        tile[name].to_numpy() for name in ("resides", "node", "ball")
    )
    rows = (
        to_byte_buffer(tile["sketch"].combine_chunks())[0]
        .view(np.int8)
        .reshape(len(tile), -1)
        .astype(np.float64)
    )
    norms = np.linalg.norm(rows, axis=1, keepdims=True)
    rows /= norms
    max_error = math.asin(min(math.sqrt(rows.shape[1]) / 2 / norms.min(), 1))
    is_similar = rows[~is_indexed] @ rows[is_indexed].T >= math.cos(
        min(math.acos(threshold) + 2 * max_error, math.pi)
    )
    is_similar &= (nodes[~is_indexed, None] != nodes[is_indexed]) & (
        balls[~is_indexed, None] != balls[is_indexed]
    )
    is_candidate = np.empty(len(tile), bool)
    is_candidate[~is_indexed], is_candidate[is_indexed] = is_similar.any(
        axis=1
    ), is_similar.any(axis=0)
    return is_candidate


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    tile = tile.sort_by("resides")
    n_queries = np.count_nonzero(~tile["resides"].to_numpy())
    queries = tile[:n_queries]
    indexed = tile[n_queries:]
    # A null ball id becomes NaN, so vectors without a ball never compare as sharing one.
    nodes, copies, balls = (
        tile[name].to_numpy() for name in ("node", "copies", "ball")
    )
    left = right = np.zeros(0, np.int64)
    if len(queries) and len(indexed):
        is_similar = (
            normalize_rows(queries["vector"]) @ normalize_rows(indexed["vector"]).T
            >= threshold
        )
        is_similar &= balls[:n_queries, None] != balls[n_queries:]
        # Vectors that probe each other's cells are paired twice; keep the pair whose query has the smaller id.
        is_mutual = probe_mask(
            _to_matrix(indexed["cells"]), _to_matrix(queries["cells"])[:, 0]
        ).T
        left, right = np.nonzero(
            is_similar & ((nodes[:n_queries, None] < nodes[n_queries:]) | ~is_mutual)
        )
        right += n_queries
    n_links = np.bincount(left, copies[right], len(nodes)) + np.bincount(
        right, copies[left], len(nodes)
    )
    unique_nodes, inverse = np.unique(nodes, return_inverse=True)
    roots = unique_nodes[
        _find_roots(inverse[left], inverse[right], len(unique_nodes))[inverse]
    ]
    return pa.table(
        {"node": nodes, "n_links": n_links.astype(np.int64), "root": roots}
    ).filter(n_links > 0)


def _find_roots(left: np.ndarray, right: np.ndarray, count: int) -> np.ndarray:
    """Label ``count`` nodes with the smallest index in their connected component, given edges ``(left, right)``."""
    roots = np.arange(count)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots
