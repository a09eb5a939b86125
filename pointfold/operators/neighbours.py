"""Approximate nearest-neighbour search by cosine similarity, without an all-pairs comparison.

Pivots are a hash-based sample of the distinct directions. Each point is indexed in the cell of its
nearest pivot (Chierichetti et al. 2007) and probes that cell first. Those matches determine which other
cells are close enough to probe, and later probes only return better matches. When more cells are needed
than one set of pivots allows, cells are subdivided by their own pivots, so the cost per point grows only
logarithmically with the table size. Recall is estimated against an exact scan for a sample of the
points, and the search is widened until it meets the target. Widening keeps existing matches and probes
only new cells, so no comparison is repeated.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from pointfold.functions.kernels import EUCLIDEAN
from pointfold.functions.vectors import max_abs, hash_to_unit_interval
from pointfold.model import MAX_MODEL_VALUES, to_arrow_vectors
from pointfold.operators.layout import lookup_join, estimate_num_partitions
from pointfold.workspace import checkpoint

_MAX_CELL_SIZE = 2048
_RECALL_SAMPLE_SIZE = 256
_SIMILARITY_TOLERANCE = 1e-9
_SCORES_PER_BATCH = 1 << 18

# A cell's detour is a point's distance to that cell's pivot minus the distance to its nearest pivot. A cell is
# probed if its detour is below reach * distance to the current k-th neighbour. The full reach prunes no true match.
_FIRST_REACH, _FULL_REACH = 0.5, 2


def find_nearest_neighbours(
    points: DataFrame,
    key: str,
    count: int = 5,
    *,
    recall: float = 0.95,
    fanout: int = 16384,
    task_rows: int = 16384,
) -> DataFrame:
    """Return the ``count`` nearest other points per non-zero point, as ``(key, place, neighbor_id, similarity)``.

    ``key`` must be a unique integer column. ``fanout`` bounds the number of pivots that split one cell.
    Each task compares at most about ``task_rows`` query points with as many indexed points at a time.
    """
    non_zero = points.filter(max_abs(F.col("features")) > 0)
    normalised = checkpoint(
        non_zero.select(
            F.col(key).cast("bigint").alias("id"), _unit_vector().alias("unit")
        )
    )
    direction_counts = normalised.groupBy(
        _direction_key(), F.size("unit").alias("dim")
    ).count()
    # Points with the same direction are interchangeable as neighbours, so only the first few are indexed.
    indexed_count = F.sum(F.least("count", F.lit(count + 1)))
    sizes = direction_counts.agg(
        F.sum("count"), F.count("*"), indexed_count, F.max("dim")
    ).first()
    n, num_directions, num_indexed, dim = (size or 0 for size in sizes)
    num_cells = max(
        num_indexed
        / min(max(1.5 * math.sqrt(num_indexed), 16 * count), _MAX_CELL_SIZE),
        2,
    )
    fanout = min(fanout, MAX_MODEL_VALUES // (2 * (dim or 1)))
    num_levels = math.ceil(math.log(num_cells, fanout))
    rates = [
        num_cells ** (level / num_levels) / max(num_directions, 1)
        for level in range(1, num_levels + 1)
    ]

    # The width is the maximum number of cells probed per point. Its initial value suffices for clustered data.
    width = 2 * math.ceil(math.log(num_cells))
    reach = _FIRST_REACH
    placed = _assign_cells(normalised, rates, width, 2 * fanout, task_rows).withColumn(
        "searched", F.slice("cells", 1, 1)
    )
    index = _build_cell_index(placed, count + 1)
    queries = _with_no_threshold(placed.withColumn("cells", F.col("searched")))
    neighbours = checkpoint(
        _best(_matches(queries, index, count, task_rows, others_only=True), count)
    )

    def meets_recall_target() -> bool:
        return (
            neighbours.count() == n * min(count, n - 1)
            and _estimate_recall(normalised, neighbours, count) >= recall
        )

    while n > 1:
        probes = checkpoint(_next_probes(placed, neighbours, count, reach))
        new_matches = _matches(probes, index, count, task_rows, others_only=True)
        neighbours = checkpoint(
            _best(neighbours.drop("place").unionByName(new_matches), count)
        )
        if (width >= n and reach >= _FULL_REACH) or meets_recall_target():
            break
        width, reach = 2 * width, 1.5 * reach
        searched = probes.select("id", F.concat("searched", "cells").alias("searched"))
        placed = _assign_cells(normalised, rates, width, 2 * fanout, task_rows).join(
            searched, "id"
        )
    return neighbours.withColumnRenamed("id", key)


def _assign_cells(
    normalised: DataFrame,
    rates: list[float],
    width: int,
    max_pivots: int,
    task_rows: int,
) -> DataFrame:
    """Add each point's nearest ``cells`` and their ``detours``, refining them level by level.

    ``rates`` holds the fraction of directions sampled as pivots at each level.
    """
    sample_hash = hash_to_unit_interval(_direction_key())
    root_pivots = (
        _limit_duplicates(normalised.filter(sample_hash < rates[0]), 1)
        .orderBy(sample_hash)
        .take(max_pivots)
    )
    placed = normalised.withColumn(
        "nearest", _nearest_pivots([row.unit for row in root_pivots], width)
    )
    placed = checkpoint(placed.select("id", "unit", "nearest.*"))
    for rate in rates[1:]:
        pivots = _build_cell_index(placed.filter(sample_hash < rate), 1)
        nearest = _best(
            _matches(_with_no_threshold(placed), pivots, width, task_rows), width
        )
        ranked = F.sort_array(
            F.collect_list(
                F.struct(
                    "place",
                    "neighbor_id",
                    _distance_from_similarity().alias("distance"),
                )
            )
        )
        detours = F.transform(
            "ranked.distance",
            lambda distance: distance - F.col("ranked")[0]["distance"],
        )
        nearest = nearest.groupBy("id").agg(ranked.alias("ranked"))
        nearest = nearest.select(
            "id", F.col("ranked.neighbor_id").alias("cells"), detours.alias("detours")
        )
        placed = checkpoint(normalised.join(nearest, "id"))
    return placed


def _next_probes(
    placed: DataFrame, neighbours: DataFrame, count: int, reach: float
) -> DataFrame:
    """Return each point's unprobed ``cells`` within reach, and the similarity threshold ``bar`` for new matches."""
    kth = neighbours.filter(F.col("place") == count)
    bounds = kth.select(
        "id",
        F.col("similarity").alias("bar"),
        (reach * _distance_from_similarity()).alias("longest"),
    )
    with_bounds = placed.join(bounds, "id", "left").fillna(
        {"bar": -math.inf, "longest": math.inf}
    )
    nearby_cells = F.slice(
        "cells",
        1,
        F.size(F.filter("detours", lambda detour: detour < F.col("longest"))),
    )
    return with_bounds.select(
        "id",
        "unit",
        "bar",
        "searched",
        F.array_except(nearby_cells, "searched").alias("cells"),
    )


def _with_no_threshold(placed: DataFrame) -> DataFrame:
    return placed.withColumn("bar", F.lit(-math.inf))


def _distance_from_similarity() -> Column:
    """Convert cosine ``similarity`` to the Euclidean distance between unit vectors."""
    return F.sqrt(2 - 2 * F.col("similarity"))


def _build_cell_index(placed: DataFrame, max_copies: int) -> DataFrame:
    return checkpoint(
        _limit_duplicates(placed, max_copies).select(
            "id", "unit", F.col("cells")[0].alias("cell")
        )
    )


def _unit_vector() -> Column:
    @F.arrow_udf("array<double>")
    def unit_vector(vectors: pa.Array) -> pa.Array:
        matrix = EUCLIDEAN.load(vectors)
        matrix = matrix / np.abs(matrix).max(axis=0)
        return to_arrow_vectors((matrix / np.linalg.norm(matrix, axis=0)).T)

    return unit_vector("features")


def _direction_key() -> Column:
    """Hash the unit vector at single precision, so parallel vectors share a key despite rounding error."""
    return F.xxhash64(F.col("unit").cast("array<float>"))


def _limit_duplicates(normalised: DataFrame, count: int) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(_direction_key()).orderBy("id"))
    return (
        normalised.withColumn("copy", row_number)
        .filter(F.col("copy") <= count)
        .drop("copy")
    )


def _nearest_pivots(pivots: list[list[float]], width: int) -> Column:
    if not pivots:
        return F.struct(
            F.array(F.lit(0).cast("bigint")).alias("cells"),
            F.array(F.lit(0.0)).alias("detours"),
        )
    matrix = np.array(pivots).T

    @F.arrow_udf("struct<cells: array<bigint>, detours: array<double>>")
    def nearest_pivots(vectors: pa.Array) -> pa.Array:
        indices, similarities = _top_k_similar(
            EUCLIDEAN.load(vectors), matrix, width, np.full(len(vectors), -np.inf)
        )
        cells = pa.FixedSizeListArray.from_arrays(
            indices.ravel(), indices.shape[1]
        ).cast(pa.list_(pa.int64()))
        distances = np.sqrt(np.maximum(2 - 2 * similarities, 0))
        return pa.StructArray.from_arrays(
            [cells, to_arrow_vectors(distances - distances[:, :1])],
            ["cells", "detours"],
        )

    return nearest_pivots("unit")


def _matches(
    placed: DataFrame,
    homes: DataFrame,
    count: int,
    task_rows: int,
    others_only: bool = False,
) -> DataFrame:
    """Search the index ``homes`` for each point's top ``count`` matches above ``bar`` in each of its ``cells``."""

    def match_tile(tile: pa.Table) -> pa.Table:
        candidates = tile.filter(tile["resident"])
        queries = tile.filter(pc.invert(tile["resident"]))
        if not (len(candidates) and len(queries)):
            return pa.table(
                {
                    "id": tile["id"][:0],
                    "neighbor_id": tile["id"][:0],
                    "similarity": np.empty(0),
                }
            )
        vectors = [
            EUCLIDEAN.load(side["unit"].combine_chunks())
            for side in (queries, candidates)
        ]
        indices, similarities = _top_k_similar(
            *vectors, count + others_only, queries["bar"].to_numpy()
        )
        query_ids = queries["id"].to_numpy()
        neighbour_ids = candidates["id"].to_numpy()[indices]
        is_match = similarities > -np.inf
        if others_only:
            is_match &= neighbour_ids != query_ids[:, None]
        return pa.table(
            {
                "id": np.repeat(query_ids, is_match.sum(axis=1)),
                "neighbor_id": neighbour_ids[is_match],
                "similarity": np.clip(similarities[is_match], -1, 1),
            }
        )

    probes = placed.select(
        "id",
        "unit",
        "bar",
        F.explode("cells").alias("cell"),
        F.lit(False).alias("resident"),
    )
    cells = _group_by_cell(
        probes.unionByName(
            _with_no_threshold(homes).withColumn("resident", F.lit(True))
        ),
        task_rows,
    )
    return cells.applyInArrow(
        match_tile, "id bigint, neighbor_id bigint, similarity double"
    )


def _best(matches: DataFrame, count: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("id").orderBy(F.desc("similarity"), "neighbor_id")
    )
    ranked = matches.select("id", rank.alias("place"), "neighbor_id", "similarity")
    return ranked.filter(F.col("place") <= count)


def _group_by_cell(rows: DataFrame, task_rows: int) -> GroupedData:
    """Group by cell, salting skewed cells so that each query-candidate pair is in exactly one group."""
    is_indexed = F.col("resident")
    sides = {"host": is_indexed, "guest": ~is_indexed}
    salt_counts = rows.groupBy("cell").agg(
        *[
            F.greatest(F.ceil(F.count_if(on_side) / task_rows), F.lit(1)).alias(name)
            for name, on_side in sides.items()
        ]
    )
    salted = lookup_join(
        rows,
        checkpoint(salt_counts.filter(F.col("host") * F.col("guest") > 1)),
        ["cell"],
        "left",
    )
    for name, on_side in sides.items():
        num_salts = F.coalesce(name, F.lit(1))
        row_salt = F.array(F.pmod(F.xxhash64("id"), num_salts))
        all_salts = F.sequence(F.lit(0), num_salts - 1)
        salted = salted.withColumn(
            name, F.explode(F.when(on_side, row_salt).otherwise(all_salts))
        )
    return salted.repartition(estimate_num_partitions(rows), "cell", *sides).groupBy(
        "cell", *sides
    )


def _top_k_similar(
    queries: np.ndarray, residents: np.ndarray, count: int, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and similarities of each query's top ``count`` matches in ``residents``.

    Only similarities above the query's threshold are kept, in descending order and padded with -inf.
    """
    n = queries.shape[1]
    count = min(count, residents.shape[1])
    indices = np.zeros((n, count), np.int64)
    similarities = np.full((n, count), -np.inf)
    batch_size = math.ceil(_SCORES_PER_BATCH / residents.shape[1])
    buffer = np.empty((batch_size, residents.shape[1]))
    for start in range(0, n, batch_size):
        rows = np.arange(start, min(start + batch_size, n))
        scores = np.matmul(
            queries[:, start : start + batch_size].T, residents, out=buffer[: len(rows)]
        )
        for rank in range(count):
            batch_rows = np.arange(len(rows))
            top_indices = scores.argmax(axis=1)
            top_scores = scores[batch_rows, top_indices]
            scores[batch_rows, top_indices] = -np.inf
            if not (mask := top_scores > thresholds[rows]).all():
                rows = rows[mask]
                scores = scores[mask]
                top_indices = top_indices[mask]
                top_scores = top_scores[mask]
            indices[rows, rank], similarities[rows, rank] = top_indices, top_scores
    return indices, similarities


def _estimate_recall(normalised: DataFrame, neighbours: DataFrame, count: int) -> float:
    """Return the fraction of ``neighbours`` that are in the exact top ``count``, for a sample of points."""
    sample = F.broadcast(
        normalised.orderBy(F.xxhash64("id")).limit(_RECALL_SAMPLE_SIZE)
    )
    sample_rows = (
        neighbours.join(sample, "id")
        .groupBy("id", "unit")
        .agg(F.collect_list("similarity"))
        .collect()
    )
    vectors, thresholds = (
        np.array([row[column] for row in sample_rows]) for column in (1, 2)
    )
    thresholds += _SIMILARITY_TOLERANCE

    def count_closer_points(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        closer_counts = np.zeros(thresholds.shape, np.int64)
        for batch in batches:
            scores = vectors @ EUCLIDEAN.load(batch["unit"])
            rows, columns = np.nonzero(scores > thresholds.min(axis=1, keepdims=True))
            np.add.at(
                closer_counts, rows, scores[rows, columns, None] > thresholds[rows]
            )
        yield pa.record_batch(
            {"claim": np.arange(closer_counts.size), "better": closer_counts.ravel()}
        )

    partial_counts = normalised.select("unit").mapInArrow(
        count_closer_points, "claim bigint, better bigint"
    )
    # The count of closer points includes the query point itself.
    hits = partial_counts.groupBy("claim").agg(
        (F.sum("better") <= count).cast("int").alias("hit")
    )
    return hits.agg(F.avg("hit")).first()[0]
