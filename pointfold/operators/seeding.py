"""Initialisation strategies for cluster centres."""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointfold.functions.kernels import EUCLIDEAN
from pointfold.model import Model, to_arrow_vectors
from pointfold.operators.blocks import Block, PointBlocks

# One (min, max) pair per dimension.
BoundingBox = Sequence[tuple[float, float]]


class SeedPoint(NamedTuple):
    """A point selected as a centre. ``gap`` is its distance to the nearest previously selected centre."""

    key: int
    features: list[float]
    gap: float | None


def require_k(k: int) -> None:
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")


def uniform_in_box(bounds: BoundingBox, k: int, seed: int = 42) -> Model:
    """Sample ``k`` centres uniformly from a bounding box, or none if ``bounds`` is empty (no data).

    Centres may fall in regions with no points, in which case the fit ends with fewer than ``k`` clusters.
    """
    require_k(k)
    fractions = np.random.default_rng(seed).random((k, len(bounds)))
    return Model.of(_interpolate(*np.transpose(bounds), fractions) if bounds else [])


def along_diagonals(lo: np.ndarray, hi: np.ndarray, k: int) -> np.ndarray:
    """Return the midpoints of ``k`` equal segments from ``lo`` to ``hi`` for each bounding box (one per row)."""
    require_k(k)
    return _interpolate(lo[:, None], hi[:, None], (np.arange(k)[:, None] + 0.5) / k)


def ordered_pairs(model: Model) -> Model:
    """Concatenate every ordered pair of centres, to initialise a fit on points made of two positions."""
    first, second = np.divmod(np.arange(model.k**2), model.k)
    return Model.of(np.hstack([model.centres[first], model.centres[second]]))


def first_points(points: DataFrame, k: int, key: str) -> Model:
    """Return the first ``k`` points, ordered by ``key``, as initial centres."""
    require_k(k)
    return Model.of(
        [row.features for row in points.orderBy(key).select("features").take(k)]
    )


def farthest_first(points: DataFrame, k: int, key: str) -> list[SeedPoint]:
    """Select up to ``k`` seed points by farthest-first traversal (Gonzalez 1985).

    Starts at the point with the lowest ``key`` and repeatedly adds the point farthest from its nearest
    seed. Stops early once every point coincides with a seed.
    """
    require_k(k)
    seed_points = [
        SeedPoint(*row, None)
        for row in points.orderBy(key).select(key, "features").take(1)
    ]
    with PointBlocks.pack(points, carry=[key]) as blocks:
        while 0 < len(seed_points) < k:
            candidate = farthest_point(
                blocks, np.array([point.features for point in seed_points]), key
            )
            if candidate.gap == 0:
                break
            seed_points.append(candidate)
    return seed_points


def farthest_point(
    blocks: PointBlocks, centres: np.ndarray, key: str | None = None
) -> SeedPoint:
    """Return the point farthest from its nearest centre.

    Ties are broken by the lowest value of ``key``, which must be a passthrough column of ``blocks``.
    """

    def find_farthest_in_block(block: Block) -> pa.RecordBatch:
        points = block.matrix()
        distances = EUCLIDEAN.gaps(points, centres, EUCLIDEAN.rank(points, centres)[0])
        keys = block.rows[key].to_numpy() if key else np.zeros(len(distances), np.int64)
        tied_indices = np.flatnonzero(distances == distances.max())
        best_index = tied_indices[[keys[tied_indices].argmin()]]
        columns = [
            keys[best_index],
            to_arrow_vectors(points[:, best_index].T),
            distances[best_index],
        ]
        return pa.record_batch(columns, SeedPoint._fields)

    candidates = blocks.scan(
        find_farthest_in_block, "key bigint, features array<double>, gap double"
    )
    return SeedPoint(*candidates.orderBy(F.desc("gap"), "key", "features").first())


def kmeans_plus_plus(
    summary: Model, k: int, seed: int, taken: Sequence[np.ndarray] = ()
) -> Model:
    """Extend the existing centres in ``taken`` to ``k``, or until the weighted summary runs out of points.

    Uses greedy k-means++ (Arthur and Vassilvitskii 2007): each new centre is the best of a few
    candidates, sampled in proportion to weight times squared distance to the nearest centre.
    """
    require_k(k)

    def compute_sq_distances(centres: np.ndarray) -> np.ndarray:
        return np.square(EUCLIDEAN.table(summary.centres.T, centres))

    rng = np.random.default_rng(seed)
    selected = list(taken)
    if not selected:
        selected.append(
            rng.choice(summary.centres, p=summary.counts / summary.counts.sum())
        )
    min_sq_distances = compute_sq_distances(np.array(selected)).min(axis=0)
    while (
        len(selected) < k and 0 < (cost := min_sq_distances @ summary.counts) < np.inf
    ):
        candidates = rng.choice(
            summary.centres,
            2 + int(math.log(k)),
            p=min_sq_distances * summary.counts / cost,
        )
        candidate_sq_distances = np.minimum(
            min_sq_distances, compute_sq_distances(candidates)
        )
        best_index = (
            (candidate_sq_distances @ summary.counts).astype(np.float32).argmin()
        )
        selected.append(candidates[best_index])
        min_sq_distances = candidate_sq_distances[best_index]
    return Model.of(selected)


def _interpolate(lo: np.ndarray, hi: np.ndarray, fractions: np.ndarray) -> np.ndarray:
    return np.clip(lo + (hi - lo) * fractions, lo, hi)
