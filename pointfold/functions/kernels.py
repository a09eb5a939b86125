"""Nearest-centre search on a batch of points, for workloads too large to inline as a Column expression.

Points are stored one per *column*, so that each coordinate is a contiguous array. Centres are passed one
per row, as in a ``Model``.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa

# Radius of the sphere on which great-circle distances are measured.
EARTH_RADIUS_METRES = 6372797.560856

# Point-centre score matrices are computed in tiles of this many cells, so they fit in the CPU cache.
_TILE_CELLS = 1 << 16

_MANY_CENTRES_THRESHOLD = 64
_GROUPING_ITERATIONS = 4
_PRUNED_CENTRES, _PRUNED_DIMENSIONS = 512, 4

# A conservative bound on relative rounding error, and a distance cap whose square does not overflow.
_ROUNDING, _OVERFLOW = 1e-12, 1e150


class Kernel:
    """Brute-force nearest-centre search.

    A point's *margin* is the total distance its assigned centre and any other centre can move before its
    assignment could change. Without the triangle inequality there is no such bound, so margins are 0.
    """

    dense = True

    def __init__(self, distance: Callable, triangle: bool = False):
        self.distance = distance
        self.triangle = triangle

    def load(self, vectors: pa.Array) -> np.ndarray:
        """Convert a non-empty Arrow column of equal-length vectors to a matrix with one point per column."""
        values = vectors.flatten().to_numpy(zero_copy_only=False)
        return np.ascontiguousarray(values.reshape(len(vectors), -1).T, dtype=float)

    def table(self, points: np.ndarray, centres: np.ndarray) -> np.ndarray:
        """Return the pairwise distance matrix, with one row per centre and NaN where undefined."""
        with np.errstate(all="ignore"):
            return self.distance(points[:, None, :], centres.T[:, :, None])

    def gaps(
        self, points: np.ndarray, centres: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Return the distance from each point to its assigned centre."""
        with np.errstate(all="ignore"):
            return self.distance(points, centres.T.take(labels, axis=1))

    def rank(
        self, points: np.ndarray, centres: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest centre (lowest index on ties, undefined distances last) and margin."""
        labels, first, second = find_two_smallest(
            lambda tile: np.fmin(self.table(points[:, tile], centres), np.inf),
            points.shape[1],
            len(centres),
        )
        if not self.triangle:
            return labels, np.zeros_like(first)
        return labels, np.maximum(
            np.minimum(second, _OVERFLOW) * (1 - _ROUNDING) - first, 0
        )

    def nearest(self, points: np.ndarray, centres: np.ndarray) -> np.ndarray:
        """Return the same labels as ``rank``, for callers that do not need margins."""
        return self.rank(points, centres)[0]

    def movement(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Return the distance each centre moved, in the same units as the margins."""
        return (
            self.distance(before.T, after.T)
            if self.triangle
            else np.full(len(before), np.inf)
        )

    def sums(
        self, points: np.ndarray, labels: np.ndarray, weights: np.ndarray, k: int
    ) -> np.ndarray:
        """Return the weighted sum of each cluster's points, one row per cluster."""
        # Summing offsets from one cluster member keeps rounding error well below the convergence tolerance.
        origin_indices = np.zeros(k, np.intp)
        origin_indices[labels] = np.arange(len(labels))
        origins = points[:, origin_indices]
        offsets = (points - origins.take(labels, axis=1)) * weights
        sums = np.array([np.bincount(labels, offset, k) for offset in offsets])
        return (sums + origins * np.bincount(labels, weights, k)).T


class EmbeddedKernel(Kernel):
    """Kernel for metrics that rank like Euclidean distance after applying ``embed``.

    A matrix product assigns nearly all points. Assignments that are ambiguous due to rounding error
    fall back to brute force, so the labels match those of a brute-force search.
    """

    def __init__(self, distance: Callable, embed: Callable | None = None):
        super().__init__(distance, triangle=embed is None)
        self.embed = embed or np.asarray

    def rank(
        self, points: np.ndarray, centres: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        k, dim = centres.shape
        estimate = (
            _estimate_nearest_pruned
            if k >= _PRUNED_CENTRES and dim <= _PRUNED_DIMENSIONS
            else _estimate_nearest
        )
        with np.errstate(all="ignore"):
            labels, first, second = estimate(self.embed(points), self.embed(centres.T))
            margins = np.fmax(second - first, 0)
        ambiguous = np.flatnonzero(margins == 0)
        if len(ambiguous):
            labels[ambiguous], margins[ambiguous] = super().rank(
                points[:, ambiguous], centres
            )
        return labels, margins

    def nearest(self, points: np.ndarray, centres: np.ndarray) -> np.ndarray:
        if len(centres) >= _MANY_CENTRES_THRESHOLD:
            return super().nearest(points, centres)
        with np.errstate(all="ignore"):
            labels, ambiguous = _estimate_nearest_small_k(
                self.embed(points), self.embed(centres.T)
            )
        if len(ambiguous):
            labels[ambiguous] = super().rank(points[:, ambiguous], centres)[0]
        return labels

    def movement(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        with np.errstate(all="ignore"):
            return np.linalg.norm(self.embed(before.T) - self.embed(after.T), axis=0)


class QuantizedKernel(EmbeddedKernel):
    """Approximate Euclidean search that picks a centre within ``1 + excess`` times the nearest distance.

    The centres are clustered into groups, and a point is compared only with its nearest group and
    those that could contain a significantly closer centre. Vectors are first quantized to a fine grid on
    which products are exact, so equal points get equal labels. The few points whose combined quantization
    and pruning error could exceed ``excess`` fall back to exact search.
    """

    # Maximum radii in grid steps from the mean of the centres. These keep scores below 2**53.
    _CENTRE_REACH, _POINT_REACH = 2e7, 6e7

    def __init__(self, excess: float):
        super().__init__(_euclidean)
        self.excess = excess

    def rank(
        self, points: np.ndarray, centres: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        origin = centres.mean(axis=0)
        step = (
            np.linalg.norm(centres - origin, axis=1).max() / self._CENTRE_REACH or 1.0
        )
        approx_factor = 1 + 0.9 * self.excess
        error = step * math.sqrt(len(origin))

        def quantize(vectors: np.ndarray) -> np.ndarray:
            offsets = np.subtract(vectors, origin, order="C")
            return np.rint(np.divide(offsets, step, out=offsets), out=offsets)

        with np.errstate(all="ignore"):
            labels, grid_dists = _search_groups(
                quantize(points.T), quantize(centres), approx_factor
            )
            within_bound = grid_dists * step + error <= (1 + self.excess) * (
                grid_dists * step / approx_factor - error
            )
            within_bound &= grid_dists <= self._POINT_REACH - self._CENTRE_REACH
        if not within_bound.all():
            labels[~within_bound] = super().rank(points[:, ~within_bound], centres)[0]
        return labels, np.zeros(len(labels))

    def nearest(self, points: np.ndarray, centres: np.ndarray) -> np.ndarray:
        return self.rank(points, centres)[0]


def tile_slices(n: int, k: int) -> list[slice]:
    """Split ``n`` points into slices whose scores against ``k`` vectors fill one tile."""
    step = max(8, _TILE_CELLS // k)
    return [slice(start, min(start + step, n)) for start in range(0, n, step)]


def find_two_smallest(
    score_tile: Callable, n: int, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the argmin (lowest index on ties), smallest and second smallest of each point's ``k`` scores.

    ``score_tile(tile)`` returns one row per centre. Either memory order works: numpy is fastest when the
    longer axis is contiguous.
    """
    labels = np.empty(n, np.intp)
    first = np.empty(n)
    second = np.empty(n)
    reversed_indices = np.arange(k, dtype=np.min_scalar_type(k))[::-1, None]
    for tile in tile_slices(n, k):
        scores = score_tile(tile)
        columns = np.arange(scores.shape[1])
        if scores.flags.f_contiguous:
            labels[tile] = scores.argmin(axis=0)
            first[tile] = scores[labels[tile], columns]
        else:
            first[tile] = scores.min(axis=0)
            labels[tile] = (
                k - 1 - ((scores == first[tile]) * reversed_indices).max(axis=0)
            )
        scores[labels[tile], columns] = np.inf
        second[tile] = scores.min(axis=0)
    return labels, first, second


def _nearest_rows(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row vector's nearest centre, and the squared distance minus the vector's squared norm."""
    labels = np.empty(len(points), np.intp)
    min_scores = np.empty(len(points))
    coefficients = -2 * centres.T
    sq_norms = np.square(centres).sum(axis=1)
    for tile in tile_slices(len(points), len(centres)):
        scores = points[tile] @ coefficients
        scores += sq_norms
        labels[tile] = scores.argmin(axis=1)
        min_scores[tile] = scores[np.arange(len(scores)), labels[tile]]
    return labels, min_scores


def _search_groups(
    points: np.ndarray, centres: np.ndarray, approx_factor: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return labels and distances within ``approx_factor`` times the nearest, for integer-valued row vectors.

    Each other group's centres are projected onto the line from the point's own group centroid to that group's
    centroid. The gap from the point's projection to the smallest of these is a lower bound on its distance to them.
    """
    centroids = centres[:: 2 * math.isqrt(len(centres))]
    for _ in range(_GROUPING_ITERATIONS):
        _, groups = np.unique(_nearest_rows(centres, centroids)[0], return_inverse=True)
        members = [np.flatnonzero(groups == group) for group in range(groups.max() + 1)]
        centroids = np.rint([centres[indices].mean(axis=0) for indices in members])
    labels = np.zeros(len(points), np.intp)
    best_scores = np.full(len(points), np.inf)

    def search_group(group: int, rows: np.ndarray) -> None:
        local_labels, scores = _nearest_rows(points[rows], centres[members[group]])
        improved = scores < best_scores[rows]
        labels[rows[improved]], best_scores[rows[improved]] = (
            members[group][local_labels[improved]],
            scores[improved],
        )

    nearest_groups = _nearest_rows(points, centroids)[0]
    dots = centroids @ points.T
    for group in range(len(members)):
        search_group(group, np.flatnonzero(nearest_groups == group))
    sq_norms = np.einsum("ij,ij->i", points, points)
    search_radius = np.sqrt(best_scores + sq_norms) / approx_factor
    dots -= dots[nearest_groups, np.arange(len(points))]
    for group, indices in enumerate(members):
        directions = centroids[group] - centroids
        min_projections = (centres[indices] @ directions.T).min(axis=0)
        lengths = np.linalg.norm(directions, axis=1)
        within_radius = (
            min_projections[nearest_groups] - dots[group]
            <= search_radius * lengths[nearest_groups]
        )
        search_group(group, np.flatnonzero(within_radius & (nearest_groups != group)))
    return labels, np.sqrt(best_scores + sq_norms)


def _estimate_nearest(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return estimated labels, an upper bound on the distance to those centres and a lower bound for all others."""
    (dim, n), k = points.shape, centres.shape[1]
    # Append a constant coordinate of 1 so that one matrix product also adds the centres' squared norms.
    augmented = np.ones((dim + 1, n))
    points, centres = (
        np.subtract(points, centres[:, :1], out=augmented[:-1]),
        centres - centres[:, :1],
    )
    point_sq_norms, centre_sq_norms = (
        np.einsum("ij,ij->j", vectors, vectors) for vectors in (points, centres)
    )
    coeffs = np.vstack([-2 * centres, centre_sq_norms])

    def score_tile(tile: slice) -> np.ndarray:
        return (
            (augmented[:, tile].T @ coeffs).T
            if k >= _MANY_CENTRES_THRESHOLD
            else coeffs.T @ augmented[:, tile]
        )

    labels, first, second = find_two_smallest(score_tile, n, k)
    error_bound = _ROUNDING * (point_sq_norms + centre_sq_norms.max())
    return (
        labels,
        np.sqrt(first + point_sq_norms + error_bound),
        np.sqrt(second + point_sq_norms - error_bound),
    )


def _estimate_nearest_small_k(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return estimated labels and the indices of points left ambiguous by rounding. Requires k < 256."""
    (dim, n), k = points.shape, centres.shape[1]
    origin = centres[:, :1]
    centres = centres - centres[:, :1]
    sq_norms = np.einsum("ij,ij->j", centres, centres)
    coeffs = np.column_stack([-2 * centres.T, sq_norms])
    indices = np.arange(k, dtype=np.uint8)[:, None]
    labels = np.empty(n, np.intp)
    n_candidates = np.empty(n, np.uint8)
    for tile in tile_slices(n, k):
        augmented = np.ones((dim + 1, tile.stop - tile.start))
        offsets = np.subtract(points[:, tile], origin, out=augmented[:-1])
        scores = coeffs @ augmented
        error_bound = (
            2 * _ROUNDING * (np.einsum("ij,ij->j", offsets, offsets) + sq_norms.max())
        )
        candidates = (scores <= scores.min(axis=0) + error_bound).view(np.uint8)
        n_candidates[tile], labels[tile] = candidates.sum(axis=0, dtype=np.uint8), (
            candidates * indices
        ).max(axis=0)
    return labels, np.flatnonzero(n_candidates != 1)


def _estimate_nearest_pruned(
    points: np.ndarray, centres: np.ndarray, halvings: int = 64
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run ``_estimate_nearest`` with pruning, for many centres in few dimensions.

    The points' bounding box is recursively bisected, and each half keeps only the centres that could be
    the nearest for some position in it (based on Kanungo et al. 2002).
    """
    n = points.shape[1]
    lo = points.min(axis=1)
    hi = points.max(axis=1)
    midpoint = (lo + hi) / 2
    radius = np.linalg.norm(hi - lo) / 2
    dists = np.linalg.norm(centres - midpoint[:, None], axis=0)
    pruned = dists > dists.min() + 2 * radius
    candidates = np.flatnonzero(~pruned)
    centres = centres.take(candidates, axis=1)
    axis = (hi - lo).argmax()
    should_split = (
        n * (len(candidates) - _MANY_CENTRES_THRESHOLD // 2) > 2 * _TILE_CELLS
    )
    if should_split and halvings and lo[axis] < midpoint[axis] < hi[axis]:
        labels = np.empty(n, np.intp)
        first = np.empty(n)
        second = np.empty(n)
        in_lower_half = points[axis] < midpoint[axis]
        for indices in (np.flatnonzero(in_lower_half), np.flatnonzero(~in_lower_half)):
            subset = points.take(indices, axis=1)
            labels[indices], first[indices], second[indices] = _estimate_nearest_pruned(
                subset, centres, halvings - 1
            )
    else:
        labels, first, second = _estimate_nearest(points, centres)
    pruned_lower_bound = (
        dists[pruned].min(initial=np.inf)
        - radius
        - _ROUNDING * (np.abs(midpoint).max() + dists.min())
    )
    return candidates[labels], first, np.minimum(second, pruned_lower_bound)


def _dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return sum(p * q for p, q in zip(a, b, strict=True))


def _euclidean(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(sum(np.square(p - q) for p, q in zip(a, b, strict=True)))


def _manhattan(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return sum(np.abs(p - q) for p, q in zip(a, b, strict=True))


def _cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    norms = np.sqrt(_dot(a, a) * _dot(b, b))
    return np.maximum(1 - _dot(a, b) / np.where(norms == 0, np.inf, norms), 0)


def _tanimoto(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    dot_product = _dot(a, b)
    return 1 - dot_product / (_dot(a, a) + _dot(b, b) - dot_product)


def _to_unit_sphere(positions: np.ndarray) -> np.ndarray:
    lon, lat = np.radians(positions[:2])
    cos_lat = np.cos(lat)
    return np.array([cos_lat * np.cos(lon), cos_lat * np.sin(lon), np.sin(lat)])


def _great_circle(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    chord = _euclidean(_to_unit_sphere(a), _to_unit_sphere(b))
    return 2 * EARTH_RADIUS_METRES * np.arcsin(np.minimum(chord / 2, 1))


EUCLIDEAN = EmbeddedKernel(_euclidean)
COSINE = EmbeddedKernel(
    _cosine, lambda vectors: vectors / np.linalg.norm(vectors, axis=0)
)
GREAT_CIRCLE = EmbeddedKernel(_great_circle, _to_unit_sphere)
GREAT_CIRCLE_LAT_FIRST = EmbeddedKernel(
    lambda a, b: _great_circle(a[1::-1], b[1::-1]),
    lambda positions: _to_unit_sphere(positions[1::-1]),
)
MANHATTAN = Kernel(_manhattan, triangle=True)
TANIMOTO = Kernel(_tanimoto)
ZERO = Kernel(lambda a, b: np.zeros(np.broadcast(a[0], b[0]).shape))
