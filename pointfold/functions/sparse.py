"""Sparse vectors as unordered ``array<struct<idx: int, val: double>>``; entries with the same ``idx`` are summed.

Cost scales with the number of stored entries, not with the dimension.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from pointfold.functions.distances import Metric
from pointfold.functions.kernels import EUCLIDEAN, Kernel, find_two_smallest
from pointfold.functions.vectors import well_formed


def is_valid_sparse(entries: Column, dim: int) -> Column:
    """Return true if every entry has an ``idx`` from 0 to ``dim - 1`` and a finite ``val``."""
    idx = entries["idx"]
    # A null idx makes array_contains return null, so its negation is not true either.
    in_range = (
        ~F.array_contains(idx, dim) & (F.array_min(idx) >= 0) & (F.array_max(idx) < dim)
    )
    return F.coalesce((F.size(idx) == 0) | in_range, F.lit(False)) & well_formed(
        entries["val"]
    )


def to_sparse(vector: Column) -> Column:
    """Convert a dense vector to sparse entries, dropping zeros."""
    entries = F.transform(
        vector, lambda val, idx: F.struct(idx.alias("idx"), val.alias("val"))
    )
    return F.filter(entries, lambda entry: ~entry["val"].eqNullSafe(0))


def sparse_euclidean(a: Column, b: Column, dim: int) -> Column:
    """Return the Euclidean distance between two sparse vectors, or null if either is malformed."""
    kernel = SparseKernel(dim)

    @F.arrow_udf("double")
    def sparse_distance(left: pa.Array, right: pa.Array) -> pa.Array:
        (_, *left_entries), (_, row, idx, val) = kernel.entries(left), kernel.entries(
            right
        )
        diff_entries = map(
            np.concatenate, zip(left_entries, (row, idx, -val), strict=True)
        )
        sq_dists = kernel.merged(SparsePoints(len(left), *diff_entries)).squared_norms()
        return pa.array(np.sqrt(sq_dists), mask=_null_mask(left) | _null_mask(right))

    return sparse_distance(
        *[F.when(is_valid_sparse(vector, dim), vector) for vector in (a, b)]
    )


def sparse_euclidean_to(entries: Column, centre: np.ndarray) -> Column:
    """Return the Euclidean distance from a sparse vector to a dense centre, or null if the vector is malformed."""
    kernel = SparseKernel(len(centre))

    @F.arrow_udf("double")
    def distance_to_centre(vectors: pa.Array) -> pa.Array:
        return pa.array(
            kernel.table(kernel.load(vectors), centre[None])[0],
            mask=_null_mask(vectors),
        )

    return distance_to_centre(F.when(is_valid_sparse(entries, len(centre)), entries))


def sparse_metric(dim: int) -> Metric:
    """Return a Euclidean metric for fitting and labelling sparse points of dimension ``dim``; centres stay dense."""

    def distance(point: Column, centre: Column) -> Column:
        return sparse_euclidean(point, to_sparse(centre), dim)

    def is_valid_point(point: Column, model_dim: int) -> Column:
        if model_dim != dim:
            raise ValueError(
                f"the model has dimension {model_dim}, the points have {dim}"
            )
        return is_valid_sparse(point, dim)

    return Metric(distance, SparseKernel(dim), accepts=is_valid_point)


def _null_mask(vectors: pa.Array) -> np.ndarray:
    return vectors.is_null().to_numpy(zero_copy_only=False)


class SparsePoints(NamedTuple):
    """A batch of ``n`` sparse vectors in coordinate (COO) format."""

    n: int
    row: np.ndarray
    idx: np.ndarray
    val: np.ndarray

    def squared_norms(self) -> np.ndarray:
        return np.bincount(self.row, np.square(self.val), self.n)

    def of_row(self, row_index: int) -> slice:
        """Return the slice of entries for one vector. The entries must already be merged."""
        return slice(*np.searchsorted(self.row, [row_index, row_index + 1]))


class SparseKernel(Kernel):
    """Euclidean nearest-centre search for sparse points and dense centres."""

    dense = False

    def __init__(self, dim: int):
        super().__init__(EUCLIDEAN.distance)
        self.dim = dim

    def load(self, vectors: pa.Array) -> SparsePoints:
        return self.merged(self.entries(vectors))

    def entries(self, vectors: pa.Array) -> SparsePoints:
        """Return the raw, unmerged entries. A null vector has no entries."""
        flat = vectors.flatten()
        lengths = vectors.value_lengths().fill_null(0).to_numpy()
        rows = np.repeat(np.arange(len(vectors)), lengths)
        return SparsePoints(
            len(vectors),
            rows,
            flat.field("idx").to_numpy(),
            flat.field("val").to_numpy(),
        )

    def merged(self, points: SparsePoints) -> SparsePoints:
        """Sum duplicate entries and sort by row and index."""
        flat_indices, inverse = np.unique(
            points.row * self.dim + points.idx, return_inverse=True
        )
        row, idx = np.divmod(flat_indices, self.dim)
        return SparsePoints(
            points.n, row, idx, np.bincount(inverse, points.val, len(flat_indices))
        )

    def table(self, points: SparsePoints, centres: np.ndarray) -> np.ndarray:
        return np.array(
            [
                self.gaps(points, centre[None], np.zeros(points.n, np.intp))
                for centre in centres
            ]
        )

    def gaps(
        self, points: SparsePoints, centres: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Return the distance from each point to its assigned centre.

        A vector's implicit zeros contribute the centre's squared norm minus its squares at the stored indices.
        Where that subtraction risks catastrophic cancellation, the terms are summed directly instead.
        """
        (n, row, idx, val), squares = points, np.square(centres)
        sq_norms = squares.sum(axis=1)[labels]
        implicit_sums = sq_norms - np.bincount(row, squares[labels[row], idx], n)
        for i in np.flatnonzero(~(implicit_sums >= 1e-4 * sq_norms)):
            implicit_sums[i] = np.delete(
                squares[labels[i]], idx[points.of_row(i)]
            ).sum()
        return np.sqrt(
            np.bincount(row, np.square(val - centres[labels[row], idx]), n)
            + implicit_sums
        )

    def rank(
        self, points: SparsePoints, centres: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return labels and margins from dot products, using dense distances for points left ambiguous by rounding."""
        n, row, idx, val = points
        point_sq_norms = points.squared_norms()
        centre_sq_norms = np.square(centres).sum(axis=1)

        def score_tile(tile: slice) -> np.ndarray:
            entry_slice = slice(*np.searchsorted(row, [tile.start, tile.stop]))
            local_rows = row[entry_slice] - tile.start
            width = tile.stop - tile.start
            dots = [
                np.bincount(
                    local_rows, centre[idx[entry_slice]] * val[entry_slice], width
                )
                for centre in centres
            ]
            return centre_sq_norms[:, None] - 2.0 * np.array(dots)

        labels, first, second = find_two_smallest(score_tile, n, len(centres))
        error_bound = 1e-12 * (point_sq_norms + centre_sq_norms.max())
        nearest = np.sqrt(first + point_sq_norms + error_bound)
        second_nearest = np.sqrt(np.maximum(second + point_sq_norms - error_bound, 0))
        margins = np.fmax(second_nearest - nearest, 0)
        for ambiguous_row in np.flatnonzero(margins == 0):
            row_slice = points.of_row(ambiguous_row)
            offsets = centres.copy()
            offsets[:, idx[row_slice]] -= val[row_slice]
            labels[ambiguous_row] = np.square(offsets).sum(axis=1).argmin()
        return labels, margins

    def movement(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        return EUCLIDEAN.movement(before, after)

    def sums(
        self, points: SparsePoints, labels: np.ndarray, weights: np.ndarray, k: int
    ) -> np.ndarray:
        flat_indices = labels[points.row] * self.dim + points.idx
        return np.bincount(
            flat_indices, points.val * weights[points.row], k * self.dim
        ).reshape(k, -1)
