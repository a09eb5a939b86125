"""Bin low-dimensional points into an adaptive grid of bounded size.

Bin edges are dense around the quantiles of each axis and increasingly sparse away from them. An extreme
outlier therefore adds a few edges instead of widening every cell.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointfold.functions.vectors import constant_array

# Maximum cells in the initial grid. Refinement may double the edges per axis over _REFINEMENTS steps.
_FIRST_CELLS = 1 << 18
_REFINEMENTS = 4
_SAMPLE_POINTS = 4096
_LINES_PER_DOUBLING = 4


class CellStats(NamedTuple):
    """Summary statistics, one row per cell: group, point count, mean, and per-axis sum of squared deviations."""

    groups: np.ndarray
    counts: np.ndarray
    means: np.ndarray
    errors: np.ndarray

    def take(self, indices: np.ndarray | slice) -> CellStats:
        return CellStats(*(column[indices] for column in self))

    def pooled(self, labels: np.ndarray) -> CellStats:
        """Aggregate cells by label. Labels must be consecutive integers starting at 0."""

        def sum_by_label(values: np.ndarray) -> np.ndarray:
            return np.column_stack([np.bincount(labels, column) for column in values.T])

        # Average the offsets from one member so that an unmerged cell keeps its exact mean.
        first_indices = np.unique(labels, return_index=True)[1]
        weights = self.counts[:, None]
        counts = sum_by_label(weights)
        origins = self.means[first_indices]
        means = (
            origins + sum_by_label(weights * (self.means - origins[labels])) / counts
        )
        errors = sum_by_label(
            self.errors + weights * np.square(self.means - means[labels])
        )
        return CellStats(
            self.groups[first_indices], counts[:, 0].astype(np.int64), means, errors
        )

    def merged(self, max_cells: int) -> CellStats:
        """Merge into at most ``max_cells`` cells.

        Starting from a single cell, repeatedly bisect the highest-error cells along their highest-variance axis.
        """
        if len(self.counts) <= max_cells:
            return self
        labels = np.zeros(len(self.counts), np.intp)
        indices = np.arange(len(self.counts))
        num_cells = 0
        centroids = self._replace(errors=np.zeros_like(self.errors))
        while num_cells < labels.max() + 1 < max_cells:
            pooled_cells = centroids.pooled(labels)
            num_cells = labels.max() + 1
            errors = pooled_cells.errors.sum(axis=1)
            split_axes = pooled_cells.errors.argmax(axis=1)[labels]
            candidates = np.argsort(-errors, kind="stable")[: max_cells - num_cells]
            should_split = np.isin(
                labels, candidates[errors[candidates] >= errors.max() / 4]
            )
            in_upper_half = should_split & (
                self.means[indices, split_axes] > pooled_cells.means[labels, split_axes]
            )
            labels = np.unique(2 * labels + in_upper_half, return_inverse=True)[1]
        return self.pooled(labels)


class Grid:
    """An adaptive grid over valid ``points``, with cells grouped by the integer column ``by``.

    Construction takes one scan, as does each call to ``cells``. The groups of ``by`` must be spatial
    regions, such as clusters, so that few of them share a cell.
    """

    def __init__(self, points: DataFrame, dim: int, by: str | None = None):
        self._values = [f"value{axis}" for axis in range(dim)]
        columns = [
            F.col(by) if by else F.lit(0),
            *(F.col("features")[axis] for axis in range(dim)),
        ]
        self._points = points.select(columns).toDF("group", *self._values)
        self._budget = max(int(_FIRST_CELLS ** (1 / dim)) - 1, 1)
        self._refinements = 0

        # Sample the minimum-hash point per bucket, so duplicates and partitioning do not affect the sample.
        point_hash = F.xxhash64(*self._values)
        agg_exprs = [
            F.array(F.min_by(name, point_hash), F.min(name), F.max(name))
            for name in self._values
        ]
        buckets = (
            self._points.groupBy(F.pmod(point_hash, _SAMPLE_POINTS))
            .agg(F.array(*agg_exprs))
            .collect()
        )
        axis_stats = np.reshape(
            [row[1] for row in buckets] or np.zeros(3 * dim), (-1, dim, 3)
        ).transpose(1, 2, 0)
        self._lines = [
            _lines(sample, mins.min(), maxs.max(), self._budget)
            for sample, mins, maxs in axis_stats
        ]

    def cells(self) -> CellStats:
        """Return the non-empty cells, sorted by group and bin index. Each point belongs to exactly one."""
        binned_df = self._points
        bin_cols = [f"place{axis}" for axis in range(len(self._values))]
        for value_col, bin_col, edges in zip(
            self._values, bin_cols, self._lines, strict=True
        ):
            binned_df = _with_bin_index(binned_df, value_col, bin_col, edges)
        means = [
            F.least(F.greatest(F.avg(name), F.min(name)), F.max(name))
            for name in self._values
        ]
        errors = [F.var_pop(name) * F.count("*") for name in self._values]
        cells = (
            binned_df.groupBy("group", *bin_cols)
            .agg(F.count("*"), *means, *errors)
            .toArrow()
        )
        sorted_cells = cells.sort_by(
            [(name, "ascending") for name in ("group", *bin_cols)]
        ).drop_columns(bin_cols)
        groups, counts, *stats = (column.to_numpy() for column in sorted_cells.columns)
        return CellStats(groups, counts, *np.hsplit(np.column_stack(stats), 2))

    def refine(self, cells: CellStats, error_scores: np.ndarray) -> None:
        """Subdivide the ``cells`` with the highest ``error_scores``. Raise if the refinement limit is exceeded."""
        self._refinements += 1
        if self._refinements > _REFINEMENTS:
            raise RuntimeError(
                f"the grid is still too coarse after {_REFINEMENTS} refinements"
            )
        z_scores = np.linspace(-2, 2, 9)
        worst_cells = cells.take(
            np.argsort(-error_scores)[
                : max(self._budget // _REFINEMENTS // len(z_scores), 1)
            ]
        )
        stddevs = np.sqrt(worst_cells.errors / worst_cells.counts[:, None])
        for axis, edges in enumerate(self._lines):
            self._lines[axis] = np.union1d(
                edges, worst_cells.means[:, [axis]] + stddevs[:, [axis]] * z_scores
            )


def _lines(sample: np.ndarray, lo: float, hi: float, max_edges: int) -> np.ndarray:
    """Return bin edges spaced geometrically from each quantile to the adjacent midpoints or range bounds."""
    quantiles = np.unique(
        np.quantile(sample, np.linspace(0, 1, max_edges // 12 + 2), method="nearest")
    )
    half_gaps = np.diff(quantiles / 2)
    extents = np.array([quantiles[0] - lo, *half_gaps, hi - quantiles[-1]])
    edges = [quantiles]
    for i, quantile in enumerate(quantiles):
        scale = min(half_gaps[max(i - 1, 0) : i + 1], default=hi - lo) or 1.0
        for sign, extent in ((-1, extents[i]), (1, extents[i + 1])):
            exponents = np.arange(
                0, min(np.log2(1 + extent / scale), 1000), 1 / _LINES_PER_DOUBLING
            )
            edges.append(quantile + sign * scale * (2**exponents - 1))
    unique_edges = np.unique(np.concatenate(edges))
    return unique_edges[
        np.linspace(0, len(unique_edges) - 1, min(len(unique_edges), max_edges))
        .round()
        .astype(int)
    ]


def _with_bin_index(
    points: DataFrame, value_col: str, bin_col: str, edges: np.ndarray
) -> DataFrame:
    """Add ``bin_col``, the number of ``edges`` at or below the value, using a binary search compiled with the scan."""
    points = points.withColumn(bin_col, F.lit(0))
    edge_array = constant_array(edges[np.isfinite(edges)].tolist())
    for bit in reversed(range(len(edges).bit_length())):
        candidate_bin = F.col(bin_col) + (1 << bit)
        should_advance = F.get(edge_array, candidate_bin - 1) <= F.col(value_col)
        points = points.withColumn(
            bin_col, F.when(should_advance, candidate_bin).otherwise(F.col(bin_col))
        )
    return points
