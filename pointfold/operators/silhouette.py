"""Silhouette scores (Rousseeuw 1987) computed without pairwise distances between points.

With ``a`` a point's mean distance to the other members of its cluster and ``b`` its minimum mean
distance to another cluster, its silhouette is ``(b - a) / max(a, b)``. The score is 0 for a point in
a singleton cluster, and for all points if only one cluster is non-empty.
"""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pointfold.functions.kernels import EUCLIDEAN, tile_slices
from pointfold.model import Model, to_arrow_vectors
from pointfold.operators.assign import assign
from pointfold.operators.grid import CellStats, Grid
from pointfold.operators.layout import create_local_df

# Grid refinement stops once the mean cell radius is at most this fraction of the distances compared.
_MAX_APPROXIMATION_ERROR = 0.015


def with_squared_silhouette(points: DataFrame, model: Model) -> DataFrame:
    """Add ``cluster_id`` and the exact ``silhouette`` under squared Euclidean distance.

    The mean squared distance to a cluster's members is the squared distance to their mean plus
    their variance. These moments are collected to the driver, one row per cluster and dimension.
    """
    labelled_df = assign(points, model)
    exploded_df = labelled_df.select(
        "cluster_id", F.posexplode("features").alias("dim", "value")
    )
    moments_df = exploded_df.groupBy("cluster_id", "dim").agg(
        F.count("*"), F.avg("value"), F.var_pop("value")
    )
    table = moments_df.toArrow().sort_by(
        [("cluster_id", "ascending"), ("dim", "ascending")]
    )
    ids, _, sizes, means, variances = (
        column.to_numpy().reshape(-1, model.dim) for column in table.columns
    )

    def compute_mean_distances(
        batch: np.ndarray, own_cluster: np.ndarray
    ) -> np.ndarray:
        return np.square(EUCLIDEAN.table(batch, means)) + variances.sum(
            axis=1, keepdims=True
        )

    intra_inter = _intra_inter_distances(
        compute_mean_distances, ids[:, 0], sizes[:, 0], len(ids)
    )
    return labelled_df.withColumn("silhouette", _silhouette(intra_inter))


def approximate_silhouettes(
    points: DataFrame, model: Model, cells: int = 300
) -> DataFrame:
    """Estimate ``(cluster_id, n, mean_silhouette)`` under Euclidean distance, for low-dimensional data.

    Each cluster is approximated by up to ``cells`` weighted points taken from a ``Grid``, which is
    refined until the approximation error is within tolerance for every cluster.
    """
    spark = points.sparkSession
    grid = Grid(assign(points, model), model.dim, by="cluster_id")
    estimates = []
    while len((grid_cells := grid.cells()).counts):
        cluster_indices = np.unique(grid_cells.groups, return_inverse=True)[1]
        offsets = np.searchsorted(cluster_indices, np.arange(cluster_indices[-1] + 2))
        summaries = [
            grid_cells.take(slice(*bounds)).merged(cells)
            for bounds in pairwise(offsets)
        ]
        estimates = sorted(
            _estimate_silhouettes(
                spark, summaries, grid_cells.pooled(cluster_indices)
            ).collect()
        )
        scales = np.array([row.closeness / row.n for row in estimates])
        cell_errors = (
            np.sqrt(grid_cells.errors.sum(axis=1) * grid_cells.counts)
            * scales[cluster_indices]
        )
        needs_refinement = (
            np.bincount(cluster_indices, cell_errors) > _MAX_APPROXIMATION_ERROR
        )
        if not needs_refinement.any():
            break
        grid.refine(grid_cells, cell_errors * needs_refinement[cluster_indices])
    schema = "cluster_id bigint, n bigint, mean_silhouette double"
    return create_local_df(spark, [row[:3] for row in estimates], schema)


def _estimate_silhouettes(
    spark: SparkSession, summaries: list[CellStats], cluster_stats: CellStats
) -> DataFrame:
    """Estimate each cluster's mean silhouette and ``closeness``, the reciprocal of its mean ``max(a, b)``."""

    def compute_mean_distances(
        batch: np.ndarray, own_cluster: np.ndarray
    ) -> np.ndarray:
        # The mean distance to a cluster is bounded below by the distance to its mean and above by the
        # RMS distance, so clusters that cannot be the nearest are pruned.
        lower_bounds = EUCLIDEAN.table(batch, cluster_stats.means)
        point_indices = np.arange(len(own_cluster))
        upper_bounds = np.sqrt(np.square(lower_bounds) + _cell_variances(cluster_stats))
        upper_bounds[own_cluster, point_indices] = np.inf
        is_candidate = lower_bounds <= upper_bounds.min(axis=0)
        is_candidate[own_cluster, point_indices] = True
        distances = np.full(lower_bounds.shape, np.inf)
        for cluster in np.flatnonzero(is_candidate.any(axis=1)):
            cells = summaries[cluster]
            mask = is_candidate[cluster]
            # Add the variance: points in two cells are on average slightly farther apart than the cell means.
            cell_distances = np.sqrt(
                np.square(EUCLIDEAN.table(batch[:, mask], cells.means))
                + _cell_variances(cells)
            )
            distances[cluster, mask] = np.average(
                cell_distances, axis=0, weights=cells.counts
            )
        return distances

    def weighted_mean(value: Column) -> Column:
        return F.sum(F.col("n") * value) / F.sum("n")

    cluster_ids, counts, means, _ = map(np.concatenate, zip(*summaries, strict=True))
    cells_df = spark.createDataFrame(
        pa.table(
            {
                "cluster_id": cluster_ids,
                "n": counts,
                "features": to_arrow_vectors(means),
            }
        )
    )
    work_per_point = max(len(summaries), *(len(cells.counts) for cells in summaries))
    intra_inter = F.col("sides")
    closeness = F.zeroifnull(
        F.try_divide(
            F.lit(1),
            weighted_mean(
                F.when(
                    intra_inter["b"].isNotNull(), _silhouette_denominator(intra_inter)
                )
            ),
        )
    )
    return (
        cells_df.withColumn(
            "sides",
            _intra_inter_distances(
                compute_mean_distances,
                cluster_stats.groups,
                cluster_stats.counts,
                work_per_point,
            ),
        )
        .groupBy("cluster_id")
        .agg(
            F.sum("n").alias("n"),
            weighted_mean(_silhouette(intra_inter)),
            closeness.alias("closeness"),
        )
    )


def _cell_variances(cells: CellStats) -> np.ndarray:
    return cells.errors.sum(axis=1, keepdims=True) / cells.counts[:, None]


def _intra_inter_distances(
    mean_distances_fn: Callable, ids: np.ndarray, sizes: np.ndarray, work_per_point: int
) -> Column:
    """Return each labelled point's mean intra-cluster and nearest-cluster distances as ``struct<a, b>``.

    ``mean_distances_fn`` computes the mean distance from each point to all members of each cluster.
    """

    def compute_tile_distances(
        batch: np.ndarray, own_cluster: np.ndarray
    ) -> np.ndarray:
        distances = mean_distances_fn(batch, own_cluster)
        point_indices = np.arange(len(own_cluster))
        n_other_members = np.where(
            sizes[own_cluster] > 1, sizes[own_cluster] - 1, np.nan
        )
        intra_distances = (
            distances[own_cluster, point_indices] * sizes[own_cluster] / n_other_members
        )
        distances[own_cluster, point_indices] = np.inf
        return np.array([intra_distances, distances.min(axis=0)])

    @F.arrow_udf("struct<a: double, b: double>")
    def silhouette_distances_udf(vectors: pa.Array, labels: pa.Array) -> pa.Array:
        batch = EUCLIDEAN.load(vectors)
        own_cluster = np.searchsorted(ids, labels.to_numpy())
        intra_inter = np.hstack(
            [
                compute_tile_distances(batch[:, tile], own_cluster[tile])
                for tile in tile_slices(len(own_cluster), work_per_point)
            ]
        )
        return pa.StructArray.from_arrays(
            [pa.array(values, mask=~np.isfinite(values)) for values in intra_inter],
            "ab",
        )

    return silhouette_distances_udf("features", "cluster_id")


def _silhouette_denominator(intra_inter: Column) -> Column:
    return F.greatest(intra_inter["a"], intra_inter["b"])


def _silhouette(intra_inter: Column) -> Column:
    return F.zeroifnull(
        F.try_divide(
            intra_inter["b"] - intra_inter["a"], _silhouette_denominator(intra_inter)
        )
    )
