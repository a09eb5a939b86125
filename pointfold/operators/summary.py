"""Summarise a dataset of any size as a bounded set of weighted points.

Every input point contributes: each summary point is the mean of a cell, weighted by the cell's point count.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointfold.functions.vectors import hash_to_unit_interval
from pointfold.model import Model
from pointfold.operators.blocks import PointBlocks
from pointfold.operators.grid import Grid
from pointfold.operators.kmeans import fit_blocks
from pointfold.operators.lloyd import StoppingCriteria

# Refinement stops once the grid's SSE is at most _MOST_LOSS times the SSE with _CLUSTERS clusters.
_MOST_LOSS, _CLUSTERS = 0.01, 32


def grid_summary(points: DataFrame, dim: int, max_cells: int) -> DataFrame:
    """Summarise low-dimensional points as at most ``max_cells`` rows of ``(features, n)``.

    The points are aggregated into a bounded ``Grid``, which takes two scans unless it needs refinement.
    Cells are then merged where doing so adds the least squared error.
    """
    grid = Grid(points, dim)
    while (cells := grid.cells()).errors.sum() > _MOST_LOSS * cells.merged(
        _CLUSTERS
    ).errors.sum():
        grid.refine(cells, cells.errors.sum(axis=1))
    merged = cells.merged(max_cells)
    summary = Model(np.arange(len(merged.counts)), merged.means, merged.counts)
    return summary.to_table(points.sparkSession).select(
        F.col("center").alias("features"), "n"
    )


def summary_to_model(summary_df: DataFrame) -> Model:
    """Collect ``(features, n)`` summary rows into a model whose order is independent of partitioning."""
    ids = F.monotonically_increasing_id().alias("cluster_id")
    model = Model.collect(
        summary_df.select(ids, F.col("features").alias("center"), "n")
    )
    order = np.lexsort([*model.centres.astype(np.float32).T, model.counts])
    return Model.of(model.centres[order], counts=model.counts[order])


def sampled_summary(points: DataFrame, blocks: PointBlocks, sample_size: int) -> Model:
    """Summarise data of any dimension by the Voronoi cells of ``sample_size`` distinct, hash-sampled points.

    The summary is smaller only if there are fewer distinct points. ``blocks`` must contain the same
    data as ``points``.
    """
    unit_hash = hash_to_unit_interval("features")
    fraction = 2 * sample_size / max(blocks.count(), 1)
    while True:
        sampled_rows = (
            points.filter(unit_hash <= fraction)
            .select("features")
            .distinct()
            .orderBy(unit_hash)
            .take(sample_size)
        )
        if len(sampled_rows) == sample_size or fraction >= 1:
            break
        fraction *= 16
    initial_model = Model.of([row.features for row in sampled_rows])
    return fit_blocks(blocks, initial_model, stopping=StoppingCriteria(1)).model
