"""Grid-based density clustering in 2D: connected dense cells form clusters of arbitrary shape."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointfold.operators.components import connected_components
from pointfold.operators.layout import lookup_join
from pointfold.operators.numbering import with_row_number
from pointfold.workspace import drop_materialized, materialize

_CELL_KEY = ["_column", "_row"]
# Adjacency is symmetric, so only four of a cell's eight neighbours need checking.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def dense_regions(
    points: DataFrame, key: str, cell: float, min_points: int, min_share: float
) -> DataFrame:
    """Add the ``cluster_id`` and size ``n`` of each valid 2D point's dense region; both are null for noise.

    A grid cell of side ``cell`` is dense if it holds at least ``min_points`` and at least the fraction
    ``min_share`` of all points. Adjacent dense cells, including diagonals, form a region. Regions are
    numbered from 0 by their lowest ``key``. Rows with the same key are duplicates, and all are counted.
    """
    if not cell > 0:
        raise ValueError(f"the cell size must be positive, not {cell}")
    binned = points.withColumns(
        {name: _floor(F.col("features")[i] / cell) for i, name in enumerate(_CELL_KEY)}
    )
    cells = materialize(
        binned.groupBy(_CELL_KEY).agg(F.count("*").alias("n"), F.min(key).alias("node"))
    )
    share_threshold = Fraction(min_share).limit_denominator(10**12) * (
        cells.agg(F.sum("n")).first()[0] or 0
    )
    dense_cells = cells.filter(
        F.col("n") >= max(min_points, math.ceil(share_threshold))
    )

    joined = dense_cells.join(
        connected_components(_find_adjacent_cells(dense_cells)), "node", "left"
    )
    joined = joined.withColumn("component", F.coalesce("component", "node"))
    sizes = joined.groupBy("component").agg(F.sum("n").alias("n"))
    numbered = lookup_join(
        joined.drop("n"),
        with_row_number(sizes, ["component"], "cluster_id"),
        ["component"],
    )
    labels = materialize(numbered.select(*_CELL_KEY, "cluster_id", "n"))
    drop_materialized(cells)
    return lookup_join(binned.drop("cluster_id", "n"), labels, _CELL_KEY, "left").drop(
        *_CELL_KEY
    )


def _floor(value: Column) -> Column:
    """Floor to a double, since Spark's ``floor`` saturates. Magnitudes of 2**52 or more are already integral."""
    return F.when(F.abs(value) < 2.0**52, F.floor(value).cast("double")).otherwise(
        value
    )


def _find_adjacent_cells(cells: DataFrame) -> DataFrame:
    def shift_coordinate(name: str, offset: int) -> Column:
        # Return null if the coordinate is too large to shift exactly in double precision.
        return F.when(
            F.col(name) + offset - F.col(name) == offset, F.col(name) + offset
        ).alias(name)

    neighbour_keys = F.array(
        *[
            F.struct(*map(shift_coordinate, _CELL_KEY, offsets))
            for offsets in _NEIGHBOUR_OFFSETS
        ]
    )
    neighbours = cells.select(F.col("node").alias("other"), F.inline(neighbour_keys))
    return neighbours.join(cells, _CELL_KEY).select("node", "other")
