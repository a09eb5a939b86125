"""Spatial join of points to all sites within a given great-circle distance."""

import math
from collections.abc import Callable
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointfold.functions.kernels import EARTH_RADIUS_METRES
from pointfold.functions.vectors import squared_distance
from pointfold.operators.layout import (
    can_broadcast,
    lookup_join,
    with_columns_evaluated_once,
)

_AXES = range(3)
_CELL_COLUMNS = [f"_cell{axis}" for axis in _AXES]


def join_within_radius(
    points: DataFrame,
    sites: DataFrame,
    radius_metres: float,
    deal: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return the point's columns and the site's ``cluster_id`` for each pair at most ``radius_metres`` apart.

    Points (``features``) and sites (``center``) are (longitude, latitude) in degrees. Both are mapped
    to Cartesian coordinates on the unit sphere, so the poles and the antimeridian need no special
    handling, then bucketed into a 3D grid whose cell size is the radius as a chord length. Each site is
    replicated to its own cell and the 26 adjacent cells, which turns the search into an equi-join that
    finds each pair exactly once.

    ``deal`` repartitions the points that have a site within the radius before the join. The output
    preserves that partitioning, so each point is shuffled once instead of once per site. It is ignored
    if the sites are too large to broadcast, because the join then shuffles by cell.
    """
    if radius_metres <= 0:
        raise ValueError(f"the radius must be positive, not {radius_metres}")
    chord = 2 * math.sin(min(radius_metres / EARTH_RADIUS_METRES, math.pi) / 2)
    point_cols, site_cols = (
        [f"_{side}{axis}" for axis in _AXES] for side in ("point", "site")
    )
    offsets_sql = ", ".join(
        f"array{offset}" for offset in product((-1, 0, 1), repeat=3)
    )
    site_cells = (
        _with_cartesian_cells(
            sites.select("cluster_id", "center"), "center", site_cols, chord
        )
        .withColumn("_step", F.explode(F.expr(f"array({offsets_sql})")))
        .withColumns(
            {
                cell: F.col(cell) + F.col("_step")[axis]
                for axis, cell in enumerate(_CELL_COLUMNS)
            }
        )
        .select("cluster_id", *site_cols, *_CELL_COLUMNS)
    )
    within_radius = (
        squared_distance([F.col(c) for c in point_cols], [F.col(c) for c in site_cols])
        <= chord**2
    )
    if deal and can_broadcast(site_cells):
        point_cells = _with_cartesian_cells(points, "features", point_cols, chord)
        same_cell = [point_cells[cell] == site_cells[cell] for cell in _CELL_COLUMNS]
        matched_points = point_cells.join(
            F.broadcast(site_cells), [*same_cell, within_radius], "left_semi"
        )
        points = deal(matched_points.select(*points.columns))
    candidates = lookup_join(
        _with_cartesian_cells(points, "features", point_cols, chord),
        site_cells,
        _CELL_COLUMNS,
    )
    return candidates.filter(within_radius).select(*points.columns, "cluster_id")


def _with_cartesian_cells(
    df: DataFrame, position_col: str, xyz_cols: list[str], cell_size: float
) -> DataFrame:
    lon, lat = (F.radians(F.col(position_col)[i]) for i in range(2))
    coordinates = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    projected = with_columns_evaluated_once(
        df, dict(zip(xyz_cols, coordinates, strict=True))
    )
    return projected.withColumns(
        {
            _CELL_COLUMNS[axis]: F.floor(F.col(xyz_cols[axis]) / cell_size)
            for axis in _AXES
        }
    )
