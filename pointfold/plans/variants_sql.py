"""DuckDB SQL reference queries for the jobs in ``variants``."""

from pointfold.plans import inputs_sql as sql
from pointfold.plans.inputs_sql import (
    CENTRE_XY_COLUMNS,
    EMBEDDINGS,
    PICKUPS,
    PROFILES,
    centres,
    lloyd,
)
from pointfold.plans.labelling_sql import longer_leg

_START = centres("start")
_CENTRE_COLUMNS = f"cluster_id, {CENTRE_XY_COLUMNS}, n, rounds"

MANHATTAN_HOTSPOTS = f"""
{lloyd(PICKUPS, _START, distance=sql.manhattan, limit=50)}
SELECT {_CENTRE_COLUMNS}, NOT bool_or(moved) OVER () AS converged FROM fitted
"""

GREAT_CIRCLE_HOTSPOTS = f"""
{lloyd(PICKUPS, _START, distance=sql.great_circle, limit=50)}
SELECT {_CENTRE_COLUMNS}, NOT bool_or(moved) OVER () AS converged FROM fitted
"""

CHEBYSHEV_HOTSPOTS = f"""
{lloyd(PICKUPS, _START, distance=longer_leg)}
SELECT {_CENTRE_COLUMNS}, NOT bool_or(moved) OVER () AS converged FROM fitted
"""

PASSENGER_WEIGHTED_HOTSPOTS = f"""
{lloyd(f"(FROM {PICKUPS} WHERE passengers > 0)", _START, weight="passengers")}
SELECT {_CENTRE_COLUMNS}, weight FROM fitted
"""

_START_PAIRS = f"""(
    SELECT 'routes' AS model_name, a.center || b.center AS center,
        row_number() OVER (ORDER BY a.cluster_id, b.cluster_id) - 1 AS cluster_id
    FROM {_START} a, {_START} b)"""

ROUTES = f"""
{lloyd(sql.trip_points("x", "y", "drop_x", "drop_y"), _START_PAIRS, dim=4, limit=20)}
SELECT cluster_id, center[1] AS x, center[2] AS y, center[3] AS drop_x, center[4] AS drop_y, n, rounds
FROM fitted
"""

_SCALED_VALUES = ", ".join(
    f"coalesce(({name} - avg({name}) OVER ()) / nullif(stddev_pop({name}) OVER (), 0), 0)"
    for name in ("distance", "fare", "passengers")
)

_SCALED_TRIPS = f"""(
    SELECT row_id, features AS original, [{_SCALED_VALUES}] AS features
    FROM {sql.trip_points("distance", "fare", "passengers")})"""

_DIAGONAL_STARTS = """(
    SELECT 'segments' AS model_name, i AS cluster_id, [i - 1, i - 1, i - 1]::DOUBLE[] AS center
    FROM range(4) t(i))"""

TRIP_SEGMENTS = f"""
{lloyd(_SCALED_TRIPS, _DIAGONAL_STARTS, dim=3)}
SELECT cluster_id, avg(original[1]) AS mean_distance, avg(original[2]) AS mean_fare,
    avg(original[3]) AS mean_passengers, count(*) AS n, rounds
FROM {sql.final_assignments()} GROUP BY cluster_id, rounds
"""

_DIMENSIONS = (
    "(generate_subscripts(center, 1) - 1)::INTEGER AS dim, unnest(center) AS value"
)

FITTED_SHIFTS = f"""
{lloyd(PROFILES, centres("shifts"), dim=24)}
SELECT cluster_id, {_DIMENSIONS}, n, rounds FROM fitted
"""

TANIMOTO_SHIFTS = f"""
{lloyd(PROFILES, centres("shifts"), 24, sql.tanimoto)}
SELECT cluster_id, {_DIMENSIONS}, n, rounds, NOT bool_or(moved) OVER () AS converged FROM fitted
"""

_FIRST_EMBEDDINGS = f"""(
    SELECT 'first' AS model_name, row_number() OVER (ORDER BY vec_id) - 1 AS cluster_id, features AS center
    FROM {EMBEDDINGS} QUALIFY cluster_id < 10)"""

COSINE_EMBEDDING_CLUSTERS = f"""
{lloyd(EMBEDDINGS, _FIRST_EMBEDDINGS, dim=64, distance=sql.cosine, limit=100)}
SELECT vec_id, cluster_id, gap AS distance, rounds FROM {sql.final_assignments(sql.cosine)}
"""

_DAILY_STARTS = f"""(
    SELECT day AS model_name, cluster_id, center
    FROM (SELECT DISTINCT pickup_ts::DATE AS day FROM trips), {_START})"""

DAILY_HOTSPOTS = f"""
{lloyd(PICKUPS, _DAILY_STARTS, pairing="s.model_name = p.pickup_ts::DATE")}
SELECT model_name AS pickup_date, {_CENTRE_COLUMNS} FROM fitted
"""

_FLEET_STARTS = f"""(
    SELECT fleet_id AS model_name, i AS cluster_id,
        [min(x) + (max(x) - min(x)) * (2 * i + 1) / 6, min(y) + (max(y) - min(y)) * (2 * i + 1) / 6] AS center
    FROM {PICKUPS}, range(3) t(i) GROUP BY fleet_id, i)"""

FLEET_HOTSPOTS = f"""
{lloyd(PICKUPS, _FLEET_STARTS, pairing="s.model_name = p.fleet_id")}
SELECT model_name AS fleet_id, {_CENTRE_COLUMNS} FROM fitted
"""
