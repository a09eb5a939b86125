"""DuckDB reference queries for the jobs in ``fitting``."""

from pointfold.plans.inputs_sql import (
    CENTRE_XY_COLUMNS,
    PICKUPS,
    centres,
    labelled,
    final_assignments,
    lloyd,
)

FITTED_HOTSPOTS = f"""
{lloyd(PICKUPS, centres("start"))}
SELECT cluster_id, (row_number() OVER (ORDER BY cluster_id) - 1)::INTEGER AS new_id, {CENTRE_XY_COLUMNS},
    n, rounds, NOT bool_or(moved) OVER () AS converged
FROM fitted
"""

PICKUPS_AFTER_ONE_ITERATION = f"""
{lloyd(PICKUPS, centres("start"), limit=1)}
SELECT trip_id, x, y, cluster_id, {CENTRE_XY_COLUMNS} FROM {final_assignments()}
"""

RESUMED_FIT = f"""
{lloyd(PICKUPS, centres("restart_1"))}
SELECT cluster_id, {CENTRE_XY_COLUMNS}, n, rounds, greatest(rounds - 2, 0) AS resumed_rounds FROM fitted
"""

FIT_HISTORY = f"""
{lloyd(PICKUPS, centres("start"))}
SELECT rounds AS iteration, cluster_id, old_center[1] AS old_x, old_center[2] AS old_y, {CENTRE_XY_COLUMNS},
    n, moved
FROM steps WHERE rounds > 0
"""

SNAPSHOT_SIZES = f"""
{lloyd(PICKUPS, centres("start"), limit=5, early=False)}
SELECT rounds AS iteration, cluster_id, {CENTRE_XY_COLUMNS}, n FROM steps WHERE rounds > 0
"""

_CENTRES_PER_ITERATION = """(
    SELECT rounds AS model_name, cluster_id, old_center AS center FROM steps WHERE rounds > 0)"""

MIGRATIONS = f"""
{lloyd(PICKUPS, centres("sweep"), limit=4, early=False)}
SELECT *, count(*) AS n
FROM (
    SELECT model_name AS iteration,
        lag(cluster_id) OVER (PARTITION BY row_id ORDER BY model_name) AS from_cluster,
        cluster_id AS to_cluster
    FROM {labelled("points", _CENTRES_PER_ITERATION)})
WHERE iteration > 1 GROUP BY ALL
"""
