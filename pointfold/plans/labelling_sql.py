"""DuckDB reference queries for the jobs in ``labelling``."""

from pointfold.plans import inputs_sql as sql
from pointfold.plans.inputs_sql import (
    HOTSPOT_MEMBERS,
    PICKUPS,
    PROFILES,
    centres,
    labelled,
)


def longer_leg(a: str, b: str) -> str:
    return f"greatest(81 * abs({a}[1] - {b}[1]), 111.2e0 * abs({a}[2] - {b}[2]))"


NEAREST_HOTSPOTS = f"""
SELECT trip_id, cluster_id, gap AS distance FROM {HOTSPOT_MEMBERS}
UNION ALL
SELECT trip_id, NULL, NULL FROM trips WHERE (isfinite(x) AND isfinite(y)) IS NOT TRUE
"""

DISTANCES_TO_SHIFTS = f"""
SELECT point_id, cluster_id, {sql.euclidean("features", "center")} AS distance,
    (row_number() OVER (PARTITION BY point_id ORDER BY distance, cluster_id))::INTEGER AS place
FROM {PROFILES}, {centres("shifts")}
"""

NEAREST_SHIFT_PER_METRIC = "\nUNION ALL\n".join(
    f"""SELECT point_id, '{metric.__name__}' AS metric, cluster_id, gap AS distance
    FROM {labelled(PROFILES, centres("shifts"), metric)}"""
    for metric in sql.GENERAL_METRICS
)

NEAREST_HOTSPOTS_BY_CHEBYSHEV = f"""
SELECT trip_id, cluster_id, gap AS distance FROM {labelled(PICKUPS, centres("hotspots"), longer_leg)}
"""

NEAREST_STANDS = f"""
SELECT trip_id, nearest.cluster_id, nearest.metres
FROM (
    SELECT trip_id, min(struct_pack(metres, cluster_id)) AS nearest
    FROM (
        SELECT row_id, trip_id, cluster_id, {sql.great_circle("features", "center")} AS metres
        FROM {PICKUPS}, {centres("stands")})
    GROUP BY row_id, trip_id)
"""

STAND_COVERAGE = f"""
SELECT cluster_id, count(trip_id) AS n_pickups, count(DISTINCT cab_id) AS n_cabs
FROM {centres("stands")} LEFT JOIN (
    SELECT cluster_id, trip_id, cab_id FROM {PICKUPS}, {centres("stands")}
    WHERE {sql.great_circle("features", "center")} <= 250) USING (cluster_id)
GROUP BY cluster_id
"""

MEMBER_PAGES = f"""
SELECT cluster_id, page, list(trip_id ORDER BY trip_id) AS members, count(*)::INTEGER AS n
FROM (
    SELECT cluster_id, trip_id,
        ((row_number() OVER (PARTITION BY cluster_id ORDER BY trip_id) - 1) // 1000)::INTEGER AS page
    FROM {HOTSPOT_MEMBERS})
GROUP BY cluster_id, page
"""

PICKUPS_IN_CLUSTER_ORDER = f"""
SELECT row_number() OVER (ORDER BY cluster_id, trip_id) - 1 AS row_no, cluster_id, trip_id, x, y
FROM {HOTSPOT_MEMBERS}
"""

LISTING_LINES = f"""
SELECT trip_id,
    printf('Centroid [center=[%.6f, %.6f]] / [%.6f, %.6f]', center[1], center[2], x + 0e0, y + 0e0) AS line
FROM {HOTSPOT_MEMBERS}
"""

_CORRECTED_POSITIONS = """(
    SELECT trip_id, trip_id AS row_id, fix_id,
        CASE WHEN fix_id IS NULL THEN [t.x, t.y] WHEN NOT voided THEN [f.x, f.y] END AS features
    FROM (SELECT DISTINCT trip_id, x, y FROM trips) t
    FULL JOIN (
        FROM trip_fixes
        QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY fix_ts DESC, fix_id DESC) = 1
    ) f USING (trip_id)
    WHERE isfinite(features[1]) AND isfinite(features[2]))"""

CORRECTED_TRIPS = f"""
SELECT trip_id, features[1] AS x, features[2] AS y, cluster_id, fix_id
FROM {labelled(_CORRECTED_POSITIONS, centres("hotspots"))}
"""
