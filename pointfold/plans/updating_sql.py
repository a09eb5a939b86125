"""DuckDB SQL reference queries for the jobs in ``updating``."""

from pointfold.plans.inputs_sql import (
    EMBEDDINGS,
    HOTSPOT_MEMBERS,
    PICKUPS,
    centres,
    labelled,
)

_POSITION_MODELS = "(FROM centroids WHERE len(center) = 2)"
_CHECKED_MODELS = centres("start", "hotspots", "sweep")

CLUSTER_SIZES = f"""
WITH members AS (
    SELECT model_name, arg_min(cluster_id, (list_distance(features, center), cluster_id)) AS cluster_id
    FROM {PICKUPS}, {_POSITION_MODELS} GROUP BY row_id, model_name),
sizes AS (
    SELECT model_name, cluster_id, count(members.cluster_id) AS n
    FROM {_POSITION_MODELS} LEFT JOIN members USING (model_name, cluster_id) GROUP BY ALL)
SELECT *,
    CASE WHEN n > 0
        THEN row_number() OVER (PARTITION BY model_name, n > 0 ORDER BY cluster_id) - 1 END::INT AS new_id,
    (count(*) FILTER (n > 0) OVER (PARTITION BY model_name))::INTEGER AS n_live
FROM sizes
"""

LABEL_MEANS = f"""
SELECT label, dim, avg(value) AS value, count(*) AS n
FROM (
    SELECT label, (generate_subscripts(features, 1) - 1)::INTEGER AS dim, unnest(features) AS value
    FROM {EMBEDDINGS} WHERE label IS NOT NULL)
GROUP BY label, dim
"""

SUMS_PER_VENDOR = f"""
SELECT vendor, cluster_id, sum(x) AS sum_x, sum(y) AS sum_y, count(*) AS n
FROM {HOTSPOT_MEMBERS} GROUP BY vendor, cluster_id
"""

REFRESHED_HOTSPOTS = f"""
SELECT cluster_id, sum(n * x) / sum(n) AS center_x, sum(n * y) / sum(n) AS center_y,
    sum(n)::BIGINT AS n, count(DISTINCT upload_date)::INTEGER AS n_days
FROM (
    SELECT cluster_id, x, y, 1 AS n, upload_ts::DATE AS upload_date FROM {HOTSPOT_MEMBERS}
    UNION ALL SELECT cluster_id, center[1], center[2], n, NULL FROM {centres("hotspots")})
GROUP BY cluster_id
"""

CENTRE_SHIFTS = f"""
SELECT model_name, cluster_id, shift, coalesce(shift > 1e-5, false) AS moved,
    (count(*) FILTER (shift > 1e-5) OVER (PARTITION BY model_name))::INTEGER AS n_moved
FROM {_CHECKED_MODELS} LEFT JOIN (
    SELECT model_name, cluster_id, sqrt(abs(favg(x) - center[1]) + abs(favg(y) - center[2])) AS shift
    FROM {labelled(PICKUPS, _CHECKED_MODELS)} GROUP BY model_name, cluster_id, center
) USING (model_name, cluster_id)
"""
