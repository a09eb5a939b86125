"""DuckDB reference queries for the jobs in ``comparing``."""

from pointfold.plans.inputs_sql import (
    CSV_ROWS,
    PICKUPS,
    centres,
    labelled,
    final_assignments,
    lloyd,
)

_STRIDES = "(VALUES (1), (10), (100)) strides(stride)"

_CSV_POINTS = (
    f"(SELECT row_no AS row_id, [x, y] AS features FROM {CSV_ROWS} WHERE is_valid)"
)

_SWEEP_STARTS = f"""(
    SELECT struct_pack(k, stride) AS model_name, cluster_id, center
    FROM {centres("sweep")}, (VALUES (5), (10), (20)) ks(k), {_STRIDES}
    QUALIFY row_number() OVER (PARTITION BY k, stride ORDER BY cluster_id) <= k)"""

_IN_SAMPLE = "p.row_id % s.model_name.stride = 0"

SWEEP_ERRORS = f"""
{lloyd(_CSV_POINTS, _SWEEP_STARTS, pairing=_IN_SAMPLE)}
SELECT model_name.k, model_name.stride, count(*) AS n_points, rounds,
    count(DISTINCT cluster_id)::INTEGER AS n_clusters, sum(gap * gap) AS sse
FROM {final_assignments(pairing=_IN_SAMPLE)} GROUP BY ALL
"""

RESTART_ERRORS = f"""
{lloyd(PICKUPS, centres("restart_1", "restart_2", "restart_3", "restart_4"))},
errors AS (
    SELECT model_name, rounds, count(DISTINCT cluster_id)::INTEGER AS n_clusters, sum(gap * gap) AS sse
    FROM {final_assignments()} GROUP BY ALL)
SELECT *, model_name = (
    SELECT min(model_name) FROM errors WHERE sse <= (SELECT min(sse) FROM errors) * (1 + 1e-6)) AS best
FROM errors
"""

_NUMBERED_PICKUPS = """(
    FROM (SELECT row_number() OVER (ORDER BY trip_id) - 1 AS row_id, [x, y] AS features FROM trips)
    WHERE isfinite(features[1]) AND isfinite(features[2]))"""

_START_PER_STRIDE = f"(SELECT stride AS model_name, cluster_id, center FROM {centres('start')}, {_STRIDES})"

SAMPLED_FITS_ON_ALL_PICKUPS = f"""
{lloyd(_NUMBERED_PICKUPS, _START_PER_STRIDE, pairing="p.row_id % s.model_name = 0")}
SELECT model_name AS stride, cluster_id, (sum(fitted.n) OVER (PARTITION BY model_name))::BIGINT AS n_sample,
    center[1] AS center_x, center[2] AS center_y, coalesce(members, 0) AS n, coalesce(error, 0) AS sse
FROM fitted LEFT JOIN (
    SELECT model_name, cluster_id, count(*) AS members, sum(gap * gap) AS error
    FROM {labelled("points", "fitted")} GROUP BY ALL) USING (model_name, cluster_id)
"""

HOLDOUT_ERRORS = f"""
{lloyd(_CSV_POINTS, centres("start"))}
SELECT cluster_id, count(fit) AS fit_n, sqrt(avg(fit * fit)) AS fit_rms,
    count(holdout) AS holdout_n, sqrt(avg(holdout * holdout)) AS holdout_rms
FROM fitted LEFT JOIN (
    SELECT cluster_id, gap AS fit, NULL AS holdout FROM {labelled("points", "fitted")}
    UNION ALL SELECT cluster_id, NULL, gap FROM {labelled(PICKUPS, "fitted")}) USING (cluster_id)
GROUP BY cluster_id
"""
