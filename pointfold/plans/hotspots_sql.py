"""DuckDB reference queries for the exact jobs in ``hotspots``."""

from pointfold.plans.inputs_sql import HOTSPOT_MEMBERS, centres, labelled

HOTSPOT_PROFILES = f"""
WITH members AS (FROM {HOTSPOT_MEMBERS}),
peaks AS (
    SELECT cluster_id, hour(pickup_ts)::INTEGER AS peak_hour FROM members WHERE pickup_ts IS NOT NULL
    GROUP BY cluster_id, peak_hour
    QUALIFY row_number() OVER (PARTITION BY cluster_id ORDER BY count(*) DESC, peak_hour) = 1)
SELECT cluster_id, count(*) AS n, count(*) / sum(count(*)) OVER () AS share,
    sum(passengers)::BIGINT AS riders, avg(fare) FILTER (isfinite(fare)) AS mean_fare,
    median(distance) FILTER (isfinite(distance)) AS median_distance, peak_hour
FROM members LEFT JOIN peaks USING (cluster_id) GROUP BY cluster_id, peak_hour
"""

_DROPOFFS = f"""(
    SELECT row_id, cluster_id AS from_cluster, fare, [drop_x, drop_y] AS features
    FROM {HOTSPOT_MEMBERS} WHERE isfinite(drop_x) AND isfinite(drop_y))"""

HOTSPOT_FLOWS = f"""
SELECT from_cluster, cluster_id AS to_cluster, count(*) AS n,
    count(*) / sum(count(*)) OVER (PARTITION BY from_cluster) AS share,
    avg(fare) FILTER (isfinite(fare)) AS mean_fare
FROM {labelled(_DROPOFFS, centres("hotspots"))} GROUP BY from_cluster, cluster_id
"""

DAILY_DRIFT = f"""
SELECT cluster_id, pickup_date, n, n / sum(n) OVER (PARTITION BY pickup_date) AS share, mean_x, mean_y,
    sqrt((mean_x - lag(mean_x) OVER in_time) ** 2 + (mean_y - lag(mean_y) OVER in_time) ** 2) AS drift
FROM (
    SELECT cluster_id, pickup_ts::DATE AS pickup_date, count(*) AS n, favg(x) AS mean_x, favg(y) AS mean_y
    FROM {HOTSPOT_MEMBERS} WHERE pickup_ts IS NOT NULL GROUP BY ALL)
WINDOW in_time AS (PARTITION BY cluster_id ORDER BY pickup_date)
"""

OUTLIERS = f"""
SELECT trip_id, cluster_id, gap AS distance, sqrt(avg(gap * gap) OVER (PARTITION BY cluster_id)) AS radius
FROM {HOTSPOT_MEMBERS} QUALIFY gap > 3 * radius
"""

DENSE_REGIONS = """
WITH RECURSIVE placed AS (
    SELECT trip_id, floor(256 * x) AS i, floor(256 * y) AS j FROM trips WHERE isfinite(x) AND isfinite(y)),
dense AS MATERIALIZED (
    SELECT i, j, count(*) AS n, min(trip_id) AS first_trip FROM placed GROUP BY i, j
    HAVING n >= 5 AND 2000 * n >= (SELECT count(*) FROM placed)),
reached AS (
    SELECT i, j, first_trip FROM dense
    UNION
    SELECT d.i, d.j, r.first_trip FROM reached r JOIN dense d
        ON abs(d.i - r.i) <= 1 AND abs(d.j - r.j) <= 1 AND r.first_trip < d.first_trip),
regions AS (
    SELECT i, j, dense_rank() OVER (ORDER BY region) - 1 AS cluster_id,
        (sum(n) OVER (PARTITION BY region))::BIGINT AS n
    FROM dense JOIN (SELECT i, j, min(first_trip) AS region FROM reached GROUP BY i, j) USING (i, j))
SELECT trip_id, cluster_id, n FROM placed LEFT JOIN regions USING (i, j)
"""
