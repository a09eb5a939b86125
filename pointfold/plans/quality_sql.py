"""DuckDB reference queries for the exact jobs in ``quality``."""

from pointfold.plans.inputs_sql import PICKUPS, SHIFT_MEMBERS, centres, labelled, mean

_EVALUATED_MEMBERS = labelled(PICKUPS, centres("hotspots", "start", "sweep"))

MODEL_METRICS = f"""
WITH members AS (
    SELECT *, [favg(x) OVER cluster, favg(y) OVER cluster] AS mean,
        [favg(x) OVER (), favg(y) OVER ()] AS middle
    FROM {_EVALUATED_MEMBERS} WINDOW cluster AS (PARTITION BY model_name, cluster_id)),
clusters AS (
    SELECT model_name, cluster_id, mean, avg(list_distance(features, mean)) AS scatter
    FROM members GROUP BY ALL),
overlap AS (
    SELECT model_name, avg(worst) AS davies_bouldin
    FROM (
        SELECT model_name, max((a.scatter + b.scatter) / list_distance(a.mean, b.mean)) AS worst
        FROM clusters a JOIN clusters b USING (model_name) WHERE a.cluster_id <> b.cluster_id
        GROUP BY model_name, a.cluster_id)
    GROUP BY model_name),
errors AS (
    SELECT model_name, count(*) AS n, count(DISTINCT cluster_id)::INTEGER AS k, sum(gap * gap) AS cost,
        sum(list_distance(features, mean) ** 2) AS sse, sum(list_distance(features, middle) ** 2) AS total
    FROM members GROUP BY model_name)
SELECT model_name, n, k, cost, sse,
    (total - sse) / nullif(k - 1, 0) / nullif(sse / nullif(n - k, 0), 0) AS calinski_harabasz, davies_bouldin
FROM errors LEFT JOIN overlap USING (model_name)
"""

MODEL_AGREEMENT = f"""
WITH members AS MATERIALIZED (SELECT row_id, model_name, cluster_id FROM {_EVALUATED_MEMBERS}),
sizes AS (
    SELECT model_name, cluster_id, count(*) AS size,
        (sum(count(*)) OVER (PARTITION BY model_name))::BIGINT AS n
    FROM members GROUP BY model_name, cluster_id),
models AS (
    SELECT model_name, n, sum(size * (size - 1) / 2) AS pairs, -sum(size / n * ln(size / n)) AS entropy
    FROM sizes GROUP BY ALL),
cells AS (
    SELECT a.model_name AS model_a, b.model_name AS model_b, a.cluster_id AS i, b.cluster_id AS j,
        count(*) AS shared
    FROM members a JOIN members b USING (row_id) WHERE a.model_name < b.model_name GROUP BY ALL),
joint AS (
    SELECT model_a, model_b, sum(shared * (shared - 1) / 2) AS pairs,
        sum(shared / a.n * ln(shared * a.n / (a.size * b.size))) AS information
    FROM cells
    JOIN sizes a ON (a.model_name, a.cluster_id) = (model_a, i)
    JOIN sizes b ON (b.model_name, b.cluster_id) = (model_b, j)
    GROUP BY ALL)
SELECT model_a, model_b, n, coalesce((pairs - expected) / nullif(most - expected, 0), 1) AS adjusted_rand,
    coalesce(information / nullif(entropy, 0), 1) AS nmi
FROM (
    SELECT joint.*, a.n, a.pairs * b.pairs / nullif(a.n * (a.n - 1) / 2, 0) AS expected,
        (a.pairs + b.pairs) / 2 AS most, (a.entropy + b.entropy) / 2 AS entropy
    FROM joint JOIN models a ON a.model_name = model_a JOIN models b ON b.model_name = model_b)
"""

EXEMPLARS = f"""
WITH members AS (FROM {SHIFT_MEMBERS})
SELECT cluster_id,
    (row_number() OVER (PARTITION BY cluster_id ORDER BY distance, point_id))::INTEGER AS place,
    point_id, distance
FROM (
    SELECT cluster_id, point_id, list_distance(features, mean) AS distance
    FROM members JOIN (SELECT cluster_id, {mean(24)} AS mean FROM members GROUP BY ALL) USING (cluster_id))
QUALIFY place <= 5
"""

SQUARED_SILHOUETTES = f"""
WITH members AS MATERIALIZED (FROM {SHIFT_MEMBERS}),
to_clusters AS (
    SELECT p.point_id, p.cluster_id, q.cluster_id = p.cluster_id AS own,
        avg(list_distance(p.features, q.features) ** 2) AS apart
    FROM members p JOIN members q ON p.point_id <> q.point_id
    GROUP BY p.point_id, p.cluster_id, q.cluster_id),
sides AS (
    SELECT point_id, min(apart) FILTER (own) AS a, min(apart) FILTER (NOT own) AS b
    FROM to_clusters GROUP BY point_id)
SELECT point_id, cluster_id, coalesce((b - a) / greatest(a, b), 0) AS silhouette
FROM members LEFT JOIN sides USING (point_id)
"""
