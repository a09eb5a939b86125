"""DuckDB SQL reference queries for the jobs in ``scoring``."""

from pointfold.plans import inputs_sql as sql


def _build_score_query(*columns: str) -> str:
    return f"""
    WITH comparable AS MATERIALIZED (
        SELECT pair_id, list_filter(a, lambda v: isfinite(v)) AS a, list_filter(b, lambda v: isfinite(v)) AS b
        FROM vector_pairs WHERE {sql.is_valid_vector("a", "len(b)")} AND {sql.is_valid_vector("b", "len(a)")})
    FROM (SELECT pair_id FROM vector_pairs)
    LEFT JOIN (SELECT pair_id, {", ".join(columns)} FROM comparable) USING (pair_id)"""


EUCLIDEAN_DISTANCES = _build_score_query(f"{sql.euclidean('a', 'b')} AS distance")

MANHATTAN_DISTANCES = _build_score_query(f"{sql.manhattan('a', 'b')} AS distance")

COSINE_DISTANCES = _build_score_query(f"{sql.cosine('a', 'b')} AS distance")

TANIMOTO_DISTANCES = _build_score_query(f"{sql.tanimoto('a', 'b')} AS distance")

ZERO_DISTANCES = _build_score_query(f"{sql.zero('a', 'b')} AS distance")

SIMILARITIES = _build_score_query(
    *(f"1 - {m('a', 'b')} AS sim_{m.__name__}" for m in sql.GENERAL_METRICS)
)

SUM_COMPARISONS = _build_score_query(
    f"trunc(least(greatest({sql.elementwise_sum('a', 'b', 'p[1] - p[2]')}, -2147483648), 2147483647))::INT AS cmp"
)

TRIP_METRES = f"""
SELECT trip_id,
    CASE WHEN isfinite(x) AND isfinite(y) AND isfinite(drop_x) AND isfinite(drop_y)
        THEN {sql.great_circle("[x, y]", "[drop_x, drop_y]")} END AS metres
FROM trips
"""

SPARSE_DISTANCES = f"""
WITH usable AS (FROM cab_visits WHERE {sql.is_valid_sparse("pickups")}),
paired AS (FROM usable WHERE {sql.is_valid_sparse("dropoffs")}),
centre AS (
    SELECT generate_subscripts(center, 1) - 1 AS idx, unnest(center) AS val
    FROM (FROM {sql.centres("blocks")} ORDER BY cluster_id LIMIT 1)),
entries AS (
    SELECT point_id, 'pair' AS other, e.idx, e.val FROM paired, unnest(pickups) AS u(e)
    UNION ALL SELECT point_id, 'pair', e.idx, -e.val FROM paired, unnest(dropoffs) AS u(e)
    UNION ALL SELECT point_id, 'pair', 0, 0 FROM paired
    UNION ALL SELECT point_id, 'centre', e.idx, e.val FROM usable, unnest(pickups) AS u(e)
    UNION ALL SELECT point_id, 'centre', idx, -val FROM usable, centre),
squares AS (SELECT point_id, other, sum(val) ** 2 AS square FROM entries GROUP BY point_id, other, idx)
SELECT point_id, sqrt(sum(square) FILTER (other = 'pair')) AS pair_distance,
    sqrt(sum(square) FILTER (other = 'centre')) AS center_distance
FROM cab_visits LEFT JOIN squares USING (point_id) GROUP BY point_id
"""
