"""Shared SQL fragments for the DuckDB reference queries. They favour readability over performance."""

from collections.abc import Callable

Distance = Callable[[str, str], str]


def is_valid_vector(vector: str, dim: int | str) -> str:
    return f"(len({vector}) = {dim} AND len(list_filter({vector}, lambda v: isfinite(v))) = {dim})"


def elementwise_sum(a: str, b: str, term: str) -> str:
    """Build SQL summing ``term``, which refers to paired elements of ``a`` and ``b`` as ``p[1]`` and ``p[2]``."""
    return (
        f"coalesce(list_sum(list_transform(list_zip({a}, {b}), lambda p: {term})), 0)"
    )


def dot(a: str, b: str) -> str:
    return elementwise_sum(a, b, "p[1] * p[2]")


def euclidean(a: str, b: str) -> str:
    return f"list_distance({a}, {b})"


def manhattan(a: str, b: str) -> str:
    return elementwise_sum(a, b, "abs(p[1] - p[2])")


def cosine(a: str, b: str) -> str:
    return f"greatest(1 - coalesce({dot(a, b)} / nullif(sqrt({dot(a, a)} * {dot(b, b)}), 0), 0), 0)"


def tanimoto(a: str, b: str) -> str:
    return f"(1 - {dot(a, b)} / nullif({dot(a, a)} + {dot(b, b)} - {dot(a, b)}, 0))"


def zero(a: str, b: str) -> str:
    return "0e0"


def great_circle(a: str, b: str) -> str:
    lat_term, lon_term = (f"sin(radians({b}[{i}] - {a}[{i}]) / 2) ** 2" for i in (2, 1))
    haversine = f"{lat_term} + cos(radians({a}[2])) * cos(radians({b}[2])) * {lon_term}"
    return f"(2 * 6372797.560856e0 * asin(sqrt(least(greatest({haversine}, 0), 1))))"


GENERAL_METRICS = (euclidean, manhattan, cosine, tanimoto, zero)


def mean(dim: int, weight: str = "1") -> str:
    """Build an aggregate expression for the element-wise weighted mean of ``features``."""
    return f"[{', '.join(f'fsum(features[{i + 1}] * {weight}) / sum({weight})' for i in range(dim))}]"


def centres(*names: str) -> str:
    return f"(FROM centroids WHERE model_name IN ({', '.join(map(repr, names))}))"


def labelled(points: str, models: str, distance: Distance = euclidean) -> str:
    """Build a subquery that assigns each point to its nearest centre in each model.

    Points are keyed by ``row_id``. The ``gap`` column is the distance to the assigned centre.
    """
    return f"""(
        SELECT p.*, c.model_name, c.cluster_id, c.center, {distance("p.features", "c.center")} AS gap
        FROM {points} p, {models} c
        QUALIFY row_number() OVER (
            PARTITION BY p.row_id, c.model_name ORDER BY gap NULLS LAST, c.cluster_id) = 1)"""


def lloyd(
    points: str,
    initial_centres: str,
    dim: int = 2,
    distance: Distance = euclidean,
    limit: int = 300,
    *,
    weight: str = "1",
    pairing: str = "true",
    early: bool = True,
) -> str:
    """Build a ``WITH`` clause that runs Lloyd's algorithm for each ``model_name`` in ``initial_centres``.

    ``pairing`` is the join condition between points and models. The clause defines the CTEs ``points``,
    ``steps`` (every iteration) and ``fitted`` (the final iteration of each fit).
    """
    continue_condition = (
        "bool_or(moved) OVER (PARTITION BY model_name)" if early else "true"
    )
    return f"""
    WITH RECURSIVE points AS MATERIALIZED (FROM {points}),
    steps AS (
        SELECT model_name, 0 AS rounds, cluster_id::BIGINT AS cluster_id, center AS old_center, center,
            0::BIGINT AS n, 0::BIGINT AS weight, true AS moved, true AS going
        FROM {initial_centres}
        UNION ALL
        SELECT *, {continue_condition} AND rounds < {limit}
        FROM (
            SELECT *, {manhattan("old_center", "new_center")} > 1e-10 AS moved
            FROM (
                SELECT model_name, done + 1 AS rounds, cluster_id, center AS old_center,
                    {mean(dim, weight)} AS new_center, count(*), sum({weight})
                FROM (
                    SELECT p.*, s.model_name, s.rounds AS done, s.cluster_id, s.center
                    FROM points p JOIN steps s ON s.going AND {pairing}
                    QUALIFY row_number() OVER (
                        PARTITION BY s.model_name, p.row_id
                        ORDER BY {distance("p.features", "s.center")}, s.cluster_id) = 1)
                GROUP BY model_name, done, cluster_id, center))),
    fitted AS (FROM steps WHERE NOT going)"""


def final_assignments(distance: Distance = euclidean, pairing: str = "true") -> str:
    """Build a subquery that returns each point's cluster assignment in the final iteration.

    Requires the CTEs from ``lloyd``. The ``gap`` column is the distance to that cluster's final centre.
    """
    return f"""(
        SELECT p.*, s.model_name, s.rounds, s.cluster_id, s.center,
            {distance("p.features", "s.center")} AS gap
        FROM points p JOIN fitted s ON {pairing}
        QUALIFY row_number() OVER (
            PARTITION BY s.model_name, p.row_id
            ORDER BY {distance("p.features", "s.old_center")}, s.cluster_id) = 1)"""


def trip_points(*columns: str) -> str:
    values = [f"{name}::DOUBLE" for name in columns]
    return f"""(
        SELECT *, row_number() OVER () AS row_id, [{", ".join(values)}] AS features
        FROM trips WHERE {" AND ".join(f"isfinite({value})" for value in values)})"""


def is_valid_sparse(entries: str) -> str:
    is_valid_entry = "lambda e: e.idx BETWEEN 0 AND 4095 AND isfinite(e.val)"
    return f"(len(list_filter({entries}, {is_valid_entry})) = len({entries}))"


def parse_decimal(text: str) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    value = f"try_cast({text} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') AND isfinite({value}) THEN {value} END"


PICKUPS = trip_points("x", "y")

PROFILES = f"(SELECT *, point_id AS row_id FROM cab_profiles WHERE {is_valid_vector('features', 24)})"

EMBEDDINGS = f"""(
    SELECT vec_id, label, vec_id AS row_id, embedding::DOUBLE[] AS features
    FROM embeddings WHERE {is_valid_vector("embedding", 64)})"""

HOTSPOT_MEMBERS = labelled(PICKUPS, centres("hotspots"))

SHIFT_MEMBERS = labelled(PROFILES, centres("shifts"))

CENTRE_XY_COLUMNS = "center[1] AS center_x, center[2] AS center_y"

CSV_ROWS = f"""(
    SELECT *, {parse_decimal("fields[6]")} AS x, {parse_decimal("fields[7]")} AS y,
        x IS NOT NULL AND y IS NOT NULL AS is_valid
    FROM (
        SELECT file_name, line,
            row_number() OVER (ORDER BY file_name, byte_pos) - 1 AS row_no,
            row_number() OVER (PARTITION BY file_name ORDER BY byte_pos) AS line_no,
            list_transform(
                regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
        FROM trip_lines WHERE byte_pos > 0))"""
