"""DuckDB reference queries for the jobs in ``ingest``."""

from pointfold.plans.inputs_sql import CSV_ROWS, parse_decimal, trip_points

TYPED_CSV_ROWS = f"""
SELECT file_name, line_no,
    CASE WHEN regexp_full_match(fields[1], ' *[+-]?[0-9]+ *')
        THEN try_cast(fields[1] AS BIGINT) END AS trip_id,
    nullif(fields[2], '') AS vendor,
    CASE WHEN strftime(try_cast(fields[3] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = fields[3]
        THEN try_cast(fields[3] AS TIMESTAMP) END AS pickup_ts,
    CASE WHEN regexp_full_match(fields[4], ' *[+-]?[0-9]+ *')
        THEN try_cast(fields[4] AS INTEGER) END AS passengers,
    {parse_decimal("fields[5]")} AS distance, x, y, {parse_decimal("fields[8]")} AS fare,
    nullif(fields[9], '') AS note
FROM {CSV_ROWS}
"""

ROW_COUNTS_PER_FILE = f"""
SELECT file_name, count(row_no) AS n_total, count(*) FILTER (is_valid) AS n_valid,
    count(*) FILTER (is_valid AND row_no % 100 = 0) AS n_kept
FROM (SELECT DISTINCT file_name FROM trip_lines) LEFT JOIN {CSV_ROWS} USING (file_name)
GROUP BY file_name
"""

REJECTED_ROWS = f"""
SELECT file_name, line_no, line,
    CASE WHEN len(fields) < 7 THEN 'short'
        WHEN trim(fields[6], ' ') = '' OR trim(fields[7], ' ') = '' THEN 'missing'
        ELSE 'not_number' END AS reason
FROM {CSV_ROWS} WHERE NOT is_valid
"""

EVERY_TENTH_ROW = (
    f"SELECT row_no, file_name, line FROM {CSV_ROWS} WHERE row_no % 10 = 0"
)

PREPARED_POINTS = (
    f"SELECT row_no AS point_id, file_name, x, y FROM {CSV_ROWS} WHERE is_valid"
)

ASSEMBLED_VECTORS = f"""
SELECT trip_id, pickup_ts, features
FROM {trip_points("x", "y", "drop_x", "drop_y", "distance", "passengers")}
"""

EMBEDDING_BOUNDS = """
SELECT dim, count(*) AS n, min(value) AS lo, max(value) AS hi
FROM (
    SELECT (generate_subscripts(embedding, 1) - 1)::INTEGER AS dim, unnest(embedding)::DOUBLE AS value
    FROM embeddings)
WHERE isfinite(value) GROUP BY dim
"""

DISTINCT_VECTORS = """
SELECT min(point_id) AS point_id, features, count(*) AS n
FROM cab_profiles WHERE features IS NOT NULL GROUP BY features
"""
