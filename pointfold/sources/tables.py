"""Input table schemas and Parquet read and write helpers for the built-in jobs."""

from pyspark.sql import DataFrame, SparkSession

_SPARSE_VECTOR_TYPE = "array<struct<idx: int, val: double>>"

# Explicit schemas avoid opening files for schema inference and enforce the expected types on read.
SCHEMAS = {
    "trips": (
        "trip_id bigint, vendor string, pickup_ts timestamp_ntz, passengers int, distance double, "
        "x double, y double, fare double, drop_x double, drop_y double, fleet_id bigint, "
        "cab_id bigint, upload_ts timestamp_ntz, note string"
    ),
    "trip_lines": "file_name string, byte_pos bigint, line string",
    "trip_fixes": (
        "fix_id bigint, trip_id bigint, fix_ts timestamp_ntz, voided boolean, x double, y double"
    ),
    "centroids": "model_name string, cluster_id bigint, center array<double>, n bigint",
    "cab_profiles": "point_id bigint, features array<double>, shift_kind string",
    "cab_visits": f"point_id bigint, pickups {_SPARSE_VECTOR_TYPE}, dropoffs {_SPARSE_VECTOR_TYPE}",
    "vector_pairs": "pair_id bigint, a array<double>, b array<double>",
    "embeddings": "vec_id bigint, embedding array<double>, label int",
}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{base_dir}/{name}.parquet")


def overwrite_table(df: DataFrame, base_dir: str, name: str) -> DataFrame:
    """Overwrite ``<base_dir>/<name>`` with ``df`` and return the table read back from storage."""
    path = f"{base_dir}/{name}"
    # Readers rely on the _SUCCESS marker to detect a completed write, so enable it regardless of cluster config.
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    writer.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_partitions(
    df: DataFrame, base_dir: str, name: str, *partition_cols: str
) -> DataFrame:
    """Like ``overwrite_table``, but partition by ``partition_cols`` and overwrite only the partitions in ``df``."""
    path = f"{base_dir}/{name}"
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_cols).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)
