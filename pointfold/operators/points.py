"""Build, validate and summarise DataFrames of points."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointfold.functions.vectors import all_finite, well_formed


def assemble_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the rows in which all ``columns`` are finite, and add their values as ``features``."""
    if not columns:
        raise ValueError("a point needs at least one feature column")
    values = [F.col(name).cast("double") for name in columns]
    return _with_features(df.filter(all_finite(*values)), F.array(*values), len(values))


def filter_valid_points(
    df: DataFrame, dim: int, vector_col: str = "features"
) -> DataFrame:
    """Keep the rows whose ``vector`` is exactly ``dim`` finite values, as ``features``."""
    valid_df = df.filter(well_formed(F.col(vector_col), dim))
    return _with_features(valid_df, F.col(vector_col).cast("array<double>"), dim)


def get_dimension(points: DataFrame) -> int | None:
    """Return the dimension stored in column metadata by ``assemble_features`` or ``filter_valid_points``, if any."""
    return points.schema["features"].metadata.get("dim")


def feature_bounds(
    df: DataFrame, vector_col: str = "features", group_by: Sequence[str] = ()
) -> DataFrame:
    """The bounding box as ``(dim, n, lo, hi)``, over the finite values at each position."""
    exploded = df.select(*group_by, F.posexplode(vector_col).alias("dim", "value"))
    value = F.col("value").cast("double")
    return (
        exploded.filter(all_finite(value))
        .groupBy(*group_by, "dim")
        .agg(
            F.count("*").alias("n"), F.min(value).alias("lo"), F.max(value).alias("hi")
        )
    )


def deduplicate_points(points: DataFrame, key: str = "point_id") -> DataFrame:
    """Return one row per distinct non-null vector, with its minimum ``key`` and its row count ``n``.

    As in any Spark grouping, 0.0 equals -0.0, NaN equals NaN and a null element equals only null.
    """
    return (
        points.filter(F.col("features").isNotNull())
        .groupBy("features")
        .agg(F.min(key).alias(key), F.count("*").alias("n"))
        .select(key, "features", "n")
    )


def _with_features(df: DataFrame, features: Column, dim: int) -> DataFrame:
    return df.withColumn("features", features).withMetadata("features", {"dim": dim})
