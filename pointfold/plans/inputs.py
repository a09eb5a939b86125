"""Loaders for the input points and models shared across jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointfold.model import Model
from pointfold.operators.points import assemble_features, filter_valid_points
from pointfold.sources.lines import Lines
from pointfold.sources.tables import read_table
from pointfold.sources.trip_csv import validate_rows

HOURS = 24
EMBEDDING_DIM = 64
CITY_BLOCKS = 4096


def load_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load trips with finite pickup coordinates, assembled as ``features``. Duplicate rows are kept."""
    return assemble_features(read_table(spark, data_dir, "trips"), ["x", "y"])


def load_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cab profiles that have a finite value for each hour of the day."""
    return filter_valid_points(read_table(spark, data_dir, "cab_profiles"), HOURS)


def load_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_points(
        read_table(spark, data_dir, "embeddings"), EMBEDDING_DIM, "embedding"
    )


def trip_lines(spark: SparkSession, data_dir: str) -> Lines:
    """Load the raw lines of the depots' archived CSV files."""
    return Lines.of_table(read_table(spark, data_dir, "trip_lines"))


def load_csv_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid CSV data rows as ``(row_no, features)``."""
    validated_df = validate_rows(trip_lines(spark, data_dir).numbered_overall())
    return validated_df.filter(F.col("features").isNotNull()).select(
        "row_no", "features"
    )


def load_stored_centres(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    return read_table(spark, data_dir, "centroids").filter(
        F.col("model_name").isin(*names)
    )


def load_stored_model(
    spark: SparkSession, data_dir: str, name: str, dim: int = 2
) -> Model:
    """Load a stored model, raising an error if it is empty or its dimension is not ``dim``."""
    return Model.collect(load_stored_centres(spark, data_dir, name)).require(dim)


def load_stored_models(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, Model]:
    """Load stored two-dimensional models, keyed by name."""
    models = Model.collect_each(load_stored_centres(spark, data_dir, *names))
    return {name: models.get(name, Model.of([])).require(2) for name in names}


def with_xy_columns(df: DataFrame, **prefixes: str) -> DataFrame:
    """Split 2D vectors into coordinate columns: ``center="center_"`` adds ``center_x`` and ``center_y``."""
    return df.withColumns(
        {
            prefix + axis: F.col(vector_col)[i]
            for vector_col, prefix in prefixes.items()
            for i, axis in enumerate("xy")
        }
    )
