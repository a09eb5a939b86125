"""Segmentation on features with different units: fit and save a model once, then apply it to other data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointfold.functions.vectors import well_formed
from pointfold.model import Model
from pointfold.operators import kmeans
from pointfold.operators.assign import assign
from pointfold.operators.layout import spread
from pointfold.operators.lloyd import FitState
from pointfold.operators.points import assemble_features
from pointfold.operators.transforms import Standardizer
from pointfold.sources.models import load_model, save_model
from pointfold.sources.tables import overwrite_table


def fit_segments(
    df: DataFrame, columns: Sequence[str], initial_model: Model, folder: str
) -> tuple[DataFrame, FitState]:
    """Fit k-means on the standardised ``columns`` and write the ``scale`` and ``model`` tables.

    Returns the scaled points and the final fit state.
    """
    points = assemble_features(df, columns)
    scaler = Standardizer.learn(points, len(columns))
    scaled_df = points.withColumn("features", scaler.apply(F.col("features")))
    fit_state = kmeans.fit(spread(scaled_df), initial_model)
    overwrite_table(scaler.to_table(df.sparkSession), folder, "scale")
    save_model(df.sparkSession, fit_state.model, folder)
    return scaled_df, fit_state


def label_segments(df: DataFrame, dim: int, folder: str) -> DataFrame:
    """Standardise ``features`` with the scaler saved in ``folder``, and add ``cluster_id`` and ``scaled_distance``.

    Raises if the scaler or model dimension is not ``dim``. Both columns are null for rows whose features
    are not exactly ``dim`` finite values, and for all rows if the model was fitted on empty input.
    """
    spark = df.sparkSession
    features = F.col("features")
    scaler = Standardizer.from_table(spark.read.parquet(f"{folder}/scale"), dim)
    model = load_model(spark, folder)
    scaled_df = df.withColumn(
        "features", F.when(well_formed(features, dim), scaler.apply(features))
    )
    labelled_df = assign(scaled_df, model.require(dim) if model.k else model)
    return labelled_df.withColumnRenamed("distance", "scaled_distance")
