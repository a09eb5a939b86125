"""Jobs that evaluate the clustering quality of stored models."""

from pyspark.sql import DataFrame, SparkSession

from pointfold.operators import quality, silhouette
from pointfold.operators.members import find_exemplars
from pointfold.plans.inputs import (
    HOURS,
    load_pickups,
    load_profiles,
    load_stored_model,
    load_stored_models,
)

_EVALUATED_MODELS = ("hotspots", "start", "sweep")


def cluster_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute squared error and cluster separation metrics for three pickup models."""
    return quality.evaluate_models(
        load_pickups(spark, data_dir),
        load_stored_models(spark, data_dir, *_EVALUATED_MODELS),
    )


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise agreement between three pickup models, independent of cluster numbering."""
    return quality.pairwise_agreement(
        load_pickups(spark, data_dir),
        load_stored_models(spark, data_dir, *_EVALUATED_MODELS),
    )


def cluster_exemplars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five cab profiles in each shift cluster that are closest to its mean."""
    shift_model = load_stored_model(spark, data_dir, "shifts", HOURS)
    return find_exemplars(load_profiles(spark, data_dir), shift_model, "point_id")


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cab profile's exact silhouette score using squared Euclidean distance.

    A negative score indicates a poor cluster assignment.
    """
    shift_model = load_stored_model(spark, data_dir, "shifts", HOURS)
    scored_df = silhouette.with_squared_silhouette(
        load_profiles(spark, data_dir), shift_model
    )
    return scored_df.select("point_id", "cluster_id", "silhouette")


def approx_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each hotspot's mean silhouette score using (non-squared) Euclidean distance."""
    hotspot_model = load_stored_model(spark, data_dir, "hotspots")
    return silhouette.approximate_silhouettes(
        load_pickups(spark, data_dir), hotspot_model
    )
