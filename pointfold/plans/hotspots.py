"""Reporting jobs for pickup hotspots."""

from pyspark.sql import DataFrame, SparkSession

from pointfold.model import Model
from pointfold.operators import hotspots
from pointfold.operators.density import dense_regions
from pointfold.operators.members import find_outliers
from pointfold.plans.inputs import load_pickups, load_stored_model


def hotspot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hotspot's trip share, passenger count, mean fare, median trip distance and peak hour."""
    return hotspots.profile_hotspots(*_load_inputs(spark, data_dir))


def hotspot_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips and fares by origin and destination hotspot."""
    return hotspots.origin_destination_flows(*_load_inputs(spark, data_dir))


def hotspot_daily_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hotspot's daily trip share, mean position and day-to-day drift."""
    return hotspots.daily_drift(*_load_inputs(spark, data_dir))


def cluster_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pickups whose distance to their hotspot's centre exceeds three times its radius."""
    return find_outliers(*_load_inputs(spark, data_dir)).select(
        "trip_id", "cluster_id", "distance", "radius"
    )


def approx_cluster_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the radii that contain 50%, 90% and 99% of each hotspot's pickups."""
    return hotspots.radius_percentiles(
        *_load_inputs(spark, data_dir), percents=(50, 90, 99)
    )


def approx_distinct_cabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct cab count for each hotspot, per day and overall."""
    return hotspots.count_distinct_cabs(*_load_inputs(spark, data_dir))


def density_hotspots(
    spark: SparkSession,
    data_dir: str,
    cell: float = 1 / 256,
    min_points: int = 5,
    min_share: float = 1 / 2000,
) -> DataFrame:
    """Find hotspots as connected components of dense grid cells. Noise points get a null label."""
    labelled_df = dense_regions(
        load_pickups(spark, data_dir), "trip_id", cell, min_points, min_share
    )
    return labelled_df.select("trip_id", "cluster_id", "n")


def _load_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Model]:
    return load_pickups(spark, data_dir), load_stored_model(spark, data_dir, "hotspots")
