"""Standalone jobs for the k-means update step: cluster sizes, partial sums, means and centroid shifts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pointfold.model import Model
from pointfold.operators import centroids
from pointfold.operators.assign import assign, assign_by_models
from pointfold.operators.layout import spread
from pointfold.plans.inputs import (
    EMBEDDING_DIM,
    load_embeddings,
    load_pickups,
    load_stored_centres,
    load_stored_model,
    load_stored_models,
    with_xy_columns,
)
from pointfold.sources.tables import read_table, overwrite_partitions, overwrite_table
from pointfold.workspace import output_folder


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the points per cluster for every stored 2D model and renumber the non-empty clusters."""
    models = Model.collect_each(
        read_table(spark, data_dir, "centroids").filter(F.size("center") == 2)
    )
    sizes = centroids.compute_cluster_stats(
        spread(load_pickups(spark, data_dir)), models
    )
    return centroids.renumber_non_empty_clusters(
        sizes.select("model_name", "cluster_id", "n")
    )


def centroid_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean embedding for each label, with one row per dimension."""
    labelled = load_embeddings(spark, data_dir).filter(F.col("label").isNotNull())
    means = centroids.cluster_means(labelled, EMBEDDING_DIM, ["label"])
    return means.select("label", F.posexplode("center").alias("dim", "value"), "n")


def partial_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pickups into mergeable sums and counts per vendor and hotspot."""
    labelled = assign(
        load_pickups(spark, data_dir), load_stored_model(spark, data_dir, "hotspots")
    )
    sums = centroids.partial_sums(labelled, 2, ["vendor", "cluster_id"])
    return with_xy_columns(sums, total="sum_").select(
        "vendor", "cluster_id", "sum_x", "sum_y", "n"
    )


def merge_partials(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the hotspots from stored daily sums, weighting the previous centroids by their counts.

    Existing daily partitions in ``output`` are preserved unless the input has trips for the same upload date.
    """
    output_dir = output_folder(spark, output)
    labelled = assign(
        load_pickups(spark, data_dir), load_stored_model(spark, data_dir, "hotspots")
    )
    labelled_with_date = labelled.withColumn("upload_date", F.to_date("upload_ts"))
    daily_sums = centroids.partial_sums(
        labelled_with_date, 2, ["upload_date", "cluster_id"]
    )
    stored_sums = overwrite_partitions(
        daily_sums, output_dir, "daily_sums", "upload_date"
    ).drop("upload_date")
    prior_sums = centroids.as_partial_sums(
        load_stored_centres(spark, data_dir, "hotspots")
    )
    merged = overwrite_table(
        centroids.merge_partials(prior_sums.unionByName(stored_sums), 2),
        output_dir,
        "model",
    )
    n_days = (F.col("parts") - 1).cast("int").alias("n_days")
    return with_xy_columns(merged, center="center_").select(
        "cluster_id", "center_x", "center_y", "n", n_days
    )


def convergence_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute centroid shifts after one iteration for three models, and count the moved centroids per model."""
    model_names = ("start", "hotspots", "sweep")
    keys = ["model_name", "cluster_id"]
    labelled = assign_by_models(
        load_pickups(spark, data_dir), load_stored_models(spark, data_dir, *model_names)
    )
    means = centroids.cluster_means(labelled, 2, keys)
    shifts = centroids.centre_shifts(
        load_stored_centres(spark, data_dir, *model_names), means, keys
    )
    n_moved = F.count_if("moved").over(Window.partitionBy("model_name"))
    return shifts.withColumn("n_moved", n_moved.cast("int"))
