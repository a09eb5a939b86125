"""Jobs that train models from scratch or compute cheap approximations of a full fit."""

import logging
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointfold.model import MODEL_SCHEMA, Model
from pointfold.operators import seeding, selection
from pointfold.operators.bisecting import bisect
from pointfold.operators.blocks import PointBlocks
from pointfold.operators.centroids import compute_cluster_stats
from pointfold.operators.classifier import class_centres, classify
from pointfold.operators.layout import create_local_df, spread
from pointfold.operators.mixture import fit_mixture
from pointfold.operators.summary import summary_to_model, grid_summary, sampled_summary
from pointfold.plans.inputs import (
    HOURS,
    load_pickups,
    load_profiles,
    load_stored_model,
    with_xy_columns,
)
from pointfold.sources.models import save_model
from pointfold.sources.tables import read_table, overwrite_table
from pointfold.workspace import output_folder

log = logging.getLogger(__name__)

SUMMARY_SIZE = 5000


def seed_farthest_first(
    spark: SparkSession, data_dir: str, output: str | None = None, k: int = 10
) -> DataFrame:
    """Save and return up to ``k`` cab profiles selected as initial centres by farthest-first traversal."""
    seeds = seeding.farthest_first(
        spread(load_profiles(spark, data_dir)), k, "point_id"
    )
    save_model(
        spark,
        Model.of([seed.features for seed in seeds]),
        output_folder(spark, output),
        "seeds",
    )
    rows = [(cluster_id, seed.key, seed.gap) for cluster_id, seed in enumerate(seeds)]
    return create_local_df(
        spark, rows, "cluster_id bigint, point_id bigint, gap double"
    )


def approx_point_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a summary of a few thousand weighted points that approximates the clustering cost of all pickups.

    The ``summary_errors`` table reports the approximation error for each stored 2D model with up to 20 centres.
    """
    points_df = load_pickups(spark, data_dir)
    output_dir = output_folder(spark, output)
    summary_df = overwrite_table(
        grid_summary(points_df, 2, SUMMARY_SIZE), output_dir, "summary"
    )
    models = Model.collect_each(
        read_table(spark, data_dir, "centroids").filter(F.size("center") == 2)
    )
    if small_models := {name: model for name, model in models.items() if model.k <= 20}:
        overwrite_table(
            _summary_errors(points_df, summary_to_model(summary_df), small_models),
            output_dir,
            "summary_errors",
        )
    return with_xy_columns(summary_df, features="").select(
        "x", "y", F.col("n").cast("double").alias("weight")
    )


def approx_kmeans_fit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit hotspots on a grid summary and save the model with exact statistics computed over all pickups."""
    points_df = load_pickups(spark, data_dir)
    initial_model = load_stored_model(spark, data_dir, "start")
    summary = summary_to_model(grid_summary(points_df, 2, SUMMARY_SIZE))
    fitted_model = selection.fit_summary(
        summary, initial_model.k, also_from=[initial_model]
    )
    # If there are fewer distinct points than centres, the unused centres keep their initial positions.
    model = Model.of([*fitted_model.centres, *initial_model.centres[fitted_model.k :]])
    stats_df = compute_cluster_stats(points_df, {"fitted": model}).drop("model_name")
    model_df = overwrite_table(stats_df, output_folder(spark, output), "model")
    return with_xy_columns(model_df, center="center_").select(
        "cluster_id", "center_x", "center_y", "n", "sse"
    )


def kmeans_full_k(
    spark: SparkSession, data_dir: str, output: str | None = None, k: int = 20
) -> DataFrame:
    """Fit and save exactly ``k`` hotspots. The ``baseline`` column is the SSE of the existing hotspot model."""
    points_df = load_pickups(spark, data_dir)
    summary = summary_to_model(grid_summary(points_df, 2, SUMMARY_SIZE))
    with PointBlocks.pack(spread(points_df)) as blocks:
        fit = selection.learn(blocks, summary, [k]).get(k)
        baseline_stats = selection.compute_model_stats(
            blocks, {"hotspots": load_stored_model(spark, data_dir, "hotspots")}
        )
    rows = []
    if fit:
        model = fit.model
        save_model(spark, model, output_folder(spark, output))
        baseline_sse = np.full(model.k, baseline_stats["hotspots"].sse)
        rows = zip(
            model.ids,
            *model.centres.T,
            model.counts,
            fit.errors,
            baseline_sse,
            strict=True,
        )
    schema = "cluster_id bigint, center_x double, center_y double, n bigint, sse double, baseline double"
    return create_local_df(spark, rows, schema)


def choose_k(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    ks: Sequence[int] = range(2, 11),
) -> DataFrame:
    """Cluster the cab profiles for each ``k`` and save the model with the highest variance ratio."""
    points_df = load_profiles(spark, data_dir)
    with PointBlocks.pack(spread(points_df)) as blocks:
        summary = sampled_summary(points_df, blocks, 50 * max(ks))
        fits = selection.learn(blocks, summary, [k for k in ks if k < summary.k])
    best_k = max(sorted(fits), key=lambda k: fits[k].variance_ratio, default=None)
    if best_k:
        save_model(spark, fits[best_k].model, output_folder(spark, output))
    rows = [
        (k, *centre, fit.sse, fit.variance_ratio, k == best_k)
        for k, fit in sorted(fits.items())
        for centre in fit.model.to_rows()
    ]
    return create_local_df(
        spark, rows, f"k int, {MODEL_SCHEMA}, sse double, score double, chosen boolean"
    )


def bisecting_kmeans(
    spark: SparkSession, data_dir: str, output: str | None = None, k: int = 8
) -> DataFrame:
    """Fit and save a bisecting k-means tree with ``k`` clusters, and return each cab profile's path in it."""
    points_df = load_profiles(spark, data_dir)
    with PointBlocks.pack(spread(points_df)) as blocks:
        tree = bisect(blocks, k)
    overwrite_table(
        tree.to_table(spark).coalesce(1), output_folder(spark, output), "tree"
    )
    return points_df.select("point_id", tree.path_of(F.col("features")).alias("path"))


def soft_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit hotspots as a Gaussian mixture and write each pickup's most likely component with its probability."""
    points_df = spread(load_pickups(spark, data_dir).select("trip_id", "features"))
    mixture, log_density = fit_mixture(
        points_df, load_stored_model(spark, data_dir, "hotspots")
    )
    overwrite_table(
        mixture.label(points_df).drop("features"),
        output_folder(spark, output),
        "memberships",
    )
    covariance = F.col("covariance")
    return with_xy_columns(mixture.to_table(spark), mean="mean_").select(
        "cluster_id",
        "weight",
        "mean_x",
        "mean_y",
        covariance[0][0].alias("var_x"),
        covariance[1][1].alias("var_y"),
        covariance[1][0].alias("cov_xy"),
        F.lit(log_density).alias("log_density"),
    )


def nearest_centroid_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save one centre per ``shift_kind`` label and predict the shift of every cab profile."""
    points_df = load_profiles(spark, data_dir)
    centres_df = overwrite_table(
        class_centres(points_df, HOURS, "shift_kind"),
        output_folder(spark, output),
        "model",
    )
    is_correct = F.col("predicted") == F.col("shift_kind")
    return classify(points_df, centres_df).select(
        "point_id", "predicted", "distance", is_correct.alias("correct")
    )


def _summary_errors(
    points: DataFrame, summary: Model, models: dict[str, Model]
) -> DataFrame:
    rows = []
    for name, cost in (
        compute_cluster_stats(points, models)
        .groupBy("model_name")
        .agg(F.sum("sse"))
        .collect()
    ):
        estimated_cost = (
            selection.summary_cost(summary, models[name]) if summary.k else 0.0
        )
        relative_error = estimated_cost / cost - 1 if cost else 0.0
        log.info(
            "the summary misses the cost of model %s by %.3f%%",
            name,
            100 * relative_error,
        )
        rows.append((name, cost, estimated_cost, relative_error))
    schema = (
        "model_name string, cost double, summary_cost double, relative_error double"
    )
    return create_local_df(points.sparkSession, rows, schema).coalesce(1)
