"""K-means variants: alternative features, alternative distance metrics and per-group models."""

import logging
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointfold.functions.distances import MetricLike
from pointfold.functions.sparse import sparse_metric, is_valid_sparse
from pointfold.model import Model
from pointfold.operators import kmeans, seeding
from pointfold.operators.assign import assign, recompute_distances
from pointfold.operators.blocks import PointBlocks
from pointfold.operators.grouped import fit_groups
from pointfold.operators.layout import spread
from pointfold.operators.lloyd import UNTIL_CONVERGED, StoppingCriteria
from pointfold.operators.points import assemble_features
from pointfold.operators.segments import label_segments, fit_segments
from pointfold.operators.transforms import Projection
from pointfold.plans.inputs import (
    CITY_BLOCKS,
    HOURS,
    load_embeddings,
    load_pickups,
    load_profiles,
    load_stored_centres,
    load_stored_model,
    with_xy_columns,
)
from pointfold.plans.labelling import longer_leg
from pointfold.sources.models import save_model
from pointfold.sources.tables import read_table, overwrite_partitions, overwrite_table
from pointfold.sources.trip_csv import TRIP_FIELDS, validate_rows
from pointfold.workspace import output_folder

log = logging.getLogger(__name__)

SEGMENT_FEATURES = ("distance", "fare", "passengers")

_SEGMENT_STARTS = Model.of(np.outer([-1, 0, 1, 2], np.ones(len(SEGMENT_FEATURES))))
_CENTRE_COLUMNS = ("cluster_id", "center_x", "center_y", "n", "rounds")


def kmeans_fit_manhattan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit hotspots using Manhattan distance, capped at 50 iterations because convergence is not guaranteed."""
    return _fit_hotspots("manhattan", StoppingCriteria(50), spark, data_dir)


def kmeans_fit_great_circle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit hotspots using great-circle distance rather than distance in degrees, for at most 50 iterations."""
    return _fit_hotspots("great_circle", StoppingCriteria(50), spark, data_dir)


def kmeans_fit_custom_metric(
    spark: SparkSession, data_dir: str, stopping: StoppingCriteria = UNTIL_CONVERGED
) -> DataFrame:
    """Fit hotspots using a custom metric, ``longer_leg`` (Chebyshev distance), and report convergence."""
    return _fit_hotspots(longer_leg, stopping, spark, data_dir)


def kmeans_fit_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit hotspots with each pickup weighted by its passenger count."""
    points = spread(load_pickups(spark, data_dir).filter(F.col("passengers") > 0))
    fitted = kmeans.fit(
        points, load_stored_model(spark, data_dir, "start"), weight="passengers"
    )
    centres = with_xy_columns(fitted.to_table(spark), center="center_")
    return centres.select(*_CENTRE_COLUMNS, F.col("weight").cast("bigint"))


def kmeans_fit_large_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the locations of thousands of taxi stands, for at most 10 iterations."""
    stands = load_stored_centres(spark, data_dir, "stands")
    fitted = kmeans.fit_from_table(
        spread(load_pickups(spark, data_dir)), stands, stopping=StoppingCriteria(10)
    )
    return with_xy_columns(fitted, center="center_").select(*_CENTRE_COLUMNS)


def kmeans_fit_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find common routes by clustering on pickup and drop-off coordinates, for at most 20 iterations."""
    feature_cols = ["x", "y", "drop_x", "drop_y"]
    routes = spread(
        assemble_features(read_table(spark, data_dir, "trips"), feature_cols)
    )
    initial_model = seeding.ordered_pairs(load_stored_model(spark, data_dir, "start"))
    fitted = kmeans.fit(routes, initial_model, stopping=StoppingCriteria(20)).to_table(
        spark
    )
    centre_cols = [
        F.col("center")[i].alias(name) for i, name in enumerate(feature_cols)
    ]
    return fitted.select("cluster_id", *centre_cols, "n", "rounds")


def kmeans_fit_standardized(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Segment trips by standardized distance, fare and passenger count, and save the model and scaler."""
    trips = read_table(spark, data_dir, "trips").withColumn(
        "original", F.struct(*SEGMENT_FEATURES)
    )
    scaled, fitted = fit_segments(
        trips, SEGMENT_FEATURES, _SEGMENT_STARTS, output_folder(spark, output)
    )
    means = [
        F.avg(F.col("original")[name]).alias(f"mean_{name}")
        for name in SEGMENT_FEATURES
    ]
    segments = (
        assign(scaled, fitted.labeller)
        .groupBy("cluster_id")
        .agg(*means, F.count("*").alias("n"))
    )
    return segments.withColumn("rounds", F.lit(fitted.iterations))


def segment_new_trips(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a segmentation model on the trips table, then reload it to label the CSV exports."""
    output_dir = output_folder(spark, output)
    fit_segments(
        read_table(spark, data_dir, "trips"),
        SEGMENT_FEATURES,
        _SEGMENT_STARTS,
        output_dir,
    )
    data_rows = spread(
        read_table(spark, data_dir, "trip_lines").filter(F.col("byte_pos") > 0)
    )
    field_indices = [list(TRIP_FIELDS).index(name) for name in SEGMENT_FEATURES]
    labelled = label_segments(
        validate_rows(data_rows, field_indices), len(field_indices), output_dir
    )
    return overwrite_table(
        labelled.select("file_name", "byte_pos", "cluster_id", "scaled_distance"),
        output_dir,
        "labelled",
    )


def kmeans_fit_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cab profiles, returning one row per centroid and hour. Malformed vectors are counted and skipped."""
    initial_model = load_stored_model(spark, data_dir, "shifts", HOURS)
    fitted = kmeans.fit(spread(load_profiles(spark, data_dir)), initial_model)
    n_skipped = (
        read_table(spark, data_dir, "cab_profiles").count() - fitted.model.counts.sum()
    )
    log.info("left out %d vectors that are not %d finite values", n_skipped, HOURS)
    return _explode_dimensions(fitted.to_table(spark))


def kmeans_fit_tanimoto(
    spark: SparkSession, data_dir: str, stopping: StoppingCriteria = UNTIL_CONVERGED
) -> DataFrame:
    """Cluster hourly cab profiles using Tanimoto distance and report convergence."""
    points = spread(load_profiles(spark, data_dir))
    initial_model = load_stored_model(spark, data_dir, "shifts", HOURS)
    fitted = kmeans.fit(points, initial_model, metric="tanimoto", stopping=stopping)
    return _explode_dimensions(fitted.to_table(spark)).withColumn(
        "converged", F.lit(fitted.converged)
    )


def kmeans_fit_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings using cosine distance, seeded with the first ten, for at most 100 iterations."""
    points = load_embeddings(spark, data_dir)
    initial_model = seeding.first_points(points, 10, "vec_id")
    fitted = kmeans.fit(
        spread(points), initial_model, metric="cosine", stopping=StoppingCriteria(100)
    )
    labelled = recompute_distances(
        assign(points, fitted.labeller, "cosine"), fitted.model, "cosine"
    )
    return labelled.select(
        "vec_id", "cluster_id", "distance", F.lit(fitted.iterations).alias("rounds")
    )


def kmeans_fit_sparse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pickup counts per city block as sparse vectors and return the non-zero centroid values."""
    visits = read_table(spark, data_dir, "cab_visits").select(
        F.col("pickups").alias("features")
    )
    points = spread(visits.filter(is_valid_sparse(F.col("features"), CITY_BLOCKS)))
    initial_model = load_stored_model(spark, data_dir, "blocks", CITY_BLOCKS)
    fitted = kmeans.fit(
        points, initial_model, metric=sparse_metric(CITY_BLOCKS)
    ).to_table(spark)
    values = fitted.select(
        "cluster_id", F.posexplode("center").alias("idx", "value"), "n", "rounds"
    )
    return values.filter(F.col("value") != 0)


def kmeans_principal_components(
    spark: SparkSession, data_dir: str, output: str | None = None, components: int = 5
) -> DataFrame:
    """Cluster cab profiles on their principal components, and save the model and PCA projection."""
    points = load_profiles(spark, data_dir)
    output_dir = output_folder(spark, output)
    initial_model = load_stored_model(spark, data_dir, "shifts", HOURS)
    with PointBlocks.pack(spread(points)) as blocks:
        projection = Projection.learn(blocks, HOURS, components)
        with projection.apply_to_blocks(blocks) as projected_blocks:
            fitted = kmeans.fit_blocks(
                projected_blocks, projection.apply_to_model(initial_model)
            )
    save_model(spark, fitted.model, output_dir)
    overwrite_table(projection.to_table(spark), output_dir, "projection")
    projected = points.withColumn("features", projection.apply(F.col("features")))
    labelled = recompute_distances(assign(projected, fitted.labeller), fitted.model)
    return labelled.select("point_id", "cluster_id", "distance")


def kmeans_per_day(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save hotspots per pickup date. Refitting a date overwrites only that date's partition."""
    points = load_pickups(spark, data_dir).withColumn(
        "pickup_date", F.to_date("pickup_ts")
    )
    initial_model = load_stored_model(spark, data_dir, "start")
    models = fit_groups(points, "pickup_date", initial_model)
    stored_models = overwrite_partitions(
        models, output_folder(spark, output), "models", "pickup_date"
    )
    return with_xy_columns(stored_models, center="center_").select(
        "pickup_date", *_CENTRE_COLUMNS
    )


def kmeans_per_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit up to three hotspots per fleet, seeded along the diagonal of the fleet's bounding box."""
    models = fit_groups(
        load_pickups(spark, data_dir), "fleet_id", partial(seeding.along_diagonals, k=3)
    )
    return with_xy_columns(models, center="center_").select(
        "fleet_id", *_CENTRE_COLUMNS
    )


def _fit_hotspots(
    metric: MetricLike, stopping: StoppingCriteria, spark: SparkSession, data_dir: str
) -> DataFrame:
    initial_model = load_stored_model(spark, data_dir, "start")
    fitted = kmeans.fit(
        spread(load_pickups(spark, data_dir)),
        initial_model,
        metric=metric,
        stopping=stopping,
    )
    return with_xy_columns(fitted.to_table(spark), center="center_").select(
        *_CENTRE_COLUMNS, "converged"
    )


def _explode_dimensions(centres: DataFrame) -> DataFrame:
    return centres.select(
        "cluster_id", F.posexplode("center").alias("dim", "value"), "n", "rounds"
    )
