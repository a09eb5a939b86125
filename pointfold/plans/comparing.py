"""Jobs that compare fits across cluster counts, sample sizes and initial centres."""

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointfold.functions.vectors import square
from pointfold.operators import kmeans
from pointfold.operators.assign import assign
from pointfold.operators.blocks import PointBlocks
from pointfold.operators.centroids import compute_cluster_stats
from pointfold.operators.layout import create_local_df, spread
from pointfold.operators.numbering import systematic_samples, with_row_number
from pointfold.operators.points import assemble_features
from pointfold.operators.sweep import (
    K_VALUES,
    STRIDES,
    first_centres,
    model_table,
    sweep,
    timed_sweep,
    timing_table,
)
from pointfold.plans.inputs import (
    load_csv_points,
    load_pickups,
    load_stored_model,
    load_stored_models,
    trip_lines,
    with_xy_columns,
)
from pointfold.sources.models import load_model, save_model
from pointfold.sources.tables import read_table, overwrite_partitions
from pointfold.sources.trip_csv import prepare_points
from pointfold.workspace import output_folder

RESTART_MODEL_NAMES = ("restart_1", "restart_2", "restart_3", "restart_4")


def kmeans_sweep(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    ks: Sequence[int] = K_VALUES,
    strides: Sequence[int] = STRIDES,
) -> DataFrame:
    """Fit k-means on the CSV data for every ``k`` and ``stride``, save each model, and report its SSE."""
    initial_models = first_centres(load_stored_model(spark, data_dir, "sweep"), ks)
    trials = sweep(load_csv_points(spark, data_dir), initial_models, strides)
    overwrite_partitions(
        model_table(spark, trials),
        output_folder(spark, output),
        "models",
        "k",
        "stride",
    )
    rows = [
        (
            t.k,
            t.stride,
            t.fit.model.counts.sum(),
            t.fit.iterations,
            t.fit.model.k,
            t.sse,
        )
        for t in trials
    ]
    schema = (
        "k int, stride int, n_points bigint, rounds int, n_clusters int, sse double"
    )
    return create_local_df(spark, rows, schema)


def fit_time_comparison(
    spark: SparkSession,
    data_dir: str,
    ks: Sequence[int] = K_VALUES,
    strides: Sequence[int] = STRIDES,
) -> DataFrame:
    """Measure preparation, per-iteration and total fit time for every ``k`` and ``stride``."""
    initial_models = first_centres(load_stored_model(spark, data_dir, "sweep"), ks)
    start_time = time.perf_counter()
    points = load_csv_points(spark, data_dir)
    read_seconds = time.perf_counter() - start_time
    return timing_table(
        spark, timed_sweep(points, initial_models, strides), read_seconds
    )


def kmeans_best_restart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit from several initialisations and save the model with the lowest SSE, breaking near-ties by name."""
    with PointBlocks.pack(spread(load_pickups(spark, data_dir))) as blocks:
        fits = kmeans.fit_many(
            blocks, load_stored_models(spark, data_dir, *RESTART_MODEL_NAMES)
        )
        sse_by_name = kmeans.squared_errors(blocks, fits)
    sse_threshold = min(sse_by_name.values(), default=0) * (1 + 1e-6)
    best_name = min(
        (name for name in sse_by_name if sse_by_name[name] <= sse_threshold),
        default=None,
    )
    if best_name:
        save_model(spark, fits[best_name].model, output_folder(spark, output))
    rows = [
        (
            name,
            fits[name].iterations,
            fits[name].model.k,
            sse_by_name[name],
            name == best_name,
        )
        for name in sse_by_name
    ]
    return create_local_df(
        spark,
        rows,
        "model_name string, rounds int, n_clusters int, sse double, best boolean",
    )


def sample_fit_full_assign(
    spark: SparkSession, data_dir: str, strides: Sequence[int] = STRIDES
) -> DataFrame:
    """Measure the effect of sampling: fit on every ``stride``-th trip, then evaluate each model on all pickups."""
    trips = with_row_number(
        read_table(spark, data_dir, "trips").select("trip_id", "x", "y"), ["trip_id"]
    )
    points = assemble_features(trips, ["x", "y"])
    initial_model = load_stored_model(spark, data_dir, "start")
    with PointBlocks.pack(
        systematic_samples(points, "row_no", strides), group="stride"
    ) as blocks:
        fits = kmeans.fit_many(
            blocks, dict.fromkeys(strides, initial_model), group_of=int
        )
    sample_sizes = F.create_map(
        [F.lit(value) for stride in fits for value in (stride, blocks.count(stride))]
    )
    stats_df = compute_cluster_stats(
        points, {stride: fit.model for stride, fit in fits.items()}, "stride"
    )
    n_sample = sample_sizes[F.col("stride")].cast("bigint").alias("n_sample")
    return with_xy_columns(stats_df, center="center_").select(
        F.col("stride").cast("int"),
        "cluster_id",
        n_sample,
        "center_x",
        "center_y",
        "n",
        "sse",
    )


def holdout_error(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a hotspot model on the CSV data, then reload it and evaluate it on holdout trips.

    For each cluster, the ``fit_`` metrics describe the CSV rows and the ``holdout_`` metrics the meter
    records, which are a separate set of trips. ``rms`` is the root-mean-square distance to the centre.
    """
    output_dir = output_folder(spark, output)
    train_df = prepare_points(trip_lines(spark, data_dir), output_dir).points
    save_model(
        spark,
        kmeans.fit(spread(train_df), load_stored_model(spark, data_dir, "start")).model,
        output_dir,
    )
    model = load_model(spark, output_dir)
    report_df = model.to_table(spark).select("cluster_id")
    for name, points in {
        "fit": train_df,
        "holdout": load_pickups(spark, data_dir),
    }.items():
        rms = F.sqrt(F.avg(square(F.col("distance")))).alias(f"{name}_rms")
        metrics_df = (
            assign(points, model)
            .groupBy("cluster_id")
            .agg(F.count("*").alias(f"{name}_n"), rms)
        )
        report_df = report_df.join(metrics_df, "cluster_id", "left").fillna(
            0, f"{name}_n"
        )
    return report_df
