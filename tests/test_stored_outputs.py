"""Tests for the artifacts built-in jobs save alongside their results, loaded as a downstream job would."""

import logging

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pytest import approx

from pointfold.model import Model
from pointfold.operators.assign import assign
from pointfold.operators.bisecting import ClusterTree
from pointfold.operators.classifier import classify
from pointfold.operators.segments import label_segments
from pointfold.operators.transforms import Projection
from pointfold.plans import comparing, inputs, inputs_sql, learning, variants
from pointfold.sources.models import load_model, save_model
from tests import brute
from tests.compare import assert_rows, run_sql
from tests.tables import make_points_df


@pytest.mark.parametrize("job", [learning.kmeans_full_k, learning.approx_kmeans_fit])
def test_fitted_hotspot_model_is_saved(spark, sample_dir, tmp_path, job):
    rows = sorted(job(spark, sample_dir, str(tmp_path)).collect())
    expected = [(row.cluster_id, [row.center_x, row.center_y], row.n) for row in rows]
    assert load_model(spark, str(tmp_path)).to_rows() == expected


def test_chosen_k_model_and_farthest_first_seeds_are_saved(spark, sample_dir, tmp_path):
    chosen = learning.choose_k(spark, sample_dir, str(tmp_path), ks=(2, 6)).filter(
        "chosen"
    )
    assert_rows(
        chosen.select("cluster_id", "center", "n"),
        load_model(spark, str(tmp_path)).to_rows(),
    )
    point_ids, points = brute.profiles(sample_dir)
    seeds = learning.seed_farthest_first(spark, sample_dir, str(tmp_path), 3)
    seed_ids = [row.point_id for row in sorted(seeds.collect())]
    assert (
        load_model(spark, str(tmp_path), "seeds").centres.tolist()
        == points[np.searchsorted(point_ids, seed_ids)].tolist()
    )


def test_best_restart_model_is_saved(spark, sample_dir, tmp_path):
    min_sse = (
        comparing.kmeans_best_restart(spark, sample_dir, str(tmp_path))
        .agg(F.min("sse"))
        .first()[0]
    )
    assert brute.cost(
        brute.pickups(sample_dir), load_model(spark, str(tmp_path)).centres
    ) == approx(min_sse)


def test_sweep_saves_every_model_and_rejects_k_above_available_centres(
    spark, sample_dir, tmp_path
):
    points = np.array(
        run_sql(
            f"SELECT row_no, x, y FROM {inputs_sql.CSV_ROWS} WHERE is_valid", sample_dir
        )[1]
    )
    for row in comparing.kmeans_sweep(
        spark, sample_dir, str(tmp_path), (2, 20), (1, 7)
    ).collect():
        model = load_model(
            spark, str(tmp_path), f"models/k={row.k}/stride={row.stride}"
        )
        assert brute.cost(
            points[points[:, 0] % row.stride == 0, 1:], model.centres
        ) == approx(row.sse)
    for job in (comparing.kmeans_sweep, comparing.fit_time_comparison):
        with pytest.raises(ValueError, match="only 20 centres"):
            job(spark, sample_dir, ks=(20, 50))


def test_saved_classifier_tree_and_projection_reproduce_job_labels(
    spark, sample_dir, tmp_path
):
    points = inputs.load_profiles(spark, sample_dir)
    output_dir = str(tmp_path)
    features = F.col("features")

    predicted = learning.nearest_centroid_classifier(
        spark, sample_dir, output_dir
    ).select("point_id", "predicted")
    assert_rows(
        classify(points, spark.read.parquet(f"{output_dir}/model")).select(
            predicted.columns
        ),
        predicted.collect(),
    )

    tree_paths = learning.bisecting_kmeans(spark, sample_dir, output_dir, k=4).collect()
    tree = ClusterTree.from_table(spark.read.parquet(f"{output_dir}/tree"))
    assert_rows(points.select("point_id", tree.path_of(features)), tree_paths)

    labels = variants.kmeans_principal_components(spark, sample_dir, output_dir).drop(
        "distance"
    )
    projection = Projection.from_table(spark.read.parquet(f"{output_dir}/projection"))
    relabelled = assign(
        points.withColumn("features", projection.apply(features)),
        load_model(spark, output_dir),
    )
    assert_rows(relabelled.select(labels.columns), labels.collect())


def test_new_trips_are_labelled_using_saved_feature_scaling(spark, data_dir, tmp_path):
    trips = brute.rows(data_dir, "trips")
    training = np.array(
        [[row[name] for name in variants.SEGMENT_FEATURES] for row in trips], float
    )
    training = training[np.isfinite(training).all(axis=1)]
    mean = training.mean(axis=0)
    scale = np.where(np.ptp(training, axis=0) > 0, training.std(axis=0), np.inf)
    ids, centres, _, _ = brute.lloyd(
        (training - mean) / scale, np.outer([-1, 0, 1, 2], [1, 1, 1])
    )[-1]
    feature_exprs = ", ".join(
        inputs_sql.parse_decimal(f"fields[{index}]") for index in (5, 8, 4)
    )
    _, rows = run_sql(
        f"SELECT {feature_exprs} FROM {inputs_sql.CSV_ROWS} ORDER BY row_no", data_dir
    )
    distances = brute.distances((np.array(rows, float) - mean) / scale, centres)

    labelled = sorted(
        variants.segment_new_trips(spark, data_dir, str(tmp_path)).collect()
    )
    expected = [
        (None, None) if np.isnan(row).any() else (ids[row.argmin()], approx(row.min()))
        for row in distances
    ]
    assert [row[2:] for row in labelled] == expected
    with pytest.raises(ValueError, match="scale has dimension 3"):
        label_segments(make_points_df(spark, [[1, 2]]), 2, str(tmp_path))
    save_model(spark, Model.of([[1, 2]]), str(tmp_path))
    with pytest.raises(ValueError, match="model has dimension 2"):
        label_segments(make_points_df(spark, [[1, 2, 3]]), 3, str(tmp_path))


def test_refitting_a_day_overwrites_only_that_days_model(spark, sample_dir, tmp_path):
    output_dir = str(tmp_path / "out")
    trip = next(row for row in brute.rows(sample_dir, "trips") if row["pickup_ts"])
    before = variants.kmeans_per_day(spark, sample_dir, output_dir).collect()
    trips = pq.read_table(f"{sample_dir}/trips.parquet")
    pq.write_table(
        trips.from_pylist([trip | {"x": -37.5, "y": 43.2}], trips.schema),
        tmp_path / "trips.parquet",
    )
    (tmp_path / "centroids.parquet").symlink_to(f"{sample_dir}/centroids.parquet")
    after = variants.kmeans_per_day(spark, str(tmp_path), output_dir)
    day = trip["pickup_ts"].date()
    assert_rows(
        after.filter(after.pickup_date != day),
        [row for row in before if row.pickup_date != day],
    )
    assert_rows(
        after.filter(after.pickup_date == day).select("center_x", "center_y", "n"),
        [(-37.5, 43.2, 1)],
    )


def test_wide_fit_logs_dropped_row_count(spark, odd_dir, caplog):
    with caplog.at_level(logging.INFO, "pointfold"):
        variants.kmeans_fit_wide(spark, odd_dir)
    assert (
        f"left out {len(brute.rows(odd_dir, 'cab_profiles')) - len(brute.profiles(odd_dir)[0])} "
        in caplog.text
    )
