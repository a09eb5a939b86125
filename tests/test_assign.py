from math import inf, nan

import numpy as np
import pytest

from pointfold.functions.distances import euclidean, great_circle_lat_first, tanimoto
from pointfold.functions.sparse import sparse_metric, to_sparse
from pointfold.model import MODEL_SCHEMA, Model, ModelTooLarge
from pointfold.operators import kmeans, layout
from pointfold.operators.assign import (
    assign,
    assign_from_table,
    distances_to_centres,
    recompute_distances,
)
from pointfold.operators.layout import create_local_df
from pointfold.operators.points import filter_valid_points
from pointfold.operators.radius import join_within_radius
from tests import brute
from tests.compare import assert_rows
from tests.tables import make_points_df

RNG = np.random.default_rng(5)
POINTS = RNG.integers(-4, 5, (200, 2)).astype(float)
CENTRES = RNG.integers(-9, 10, (150, 2)).astype(float)


def expected_labels(centres, metric="euclidean"):
    distances = brute.distances(POINTS, centres, metric)
    labels = brute.nearest(POINTS, centres, metric)
    return [
        (point_id, 3 * label, distances[point_id, label])
        for point_id, label in enumerate(labels.tolist())
    ]


def make_model(centres):
    return Model.of(centres, 3 * np.arange(len(centres)))


@pytest.mark.parametrize("k", [1, 9, 150])
@pytest.mark.parametrize(
    "metric", ["euclidean", "manhattan", euclidean], ids=["named", "manhattan", "own"]
)
def test_all_assignment_strategies_find_nearest_centre(spark, k, metric):
    labelled_df = assign(make_points_df(spark, POINTS), make_model(CENTRES[:k]), metric)
    assert_rows(
        labelled_df.drop("features"),
        expected_labels(CENTRES[:k], getattr(metric, "__name__", metric)),
    )


@pytest.mark.parametrize("k", [0, 9, 150])
@pytest.mark.parametrize("metric", ["euclidean", euclidean], ids=["named", "own"])
def test_malformed_points_are_kept_with_null_labels(spark, k, metric):
    vectors = [None, [], [1.0], [1.0, 2.0, 3.0], [nan, 1.0], [1.0, None], [-inf, 0.0]]
    points_df = create_local_df(
        spark, [(vector,) for vector in vectors], "features array<double>"
    )
    assert_rows(
        assign(points_df, make_model(CENTRES[:k]), metric).drop("features"),
        [(None, None)] * len(vectors),
    )


@pytest.mark.parametrize("metric", ["tanimoto", tanimoto], ids=["named", "own"])
def test_undefined_distance_ranks_last(spark, metric):
    origin_df = make_points_df(spark, [[0, 0]])
    model = Model.of([[0, 0], [1, 1]])
    assert_rows(assign(origin_df, model, metric).drop("features"), [(0, 1, 1.0)])
    assert_rows(
        assign(origin_df, model.take([0]), metric).drop("features"), [(0, 0, None)]
    )
    ranked_df = distances_to_centres(origin_df, model, metric)
    assert_rows(ranked_df.drop("features"), [(0, 1, 1.0, 1), (0, 0, None, 2)])


@pytest.mark.parametrize("metric", ["euclidean", euclidean], ids=["named", "own"])
def test_recompute_distances_preserves_labels(spark, metric):
    labelled_df = assign(
        make_points_df(spark, [[0, 0], [9, 0]]), make_model([[1, 0], [8, 0]])
    )
    recomputed_df = recompute_distances(
        labelled_df, make_model([[3, 4], [0, 0]]), metric
    )
    assert_rows(recomputed_df.drop("features"), [(0, 0, 5.0), (1, 3, 9.0)])


def test_sparse_assignment_matches_dense_for_large_values(spark):
    dense_df = make_points_df(
        spark, [[1e9, 3, 0], [1e9, 1.5, 0], [1e9, 4, 0], [0, 0, 0]]
    )
    sparse_df = dense_df.withColumn("features", to_sparse(dense_df.features))
    metric = sparse_metric(3)
    model = Model.of([[1e9, 0, 0], [1e9, 3, 0], [0, 3, 4]])
    assert_rows(
        assign(sparse_df, model, metric).drop("features"),
        [(0, 1, 0.0), (1, 0, 1.5), (2, 1, 1.0), (3, 2, 5.0)],
    )
    labelled_df = kmeans.label(
        sparse_df, kmeans.run_iteration(sparse_df, model, metric=metric), metric
    )
    centres = [[1e9, 3.5, 0], [1e9, 1.5, 0], [1e9, 3.5, 0], [0, 0, 0]]
    assert_rows(labelled_df.select("point_id", "center"), list(enumerate(centres)))
    with pytest.raises(ValueError, match="dimension 3"):
        assign(sparse_df, model, sparse_metric(4))


@pytest.mark.parametrize(
    ("centres", "message"), [([], "no centres"), ([[1, 2, 3]], "dimension 3")]
)
def test_assign_rejects_incompatible_model_for_validated_points(
    spark, centres, message
):
    with pytest.raises(ValueError, match=message):
        assign(filter_valid_points(make_points_df(spark, POINTS), 2), Model.of(centres))


def test_great_circle_with_latitude_first(spark):
    points_df = make_points_df(spark, [[60, 0]])
    model = Model.of([[61, 0], [60, 1.5]])
    metres = brute.distances([[0, 60]], [[1.5, 60]], "great_circle").item()
    for metric in ("great_circle_lat_first", great_circle_lat_first):
        assert_rows(assign(points_df, model, metric).drop("features"), [(0, 1, metres)])


def test_assign_from_table_paginates_oversized_model(spark, small_models):
    centres_df = create_local_df(
        spark, [(3 * i, c, 1) for i, c in enumerate(CENTRES.tolist())], MODEL_SCHEMA
    )
    with pytest.raises(ModelTooLarge):
        Model.collect(centres_df)
    labelled_df = assign_from_table(make_points_df(spark, POINTS), centres_df)
    assert_rows(labelled_df.drop("features"), expected_labels(CENTRES))


@pytest.mark.parametrize(
    ("build", "message"),
    [
        (lambda: Model.of([]).require(2), "no centres"),
        (lambda: Model.of([[1, 2, 3]]).require(2), "dimension 3"),
        (lambda: Model.of([[1, 2], [3]]), "same dimension"),
        (lambda: Model.of([[1, nan]]), "finite"),
        (lambda: Model.of([[1], [2]], ids=[4, 4]), "repeat"),
    ],
)
def test_invalid_models_are_rejected(build, message):
    with pytest.raises(ValueError, match=message):
        build()


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6], ids=["salted", "broadcast"])
def test_radius_join_across_date_line_and_pole(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(layout, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = np.random.default_rng(6)
    around_date_line = (rng.normal([180, 0], 0.004, (120, 2)) + 180) % 360 - 180
    around_pole = np.column_stack(
        [rng.uniform(-180, 180, 120), 90 - rng.random(120) / 200]
    )
    coordinates = rng.permutation(np.vstack([around_date_line, around_pole]))
    points = coordinates[:200]
    sites = coordinates[190:]
    joined_df = join_within_radius(
        make_points_df(spark, points), Model.of(sites).to_table(spark), 250
    )
    expected = np.argwhere(brute.distances(points, sites, "great_circle") <= 250)
    assert len(expected) > 200
    assert_rows(joined_df.drop("features"), list(map(tuple, expected.tolist())))
