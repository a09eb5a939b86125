"""Test summaries, model selection and neighbour search on inputs large enough to require approximation."""

from unittest.mock import patch

import numpy as np
import pytest
from pytest import approx

from pointfold.model import Model
from pointfold.operators import neighbours, selection
from pointfold.operators.blocks import PointBlocks
from pointfold.operators.classifier import class_centres, classify
from pointfold.operators.grid import Grid
from pointfold.operators.mixture import fit_mixture
from pointfold.operators.neighbours import find_nearest_neighbours
from pointfold.operators.silhouette import approximate_silhouettes
from pointfold.operators.summary import summary_to_model, grid_summary, sampled_summary
from pointfold.operators.transforms import Standardizer
from tests import brute
from tests.tables import make_points_df

DISTRICT_CENTRES = np.random.default_rng(0).uniform(0, 30, (8, 2))


def make_city_points(n: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    points = rng.choice(DISTRICT_CENTRES, n) + rng.normal(size=(n, 2)) * rng.choice(
        [0.3, 2], (n, 1)
    )
    points[::3] = points[1]
    return points


@pytest.mark.parametrize("strays", [[], [[1e7, -1e7]]], ids=["compact", "far outlier"])
def test_grid_summary_respects_size_limit_and_preserves_cost(spark, strays):
    points = np.array([*make_city_points(20_000), *strays])
    summary = summary_to_model(grid_summary(make_points_df(spark, points), 2, 1000))
    centres = np.array([*DISTRICT_CENTRES, *strays])
    assert 300 < summary.k <= 1000
    assert summary.counts.sum() == len(points)
    assert selection.summary_cost(summary, Model.of(centres)) == approx(
        brute.cost(points, centres), rel=0.04
    )


@pytest.mark.parametrize(
    "strays",
    [[[3e5, 0], [1e9, 5], [-1e15, 1e15]], make_city_points(5000) + 1e9],
    ids=["three magnitudes", "a second city"],
)
def test_outliers_do_not_trigger_extra_scan(spark, strays):
    points = np.array([*make_city_points(20_000), *strays])
    with patch.object(Grid, "refine", side_effect=AssertionError):
        summary = summary_to_model(grid_summary(make_points_df(spark, points), 2, 2000))
    centres = np.array([*DISTRICT_CENTRES, *strays[:8]])
    assert summary.counts.sum() == len(points)
    assert selection.summary_cost(summary, Model.of(centres)) == approx(
        brute.cost(points, centres), rel=0.02
    )


def test_coarse_grid_is_refined_or_raises(spark, monkeypatch):
    monkeypatch.setattr("pointfold.operators.grid._lines", lambda *_: np.zeros(1))
    points_df = make_points_df(spark, np.repeat(DISTRICT_CENTRES, 3, axis=0))
    assert summary_to_model(grid_summary(points_df, 2, 100)).counts.tolist() == [3] * 8
    monkeypatch.setattr("pointfold.operators.grid._REFINEMENTS", 0)
    with pytest.raises(RuntimeError, match="too coarse"):
        grid_summary(points_df, 2, 100)
    with pytest.raises(RuntimeError, match="too coarse"):
        approximate_silhouettes(points_df, Model.of(DISTRICT_CENTRES[:2]))


def test_fit_mixture_raises_when_not_converged(spark):
    with pytest.raises(RuntimeError, match="did not settle"):
        fit_mixture(
            make_points_df(spark, make_city_points(500)),
            Model.of(DISTRICT_CENTRES),
            max_iterations=1,
        )


@pytest.mark.parametrize(
    ("strays", "reach"), [(1, 900), (150, 900), (600, 3000), (600, 1e7)]
)
def test_approximate_silhouettes_with_many_points_per_cell(spark, strays, reach):
    points = np.vstack(
        [
            make_city_points(6000),
            np.random.default_rng(4).uniform(-reach, reach, (strays, 2)),
        ]
    )
    labels = brute.nearest(points, DISTRICT_CENTRES)
    scores = brute.silhouettes(points, labels)
    actual = approximate_silhouettes(
        make_points_df(spark, points), Model.of(DISTRICT_CENTRES), cells=100
    ).collect()
    assert {row.cluster_id: row.mean_silhouette for row in actual} == approx(
        {cluster_id: scores[labels == cluster_id].mean() for cluster_id in range(8)},
        abs=0.01,
    )


def test_learn_reseeds_centres_missing_from_summary(spark):
    points = np.repeat(DISTRICT_CENTRES, [500, 1, 1, 2, 3, 5, 8, 13], axis=0)
    with PointBlocks.pack(make_points_df(spark, points)) as blocks:
        fits = selection.learn(blocks, Model.of([[0, 0], [-999, -999]]), [3, 20])
    assert [fits[k].model.k for k in (3, 20)] == [3, 8]
    assert fits[20].sse == approx(0, abs=1e-20)


def test_sampled_summary_finds_rare_points_among_duplicates(spark):
    points_df = make_points_df(
        spark, np.repeat(DISTRICT_CENTRES, [5000, 1, 1, 1, 1, 1, 1, 1], axis=0)
    )
    with PointBlocks.pack(points_df) as blocks:
        assert sorted(sampled_summary(points_df, blocks, 20).counts) == [1] * 7 + [5000]


@pytest.mark.parametrize(
    ("dim", "options"),
    [(4, {"fanout": 6, "task_rows": 200}), (24, {})],
    ids=["nested and crowded cells", "no structure, so the search must widen"],
)
def test_neighbour_search_meets_recall_target(spark, dim, options):
    points = np.random.default_rng(2).normal(size=(2400, dim))
    points[::3] = np.outer(np.arange(1, 801), points[1])
    neighbours_df = find_nearest_neighbours(
        make_points_df(spark, points), "point_id", **options
    )
    assert brute.neighbour_recall(neighbours_df, np.arange(len(points)), points) >= 0.93


def test_expanding_search_does_not_repeat_comparisons(spark, monkeypatch):
    probes = []
    comparison_counts = []
    original_matches = neighbours._matches

    def matches_spy(queries_df, index_df, *args, **kwargs):
        cell_sizes = dict(index_df.groupBy("cell").count().collect())
        new_probes = [
            (row.id, cell)
            for row in queries_df.select("id", "cells").collect()
            for cell in row.cells
        ]
        probes.extend(new_probes)
        comparison_counts.append(sum(cell_sizes.get(cell, 0) for _, cell in new_probes))
        return original_matches(queries_df, index_df, *args, **kwargs)

    monkeypatch.setattr(neighbours, "_matches", matches_spy)
    find_nearest_neighbours(
        make_points_df(spark, np.random.default_rng(5).normal(size=(4000, 10))),
        "point_id",
    )
    assert len(comparison_counts) > 1 and len(set(probes)) == len(probes)
    assert sum(comparison_counts) < 4000**2 / 2


def test_neighbour_search_returns_all_other_points_for_small_input(spark):
    points = np.array([[1.0, 0], [0, 1], [-1, 0.1]])
    neighbours_df = find_nearest_neighbours(make_points_df(spark, points), "point_id")
    assert brute.neighbour_recall(neighbours_df, np.arange(3), points) == 1


def test_constant_features_standardize_to_zero_across_partitions(spark):
    points_df = make_points_df(
        spark, [[value, *np.arange(1, 30) / 70] for value in range(200)], partitions=7
    )
    scaler = Standardizer.learn(points_df, 30)
    scaled = np.array(
        [row[0] for row in points_df.select(scaler.apply(points_df.features)).collect()]
    )
    assert not scaled[:, 1:].any()
    assert (scaled[:, 0].mean(), scaled[:, 0].std()) == approx((0, 1))


def test_classifier_labels_held_out_points(spark):
    rng = np.random.default_rng(3)
    true_labels = rng.integers(0, 3, 600)
    train_labels = [
        f"class {label}" if i % 2 else None for i, label in enumerate(true_labels)
    ]
    points_df = make_points_df(
        spark, 4 * np.eye(3)[true_labels] + rng.normal(size=(600, 3)), kind=train_labels
    )
    predictions = classify(
        points_df.filter("kind IS NULL"), class_centres(points_df, 3, "kind")
    ).collect()
    assert (
        np.mean(
            [
                row.predicted == f"class {true_labels[row.point_id]}"
                for row in predictions
            ]
        )
        > 0.97
    )


@pytest.mark.parametrize("copies", [1, 20])
def test_neighbour_search_prunes_cells_that_cannot_contain_closer_points(
    spark, monkeypatch, copies
):
    probed_cell_sizes = []
    original_matches = neighbours._matches

    def matches_spy(queries_df, index_df, *args, **kwargs):
        cell_sizes = dict(index_df.groupBy("cell").count().collect())
        probed_cell_sizes.extend(
            cell_sizes.get(cell, 0)
            for row in queries_df.select("cells").collect()
            for cell in row.cells
        )
        return original_matches(queries_df, index_df, *args, **kwargs)

    monkeypatch.setattr(neighbours, "_matches", matches_spy)
    points = np.tile(
        np.random.default_rng(6).normal(size=(4000 // copies, 3)), (copies, 1)
    )
    neighbours_df = find_nearest_neighbours(make_points_df(spark, points), "point_id")
    assert brute.neighbour_recall(neighbours_df, np.arange(4000), points) >= 0.93
    assert len(probed_cell_sizes) < 2 * 4000
    assert sum(probed_cell_sizes) < 300 * 4000
