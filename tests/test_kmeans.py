from functools import partial
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from pointfold.functions.distances import Metric, manhattan
from pointfold.functions.kernels import Kernel
from pointfold.model import MODEL_SCHEMA, Model
from pointfold.operators import grouped, kmeans, passes, seeding
from pointfold.operators.blocks import PointBlocks
from pointfold.operators.layout import create_local_df
from pointfold.operators.lloyd import StoppingCriteria
from tests import brute
from tests.compare import assert_rows
from tests.tables import make_points_df


def make_blobs(n: int, seed: int = 0) -> np.ndarray:
    """Generate overlapping clusters in which a third of the points are identical."""
    rng = np.random.default_rng(seed)
    points = rng.normal(size=(n, 2)) + rng.choice([[0, 5], [2, 6], [4, 4], [3, 9]], n)
    points[::3] = points[0]
    return points


def collect_training_history(points_df, initial_centres, **fit_kwargs):
    states = []
    assert (
        kmeans.fit(
            points_df,
            Model.of(initial_centres),
            on_iteration=states.append,
            **fit_kwargs,
        )
        is states[-1]
    )
    return states


def assert_same_history(states, expected):
    assert len(states) == len(expected)
    for state, (ids, centres, counts, _) in zip(states, expected, strict=True):
        assert (state.model.ids.tolist(), state.model.counts.tolist()) == (
            ids.tolist(),
            counts.tolist(),
        )
        assert state.model.centres == approx(centres, abs=1e-11)


@pytest.mark.parametrize(
    ("points", "start", "moved", "result"),
    [
        ([0, 2, 4, 10, 12], [0, 2], [1, 2, 2, 0], {0: (2, 3), 1: (11, 2)}),
        ([0, 1, 2], [0, 2], [1, 0], {0: (0.5, 2), 1: (2, 1)}),
        ([0, 2, 10, 12], [0, 100, 12], [2, 0], {0: (1, 2), 2: (11, 2)}),
        ([0, 0, 3], [1, 1], [0], {0: (1, 3)}),
    ],
    ids=["several iterations", "tie", "empty cluster", "equal centres"],
)
def test_fit_matches_hand_computed_results(spark, points, start, moved, result):
    states = collect_training_history(
        make_points_df(spark, np.c_[points]), np.c_[start]
    )
    fitted = states[-1]
    assert [state.moved.sum() for state in states] == moved
    assert {
        row.cluster_id: (*row.center, row.n) for row in fitted.to_table(spark).collect()
    } == result
    assert fitted.converged


def test_fit_respects_iteration_limits(spark):
    points_df = make_points_df(spark, np.c_[[0, 2, 4, 10, 12]])
    initial_model = Model.of([[0], [2]])
    partial_fit = kmeans.fit(points_df, initial_model, stopping=StoppingCriteria(2))
    assert (partial_fit.iterations, partial_fit.converged) == (2, False)
    assert kmeans.fit(points_df, partial_fit).iterations == 4
    assert (
        kmeans.fit(
            points_df, initial_model, stopping=StoppingCriteria(7, early=False)
        ).iterations
        == 7
    )


@pytest.mark.parametrize("metric", ["euclidean", "manhattan", "cosine", "great_circle"])
def test_nested_compaction_matches_lloyd_at_every_iteration(spark, monkeypatch, metric):
    monkeypatch.setattr(passes, "TASK_POINT_BYTES", 40_000)
    points = make_blobs(30_000)
    weights = np.arange(30_000) % 3 + 1
    initial_centres = points[[1, 2, 4, 5]]
    points_df = make_points_df(spark, points, riders=weights)
    states = collect_training_history(
        points_df,
        initial_centres,
        metric=metric,
        weight="riders",
        stopping=StoppingCriteria(18),
    )
    assert_same_history(
        states, brute.lloyd(points, initial_centres, metric, 18, weights)
    )


def test_compaction_makes_progress_with_few_high_dimensional_points_per_block(
    spark, monkeypatch
):
    monkeypatch.setattr(passes, "TASK_POINT_BYTES", 20_000)
    monkeypatch.setattr("pointfold.operators.blocks._BLOCK_BYTES", 60_000)
    points = np.repeat(make_blobs(120), 400, axis=1)
    initial_centres = points[[1, 2, 4]]
    assert_same_history(
        collect_training_history(make_points_df(spark, points), initial_centres),
        brute.lloyd(points, initial_centres),
    )


def test_fit_needs_far_fewer_passes_than_iterations(spark, monkeypatch):
    order_spy = Mock(wraps=passes.Order)
    monkeypatch.setattr(passes, "Order", order_spy)
    points = make_blobs(60_000)
    fitted = kmeans.fit(
        make_points_df(spark, points), Model.of(points[[1, 2, 4, 5, 7, 8]])
    )
    assert fitted.converged
    assert order_spy.call_count < fitted.iterations / 3


def test_fit_recovers_from_cache_eviction_with_nondeterministic_row_order(
    spark, monkeypatch
):
    monkeypatch.setattr(passes, "TASK_POINT_BYTES", 20_000)
    monkeypatch.setattr("pointfold.operators.blocks._BLOCK_BYTES", 20_000)
    points, states = make_blobs(15_000), []
    initial_centres = brute.lloyd(points, points[[1, 2, 4, 5]], limit=3)[-1].centres

    def permute_rows(batches):
        for batch in batches:
            yield batch.take(np.random.default_rng().permutation(len(batch)))

    def record_state_and_evict_cache(state):
        states.append(state)
        block_manager = spark._jsc.sc().env().blockManager().master()
        for rdd_id in spark._jsc.getPersistentRDDs():
            block_manager.removeRdd(rdd_id, True)

    points_df = make_points_df(spark, points)
    kmeans.fit(
        points_df.mapInArrow(permute_rows, points_df.schema),
        Model.of(initial_centres),
        on_iteration=record_state_and_evict_cache,
    )
    assert_same_history(states, brute.lloyd(points, initial_centres))


def test_fit_unpersists_cached_data(spark):
    kmeans.fit(make_points_df(spark, make_blobs(100)), Model.of([[0, 5], [3, 9]]))
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


@pytest.mark.parametrize(
    "metric", [manhattan, "tanimoto"], ids=["own", "no triangle inequality"]
)
def test_fit_supports_metrics_without_margins(spark, metric):
    points = make_blobs(300)
    weights = np.arange(300) % 3 + 1
    initial_centres = points[[1, 2, 4]]
    points_df = make_points_df(spark, points, riders=weights)
    states = collect_training_history(
        points_df,
        initial_centres,
        metric=metric,
        weight="riders",
        stopping=StoppingCriteria(4),
    )
    assert_same_history(
        states,
        brute.lloyd(
            points, initial_centres, getattr(metric, "__name__", metric), 4, weights
        ),
    )


def test_fit_many_keeps_models_and_groups_independent(spark):
    points = make_blobs(900)
    groups = np.arange(900) % 2
    initial_models = {
        (group, k): Model.of(points[[1, 2, 4, 5][:k]])
        for group in (0, 1, 2)
        for k in (2, 4)
    }
    with PointBlocks.pack(
        make_points_df(spark, points, part=groups), group="part"
    ) as blocks:
        fits = kmeans.fit_many(blocks, initial_models, group_of=lambda key: key[0])
        errors = kmeans.squared_errors(blocks, fits, lambda key: key[0])
    assert [fits[2, k].model.k for k in (2, 4)] == [0, 0]
    assert len(errors) == 4
    for (group, k), sse in errors.items():
        expected = brute.lloyd(
            points[groups == group], initial_models[group, k].centres
        )
        assert_same_history([fits[group, k]], expected[-1:])
        assert sse == approx(brute.cost(points[groups == group], expected[-1].centres))


def test_fit_from_table_handles_centres_exceeding_model_size_limit(spark, small_models):
    points = make_blobs(400)
    initial_centres = np.unique(make_blobs(180, seed=1), axis=0)
    centres_df = create_local_df(
        spark, [(i, c, 1) for i, c in enumerate(initial_centres.tolist())], MODEL_SCHEMA
    )
    ids, means, counts, _ = brute.lloyd(points, initial_centres, limit=2)[-1]
    expected = [
        (*row, 2)
        for row in zip(ids.tolist(), means.tolist(), counts.tolist(), strict=True)
    ]
    assert_rows(
        kmeans.fit_from_table(
            make_points_df(spark, points), centres_df, stopping=StoppingCriteria(2)
        ),
        expected,
    )


@pytest.mark.parametrize(
    "vector", [None, [1.0], [1.0, None], [1.0, float("nan")], [1.0, 2.0, 3.0]]
)
def test_fit_rejects_malformed_points(spark, vector):
    points_df = create_local_df(
        spark, [([0.0, 0.0],), (vector,)], "features array<double>"
    )
    with pytest.raises(Exception, match="finite values"):
        kmeans.fit(points_df, Model.of([[0, 0]]))


@pytest.mark.parametrize("weight", [None, 0])
def test_fit_rejects_invalid_weights(spark, weight):
    with pytest.raises(Exception, match="weight must be positive"):
        kmeans.fit(
            make_points_df(spark, [[0], [1]], riders=[1, weight]),
            Model.of([[0]]),
            weight="riders",
        )


@pytest.mark.parametrize(
    "large_from", [None, 150], ids=["all small", "large in two waves"]
)
def test_groups_are_fitted_independently(spark, monkeypatch, large_from):
    monkeypatch.setattr(grouped, "_LARGE_GROUPS_AT_ONCE", 2)
    points = make_blobs(700)
    keys = np.repeat(
        ["hot", "b", "c", "d", "pair", "one", None], [350, 150, 100, 47, 2, 1, 50]
    )
    expected = []
    for key in set(keys) - {None}:
        members = points[keys == key]
        history = brute.lloyd(
            members,
            members.min(axis=0) + np.c_[[1, 3, 5]] / 6 * np.ptp(members, axis=0),
        )
        rows = zip(*(column.tolist() for column in history[-1][:3]), strict=True)
        expected += [(key, *row, len(history)) for row in rows]
    points_df = make_points_df(spark, points, fleet=keys)
    initializer = partial(seeding.along_diagonals, k=3)
    assert_rows(
        grouped.fit_groups(points_df, "fleet", initializer, large_from=large_from),
        expected,
    )


def test_custom_metric_can_provide_a_kernel(spark):
    def chebyshev(a, b):
        return F.greatest(F.abs(a[0] - b[0]), F.abs(a[1] - b[1]))

    metric = Metric(
        chebyshev, Kernel(lambda a, b: np.abs(a - b).max(axis=0), triangle=True)
    )
    points_df = make_points_df(spark, make_blobs(200), fleet=[1] * 200)
    initial_model = Model.of([[0, 5], [3, 9]])
    expected = kmeans.fit(
        points_df, initial_model, metric=chebyshev, stopping=StoppingCriteria(2)
    ).model.to_rows()
    assert_rows(
        kmeans.fit(
            points_df, initial_model, metric=metric, stopping=StoppingCriteria(2)
        ).model.to_table(spark),
        expected,
    )
    group_models_df = grouped.fit_groups(
        points_df, "fleet", initial_model, metric=metric, stopping=StoppingCriteria(2)
    )
    assert_rows(group_models_df.drop("fleet", "rounds"), expected)


@pytest.mark.parametrize("size", [700, 10_000], ids=["across batches", "a batch each"])
def test_fit_groups_limits_groups_buffered_per_worker(spark, size):
    def init_centres(lo, hi):
        assert len(lo) * size < 100_000
        return lo[:, None, :]

    features = F.array(F.col("id") % size, F.col("fleet")).cast("array<double>")
    points_df = (
        spark.range(700_000)
        .withColumn("fleet", F.floor(F.col("id") / size))
        .withColumn("features", features)
    )
    expected = [
        (fleet, 0, [(size - 1) / 2, float(fleet)], size, 2)
        for fleet in range(700_000 // size)
    ]
    assert_rows(grouped.fit_groups(points_df, "fleet", init_centres), expected)
