"""Tests for the task functions of a k-means pass, on integer grids where ties are common. No Spark job is needed."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pointfold.functions.distances import get_kernel
from pointfold.model import Model, to_arrow_vectors
from pointfold.operators.blocks import Block, encode
from pointfold.operators.folding import Order, fold, iterate
from pointfold.operators.lloyd import FitState, StoppingCriteria
from tests import brute

STOPPING = StoppingCriteria(25)


@settings(deadline=None, derandomize=True, max_examples=300)
@given(
    seed=st.integers(0, 10**6),
    dim=st.integers(1, 3),
    k=st.integers(1, 7),
    share=st.sampled_from([0.05, 0.25, 0.6]),
    metric=st.sampled_from(["euclidean", "manhattan"]),
)
def test_iterating_on_folded_points_matches_full_lloyd(seed, dim, k, share, metric):
    rng = np.random.default_rng(seed)
    kernel = get_kernel(metric)
    points = rng.integers(0, 25, (400, dim)).astype(float)
    initial_centres = rng.integers(-5, 30, (k, dim))
    partitions = [
        list(encode([Block(0, pa.record_batch({"features": to_arrow_vectors(part)}))]))
        for part in np.split(points, [3, 150])
    ]
    fit = FitState.starting_at(Model.of(initial_centres).distinct())
    history = []
    while not STOPPING.reached(fit):
        orders = {0: Order(fit, 0, share, fit.model)}
        folded = [
            row for partition in partitions for row in fold(kernel, orders, partition)
        ]
        for step in list(iterate(kernel, STOPPING, {0: fit}, folded)):
            totals = np.frombuffer(step["totals"][0].as_py()).reshape(fit.model.k, -1)
            fit = fit.advance(totals, STOPPING.tolerance)
            history.append(fit.model.to_rows())
    expected = brute.lloyd(points, initial_centres, metric, STOPPING.max_iterations)
    assert history == [
        Model(ids, centres, counts).to_rows() for ids, centres, counts, _ in expected
    ]
