"""Compare the nearest-centre kernels with brute-force search. These tests run without Spark."""

from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from pointfold.functions import kernels
from pointfold.functions.distances import METRICS
from pointfold.functions.kernels import EUCLIDEAN, QuantizedKernel
from tests import brute

pytestmark = pytest.mark.filterwarnings("error")


def integer_vectors(max_rows: int):
    """Return a strategy for vectors of small integers, making exact ties and zero vectors common."""
    shapes = st.tuples(st.integers(1, max_rows), st.just(3))
    return arrays(float, shapes, elements=st.integers(-3, 3).map(float))


@settings(deadline=None, derandomize=True)
@given(
    integer_vectors(30),
    integer_vectors(80),
    st.sampled_from(["euclidean", "manhattan", "cosine", "tanimoto", "zero"]),
)
def test_ties_resolve_to_first_centre(points, centres, metric):
    labels, _ = METRICS[metric].kernel.rank(points.T, centres)
    assert labels.tolist() == brute.nearest(points, centres, metric).tolist()


@pytest.mark.parametrize("metric", ["euclidean", "manhattan", "cosine", "great_circle"])
@pytest.mark.parametrize("k", [1, 7, 700])
def test_labels_are_stable_when_centre_shift_is_within_margin(metric, k):
    rng = np.random.default_rng(k)
    kernel = METRICS[metric].kernel
    points = rng.normal(0, 20, (4000, 2))
    old_centres = rng.normal(0, 20, (k, 2))
    new_centres = old_centres * rng.normal(1, 0.05 / k, old_centres.shape)
    labels, margins = kernel.rank(points.T, old_centres)
    is_stable = margins >= np.sort(kernel.movement(old_centres, new_centres))[-2:].sum()
    assert labels.tolist() == brute.nearest(points, old_centres, metric).tolist()
    assert is_stable.mean() > 0.5
    assert (
        labels[is_stable].tolist()
        == brute.nearest(points[is_stable], new_centres, metric).tolist()
    )


@pytest.mark.parametrize("k", [5, 600])
def test_outlier_centre_does_not_cause_precision_loss(k):
    rng = np.random.default_rng(1)
    centres = np.vstack([[1e9, -1e9], 50 + rng.random((k, 2)) * 1e-4])
    points = np.vstack([50 + rng.random((2000, 2)) * 1e-4, [[0, 0]] * 900, [2e9, 0]])
    assert (
        EUCLIDEAN.rank(points.T, centres)[0].tolist()
        == brute.nearest(points, centres).tolist()
    )


@pytest.mark.parametrize("k", [5, 600])
def test_points_are_labelled_when_distances_overflow(k):
    centres = np.random.default_rng(2).random((k, 2))
    points = np.vstack([centres, [1e308, -1e308], [-1e308, 1e200]])
    assert EUCLIDEAN.rank(points.T, centres)[0].tolist() == [*range(k), 0, 0]


def test_quantized_search_meets_error_bound_and_labels_duplicates_consistently():
    rng = np.random.default_rng(3)
    centres = np.vstack([rng.random((200, 24)), 0.5 + rng.random((100, 24)) * 1e-5])
    points = np.vstack(
        [rng.random((500, 24)), centres[150:], rng.random((5, 24)) * 1e6]
    )
    labels, _ = QuantizedKernel(0.1).rank(np.vstack([points, points[::-1]]).T, centres)
    distances = brute.distances(points, centres)
    n = len(points)
    assert (distances[np.arange(n), labels[:n]] <= 1.1 * distances.min(axis=1)).all()
    assert labels[:n].tolist() == labels[n:][::-1].tolist()


def test_quantized_search_prunes_most_centres(monkeypatch):
    nearest_rows_spy = Mock(wraps=kernels._nearest_rows)
    monkeypatch.setattr(kernels, "_nearest_rows", nearest_rows_spy)
    rng = np.random.default_rng(4)
    blob_centres = rng.normal(0, 4, (12, 24))
    points, centres = (
        rng.choice(blob_centres, n) + rng.normal(size=(n, 24)) for n in (2000, 400)
    )
    labels, _ = QuantizedKernel(0.1).rank(points.T, centres)
    distances = brute.distances(points, centres)
    assert (distances[np.arange(2000), labels] <= 1.1 * distances.min(axis=1)).all()
    assert (
        sum(
            len(call.args[0]) * len(call.args[1])
            for call in nearest_rows_spy.call_args_list
        )
        < distances.size / 4
    )


def test_mean_of_many_duplicates_is_numerically_stable():
    points = np.tile([[-37.43734], [0.0]], 100_000)
    sums = EUCLIDEAN.sums(points, np.zeros(100_000, np.intp), np.ones(100_000), 2)
    assert (sums / 100_000).tolist() == [
        [pytest.approx(-37.43734, abs=1e-13), 0],
        [0, 0],
    ]


@settings(deadline=None, derandomize=True)
@given(
    integer_vectors(30),
    integer_vectors(80),
    st.sampled_from(["euclidean", "manhattan", "cosine", "great_circle"]),
    st.sampled_from([1, 1e9, 1e200]),
)
def test_nearest_and_rank_return_same_labels(points, centres, metric, scale):
    kernel = METRICS[metric].kernel
    centres = np.vstack([centres[:1] * scale, centres[1:]])
    with np.errstate(all="ignore"):
        assert (
            kernel.nearest(points.T, centres).tolist()
            == kernel.rank(points.T, centres)[0].tolist()
        )
