from math import nan, sqrt

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from pointfold.functions.sparse import sparse_euclidean, sparse_euclidean_to, to_sparse
from pointfold.functions.vectors import format_vector
from pointfold.operators.layout import create_local_df
from pointfold.operators.scoring import (
    with_comparison,
    with_distance,
    with_similarities,
)


def pairs(spark, rows):
    return create_local_df(spark, rows, "a array<double>, b array<double>")


def compute_distances(spark, rows, metric):
    return [row.distance for row in with_distance(pairs(spark, rows), metric).collect()]


PAIRS = [([0, 0], [3, 4]), ([3, 4], [3, 4]), ([1, 0], [-1, 0]), ([1, 1, 0], [1, 0, 1])]
ZERO_OR_EMPTY_PAIRS = [([0, 0], [0, 0]), ([], [])]
MALFORMED_PAIRS = [(None, [1]), ([1], [1, 2]), ([None], [1]), ([1], [nan])]


@pytest.mark.parametrize(
    ("metric", "expected"),
    [
        ("euclidean", [5, 0, 2, sqrt(2), 0, 0]),
        ("manhattan", [7, 0, 2, 2, 0, 0]),
        ("cosine", [1, 0, 2, 0.5, 1, 1]),
        ("tanimoto", [1, 0, 4 / 3, 2 / 3, None, None]),
        ("zero", [0] * 6),
    ],
)
def test_distances_match_known_values_and_are_symmetric(spark, metric, expected):
    rows = PAIRS + ZERO_OR_EMPTY_PAIRS + MALFORMED_PAIRS
    swapped = [(b, a) for a, b in rows]
    assert compute_distances(spark, rows + swapped, metric) == approx(
        (expected + [None] * len(MALFORMED_PAIRS)) * 2
    )


def test_extreme_magnitudes_do_not_overflow_or_underflow(spark):
    rows = [([3e200, 0], [0, 4e200]), ([3e-200, 0], [0, 4e-200])]
    rows += [([1e300, 0], [-1e-300, 0]), ([1e300, 0], [0, 0])]
    assert compute_distances(spark, rows, "euclidean") == approx(
        [5e200, 5e-200, 1e300, 1e300], rel=1e-15, abs=0
    )
    assert compute_distances(spark, rows, "cosine") == approx([1, 1, 2, 1])
    assert compute_distances(
        spark, [([1e200], [2e200]), ([1e-200], [2e-200])], "tanimoto"
    ) == approx([1 / 3, 1 / 3])


def test_small_difference_between_large_vectors_is_preserved(spark):
    rows = [([1e200, 1], [1e200, 4]), ([1e160, 1], [1e160, 4])]
    assert compute_distances(spark, rows, "euclidean") == [3, 3]
    assert [
        row.sim_euclidean
        for row in with_similarities(pairs(spark, rows), ["euclidean"]).collect()
    ] == [-2, -2]


def test_great_circle_distance_in_metres(spark):
    rows = [
        ([0, 0], [1, 0]),
        ([0, 0], [0, 90]),
        ([179.5, 0], [-179.5, 0]),
        ([10, 20], [-170, -20]),
    ]
    assert compute_distances(spark, rows, "great_circle") == approx(
        [111226.3, 10010367.0, 111226.3, 20020734.0]
    )
    assert compute_distances(spark, [([5, 5], [5, 5.00001])], "great_circle") == approx(
        [1.112263]
    )
    assert compute_distances(
        spark, [([-37.43734, 43.29438],) * 2, ([1], [2])], "great_circle"
    ) == [0, None]


def test_similarity_with_custom_metric(spark):
    def first_gap(a, b):
        return F.abs(a[0] - b[0])

    row = with_similarities(
        pairs(spark, [([0, 0], [3, 4])]), ["euclidean", first_gap]
    ).first()
    assert (row.sim_euclidean, row.sim_first_gap) == (-4, -2)


def test_unknown_metric_raises(spark):
    with pytest.raises(ValueError, match="unknown metric 'chessboard'"):
        with_distance(pairs(spark, []), "chessboard")


def test_comparison_truncates_toward_zero_and_clamps_to_int_range(spark):
    rows = [
        ([0, 0], [3, 4.9]),
        ([1], [0.25]),
        ([3e9], [0]),
        ([-1e308], [1e308]),
        ([], []),
        ([1], []),
    ]
    actual = [row.cmp for row in with_comparison(pairs(spark, rows)).collect()]
    assert actual == [-7, 0, 2**31 - 1, -(2**31), 0, None]


def test_sparse_distances_match_dense_even_near_centre(spark):
    centre = np.array([1e6, 0, 0.1, 1e-3])
    vectors = [centre.tolist(), [1e6, 0, 0.1, 0], [0, 0, 0, 0], [0, 4, 0, 0]]
    a = to_sparse(F.col("a"))
    b = to_sparse(F.col("b"))
    distances_df = pairs(
        spark, [(vector, centre.tolist()) for vector in vectors]
    ).select(sparse_euclidean(a, b, 4), sparse_euclidean_to(a, centre))
    expected = np.linalg.norm(vectors - centre, axis=1)
    assert np.array(distances_df.collect()) == approx(
        np.column_stack([expected, expected])
    )


def test_format_vector_uses_six_decimal_places(spark):
    values = [-1.5, 1 / 3, -0.0, -1e-9, 2e-6, -0.25, 9999.9999999, 123456789.125]
    formatted = (
        pairs(spark, [(values, None)])
        .select(format_vector(F.col("a"), len(values)))
        .first()[0]
    )
    assert formatted == f"[{', '.join(f'{value + 0.0:.6f}' for value in values)}]"
