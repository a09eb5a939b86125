"""Test clustering quality metrics on edge cases where their formulas would divide by zero."""

import numpy as np
import pytest
from pytest import approx

from pointfold.model import Model
from pointfold.operators.quality import pairwise_agreement, evaluate_models
from pointfold.operators.silhouette import with_squared_silhouette
from tests.compare import assert_rows
from tests.tables import make_points_df

SPLIT = Model.of([[0], [10]])
WHOLE = Model.of([[5], [99]])


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([0, 2, 9, 11], (4, 40.5, 2 / 9)),
        ([0.1] * 7 + [9.7] * 7, (0, None, 0)),
        ([1, 9], (0, None, 0)),
        ([1, 3], (2, None, None)),
    ],
    ids=["by hand", "only copies", "only single points", "one cluster"],
)
def test_sse_and_separation_metrics(spark, values, expected):
    row = evaluate_models(
        make_points_df(spark, np.c_[values], partitions=1), {"split": SPLIT}
    ).first()
    assert (row.sse, row.calinski_harabasz, row.davies_bouldin) == approx(expected)


def test_agreement_is_invariant_to_label_permutation_and_one_when_undefined(spark):
    models = {"a": SPLIT, "b": Model.of([[10], [0]]), "c": WHOLE, "d": WHOLE}
    equivalent_pairs = {("a", "b"), ("c", "d")}
    expected = [
        (p, q, 4, *[float((p, q) in equivalent_pairs)] * 2)
        for p in models
        for q in models
        if p < q
    ]
    assert_rows(
        pairwise_agreement(make_points_df(spark, np.c_[[0, 2, 9, 11]]), models),
        expected,
    )


def test_silhouette_is_zero_for_singletons_and_for_a_single_cluster(spark):
    points_df = make_points_df(spark, np.c_[[0, 2, 10]])
    expected = [(0, 1 - 4 / 100), (1, 1 - 4 / 64), (2, 0.0)]
    assert_rows(
        with_squared_silhouette(points_df, SPLIT).select("point_id", "silhouette"),
        expected,
    )
    assert_rows(
        with_squared_silhouette(points_df, WHOLE).select("silhouette"), [(0.0,)] * 3
    )
