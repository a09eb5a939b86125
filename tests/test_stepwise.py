"""Test the execution cost of stepwise fits, which make one full pass per iteration."""

import numpy as np
from pytest import approx

from pointfold.model import Model
from pointfold.operators import kmeans
from pointfold.operators.blocks import PointBlocks
from tests import brute
from tests.tables import make_points_df


def test_each_iteration_is_one_pass_without_shuffle(spark, monkeypatch):
    points = np.random.default_rng(0).normal(size=(60, 2))
    points_df = make_points_df(spark, points).localCheckpoint()
    plans = []
    original_to_arrow = type(points_df).toArrow

    def to_arrow_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_to_arrow(df)

    monkeypatch.setattr(type(points_df), "toArrow", to_arrow_spy)
    with PointBlocks.pack(points_df) as blocks:
        fitted = kmeans.fit_stepwise(blocks, Model.of(points[:3]))
    history = brute.lloyd(points, points[:3])
    assert fitted.model.centres == approx(history[-1].centres)
    assert ["Exchange" in plan for plan in plans] == [False] * len(history)
