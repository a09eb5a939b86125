"""K-means fit state and the update step of Lloyd's algorithm (Lloyd 1982).

An iteration assigns each point to its nearest centre, moves every centre to the mean of its
members and permanently drops empty clusters. It only needs the clusters' *totals*: a matrix with
one row per centre holding the member count, the total weight and the weighted coordinate sums.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pointfold.functions.kernels import Kernel
from pointfold.model import Model, to_arrow_vectors


@dataclass(frozen=True)
class StoppingCriteria:
    """Stop a fit after an iteration that moves no centre, or after ``max_iterations``.

    A centre has moved if the L1 norm of its shift exceeds ``tolerance``. Set ``early=False`` to
    disable early stopping on convergence.
    """

    max_iterations: int = 300
    tolerance: float = 1e-10
    early: bool = True

    def reached(self, fit: FitState) -> bool:
        stop_early = self.early and fit.converged
        return stop_early or fit.iterations >= self.max_iterations or fit.model.k == 0


UNTIL_CONVERGED = StoppingCriteria()


@dataclass(frozen=True, eq=False)
class FitState:
    """The state of a k-means fit between iterations.

    ``model`` holds the remaining centres with their member counts. ``previous`` (their positions
    before the last iteration), ``weights`` and ``moved`` are in the same order.
    """

    model: Model
    previous: np.ndarray
    weights: np.ndarray
    moved: np.ndarray
    iterations: int

    @classmethod
    def starting_at(cls, start: Model | FitState) -> FitState:
        """Create the initial state for a model, or return an existing state to resume from."""
        if isinstance(start, FitState):
            return start
        return cls(
            start, start.centres, start.counts.astype(float), np.ones(start.k, bool), 0
        )

    @property
    def converged(self) -> bool:
        """Whether the last iteration moved no centre. Dropping a centre does not count as a move."""
        return not self.moved.any()

    @property
    def labeller(self) -> Model:
        """The model with the centres used to assign points in the last iteration."""
        return replace(self.model, centres=self.previous)

    def renumbered(self) -> FitState:
        """Return a copy with the remaining clusters numbered consecutively from 0."""
        return replace(self, model=self.model.renumbered())

    def advance(self, totals: np.ndarray, tolerance: float) -> FitState:
        """Return the state after one iteration, given the totals for the current centres."""
        non_empty = totals[:, 0] > 0
        totals = totals[non_empty]
        previous = self.model.centres[non_empty]
        centres = totals[:, 2:] / totals[:, 1:2]
        model = Model(self.model.ids[non_empty], centres, totals[:, 0].astype(np.int64))
        moved = np.abs(centres - previous).sum(axis=1) > tolerance
        return FitState(model, previous, totals[:, 1], moved, self.iterations + 1)

    def to_arrow(self) -> pa.Table:
        columns = {
            "old_center": to_arrow_vectors(self.previous),
            "weight": self.weights,
            "moved": self.moved,
            "rounds": np.full(self.model.k, self.iterations, np.int32),
            "converged": np.full(self.model.k, self.converged),
        }
        model_table = self.model.to_arrow()
        return pa.table(
            dict(zip(model_table.column_names, model_table.columns, strict=True))
            | columns
        )

    @classmethod
    def from_arrow(cls, table: pa.Table) -> FitState:
        columns = table.to_pydict()
        model = Model.of(columns["center"], columns["cluster_id"], columns["n"])
        previous = np.array(columns["old_center"]).reshape(model.centres.shape)
        weights = np.array(columns["weight"])
        moved = np.array(columns["moved"], bool)
        return cls(model, previous, weights, moved, max(columns["rounds"], default=0))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return ``(cluster_id, center, n, old_center, weight, moved, rounds, converged)`` per centre."""
        return spark.createDataFrame(self.to_arrow())


def zero_totals(model: Model) -> np.ndarray:
    return np.zeros((model.k, model.dim + 2))


def cluster_totals(
    kernel: Kernel, points, labels: np.ndarray, weights: np.ndarray, k: int
) -> np.ndarray:
    """Compute per-cluster totals for one batch of labelled points loaded by ``kernel``."""
    counts = np.bincount(labels, minlength=k)
    weight_sums = np.bincount(labels, weights, k)
    return np.column_stack(
        [counts, weight_sums, kernel.sums(points, labels, weights, k)]
    )
