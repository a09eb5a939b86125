"""Distributed passes over the data for k-means fits.

Each pass folds the data, pre-aggregating points with stable assignments (see ``folding``). A fold
that is still large is cached and folded again, so later iterations scan progressively fewer points.
A fold known to be small is shuffled to one task per fit, which iterates locally until centre drift
exceeds the fold's slack. Only cluster totals are collected to the driver.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointfold.functions.kernels import Kernel
from pointfold.model import Model
from pointfold.operators.blocks import PointBlocks
from pointfold.operators.folding import (
    FOLD_SCHEMA,
    STEP_SCHEMA,
    Order,
    drift_bound,
    fold,
    iterate,
)
from pointfold.operators.layout import parallelism
from pointfold.operators.lloyd import FitState, StoppingCriteria, zero_totals

# Input size limits for a task that iterates locally: retained points, and totals from other tasks.
TASK_POINT_BYTES = 4 << 20
TASK_TOTALS_BYTES = 128 << 20

# A fold retains a quarter of its input, or as little as an eighth if a quarter is too large for one
# task. Folding below _MIN_TASK_BYTES would cost more in extra passes than it saves in computation.
_USUAL_SHARE, _LEAST_SHARE = 1 / 4, 1 / 8
_MIN_TASK_BYTES = 256 << 10

_PARTITION_BYTES = 32 << 20


class _CachedFitState(NamedTuple):
    """Metadata for one fit's cached data, which spans at most ``pieces`` partitions.

    The data stays valid while centre drift from ``anchor`` is within ``slack``.
    """

    group: int
    point_bytes: int
    pieces: int
    anchor: Model
    slack: float

    def order_for(self, fit: FitState) -> Order:
        input_bytes = max(self.point_bytes, 1)
        target_bytes = min(
            max(input_bytes * _USUAL_SHARE, _MIN_TASK_BYTES), TASK_POINT_BYTES
        )
        return Order(
            fit, self.group, max(target_bytes / input_bytes, _LEAST_SHARE), self.anchor
        )

    @property
    def folds_into_one_task(self) -> bool:
        within_point_limit = self.point_bytes * _LEAST_SHARE <= TASK_POINT_BYTES
        return (
            within_point_limit
            and self.pieces * zero_totals(self.anchor).nbytes <= TASK_TOTALS_BYTES
        )


@dataclass
class SharedPassRunner:
    """Runs several fits together, so that they share each pass over the blocks."""

    fits: list[FitState]
    kernel: Kernel
    stopping: StoppingCriteria
    on_iteration: Callable[[int, FitState], None]

    def finish(self, blocks: PointBlocks, groups: list[int]) -> list[FitState]:
        """Run each fit to completion on the points of its group."""
        states = {}
        for index, (fit, group) in enumerate(zip(self.fits, groups, strict=True)):
            if size := blocks.sizes.get(group):
                states[index] = _CachedFitState(
                    group, size.bytes, size.blocks, fit.model, math.inf
                )
            elif not self.stopping.reached(fit):
                self._advance(index, zero_totals(fit.model))
        self._iterate_on(blocks.table, states)
        return self.fits

    def _iterate_on(self, df: DataFrame, states: dict[int, _CachedFitState]) -> None:
        """Advance the fits while ``df`` remains a valid representation of all their points."""
        while states := {
            index: state for index, state in states.items() if self._open(index, state)
        }:
            previous_fits = {index: self.fits[index] for index in states}
            fold_specs = {
                index: state.order_for(previous_fits[index])
                for index, state in states.items()
            }
            folded = df.mapInArrow(partial(fold, self.kernel, fold_specs), FOLD_SCHEMA)
            if all(state.folds_into_one_task for state in states.values()):
                self._iterate_in_tasks(folded, previous_fits)
            else:
                self._iterate_on_cached(folded, previous_fits)
            # Drop fits that made no progress, which only happens if a recomputed partition has less slack.
            states = {
                index: states[index]
                for index in states
                if self.fits[index] is not previous_fits[index]
            }

    def _open(self, index: int, state: _CachedFitState) -> bool:
        fit = self.fits[index]
        if self.stopping.reached(fit):
            return False
        return drift_bound(self.kernel, state.anchor, fit.model) <= state.slack

    def _iterate_in_tasks(self, folded: DataFrame, fits: dict[int, FitState]) -> None:
        partitioned = folded.repartitionById(len(fits), F.col("group").cast("int"))
        steps = partitioned.mapInArrow(
            partial(iterate, self.kernel, self.stopping, fits), STEP_SCHEMA
        )
        for index, totals in steps.collect():
            self._advance(
                index, np.frombuffer(totals).reshape(self.fits[index].model.k, -1)
            )

    def _iterate_on_cached(self, folded: DataFrame, fits: dict[int, FitState]) -> None:
        folded.persist()
        try:
            byte_counts = [
                F.zeroifnull(F.sum(F.length(name))).alias(name)
                for name in ("points", "totals")
            ]
            sizes = (
                folded.groupBy("group")
                .agg(*byte_counts, F.min("slack").alias("slack"))
                .collect()
            )
            num_tasks = _choose_num_tasks(
                sum(size.points for size in sizes),
                sum(size.totals for size in sizes),
                sum(zero_totals(fit.model).nbytes for fit in fits.values()),
                parallelism(folded),
            )
            states = {
                size.group: _CachedFitState(
                    size.group,
                    size.points,
                    num_tasks,
                    fits[size.group].model,
                    size.slack,
                )
                for size in sizes
            }
            self._iterate_on(folded.coalesce(num_tasks), states)
        finally:
            folded.unpersist()

    def _advance(self, index: int, totals: np.ndarray) -> None:
        self.fits[index] = self.fits[index].advance(totals, self.stopping.tolerance)
        self.on_iteration(index, self.fits[index])


def _choose_num_tasks(
    point_bytes: int, totals_bytes: int, merged_totals_bytes: int, num_cores: int
) -> int:
    """Choose enough tasks to scan a cached fold quickly, but few enough to tree-aggregate their totals."""
    return max(
        math.ceil(point_bytes / _PARTITION_BYTES),
        min(num_cores, math.ceil(2 * point_bytes / TASK_POINT_BYTES)),
        math.ceil(
            totals_bytes / max(_PARTITION_BYTES, merged_totals_bytes / _LEAST_SHARE)
        ),
    )
