"""Parameter sweeps over cluster counts and sample sizes.

Each fit uses a systematic sample: the points whose ``row_no`` is a multiple of ``stride``.
"""

import time
from collections.abc import Mapping, Sequence
from itertools import product
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointfold.model import MODEL_SCHEMA, Model
from pointfold.operators.blocks import PointBlocks
from pointfold.operators.kmeans import fit_many, fit_stepwise, squared_errors
from pointfold.operators.layout import create_local_df
from pointfold.operators.lloyd import FitState
from pointfold.operators.numbering import on_stride, systematic_samples
from pointfold.operators.seeding import require_k

K_VALUES = (5, 10, 20)
STRIDES = (1, 10, 100)

_TIMINGS_SCHEMA = (
    "k int, stride int, n_points bigint, rounds int, prepare_seconds double, fit_seconds double, "
    "seconds_per_round double, round_seconds array<double>, total_seconds double, sse double"
)


class Trial(NamedTuple):
    k: int
    stride: int
    fit: FitState
    sse: float
    prepare_seconds: float | None = None
    iteration_seconds: Sequence[float] = ()


def first_centres(model: Model, ks: Sequence[int]) -> dict[int, Model]:
    """Return the first ``k`` centres of ``model`` for each ``k``, raising ``ValueError`` if it has too few."""
    for k in ks:
        require_k(k)
        if k > model.k:
            raise ValueError(f"k is {k}, but the model has only {model.k} centres")
    return {k: model.take(slice(k)) for k in ks}


def sweep(
    points: DataFrame, initial_models: Mapping[int, Model], strides: Sequence[int]
) -> list[Trial]:
    """Fit every ``(k, stride)`` combination with a non-empty sample. All fits share each pass over the data."""
    param_grid = {
        (k, stride): initial_models[k] for k, stride in product(initial_models, strides)
    }
    with PointBlocks.pack(
        systematic_samples(points, "row_no", strides), group="stride"
    ) as blocks:
        fits = fit_many(blocks, param_grid, group_of=itemgetter(1))
        sse_by_params = squared_errors(blocks, fits, itemgetter(1))
    return [Trial(*params, fits[params], sse) for params, sse in sse_by_params.items()]


def timed_sweep(
    points: DataFrame, initial_models: Mapping[int, Model], strides: Sequence[int]
) -> list[Trial]:
    """Run a sweep with wall-clock timing. Fits run sequentially, with one full pass per iteration.

    Preparation time covers reading ``points`` and caching the sample, and is shared by all fits with
    the same stride.
    """
    trials = []
    for stride in dict.fromkeys(strides):
        start_time = time.perf_counter()
        with PointBlocks.pack(
            points.filter(on_stride(F.col("row_no"), stride))
        ) as blocks:
            prepare_seconds = time.perf_counter() - start_time
            for k in initial_models if blocks.count() else ():
                fit_state, iteration_seconds = _timed_fit(blocks, initial_models[k])
                sse = squared_errors(blocks, {k: fit_state})[k]
                trials.append(
                    Trial(k, stride, fit_state, sse, prepare_seconds, iteration_seconds)
                )
    return trials


def timing_table(
    spark: SparkSession, trials: Sequence[Trial], read_seconds: float
) -> DataFrame:
    """Return one row per timed trial, adding the shared input's ``read_seconds`` to each preparation time."""
    rows = []
    for k, stride, fit_state, sse, prepare_seconds, iteration_seconds in trials:
        setup_seconds = read_seconds + prepare_seconds
        fit_seconds = sum(iteration_seconds)
        timings = (
            setup_seconds,
            fit_seconds,
            fit_seconds / len(iteration_seconds),
            iteration_seconds,
            setup_seconds + fit_seconds,
        )
        rows.append(
            (
                k,
                stride,
                fit_state.model.counts.sum(),
                fit_state.iterations,
                *timings,
                sse,
            )
        )
    return create_local_df(spark, rows, _TIMINGS_SCHEMA)


def model_table(spark: SparkSession, trials: Sequence[Trial]) -> DataFrame:
    """Return the fitted centres of all trials as ``(k, stride, cluster_id, center, n)`` rows."""
    rows = [
        (trial.k, trial.stride, *centre)
        for trial in trials
        for centre in trial.fit.model.to_rows()
    ]
    return create_local_df(spark, rows, f"k int, stride int, {MODEL_SCHEMA}").coalesce(
        1
    )


def _timed_fit(
    blocks: PointBlocks, initial_model: Model
) -> tuple[FitState, list[float]]:
    timestamps = [time.perf_counter()]
    fit_state = fit_stepwise(
        blocks,
        initial_model,
        on_iteration=lambda _: timestamps.append(time.perf_counter()),
    )
    return fit_state, np.diff(timestamps).tolist()
