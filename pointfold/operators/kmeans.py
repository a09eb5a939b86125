"""Fit k-means to a DataFrame of valid points (see ``points.assemble_features`` and ``points.filter_valid_points``).

Each centre is updated to the arithmetic mean of its points, regardless of the distance metric.
Convergence is guaranteed only for Euclidean distance; other metrics rely on the iteration limit.
"""

from collections.abc import Callable, Hashable, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointfold.functions.distances import (
    Metric,
    MetricLike,
    get_kernel,
    manhattan,
    resolve_metric,
)
from pointfold.functions.kernels import EUCLIDEAN, Kernel
from pointfold.functions.vectors import vector_sum
from pointfold.model import MAX_MODEL_VALUES, Model, ModelTooLarge, to_arrow_vectors
from pointfold.operators.assign import assign, assign_from_table, with_centres
from pointfold.operators.blocks import Block, PointBlocks
from pointfold.operators.centroids import cluster_means
from pointfold.operators.lloyd import (
    UNTIL_CONVERGED,
    FitState,
    StoppingCriteria,
    cluster_totals,
    zero_totals,
)
from pointfold.operators.passes import SharedPassRunner
from pointfold.workspace import checkpoint


def fit(
    points: DataFrame,
    start: Model | FitState,
    *,
    metric: MetricLike = "euclidean",
    stopping: StoppingCriteria = UNTIL_CONVERGED,
    weight: str | None = None,
    on_iteration: Callable[[FitState], None] = lambda state: None,
    stepwise: bool = False,
) -> FitState:
    """Fit k-means from the initial centres in ``start``, or resume an earlier fit.

    ``weight`` names a column of positive sample weights. ``on_iteration`` is called with the state
    after every iteration. One pass over the points usually completes several iterations, so their
    callbacks fire together; with ``stepwise``, each iteration has its own pass and is reported before
    the next begins. For sparse points use ``sparse_metric``. Empty input produces an empty model.
    """
    kernel = resolve_metric(metric).kernel
    state = FitState.starting_at(start)
    if kernel is None:
        return _fit_by_expression(points, state, metric, stopping, weight, on_iteration)
    with PointBlocks.pack(
        points, weight=weight, dim=state.model.dim if kernel.dense else None
    ) as blocks:
        fit_fn = fit_stepwise if stepwise else fit_blocks
        return fit_fn(
            blocks, start, metric=metric, stopping=stopping, on_iteration=on_iteration
        )


def fit_blocks(
    blocks: PointBlocks,
    start: Model | FitState,
    *,
    metric: Metric | str = "euclidean",
    stopping: StoppingCriteria = UNTIL_CONVERGED,
    on_iteration: Callable[[FitState], None] = lambda state: None,
) -> FitState:
    """Like ``fit``, for points that are already packed into blocks."""
    fits = fit_many(
        blocks,
        {0: start},
        metric=metric,
        stopping=stopping,
        on_iteration=lambda _, state: on_iteration(state),
    )
    return fits[0]


def fit_stepwise(
    blocks: PointBlocks,
    start: Model | FitState,
    *,
    metric: Metric | str = "euclidean",
    stopping: StoppingCriteria = UNTIL_CONVERGED,
    on_iteration: Callable[[FitState], None] = lambda state: None,
) -> FitState:
    """Like ``fit_blocks``, with one full pass per iteration so that each can be saved or timed separately."""
    kernel = get_kernel(metric)
    state = FitState.starting_at(start)
    while not stopping.reached(state):
        zeros = zero_totals(state.model)
        totals = blocks.total(
            partial(_block_totals, kernel, state.model.centres), None, zeros.size
        ).get(0, zeros)
        state = state.advance(totals.reshape(zeros.shape), stopping.tolerance)
        on_iteration(state)
    return state


def fit_with_labels(
    points: DataFrame,
    start: Model | FitState,
    on_iteration: Callable[[FitState, DataFrame], None],
    *,
    metric: MetricLike = "euclidean",
    stopping: StoppingCriteria = UNTIL_CONVERGED,
) -> FitState:
    """Run a stepwise ``fit``, passing each state and its labelled points (see ``label``) to ``on_iteration``.

    Labels are computed from the fit's cached blocks, so no iteration rescans ``points`` or triggers
    code generation for its centres. Consume the labelled DataFrame before ``on_iteration`` returns.
    """
    kernel = resolve_metric(metric).kernel
    options = {"metric": metric, "stopping": stopping}
    if kernel is None:
        return fit(
            points,
            start,
            on_iteration=lambda state: on_iteration(
                state, label(points, state, metric)
            ),
            **options,
        )
    passthrough_cols = points.drop("features").columns
    dim = FitState.starting_at(start).model.dim
    schema = f"{points.select('features', *passthrough_cols).schema.toDDL()}, cluster_id bigint, center array<double>"
    with PointBlocks.pack(
        points, carry=passthrough_cols, dim=dim if kernel.dense else None
    ) as blocks:

        def report_iteration(state: FitState) -> None:
            on_iteration(
                state, blocks.scan(partial(_label_block, kernel, state), schema)
            )

        return fit_stepwise(blocks, start, on_iteration=report_iteration, **options)


def fit_many[Name: Hashable](
    blocks: PointBlocks,
    initial_states: Mapping[Name, Model | FitState],
    *,
    group_of: Callable[[Name], int] = lambda name: 0,
    metric: Metric | str = "euclidean",
    stopping: StoppingCriteria = UNTIL_CONVERGED,
    on_iteration: Callable[[Name, FitState], None] = lambda name, state: None,
) -> dict[Name, FitState]:
    """Run several fits that share every pass over ``blocks``, each on the points of its group."""
    names = list(initial_states)
    # Deduplicate centres: duplicates would tie for all of their points, leaving no margin for folding.
    fits = [
        FitState.starting_at(s.distinct() if isinstance(s, Model) else s)
        for s in initial_states.values()
    ]
    if sum(state.model.centres.size for state in fits) > MAX_MODEL_VALUES:
        raise ModelTooLarge(
            f"the centres of {len(fits)} fits are too many to share passes"
        )
    runner = SharedPassRunner(
        fits,
        get_kernel(metric),
        stopping,
        lambda i, state: on_iteration(names[i], state),
    )
    return dict(
        zip(
            names,
            runner.finish(blocks, [group_of(name) for name in names]),
            strict=True,
        )
    )


def run_iteration(
    points: DataFrame,
    start: Model | FitState,
    *,
    metric: MetricLike = "euclidean",
    tolerance: float = UNTIL_CONVERGED.tolerance,
    weight: str | None = None,
) -> FitState:
    """Run one iteration. For dense points this is a single aggregation, with no packing or caching."""
    kernel = resolve_metric(metric).kernel
    state = FitState.starting_at(start)
    if kernel and not kernel.dense:
        single_iteration = StoppingCriteria(
            state.iterations + 1, tolerance, early=False
        )
        return fit(
            points,
            state,
            metric=metric,
            stopping=single_iteration,
            weight=weight,
            stepwise=True,
        )
    model = state.model
    weight_expr = F.col(weight).cast("double") if weight else F.lit(1.0)
    labelled_df = assign(points, model, metric)
    if weight:
        labelled_df = labelled_df.withColumn(
            "features", F.transform("features", lambda value: value * weight_expr)
        )
    sums_df = labelled_df.groupBy("cluster_id").agg(
        F.count("*"), F.sum(weight_expr), vector_sum("features", model.dim)
    )
    totals = zero_totals(model)
    for cluster_id, n, total_weight, feature_sums in sums_df.collect():
        if cluster_id is None:
            raise ValueError(
                f"{n} points are not {model.dim} finite values, or the model is empty"
            )
        totals[np.searchsorted(model.ids, cluster_id)] = [
            n,
            total_weight,
            *feature_sums,
        ]
    return state.advance(totals, tolerance)


def fit_from_table(
    points: DataFrame,
    centres: DataFrame,
    *,
    metric: MetricLike = "euclidean",
    stopping: StoppingCriteria = UNTIL_CONVERGED,
) -> DataFrame:
    """Fit from a DataFrame with any number of initial centres and return ``(cluster_id, center, n, rounds)``."""
    try:
        initial_model = Model.collect(centres)
    except ModelTooLarge:
        fitted_df = _fit_with_centre_tables(points, centres, metric, stopping)
    else:
        fitted_df = fit(
            points, initial_model, metric=metric, stopping=stopping
        ).to_table(points.sparkSession)
    return fitted_df.select("cluster_id", "center", "n", "rounds")


def label(
    points: DataFrame, fitted: FitState, metric: MetricLike = "euclidean"
) -> DataFrame:
    """Add each point's ``cluster_id`` from the last iteration and that cluster's updated ``center``."""
    return with_centres(
        assign(points, fitted.labeller, metric).drop("distance"), fitted.model
    )


def build_history_table(spark: SparkSession, states: list[FitState]) -> DataFrame:
    """Combine the states passed to ``on_iteration`` into a DataFrame with one row per ``iteration`` and centre."""
    history = pa.concat_tables([state.to_arrow() for state in states]).combine_chunks()
    return spark.createDataFrame(history).withColumnRenamed("rounds", "iteration")


def squared_errors[Name: Hashable](
    blocks: PointBlocks,
    fits: Mapping[Name, FitState],
    group_of: Callable[[Name], int] = lambda name: 0,
) -> dict[Name, float]:
    """Return the sum of squared distances to the final centres for each Euclidean fit that has points."""
    fit_specs = [
        (group_of(name), state.previous, state.model.centres)
        for name, state in fits.items()
    ]

    def compute_block_errors(block: Block) -> dict[int, np.ndarray]:
        points = block.matrix()
        return {
            index: np.square(
                points - centres.T[:, EUCLIDEAN.rank(points, old_centres)[0]]
            ).sum()
            for index, (group, old_centres, centres) in enumerate(fit_specs)
            if group == block.group
        }

    totals = blocks.total(compute_block_errors)
    return {
        name: totals[index].item() for index, name in enumerate(fits) if index in totals
    }


def _block_totals(
    kernel: Kernel, centres: np.ndarray, block: Block
) -> dict[int, np.ndarray]:
    points = kernel.load(block.vectors)
    return {
        0: cluster_totals(
            kernel, points, kernel.nearest(points, centres), block.weights, len(centres)
        )
    }


def _label_block(kernel: Kernel, fitted: FitState, block: Block) -> pa.RecordBatch:
    labels = kernel.nearest(kernel.load(block.vectors), fitted.previous)
    labelled_batch = block.rows.append_column(
        "cluster_id", pa.array(fitted.model.ids[labels])
    )
    return labelled_batch.append_column(
        "center", to_arrow_vectors(fitted.model.centres.take(labels, axis=0))
    )


def _fit_by_expression(
    points: DataFrame,
    state: FitState,
    metric: MetricLike,
    stopping: StoppingCriteria,
    weight: str | None,
    on_iteration: Callable[[FitState], None],
) -> FitState:
    """A caller's own measure promises no triangle inequality, so every iteration is a full pass."""
    cached_df = points.select("features", *([weight] if weight else [])).persist()
    try:
        while not stopping.reached(state):
            state = run_iteration(
                cached_df,
                state,
                metric=metric,
                tolerance=stopping.tolerance,
                weight=weight,
            )
            on_iteration(state)
    finally:
        cached_df.unpersist()
    return state


def _fit_with_centre_tables(
    points: DataFrame,
    centres: DataFrame,
    metric: MetricLike,
    stopping: StoppingCriteria,
) -> DataFrame:
    """Fit with the centres held in a DataFrame, checkpointing it after each iteration."""
    dim, iterations = len(centres.first().center), 0
    has_moved = manhattan(F.col("center"), F.col("old_center")) > stopping.tolerance
    while iterations < stopping.max_iterations:
        old_centres = centres.select("cluster_id", F.col("center").alias("old_center"))
        labelled_df = assign_from_table(points.select("features"), centres, metric)
        centres = checkpoint(
            cluster_means(labelled_df, dim).join(old_centres, "cluster_id")
        )
        iterations += 1
        if stopping.early and centres.filter(has_moved).isEmpty():
            break
    return centres.withColumn("rounds", F.lit(iterations))
