"""End-to-end clustering pipeline: read raw CSV files, then write a fitted model and labelled points."""

import hashlib
import logging
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointfold.functions.distances import MetricLike, resolve_metric
from pointfold.model import Model
from pointfold.operators import kmeans, seeding
from pointfold.operators.layout import spread
from pointfold.operators.lloyd import UNTIL_CONVERGED, FitState, StoppingCriteria
from pointfold.operators.numbering import require_stride
from pointfold.sources import results
from pointfold.sources.lines import Lines
from pointfold.sources.models import ModelCheckpoint, save_model
from pointfold.sources.tables import overwrite_table
from pointfold.sources.trip_csv import (
    PICKUP_FIELDS,
    RowCounts,
    prepare_points,
    require_positions,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ClusteringResult:
    """Input statistics and outputs of a clustering run. ``fit`` keeps the cluster ids of ``seeds``."""

    counts: RowCounts
    box: seeding.BoundingBox
    seeds: Model
    fit: FitState
    labelled: DataFrame


def cluster_csv(
    spark: SparkSession,
    csv_path: str,
    output: str,
    k: int = 10,
    stride: int = 1,
    *,
    positions: Sequence[int] = PICKUP_FIELDS,
    metric: MetricLike = "euclidean",
    stopping: StoppingCriteria = UNTIL_CONVERGED,
    seed: int = 42,
    strict: bool = False,
    snapshots: bool = False,
    resume: bool = False,
    on_iteration: Callable[[FitState], None] = lambda state: None,
) -> ClusteringResult:
    """Cluster every ``stride``-th data row of the CSV files by the fields at ``positions``.

    The ``k`` initial centres are sampled from the bounding box of all valid rows, regardless of ``stride``.
    Invalid rows are counted and skipped, or raise an error if ``strict`` is set. These tables are
    written under ``output``, overwriting those of any previous run:

    * ``points``: the rows that were clustered
    * ``seeds``: the initial centres
    * ``model``: the centres remaining after the fit, renumbered from 0
    * ``labelled``: each point with its ``cluster_id`` in ``model`` and that cluster's ``center``

    Each iteration's centres are saved to the ``ModelCheckpoint`` in ``working_model``; ``on_iteration`` is
    called just before. With ``snapshots``, every iteration's model and labelled points are kept (see
    ``read_snapshots``). With ``resume``, the fit continues from the checkpoint if one exists, and rejects
    a checkpoint from a different fit. With either option, each iteration is saved before the next begins;
    otherwise one pass over the data completes several iterations, which is much faster.
    """
    seeding.require_k(k)
    require_stride(stride)
    require_positions(positions)
    resolve_metric(metric)

    lines = Lines.read(spark, csv_path)
    points, counts, box = prepare_points(
        lines, output, stride=stride, positions=positions, strict=strict
    )
    points = points.select("point_id", "features")
    seeds = seeding.uniform_in_box(box, k, seed)

    options = {
        "fields": list(positions),
        "stride": stride,
        "rows": list(counts),
        "snapshots": snapshots,
    }
    checkpoint = ModelCheckpoint(
        spark, f"{output}/working_model", _origin(seeds, metric) | options, snapshots
    )
    if resume and checkpoint.exists():
        state = checkpoint.load()
    else:
        state = seeds
        checkpoint.replace(seeds)
    save_model(spark, seeds, output, "seeds")

    def checkpoint_iteration(current_state: FitState) -> None:
        on_iteration(current_state)
        checkpoint.replace(current_state)

    def snapshot_iteration(current_state: FitState, labelled_df: DataFrame) -> None:
        results.snapshots(spark, output).write(current_state.iterations, labelled_df)
        checkpoint_iteration(current_state)

    if snapshots:
        fitted = kmeans.fit_with_labels(
            spread(points), state, snapshot_iteration, metric=metric, stopping=stopping
        )
    else:
        fitted = kmeans.fit(
            spread(points),
            state,
            metric=metric,
            stopping=stopping,
            on_iteration=checkpoint_iteration,
            stepwise=resume,
        )
    outcome = "converged" if fitted.converged else "stopped without converging"
    log.info(
        "%s after %d iterations with %d of %d clusters",
        outcome,
        fitted.iterations,
        fitted.model.k,
        k,
    )

    final_state = fitted.renumbered()
    save_model(spark, final_state.model, output)
    labelled_df = overwrite_table(
        kmeans.label(points, final_state, metric), output, "labelled"
    )
    return ClusteringResult(counts, box, seeds, fitted, labelled_df)


def read_snapshots(spark: SparkSession, output: str) -> DataFrame:
    """Read the labelled points for each completed ``iteration`` of the latest run, ignoring earlier runs."""
    checkpoint = ModelCheckpoint(spark, f"{output}/working_model")
    completed_iterations = (
        checkpoint.load().iterations
        if checkpoint.stored_origin().get("snapshots")
        else 0
    )
    return results.snapshots(spark, output).read_parts(
        list(range(1, completed_iterations + 1))
    )


def fit_with_checkpoints(
    points: DataFrame,
    initial_model: Model,
    output: str,
    *,
    metric: MetricLike = "euclidean",
    stopping: StoppingCriteria = UNTIL_CONVERGED,
) -> tuple[FitState, int]:
    """Fit while keeping ``<output>/working_model`` current, continuing from it if it exists.

    Each iteration is stored before the next begins, and the state of another start or measure is
    refused. Returns the fit and how many iterations this call ran. A finished fit is left untouched.
    """
    checkpoint = ModelCheckpoint(
        points.sparkSession, f"{output}/working_model", _origin(initial_model, metric)
    )
    state = (
        checkpoint.load()
        if checkpoint.exists()
        else FitState.starting_at(initial_model)
    )
    if stopping.reached(state):
        return state, 0
    fitted = kmeans.fit(
        points,
        state,
        metric=metric,
        stopping=stopping,
        on_iteration=checkpoint.replace,
        stepwise=True,
    )
    return fitted, fitted.iterations - state.iterations


def _origin(initial_model: Model, metric: MetricLike) -> dict:
    """Build the fingerprint that identifies a fit. An unnamed metric is identified by its expression."""
    if not isinstance(metric, str):
        # Strip the numeric suffixes Spark adds to lambda variables, since they change on every call.
        metric = re.sub(
            r"_\d+", "", str(resolve_metric(metric).distance(F.col("a"), F.col("b")))
        )
    centres_hash = hashlib.sha256(
        initial_model.ids.tobytes() + initial_model.centres.tobytes()
    ).hexdigest()
    return {"start": centres_hash, "dimension": initial_model.dim, "measure": metric}
