"""Jobs that find pickup hotspots with k-means and track the fit across iterations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointfold.application import fit_with_checkpoints
from pointfold.functions.vectors import constant_array
from pointfold.model import Model
from pointfold.operators import kmeans
from pointfold.operators.layout import spread
from pointfold.operators.lloyd import FitState, StoppingCriteria
from pointfold.operators.members import count_cluster_transitions
from pointfold.plans.inputs import load_pickups, load_stored_model, with_xy_columns
from pointfold.sources.models import ModelCheckpoint, save_model
from pointfold.sources.numbered import NumberedTable
from pointfold.sources.results import snapshots
from pointfold.workspace import output_folder


def kmeans_fit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit k-means on the pickups until convergence, save the model, and return the non-empty clusters' centres."""
    fit_state = kmeans.fit(
        spread(load_pickups(spark, data_dir)),
        load_stored_model(spark, data_dir, "start"),
    )
    save_model(spark, fit_state.model, output_folder(spark, output))
    new_id = (
        F.array_position(
            constant_array(fit_state.model.ids, "bigint"), F.col("cluster_id")
        )
        - 1
    )
    return with_xy_columns(fit_state.to_table(spark), center="center_").select(
        "cluster_id",
        new_id.cast("int").alias("new_id"),
        "center_x",
        "center_y",
        "n",
        "rounds",
        "converged",
    )


def kmeans_step(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run one iteration, write the labelled pickups, then update the model checkpoint.

    Each subsequent call with the same ``output`` runs the next iteration.
    """
    output_dir = output_folder(spark, output)
    points = load_pickups(spark, data_dir)
    checkpoint = ModelCheckpoint(spark, f"{output_dir}/working_model")
    if not checkpoint.exists():
        checkpoint.replace(load_stored_model(spark, data_dir, "start"))
    fit_state = kmeans.run_iteration(points, checkpoint.load())
    snapshot_table = snapshots(spark, output_dir, "trip_id")
    snapshot_table.write(fit_state.iterations, kmeans.label(points, fit_state))
    checkpoint.replace(fit_state)
    labelled_df = with_xy_columns(
        snapshot_table.read(fit_state.iterations), features="", center="center_"
    )
    return labelled_df.select("trip_id", "x", "y", "cluster_id", "center_x", "center_y")


def kmeans_resume(
    spark: SparkSession, data_dir: str, output: str | None = None, pause_after: int = 2
) -> DataFrame:
    """Stop a fit after ``pause_after`` iterations, then resume it using only the input and the checkpoint."""
    output_dir = output_folder(spark, output)
    points = spread(load_pickups(spark, data_dir))
    initial_model = load_stored_model(spark, data_dir, "restart_1")
    fit_with_checkpoints(
        points, initial_model, output_dir, stopping=StoppingCriteria(pause_after)
    )
    fit_state, resumed_iterations = fit_with_checkpoints(
        points, initial_model, output_dir
    )
    return with_xy_columns(fit_state.to_table(spark), center="center_").select(
        "cluster_id",
        "center_x",
        "center_y",
        "n",
        "rounds",
        F.lit(resumed_iterations).alias("resumed_rounds"),
    )


def kmeans_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's old centre, new centre and size for every iteration of a fit."""
    states = []
    initial_model = load_stored_model(spark, data_dir, "start")
    kmeans.fit(
        spread(load_pickups(spark, data_dir)), initial_model, on_iteration=states.append
    )
    return with_xy_columns(
        kmeans.build_history_table(spark, states), old_center="old_", center="center_"
    ).select(
        "iteration",
        "cluster_id",
        "old_x",
        "old_y",
        "center_x",
        "center_y",
        "n",
        "moved",
    )


def iteration_snapshots(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    iterations: int = 5,
    redo: int = 3,
) -> DataFrame:
    """Snapshot each iteration's labelled pickups, rewrite snapshot ``redo``, and count the stored rows."""
    snapshot_table = snapshots(spark, output_folder(spark, output), "trip_id")
    points = load_pickups(spark, data_dir)
    states = _fit_with_snapshots(
        points, load_stored_model(spark, data_dir, "start"), iterations, snapshot_table
    )
    if redo in states:
        snapshot_table.write(redo, kmeans.label(points, states[redo]))
    snapshots_df = with_xy_columns(
        snapshot_table.read_parts(list(states)), center="center_"
    )
    return snapshots_df.groupBy("iteration", "cluster_id", "center_x", "center_y").agg(
        F.count("*").alias("n")
    )


def cluster_migration(
    spark: SparkSession, data_dir: str, output: str | None = None, iterations: int = 4
) -> DataFrame:
    """Count pickup transitions between clusters across the iteration snapshots of a fit."""
    snapshot_table = snapshots(spark, output_folder(spark, output), "trip_id")
    states = _fit_with_snapshots(
        load_pickups(spark, data_dir),
        load_stored_model(spark, data_dir, "sweep"),
        iterations,
        snapshot_table,
    )
    return count_cluster_transitions(
        snapshot_table.read_parts(list(states)),
        "trip_id",
        list(range(1, iterations + 1)),
    )


def _fit_with_snapshots(
    points: DataFrame, start: Model, iterations: int, snapshot_table: NumberedTable
) -> dict[int, FitState]:
    """Run exactly ``iterations`` iterations, writing a snapshot of the labelled points after each."""
    states = {}

    def save_snapshot(state: FitState) -> None:
        states[state.iterations] = state
        snapshot_table.write(state.iterations, kmeans.label(points, state))

    kmeans.fit(
        spread(points),
        start,
        stopping=StoppingCriteria(iterations, early=False),
        on_iteration=save_snapshot,
    )
    return states
