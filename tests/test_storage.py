"""Tests for persistence, overwrite semantics and recovery from interrupted writes."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pointfold.application import fit_with_checkpoints
from pointfold.model import Model
from pointfold.operators.assign import assign
from pointfold.operators.blocks import PointBlocks
from pointfold.operators.centroids import merge_partials, partial_sums
from pointfold.operators.corrections import LabelledTrips
from pointfold.operators.layout import create_local_df
from pointfold.operators.lloyd import StoppingCriteria
from pointfold.plans import fitting, inputs, labelling_sql
from pointfold.plans.__main__ import main as run_job
from pointfold.sources.models import ModelCheckpoint, load_model, save_model
from pointfold.sources.numbered import BatchLog, NumberedTable
from pointfold.sources.results import write_in_cluster_order, write_listing
from pointfold.sources.tables import read_table, overwrite_partitions
from pointfold.workspace import output_folder, shared_folder
from tests import brute
from tests.compare import assert_matches_sql, assert_rows
from tests.tables import make_points_df


def test_save_model_overwrites_and_round_trips_exactly(spark, tmp_path):
    model = Model.of([[0.1, 1 / 3], [-1e-300, 7]], ids=[9, 2], counts=[5, 2**40])
    save_model(spark, Model.of(np.eye(3)), str(tmp_path))
    save_model(spark, model, str(tmp_path))
    assert load_model(spark, str(tmp_path)).to_arrow() == model.to_arrow()


def test_fit_ignores_partial_checkpoint_on_resume(spark, tmp_path):
    points = make_points_df(spark, np.c_[[0, 2, 4, 10, 12]])
    initial_model = Model.of([[0], [2]])
    output_dir = str(tmp_path)
    checkpoint_dir = tmp_path / "working_model"
    assert (
        fit_with_checkpoints(
            points, initial_model, output_dir, stopping=StoppingCriteria(2)
        )[1]
        == 2
    )
    # Simulate a truncated file left by an interrupted write.
    (checkpoint_dir / "_version-000000003.parquet.draft").write_bytes(b"PAR1")

    fitted, iterations = fit_with_checkpoints(points, initial_model, output_dir)
    assert (fitted.model.centres.tolist(), fitted.iterations, iterations) == (
        [[2], [11]],
        4,
        2,
    )

    mtimes = {path: path.stat().st_mtime_ns for path in checkpoint_dir.iterdir()}
    refitted, iterations = fit_with_checkpoints(points, initial_model, output_dir)
    assert (refitted.to_arrow(), iterations) == (fitted.to_arrow(), 0)
    assert {
        path: path.stat().st_mtime_ns for path in checkpoint_dir.iterdir()
    } == mtimes


def test_interrupted_fit_resumes_from_last_completed_iteration(
    spark, tmp_path, monkeypatch
):
    points = make_points_df(spark, np.c_[[0, 2, 4, 10, 12]])
    initial_model = Model.of([[0], [2]])
    output_dir = str(tmp_path)
    remaining_calls = [PointBlocks.total] * 2
    with monkeypatch.context() as patched, pytest.raises(IndexError):
        patched.setattr(
            PointBlocks, "total", lambda *args: remaining_calls.pop()(*args)
        )
        fit_with_checkpoints(points, initial_model, output_dir)
    assert ModelCheckpoint(spark, f"{output_dir}/working_model").load().iterations == 2

    mismatches = {
        "start": (Model.of([[0], [3]]), "euclidean"),
        "measure": (initial_model, "manhattan"),
    }
    for field, (model, metric) in (
        mismatches | {"dimension": (Model.of([[0, 2]]), "euclidean")}
    ).items():
        with pytest.raises(ValueError, match=f"differs in .*{field}"):
            fit_with_checkpoints(points, model, output_dir, metric=metric)
    assert fit_with_checkpoints(points, initial_model, output_dir)[1] == 2


def test_checkpoint_deletes_only_its_own_previous_versions(spark, tmp_path):
    ModelCheckpoint(spark, str(tmp_path)).replace(Model.of([[1]]))
    checkpoint = ModelCheckpoint(spark, str(tmp_path))
    checkpoint.replace(Model.of([[2]]))
    checkpoint.replace(Model.of([[3]]))
    assert sorted(path.stem[-1] for path in tmp_path.glob("version-*")) == ["1", "3"]
    assert ModelCheckpoint(spark, str(tmp_path)).load().model.centres.tolist() == [[3]]


def test_repeated_kmeans_steps_match_multi_iteration_fit(spark, sample_dir, tmp_path):
    for _ in range(2):
        fitting.kmeans_step(spark, sample_dir, str(tmp_path))
    expected = brute.lloyd(
        brute.pickups(sample_dir), brute.model(sample_dir, "start")[1], limit=2
    )[-1]
    saved_state = ModelCheckpoint(spark, str(tmp_path / "working_model")).load()
    assert saved_state.model.centres == pytest.approx(expected.centres)
    assert sorted(path.name for path in (tmp_path / "snapshots").iterdir()) == [
        "iteration=1",
        "iteration=2",
    ]


def test_numbered_table_overwrites_one_partition_and_skips_uncommitted(spark, tmp_path):
    table = NumberedTable(spark, str(tmp_path), "iteration", "id bigint")
    assert table.read().isEmpty()
    for iteration, num_rows in [(2, 3), (10, 1), (11, 1), (2, 2)]:
        table.write(iteration, spark.range(num_rows))
    (tmp_path / "iteration=11" / "_SUCCESS").unlink()
    assert_rows(table.read_all(), [(0, 2), (1, 2), (0, 10)])
    assert_rows(table.read(), [(0, 10)])
    with pytest.raises(LookupError):
        table.read(11)


def test_batch_log_compacts_parts_and_allows_replay_of_last_batch(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("pointfold.sources.numbered._PARTS_MERGED", 2)
    log = BatchLog(spark, str(tmp_path), "id bigint", lambda df: df.coalesce(1))
    for batch_id in (0, 1, 2, 3, 3, 4):
        assert_rows(
            log.write(batch_id, spark.range(batch_id, batch_id + 1)),
            [(batch_id, batch_id)],
        )
    assert_rows(log.read(), [(batch_id, batch_id) for batch_id in range(5)])
    assert_rows(log.read(before=3), [(batch_id, batch_id) for batch_id in range(3)])
    assert len(log.read().inputFiles()) == 2


def test_lookup_of_few_trip_ids_avoids_full_scan(spark, tmp_path):
    table = LabelledTrips(spark, str(tmp_path), Model.of([[0, 0]]))
    table.create(spark.range(600_000).selectExpr("id AS trip_id", "1d AS x", "2d AS y"))
    trips, _ = table._stored(
        0,
        around=create_local_df(spark, [(7,), (300_000,), (599_999,)], "trip_id bigint"),
    )
    assert len(trips.collect()) == 3
    scan = trips._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 60_000


def test_reloading_a_day_overwrites_only_its_partition(spark, tmp_path):
    def write_daily_sums(day, points):
        schema = "day date, cluster_id bigint, features array<double>"
        df = create_local_df(
            spark, [(date(2025, 4, day), 0, point) for point in points], schema
        )
        return overwrite_partitions(
            partial_sums(df, 2, ["day", "cluster_id"]), str(tmp_path), "sums", "day"
        )

    write_daily_sums(1, [[0, 0], [2, 0], [4, 6]])
    write_daily_sums(2, [[99, 99]] * 2)
    assert_rows(
        merge_partials(write_daily_sums(2, [[10, 2]]), 2), [(0, [4.0, 2.0], 4, 2)]
    )


def test_sorted_outputs_follow_part_file_name_order(spark, tmp_path):
    model = Model.of([[9], [5], [1]])
    labelled = assign(make_points_df(spark, np.c_[np.arange(300) % 10]), model)
    write_in_cluster_order(labelled, "point_id", str(tmp_path))
    write_listing(labelled, model, "point_id", str(tmp_path))
    parts = [
        pq.read_table(path)["row_no"]
        for path in sorted(tmp_path.glob("ordered/part-*"))
    ]
    assert len(parts) > 1
    assert np.concatenate(parts).tolist() == list(range(300))
    lines = "".join(
        path.read_text() for path in sorted(tmp_path.glob("listing/part-*"))
    ).splitlines()
    assert [line[len("Centroid [center=[")] for line in lines] == ["9"] * 90 + [
        "5"
    ] * 120 + ["1"] * 90


@pytest.mark.parametrize("compacted", [False, True])
def test_merge_is_idempotent_and_handles_out_of_order_fixes(
    spark, odd_dir, tmp_path, compacted
):
    table = LabelledTrips(
        spark, str(tmp_path), inputs.load_stored_model(spark, odd_dir, "hotspots")
    )
    trips, fixes = (
        read_table(spark, odd_dir, name) for name in ("trips", "trip_fixes")
    )
    table.create(trips)
    table.merge(fixes.filter(F.hour("fix_ts").isin(2, 5)))
    if compacted:
        table = table.compact_into(str(tmp_path / "compacted"))
    table.merge(fixes.filter(F.hour("fix_ts").isin(1, 4)))
    assert table.merge(fixes).isEmpty()
    assert_matches_sql(table.read(), labelling_sql.CORRECTED_TRIPS, odd_dir)
    with pytest.raises(FileExistsError):
        table.create(trips)


def test_cli_job_writes_its_result(spark, sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr("pointfold.plans.__main__.build_session", lambda: spark)
    run_job(["kmeans_fit", sample_dir, str(tmp_path)])
    result = spark.read.parquet(str(tmp_path / "result")).orderBy("cluster_id")
    assert [row.n for row in result.collect()] == load_model(
        spark, str(tmp_path)
    ).counts.tolist()


def test_default_output_paths_are_unique_and_under_checkpoint_dir(spark):
    first = output_folder(spark)
    second = output_folder(spark)
    assert first != second
    assert Path(first).parent == Path(spark.conf.get("spark.checkpoint.dir"))


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
