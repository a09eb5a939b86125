"""Tests for each streaming job across a restart that replays its last micro-batch."""

from datetime import date, timedelta

import pytest

from pointfold.model import Model
from pointfold.operators.layout import create_local_df
from pointfold.streaming.corrected import CorrectedCentroids
from pointfold.streaming.demand import HotspotDemand
from pointfold.streaming.ingest import CsvIngest
from pointfold.streaming.labelling import TripLabeller
from pointfold.streaming.online import OnlineKMeans
from tests.compare import assert_rows
from tests.tables import HEADER, MIDNIGHT

MODEL = Model.of([[0, 0], [10, 0], [99, 99]], ids=[1, 3, 5], counts=[4, 8, 2])
TRIPS = "trip_id bigint, x double, y double, pickup_ts timestamp_ntz, upload_ts timestamp_ntz, passengers int"
FIXES = "fix_id bigint, trip_id bigint, fix_ts timestamp_ntz, voided boolean, x double, y double"


def make_timestamp(hours):
    return None if hours is None else MIDNIGHT + timedelta(hours=hours)


def make_trip(trip_id, x, picked_up=0, uploaded=0, passengers=1):
    return (
        trip_id,
        x,
        0,
        make_timestamp(picked_up),
        make_timestamp(uploaded),
        passengers,
    )


def remove_last_commit(output_dir):
    """Delete each query's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in output_dir.glob("progress/*/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink()


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends input rows, runs a job on all available data, then simulates a crash."""

    def append_and_run(start_job, schema, *rows):
        input_dir = str(tmp_path / "inbox")
        create_local_df(spark, rows, schema).write.mode("append").parquet(input_dir)
        queries = start_job(spark.readStream.schema(schema).parquet(input_dir))
        for query in queries if isinstance(queries, list) else [queries]:
            query.awaitTermination()
        remove_last_commit(tmp_path)

    return append_and_run


def test_csv_files_are_ingested_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "in box"
    input_dir.mkdir()
    # Synthetic CSV lines, some intentionally malformed.
    files = {
        "a+ 1.csv": "\n,,,,,1,2\n\n,,,,,1,2",
        "b.csv": f"0,1,2,3,4,5,6\n{HEADER}\n,,,,,3,4\n",
    }
    for name, text in files.items():
        (input_dir / name).write_text(text)
        job = CsvIngest(spark, str(tmp_path))
        job.start(str(input_dir)).awaitTermination()
        remove_last_commit(tmp_path)
    expected_points = [
        ("a+ 1.csv", 1, [1.0, 2.0]),
        ("a+ 1.csv", 3, [1.0, 2.0]),
        ("b.csv", 2, [3.0, 4.0]),
    ]
    assert_rows(job.points.read_all().drop("batch"), expected_points)
    expected_rejects = [
        ("a+ 1.csv", 2, "", "short"),
        ("b.csv", 1, HEADER, "not_number"),
    ]
    assert_rows(job.quarantine.read_all().drop("batch"), expected_rejects)


def test_trips_are_labelled_exactly_once(spark, tmp_path, deliver):
    job = TripLabeller(spark, str(tmp_path), MODEL)
    deliver(job.start, TRIPS, *[make_trip(1, 2)] * 9, make_trip(2, None))
    deliver(job.start, TRIPS, make_trip(1, 2), make_trip(3, 9, picked_up=None))
    assert_rows(job.labelled(), [(1, 1, 2.0), (3, 3, 1.0)])


def test_hourly_demand_resumes_and_quarantines_late_trips(spark, tmp_path, deliver):
    job = HotspotDemand(spark, str(tmp_path), MODEL)
    deliver(
        job.start,
        TRIPS,
        make_trip(1, 1, 0.5, 0.5),
        make_trip(2, 1, 2.5, 3, 4),
        make_trip(3, 9, 4, 4),
    )
    deliver(
        job.start,
        TRIPS,
        make_trip(4, 1, None, 4),
        make_trip(5, 1, 5, 4),
        make_trip(2, 1, 2.5, 3, 4),
    )
    deliver(
        job.start,
        TRIPS,
        make_trip(6, 1, 2, 4, None),
        make_trip(7, 1, 2, 4.001),
        make_trip(1, 1, 0.5, 0.5),
    )
    assert_rows(
        job.counts(),
        [
            (1, make_timestamp(0), 1, 1),
            (1, make_timestamp(2), 2, 4),
            (3, make_timestamp(4), 1, 1),
        ],
    )
    assert_rows(job.not_on_time().select("trip_id"), [(4,), (5,), (7,)])


def test_hourly_demand_counts_late_arriving_file_exactly_once(spark, tmp_path, deliver):
    job = HotspotDemand(spark, str(tmp_path), MODEL)
    deliver(job.start, TRIPS, make_trip(1, 1, 0.5, 1), make_trip(2, 1, 900, 900))
    deliver(job.start, TRIPS, make_trip(3, 1, 901, 901))
    deliver(job.start, TRIPS, make_trip(1, 1, 0.5, 1), make_trip(4, 1, 0.9, 2, 3))
    assert_rows(
        job.counts(),
        [
            (1, make_timestamp(0), 2, 4),
            (1, make_timestamp(900), 1, 1),
            (1, make_timestamp(901), 1, 1),
        ],
    )


def test_centroids_reflect_fixes_and_recover_from_extreme_outlier(
    spark, tmp_path, deliver
):
    job = CorrectedCentroids(spark, str(tmp_path), MODEL)
    trips = create_local_df(
        spark,
        [
            make_trip(1, 1),
            make_trip(1, 1),
            make_trip(2, 2),
            make_trip(3, 9),
            make_trip(4, None),
        ],
        TRIPS,
    )

    def start_job(fixes):
        return job.start(trips, fixes)

    deliver(
        start_job,
        FIXES,
        (1, 3, make_timestamp(5), True, None, None),
        (2, 4, make_timestamp(1), False, -1e30, 0),
    )
    assert [(row.cluster_id, row.n) for row in job.centroids().collect()] == [(1, 3)]
    stale_fix = (3, 3, make_timestamp(4), False, 9, 0)
    deliver(
        start_job,
        FIXES,
        stale_fix,
        (4, 4, make_timestamp(1), False, 0, 3),
        (5, 8, make_timestamp(0), False, 90, 90),
    )
    assert_rows(job.centroids(), [(1, 3, 1.0, 1.0), (5, 1, 90.0, 90.0)])


def test_online_model_is_independent_of_batch_boundaries(spark, tmp_path, deliver):
    job = OnlineKMeans(spark, str(tmp_path), MODEL)
    deliver(job.start, TRIPS, make_trip(1, 4, uploaded=1), make_trip(1, 4, uploaded=1))
    # If the day's first batch had already updated the centres, 5.5 would be assigned to cluster 1 instead of 3.
    deliver(
        job.start,
        TRIPS,
        make_trip(2, 5.5, uploaded=2),
        make_trip(3, None, uploaded=30),
        make_trip(4, 5, uploaded=50),
    )
    deliver(job.start, TRIPS, make_trip(5, 1, uploaded=3))
    day_1, day_3 = date(2025, 3, 9), date(2025, 3, 11)
    expected = [
        *[
            (day_1, 1, 2, [2.0, 0.0], 4.0),
            (day_1, 3, 1, [9.1, 0.0], 5.0),
            (day_1, 5, 0, [99.0, 99.0], 1.0),
        ],
        *[
            (day_3, 1, 1, [3.0, 0.0], 3.0),
            (day_3, 3, 0, [9.1, 0.0], 2.5),
            (day_3, 5, 0, [99.0, 99.0], 0.5),
        ],
    ]
    assert_rows(job.models(), expected)
    assert_rows(job.out_of_order.read_all().select("trip_id"), [(5,)])


def test_online_models_are_read_from_compacted_parts(spark, tmp_path):
    job = OnlineKMeans(spark, str(tmp_path), MODEL)
    for batch_id in range(10):
        batch_rows = (
            []
            if batch_id == 3
            else [make_trip(batch_id, 4, uploaded=24 * (batch_id == 9))]
        )
        job.apply(create_local_df(spark, batch_rows, TRIPS), batch_id)
    expected = [
        (date(2025, 3, 9), 1, 8, [3.2, 0.0], 10.0),
        (date(2025, 3, 10), 1, 1, [20 / 6, 0.0], 6.0),
    ]
    assert_rows(job.models().filter("cluster_id = 1"), expected)
    assert {path.split("/")[-2] for path in job.models().inputFiles()} == {
        "part=7",
        "part=8",
        "part=9",
    }


def test_job_with_trigger_interval_keeps_ingesting_new_files(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    job = CsvIngest(spark, str(tmp_path))
    input_dir.mkdir()
    query = job.start(str(input_dir), interval="100 milliseconds")
    try:
        for file_index in range(2):
            (tmp_path / "upload").write_text(f"{HEADER}\n,,,,,{file_index},2\n")
            (tmp_path / "upload").rename(input_dir / f"{file_index}.csv")
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(job.points.read_all().select("file_name"), [("0.csv",), ("1.csv",)])
