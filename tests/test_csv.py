"""Tests for reading on-disk and archived CSV files, and for the CSV clustering application."""

import gzip
import math
import random
from datetime import datetime

import numpy as np
import pytest
from pytest import approx

from pointfold import csv_jobs
from pointfold.__main__ import main
from pointfold.application import cluster_csv, read_snapshots
from pointfold.operators.layout import create_local_df
from pointfold.operators.lloyd import StoppingCriteria
from pointfold.sources.lines import Lines
from pointfold.sources.models import ModelCheckpoint, load_model
from pointfold.sources.numbered import NumberedTable
from pointfold.sources.tables import SCHEMAS
from pointfold.sources.trip_csv import (
    InvalidRowsError,
    parse_rows,
    quarantine,
    validate_lines,
    validate_rows,
)
from tests import brute
from tests.compare import assert_rows
from tests.tables import DIRTY_LINES, HEADER, make_trip_lines

POSITIONS = (np.random.default_rng(4).normal(size=(600, 2)) - [37, 43]).round(5)

# Synthetic trips; every seventh is missing its x coordinate.
TRIPS = [
    f"{i},V,,1,1,{'' if i % 7 == 3 else x},{y},1," for i, (x, y) in enumerate(POSITIONS)
]
FILES = {
    "a+b 1%.csv": [HEADER, *TRIPS[:450]],
    "b.csv": [HEADER],
    "c.csv.gz": ["", *TRIPS[450:], ""],
}
VALID_INDICES = np.flatnonzero(np.arange(600) % 7 != 3)


@pytest.fixture
def csv_dir(spark, tmp_path):
    """Write ``FILES`` to disk and configure Spark to read them in splits of a few dozen lines."""
    input_dir = tmp_path / "csv"
    input_dir.mkdir()
    for name, lines in FILES.items():
        content = "".join(f"{line}\r\n" for line in lines).encode()
        (input_dir / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    spark.conf.set("spark.sql.files.maxPartitionBytes", 3000)
    yield str(input_dir)
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def make_archived_lines(spark, files):
    lines_df = create_local_df(
        spark, [row.values() for row in make_trip_lines(files)], SCHEMAS["trip_lines"]
    )
    return Lines.of_table(lines_df, chunk_bytes=700)


@pytest.mark.parametrize("source", ["files", "too many files to broadcast", "archive"])
def test_rows_are_numbered_in_file_order_regardless_of_splits(
    spark, csv_dir, monkeypatch, source
):
    if source != "files":
        monkeypatch.setattr("pointfold.operators.layout.MAX_BROADCAST_BYTES", 0)
    lines = (
        make_archived_lines(spark, FILES)
        if source == "archive"
        else Lines.read(spark, csv_dir)
    )
    rows = [
        (name, line_no, line)
        for name in FILES
        for line_no, line in enumerate(FILES[name])
        if line_no
    ]

    def collect_sorted(df):
        return sorted((name.rpartition("/")[2], *rest) for name, *rest in df.collect())

    assert lines.chunks.count() > 5
    assert collect_sorted(lines.numbered_per_file()) == rows
    assert collect_sorted(lines.numbered_overall()) == [
        (name, i, line) for i, (name, _, line) in enumerate(rows)
    ]
    assert collect_sorted(lines.files()) == [(name,) for name in FILES]


def test_files_are_read_once_and_unaffected_by_later_split_size(spark, csv_dir):
    numbered_df = validate_lines(Lines.read(spark, csv_dir)).numbered_overall()
    spark.conf.set("spark.sql.files.maxPartitionBytes", 700)
    assert not [name for name in numbered_df.inputFiles() if ".csv" in name]
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None
    points_df = numbered_df.filter("reason IS NULL").select(
        "row_no", "features", "line"
    )
    assert_rows(
        points_df,
        [
            (row_no, POSITIONS[row_no].tolist(), None)
            for row_no in VALID_INDICES.tolist()
        ],
    )


def test_fields_are_parsed_strictly_and_independently(spark):
    rows = parse_rows(
        create_local_df(spark, [(line,) for line in DIRTY_LINES], "line string")
    ).collect()
    assert rows[1] == (
        2,
        'Comma, & "Quote"',
        datetime(2025, 4, 7, 8, 30),
        2,
        2,
        -37.52,
        43.22,
        -6,
        "a, b",
    )
    assert rows[2] == (None,) * 9
    assert rows[5] == (5, "Seven", None, None, 0.5, -37, 43.1, None, None)
    assert rows[9] == (9, " padded ", None, 3, None, None, 43.2, None, "back\\slash")


def test_arbitrary_text_round_trips_through_quoting_and_parsing(spark):
    # Generate fields from the characters that CSV parsers most often mishandle.
    rng, alphabet = random.Random(8), 'a,,"" \t\\#\'\0\ufeff\u2028\x85é🚕'

    def encode_field(text):
        skip_quotes = not set(text) & set(',"') and rng.random() < 0.7
        return text if skip_quotes else '"' + text.replace('"', '""') + '"'

    rows = [
        ["".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in range(3)]
        for _ in range(5000)
    ]
    lines_df = create_local_df(
        spark, [(",".join(map(encode_field, row)),) for row in rows], "line string"
    )
    parsed = parse_rows(lines_df, dict.fromkeys("abc", "string")).collect()
    assert [
        (row, actual)
        for row, actual in zip(rows, parsed, strict=True)
        if row != [v or "" for v in actual]
    ] == []


def test_stray_quote_does_not_corrupt_other_lines(spark):
    # Synthetic lines with deliberately malformed quoting.
    malformed = ['"', '1,"unclosed,,,,5,6', '1,a"b,,,,5,6', '1,"a"b"c,,,,5,"6']
    lines_df = create_local_df(
        spark,
        [(line,) for bad in malformed for line in (bad, ",,,,,1,2")],
        "line string",
    )
    validated = validate_rows(lines_df.coalesce(1)).collect()
    assert [row.features for row in validated[1::2]] == [[1, 2]] * len(malformed)


def test_decimal_parsing_matches_python_float(spark):
    def parse_finite_float(text):
        try:
            return value if math.isfinite(value := float(text)) else None
        except ValueError:
            return None

    rng = random.Random(9)
    texts = [
        "".join(rng.choices("001999.eE+- dxp", k=rng.randrange(7))) for _ in range(5000)
    ]
    parsed_df = parse_rows(
        create_local_df(spark, [(text,) for text in texts], "line string"),
        {"x": "double"},
    )
    assert [row.x for row in parsed_df.collect()] == list(
        map(parse_finite_float, texts)
    )


def test_rejection_reasons(spark):
    lines_df = create_local_df(
        spark, [(line,) for line in DIRTY_LINES[:11]], "line string"
    )
    validated = validate_rows(lines_df).collect()
    reasons = [
        None,
        None,
        "short",
        "short",
        "short",
        None,
        "missing",
        "missing",
        *["not_number"] * 3,
    ]
    assert [row.reason for row in validated] == reasons
    assert [row.features is None for row in validated] == [
        reason is not None for reason in reasons
    ]


def test_strict_mode_fails_only_on_invalid_rows(spark, csv_dir, tmp_path):
    assert quarantine(
        make_archived_lines(spark, {"ok.csv": [HEADER, TRIPS[0]]}),
        str(tmp_path),
        strict=True,
    ).isEmpty()
    with pytest.raises(InvalidRowsError, match="short"):
        quarantine(
            make_archived_lines(spark, {"bad.csv": [HEADER, ""]}),
            str(tmp_path),
            strict=True,
        )
    with pytest.raises(InvalidRowsError):
        cluster_csv(spark, csv_dir, str(tmp_path), strict=True)


def test_application_matches_brute_force_and_overwrites_previous_run(
    spark, csv_dir, tmp_path
):
    output = str(tmp_path / "out")
    previous_run = cluster_csv(spark, csv_dir, output, stopping=StoppingCriteria(1))
    run = cluster_csv(spark, csv_dir, output, k=10, stride=20)
    sampled_ids = VALID_INDICES[VALID_INDICES % 20 == 0]
    history = brute.lloyd(
        POSITIONS[sampled_ids], load_model(spark, output, "seeds").centres
    )
    ids, centres, _, labels = history[-1]

    assert (previous_run.counts, previous_run.fit.converged) == (
        (601, len(VALID_INDICES), len(VALID_INDICES)),
        False,
    )
    assert run.counts == (601, len(VALID_INDICES), len(sampled_ids))
    assert (run.fit.iterations, run.fit.converged) == (len(history), True)
    assert run.seeds.centres.tolist() == previous_run.seeds.centres.tolist()
    assert (run.seeds.centres < POSITIONS[VALID_INDICES].max(axis=0)).all()
    assert len(ids) < 10
    expected = [
        (
            point_id,
            POSITIONS[point_id].tolist(),
            cluster_id,
            centres[cluster_id].tolist(),
        )
        for point_id, cluster_id in zip(
            sampled_ids.tolist(), np.searchsorted(ids, labels).tolist(), strict=True
        )
    ]
    labelled_df = spark.read.parquet(f"{output}/labelled")
    assert_rows(
        labelled_df.select("point_id", "features", "cluster_id", "center"), expected
    )
    assert load_model(spark, output).centres == approx(centres)
    assert ModelCheckpoint(
        spark, f"{output}/working_model"
    ).load().model.centres == approx(centres)


def test_application_keeps_checkpoint_history_and_resumes_only_matching_fit(
    spark, csv_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("pointfold.__main__.build_session", lambda: spark)
    output = str(tmp_path / "out")
    seeds = cluster_csv(
        spark, csv_dir, output, 4, stopping=StoppingCriteria(2), snapshots=True
    ).seeds
    original_mtime = (
        (tmp_path / "out/snapshots/iteration=1/_SUCCESS").stat().st_mtime_ns
    )
    with pytest.raises(ValueError, match="differs in measure"):
        cluster_csv(
            spark, csv_dir, output, 4, metric="manhattan", snapshots=True, resume=True
        )
    main([csv_dir, output, "4", "--max-iterations", "3", "--snapshots", "--resume"])

    history = brute.lloyd(POSITIONS[VALID_INDICES], seeds.centres, limit=3)
    expected = [
        (i, *row)
        for i, step in enumerate(history, 1)
        for row in np.c_[VALID_INDICES, step.labels].tolist()
    ]
    assert_rows(
        read_snapshots(spark, output).select("iteration", "point_id", "cluster_id"),
        expected,
    )
    checkpoints = ModelCheckpoint(spark, f"{output}/working_model").trail()
    assert [state.model.centres for state in checkpoints] == [
        approx(step.centres) for step in (seeds, *history)
    ]
    assert (
        tmp_path / "out/snapshots/iteration=1/_SUCCESS"
    ).stat().st_mtime_ns == original_mtime

    cluster_csv(spark, csv_dir, output, 2, stopping=StoppingCriteria(1), snapshots=True)
    assert_rows(
        read_snapshots(spark, output).groupBy("iteration").count(),
        [(1, len(VALID_INDICES))],
    )


def test_seeding_quarantine_and_comparison_on_real_files(
    spark, csv_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_jobs, "build_session", lambda: spark)
    single_dir = str(tmp_path / "alone")
    compare_dir = str(tmp_path / "together")
    csv_jobs.main(["seed", csv_dir, single_dir, "-k", "3"])
    csv_jobs.main(["quarantine", csv_dir, single_dir])
    csv_jobs.main(
        ["compare", csv_dir, compare_dir, "--ks", "1", "3", "--strides", "20", "50"]
    )

    rejected_rows = spark.read.parquet(f"{single_dir}/quarantine").collect()
    assert len(rejected_rows) == 601 - len(VALID_INDICES)
    assert_rows(spark.read.parquet(f"{compare_dir}/quarantine"), rejected_rows)
    assert (
        load_model(spark, compare_dir, "starts/k=3").to_rows()
        == load_model(spark, single_dir, "seeds").to_rows()
    )
    comparison = spark.read.parquet(f"{compare_dir}/comparison").collect()
    assert len(comparison) == 4
    for row in comparison:
        sample = POSITIONS[VALID_INDICES[VALID_INDICES % row.stride == 0]]
        history = brute.lloyd(
            sample, load_model(spark, compare_dir, f"starts/k={row.k}").centres
        )
        saved_centres = load_model(
            spark, compare_dir, f"models/k={row.k}/stride={row.stride}"
        ).centres
        assert (saved_centres, row.sse) == (
            approx(history[-1].centres),
            approx(brute.cost(sample, saved_centres)),
        )
        assert len(row.round_seconds) == len(history) and min(row.round_seconds) > 0.005
    with pytest.raises(ValueError, match="stride"):
        csv_jobs.compare_csv(spark, csv_dir, compare_dir, strides=(1, 0))


@pytest.mark.parametrize(
    "options",
    [
        {"k": 0},
        {"stride": 0},
        {"metric": "chessboard"},
        {"positions": ()},
        {"positions": (1, -1)},
    ],
)
def test_application_rejects_invalid_arguments_before_reading(spark, tmp_path, options):
    with pytest.raises(ValueError, match=next(iter(options))):
        cluster_csv(spark, str(tmp_path / "absent"), str(tmp_path), **options)


def test_application_without_data_rows(spark, csv_dir, tmp_path):
    run = cluster_csv(spark, f"{csv_dir}/b.csv", str(tmp_path / "out"))
    assert (run.counts, run.seeds.k, run.labelled.count()) == ((0, 0, 0), 0, 0)


def test_command_line(spark, csv_dir, tmp_path, monkeypatch):
    monkeypatch.setattr("pointfold.__main__.build_session", lambda: spark)
    main([csv_dir, str(tmp_path / "out"), "1", "300", "--fields", "0", "--listing"])
    listing = sorted(
        row.value
        for row in spark.read.text(str(tmp_path / "out" / "listing")).collect()
    )
    assert listing == [
        f"Centroid [center=[150.000000]] / [{value}.000000]" for value in (0, 300)
    ]


def test_snapshots_do_not_rescan_materialized_points(
    spark, csv_dir, tmp_path, monkeypatch
):
    scanned_files = []
    original_write = NumberedTable.write

    def write_spy(table, number, df):
        scanned_files.append(df.inputFiles())
        original_write(table, number, df)

    monkeypatch.setattr(NumberedTable, "write", write_spy)
    run = cluster_csv(
        spark, csv_dir, str(tmp_path), k=3, stopping=StoppingCriteria(2), snapshots=True
    )
    assert scanned_files == [[], []]
    expected = [
        (
            int(idx),
            POSITIONS[idx].tolist(),
            int(label),
            centres[np.searchsorted(ids, label)].tolist(),
            iteration,
        )
        for iteration, (ids, centres, _, labels) in enumerate(
            brute.lloyd(POSITIONS[VALID_INDICES], run.seeds.centres)[:2], 1
        )
        for idx, label in zip(VALID_INDICES, labels, strict=True)
    ]
    assert_rows(read_snapshots(spark, str(tmp_path)), expected)
