"""Auxiliary jobs for CSV input: ``python -m pointfold.csv_jobs JOB CSV_PATH OUTPUT``."""

import argparse
import time
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from pointfold.model import MODEL_SCHEMA, Model
from pointfold.operators import seeding
from pointfold.operators.layout import create_local_df
from pointfold.operators.numbering import require_stride
from pointfold.operators.points import feature_bounds
from pointfold.operators.sweep import (
    K_VALUES,
    STRIDES,
    Trial,
    model_table,
    timed_sweep,
    timing_table,
)
from pointfold.session import build_session, enable_progress_logging
from pointfold.sources import trip_csv
from pointfold.sources.lines import Lines
from pointfold.sources.models import save_model
from pointfold.sources.tables import overwrite_partitions, overwrite_table
from pointfold.sources.trip_csv import PICKUP_FIELDS


class ComparisonResult(NamedTuple):
    """Results of a parameter sweep: row counts, initial centres per ``k``, trials and the comparison table."""

    counts: trip_csv.RowCounts
    starts: dict[int, Model]
    trials: list[Trial]
    table: DataFrame


def quarantine_csv(
    spark: SparkSession,
    csv_path: str,
    output: str,
    positions: Sequence[int] = PICKUP_FIELDS,
) -> DataFrame:
    """Write invalid rows to ``<output>/quarantine`` with their file, position and rejection reason."""
    return trip_csv.quarantine(Lines.read(spark, csv_path), output, positions=positions)


def seed_csv(
    spark: SparkSession,
    csv_path: str,
    output: str,
    k: int = 10,
    positions: Sequence[int] = PICKUP_FIELDS,
    seed: int = 42,
) -> Model:
    """Sample ``k`` centres from the bounding box of the valid rows and write them to ``<output>/seeds``."""
    seeding.require_k(k)
    rows_df = trip_csv.validate_lines(
        Lines.read(spark, csv_path), positions
    ).numbered_per_file()
    box = [
        (bounds.lo, bounds.hi) for bounds in sorted(feature_bounds(rows_df).collect())
    ]
    seeds = seeding.uniform_in_box(box, k, seed)
    save_model(spark, seeds, output, "seeds")
    return seeds


def compare_csv(
    spark: SparkSession,
    csv_path: str,
    output: str,
    ks: Sequence[int] = K_VALUES,
    strides: Sequence[int] = STRIDES,
    positions: Sequence[int] = PICKUP_FIELDS,
    seed: int = 42,
) -> ComparisonResult:
    """Fit and time every combination of ``k`` and ``stride``, scanning the files once.

    These tables are written under ``output``: ``quarantine``, ``points``, ``starts`` (initial centres per k),
    ``models`` (one per k and stride) and ``comparison`` (squared errors and timings).
    """
    seeding.require_k(min(ks, default=0))
    require_stride(min(strides, default=0))
    start_time = time.perf_counter()
    lines = Lines.read(spark, csv_path)
    points, counts, box = trip_csv.prepare_points(
        lines, output, positions=positions, keep_rejects=True
    )
    read_seconds = time.perf_counter() - start_time

    initial_models = {k: seeding.uniform_in_box(box, k, seed) for k in ks}
    seed_rows = [
        (k, *centre)
        for k, model in initial_models.items()
        for centre in model.to_rows()
    ]
    overwrite_partitions(
        create_local_df(spark, seed_rows, f"k int, {MODEL_SCHEMA}").coalesce(1),
        output,
        "starts",
        "k",
    )
    trials = timed_sweep(
        points.withColumnRenamed("point_id", "row_no"), initial_models, strides
    )
    overwrite_partitions(model_table(spark, trials), output, "models", "k", "stride")
    comparison_df = overwrite_table(
        timing_table(spark, trials, read_seconds).coalesce(1), output, "comparison"
    )
    return ComparisonResult(counts, initial_models, trials, comparison_df)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="pointfold.csv_jobs", description="Run a job over CSV files."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    job_parsers = {}
    for name, job in {
        "quarantine": quarantine_csv,
        "seed": seed_csv,
        "compare": compare_csv,
    }.items():
        job_parsers[name] = subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0]
        )
        subparser.add_argument(
            "csv_path", help="a CSV file, a folder of them or a glob"
        )
        subparser.add_argument("output", help="folder for the tables")
        subparser.add_argument(
            "--fields", dest="positions", nargs="+", type=int, default=PICKUP_FIELDS
        )
        subparser.set_defaults(job=job)
    job_parsers["seed"].add_argument(
        "-k", type=int, default=10, help="number of centres"
    )
    job_parsers["compare"].add_argument(
        "--ks", nargs="+", type=int, default=K_VALUES, help="numbers of centres"
    )
    job_parsers["compare"].add_argument(
        "--strides", nargs="+", type=int, default=STRIDES, help="sample strides"
    )
    options = vars(parser.parse_args(argv))

    enable_progress_logging()
    job = options.pop("job")
    job(build_session(), **options)


if __name__ == "__main__":
    main()
