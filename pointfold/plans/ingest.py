"""Ingestion jobs that convert raw CSV lines and table columns to points."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointfold.operators import points, seeding
from pointfold.operators.layout import create_local_df, spread
from pointfold.operators.numbering import on_stride
from pointfold.plans.inputs import trip_lines, with_xy_columns
from pointfold.sources import trip_csv
from pointfold.sources.models import save_model
from pointfold.sources.tables import read_table
from pointfold.workspace import output_folder


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CSV data rows into typed columns. Malformed fields become null and no rows are dropped."""
    return trip_csv.parse_rows(trip_lines(spark, data_dir).numbered_per_file())


def ingest_counts(spark: SparkSession, data_dir: str, stride: int = 100) -> DataFrame:
    """Count each CSV file's total rows, valid rows, and valid rows that sampling by ``stride`` would keep."""
    return trip_csv.count_rows(trip_lines(spark, data_dir), stride)


def rejected_rows(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Quarantine invalid CSV rows with their file name, line number and rejection reason."""
    return trip_csv.quarantine(
        trip_lines(spark, data_dir), output_folder(spark, output), strict=strict
    )


def sample_every_nth(spark: SparkSession, data_dir: str, stride: int = 10) -> DataFrame:
    """Return a systematic sample of every ``stride``-th data row in file order, including invalid rows."""
    is_sampled = on_stride(F.col("row_no"), stride)
    lines_df = trip_lines(spark, data_dir).numbered_overall()
    return lines_df.filter(is_sampled).select("row_no", "file_name", "line")


def prepare_points(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the valid CSV rows to a points table that later fits can reuse."""
    prepared = trip_csv.prepare_points(
        trip_lines(spark, data_dir), output_folder(spark, output)
    )
    return with_xy_columns(prepared.points, features="").select(
        "point_id", "file_name", "x", "y"
    )


def seed_centroids(
    spark: SparkSession, data_dir: str, output: str | None = None, k: int = 10
) -> DataFrame:
    """Save ``k`` centres drawn uniformly from the CSV points' bounding box and return them with the bounds."""
    seeding.require_k(k)
    # The bounding box is independent of row order, so filter out the headers without numbering the rows.
    lines_df = spread(
        read_table(spark, data_dir, "trip_lines").filter(F.col("byte_pos") > 0)
    )
    bounds = points.feature_bounds(trip_csv.validate_rows(lines_df)).collect()
    bounding_box = [(row.lo, row.hi) for row in sorted(bounds)]
    seeds = seeding.uniform_in_box(bounding_box, k)
    save_model(spark, seeds, output_folder(spark, output), "seeds")
    rows = [
        (cluster_id, dim, *bounding_box[dim], value)
        for cluster_id, centre in enumerate(seeds.centres.tolist())
        for dim, value in enumerate(centre)
    ]
    return create_local_df(
        spark, rows, "cluster_id bigint, dim int, lo double, hi double, value double"
    )


def assemble_vectors(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("x", "y", "drop_x", "drop_y", "distance", "passengers"),
) -> DataFrame:
    """Assemble ``columns`` into feature vectors, keeping only trips where every value is finite."""
    trips_df = read_table(spark, data_dir, "trips")
    return points.assemble_features(trips_df, columns).select(
        "trip_id", "pickup_ts", "features"
    )


def feature_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum of each embedding dimension."""
    return points.feature_bounds(read_table(spark, data_dir, "embeddings"), "embedding")


def group_by_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate cab profiles into one weighted point per distinct feature vector."""
    return points.deduplicate_points(read_table(spark, data_dir, "cab_profiles"))
