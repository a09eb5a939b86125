"""Parse trip CSV lines into typed rows, points and quarantined records."""

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from pointfold.functions.parsing import parse
from pointfold.functions.vectors import all_finite
from pointfold.operators.layout import with_columns_evaluated_once
from pointfold.operators.numbering import on_stride
from pointfold.sources.lines import Lines
from pointfold.sources.tables import overwrite_table

log = logging.getLogger(__name__)

# Trip CSV schema. Fields are matched by position, regardless of the header names.
TRIP_FIELDS = {
    "trip_id": "bigint",
    "vendor": "string",
    "pickup_ts": "timestamp_ntz",
    "passengers": "int",
    "distance": "double",
    "x": "double",
    "y": "double",
    "fare": "double",
    "note": "string",
}

# Zero-based field positions of the pickup x and y coordinates.
PICKUP_FIELDS = (5, 6)

_CSV_OPTIONS = {
    "escape": '"',
    # A newline never occurs within a line. The default would drop NUL characters inside quotes.
    "charToEscapeQuoteEscaping": "\n",
    # Avoid auto-detecting the line separator for every line.
    "lineSep": "\n",
    # A line with more fields than this would fail the job.
    "maxColumns": str(1 << 20),
}


class InvalidRowsError(ValueError):
    """Raised in strict mode when rows cannot be converted to points."""


class RowCounts(NamedTuple):
    """Counts of data rows read, valid rows, and rows kept as points."""

    read: int
    valid: int
    kept: int

    @property
    def invalid(self) -> int:
        return self.read - self.valid


class PreparedPoints(NamedTuple):
    """Stored points, with the ``(lo, hi)`` bounds of each dimension over all valid rows before sampling."""

    points: DataFrame
    counts: RowCounts
    box: list[tuple[float, float]]


def parse_rows(df: DataFrame, fields: Mapping[str, str] = TRIP_FIELDS) -> DataFrame:
    """Replace ``line`` with typed ``fields``. A missing or malformed field is null and does not affect the others."""
    typed_cols = [
        parse(F.col(f"_c{i}"), dtype).alias(name)
        for i, (name, dtype) in enumerate(fields.items())
    ]
    return _split_fields(df, len(fields)).select(*df.drop("line").columns, *typed_cols)


def require_positions(positions: Sequence[int]) -> None:
    if min(positions, default=-1) < 0:
        raise ValueError(
            f"positions must be one or more field numbers from 0, not {positions}"
        )


def validate_rows(df: DataFrame, positions: Sequence[int] = PICKUP_FIELDS) -> DataFrame:
    """Add ``features`` (the finite numbers at ``positions``) to valid rows and a ``reason`` to invalid ones.

    The reason is ``short`` (too few fields), ``missing`` (an empty field) or ``not_number``.
    """
    require_positions(positions)
    num_fields = max(positions) + 1
    raw_cols = [F.col(f"_c{position}") for position in positions]
    numeric_cols = {
        f"_number{i}": parse(raw_col, "double") for i, raw_col in enumerate(raw_cols)
    }
    is_valid = all_finite(*numeric_cols)
    delimiter_count = F.regexp_count(
        F.regexp_replace("line", '"[^"]*"', ""), F.lit(",")
    )
    trimmed = F.array(*[F.trim(F.coalesce(raw_col, F.lit(""))) for raw_col in raw_cols])
    reason = (
        F.when(is_valid, None)
        .when(delimiter_count < num_fields - 1, "short")
        .when(F.array_contains(trimmed, ""), "missing")
        .otherwise("not_number")
    )
    return with_columns_evaluated_once(
        _split_fields(df, num_fields), numeric_cols
    ).select(
        *df.columns,
        F.when(is_valid, F.array(*numeric_cols)).alias("features"),
        reason.alias("reason"),
    )


def validate_lines(lines: Lines, positions: Sequence[int] = PICKUP_FIELDS) -> Lines:
    """Apply ``validate_rows`` before row numbering. Only invalid rows retain ``line``, to reduce row size."""
    invalid_line = F.when(F.col("features").isNull(), F.col("line"))
    return lines.parsed(
        lambda df: validate_rows(df, positions).withColumn("line", invalid_line)
    )


def prepare_points(
    lines: Lines,
    output_dir: str,
    *,
    stride: int = 1,
    positions: Sequence[int] = PICKUP_FIELDS,
    strict: bool = False,
    keep_rejects: bool = False,
) -> PreparedPoints:
    """Sample every ``stride``-th data row and write the valid ones to ``<output_dir>/points``.

    Rows are numbered before validation, so an invalid row still consumes a ``point_id``. The counts
    and the bounding box are collected in the same pass that writes the table. With ``keep_rejects``,
    the ``quarantine`` table is also written, from the same file scan.
    """
    is_valid = F.col("features").isNotNull()
    is_kept = is_valid & on_stride(F.col("row_no"), stride)
    validated_lines = validate_lines(lines, positions)
    if keep_rejects:
        _write_quarantine(validated_lines, output_dir)
    numbered_df = validated_lines.numbered_overall()
    if strict:
        _raise_if_rejected(numbered_df.filter(~is_valid))
    feature_cols = [F.col("features")[i] for i in range(len(positions))]
    observation = Observation()
    numbered_df = numbered_df.observe(
        observation,
        F.count("*").alias("read"),
        F.count_if(is_valid).alias("valid"),
        F.count_if(is_kept).alias("kept"),
        *[F.min(feature).alias(f"lo{i}") for i, feature in enumerate(feature_cols)],
        *[F.max(feature).alias(f"hi{i}") for i, feature in enumerate(feature_cols)],
    )
    points = numbered_df.filter(is_kept).select(
        F.col("row_no").alias("point_id"), "file_name", "features"
    )
    stored_points = overwrite_table(points, output_dir, "points")
    metrics = observation.get
    validated_lines.release()
    counts = RowCounts(*(metrics.get(name, 0) for name in RowCounts._fields))
    bounding_box = [
        (metrics[f"lo{i}"], metrics[f"hi{i}"])
        for i in range(len(feature_cols))
        if counts.valid
    ]
    log.info(
        "read %d rows, %d of them invalid; kept %d points",
        counts.read,
        counts.invalid,
        counts.kept,
    )
    return PreparedPoints(stored_points, counts, bounding_box)


def quarantine(
    lines: Lines,
    output_dir: str,
    *,
    positions: Sequence[int] = PICKUP_FIELDS,
    strict: bool = False,
) -> DataFrame:
    """Write invalid data rows to ``<output_dir>/quarantine``. If ``strict``, raise when there are any."""
    validated_lines = validate_lines(lines, positions)
    quarantine_df = _write_quarantine(validated_lines, output_dir)
    validated_lines.release()
    if strict:
        _raise_if_rejected(quarantine_df)
    return quarantine_df


def count_rows(
    lines: Lines, stride: int, positions: Sequence[int] = PICKUP_FIELDS
) -> DataFrame:
    """Count data rows per file: ``n_total``, ``n_valid``, and ``n_kept`` after sampling by ``stride``."""
    is_valid = F.col("features").isNotNull()
    counts = (
        validate_lines(lines, positions)
        .numbered_overall()
        .groupBy("file_name")
        .agg(
            F.count("*").alias("n_total"),
            F.count_if(is_valid).alias("n_valid"),
            F.count_if(is_valid & on_stride(F.col("row_no"), stride)).alias("n_kept"),
        )
    )
    return lines.files().join(counts, "file_name", "left").fillna(0)


def _write_quarantine(validated_lines: Lines, output_dir: str) -> DataFrame:
    rejected_df = validated_lines.numbered_per_file().filter(
        F.col("reason").isNotNull()
    )
    return overwrite_table(rejected_df.drop("features"), output_dir, "quarantine")


def _split_fields(df: DataFrame, num_fields: int) -> DataFrame:
    """Add at least the first ``num_fields`` fields of ``line`` as string columns ``_c0``, ``_c1``, ...

    A generator function blocks predicate pushdown, which would otherwise parse the line again.
    """
    schema = ", ".join(
        f"_c{i} string" for i in range(max(num_fields, len(TRIP_FIELDS)))
    )
    return df.select("*", F.inline(F.array(F.from_csv("line", schema, _CSV_OPTIONS))))


def _raise_if_rejected(rejected_df: DataFrame) -> None:
    if row := rejected_df.first():
        raise InvalidRowsError(
            f"{row.file_name} has an invalid row ({row.reason}): {row.line!r}"
        )
