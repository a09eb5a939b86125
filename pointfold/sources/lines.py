"""Read CSV lines and number them in file order without forcing each file into a single task.

Lines are read as text because Spark's CSV source skips blank lines and does not expose row
positions. Row numbers, strides and the quarantine table need every line and its original position.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pointfold.operators.layout import lookup_join
from pointfold.operators.numbering import with_prefix_sum
from pointfold.workspace import drop_materialized, materialize

_CHUNK_KEYS = ["file_name", "chunk"]


@dataclass(frozen=True)
class Lines:
    """Lines grouped into chunks, each a byte range of one file. Chunk 0 starts with the file's header.

    ``source`` is ``(file_name, chunk, seq, line)``, where ``seq`` increases within a chunk. If ``scanned``,
    the chunks are a scan's input splits and ``seq`` numbers their rows. Another scan might split the files
    differently, so the rows are materialized once, after ``parse``, and numbered from that copy.
    """

    source: DataFrame
    scanned: bool
    parse: Callable[[DataFrame], DataFrame] | None = None

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Lines:
        """Read lines from a file, directory or glob. ``file_name`` is each file's full path."""
        return cls.of_splits(
            split_columns(spark.read.option("recursiveFileLookup", True).text(path))
        )

    @classmethod
    def of_splits(cls, splits: DataFrame) -> Lines:
        """Build from the output of ``split_columns``. Each split is read in order, so no sort is needed."""
        return cls(
            splits.withColumn("seq", F.monotonically_increasing_id()), scanned=True
        )

    @classmethod
    def of_table(cls, df: DataFrame, chunk_bytes: int = 1 << 20) -> Lines:
        """Build from files archived as ``(file_name, byte_pos, line)`` rows in any order."""
        chunk = F.floor(F.col("byte_pos") / chunk_bytes).alias("chunk")
        return cls(
            df.select("file_name", chunk, F.col("byte_pos").alias("seq"), "line"),
            scanned=False,
        )

    def parsed(self, parse: Callable[[DataFrame], DataFrame]) -> Lines:
        """Return a copy that parses ``line`` into columns before rows are materialized or shuffled."""
        return replace(self, parse=parse)

    @cached_property
    def rows(self) -> DataFrame:
        """The parsed rows, with ``seq`` consecutive within a chunk."""
        df = self.parse(self.source) if self.parse else self.source
        if self.scanned:
            return materialize(df)
        return df.withColumn(
            "seq", F.row_number().over(Window.partitionBy(_CHUNK_KEYS).orderBy("seq"))
        )

    def release(self) -> None:
        """Free a scan's materialized rows. Call only after all output derived from them has been written."""
        if self.scanned:
            drop_materialized(self.rows)

    @property
    def chunks(self) -> DataFrame:
        """Per-chunk statistics as ``(file_name, chunk, first_seq, n_lines)``."""
        df, first_seq = (
            (self.rows, F.min("seq")) if self.scanned else (self.source, F.lit(1))
        )
        return df.groupBy(_CHUNK_KEYS).agg(
            first_seq.alias("first_seq"), F.count("*").alias("n_lines")
        )

    def files(self) -> DataFrame:
        """Return every ``file_name``, including header-only files."""
        return self.chunks.filter(F.col("chunk") == 0).select("file_name")

    def numbered_per_file(self) -> DataFrame:
        """Return data rows as ``(file_name, line_no, line)``, numbered from 1 within each file."""
        # The window runs over one row per chunk, not per line.
        file_window = Window.partitionBy("file_name").orderBy("chunk")
        start = F.sum("n_rows").over(file_window) - F.col("n_rows") + 1
        return self._numbered(self._data_chunks().withColumn("start", start), "line_no")

    def numbered_overall(self) -> DataFrame:
        """Return data rows as ``(file_name, row_no, line)``, numbered globally from 0 in file name order."""
        if not self.scanned:
            return self._numbered(
                with_prefix_sum(self._data_chunks(), _CHUNK_KEYS, "n_rows", "start"),
                "row_no",
            )
        # Safe to collect: one row per split, no more than the driver already held to plan the scan.
        splits = (
            self._data_chunks()
            .toArrow()
            .sort_by([(name, "ascending") for name in _CHUNK_KEYS])
        )
        row_counts = splits["n_rows"].to_numpy()
        chunk_offsets = splits.append_column(
            "start", [row_counts.cumsum() - row_counts]
        )
        return self._numbered(
            self.source.sparkSession.createDataFrame(chunk_offsets),
            "row_no",
            chunk_offsets.nbytes,
        )

    def _data_chunks(self) -> DataFrame:
        n_header_rows = (F.col("chunk") == 0).cast("int")
        first_seq = F.col("first_seq") + n_header_rows
        n_rows = F.col("n_lines") - n_header_rows
        return self.chunks.select(
            *_CHUNK_KEYS, first_seq.alias("first_seq"), n_rows.alias("n_rows")
        )

    def _numbered(
        self, chunk_offsets: DataFrame, output_col: str, size_bytes: int | None = None
    ) -> DataFrame:
        chunk_offsets = chunk_offsets.select(*_CHUNK_KEYS, "first_seq", "start")
        # Archived rows are already partitioned by chunk, so the join does not reshuffle them.
        joined = (
            lookup_join(self.rows, chunk_offsets, _CHUNK_KEYS, size=size_bytes)
            if self.scanned
            else self.rows.join(chunk_offsets, _CHUNK_KEYS)
        )
        offset = F.col("seq") - F.col("first_seq")
        row_number = (F.col("start") + offset).alias(output_col)
        return joined.filter(offset >= 0).select(
            "file_name", row_number, *self.rows.drop(*_CHUNK_KEYS, "seq").columns
        )


def split_columns(text_df: DataFrame, below_depth: int | None = None) -> DataFrame:
    """Select ``(file_name, chunk, line)`` from a batch or streaming text scan.

    If ``below_depth`` is set, strip the URI scheme, authority and that many leading directories from each path.
    """
    path = F.col("_metadata.file_path")
    if below_depth is not None:
        path = F.regexp_replace(path, f"^[^/]*(//[^/]*)?(/[^/]+){{{below_depth}}}/", "")
    file_name = _url_decode(path)
    chunk = F.col("_metadata.file_block_start")
    return text_df.select(
        file_name.alias("file_name"), chunk.alias("chunk"), F.col("value").alias("line")
    )


def _url_decode(path: Column) -> Column:
    decoded = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.when(path.contains("%"), decoded).otherwise(path)
