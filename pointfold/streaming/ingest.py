"""Ingest CSV files as points as they arrive in a directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pointfold.sources.files import Folder
from pointfold.sources.lines import Lines, split_columns
from pointfold.sources.numbered import NumberedTable
from pointfold.sources.trip_csv import PICKUP_FIELDS, validate_lines
from pointfold.streaming.common import create_stream_writer


class CsvIngest:
    """Appends the valid rows of new files to ``points`` and all other data rows to ``quarantine``.

    Both tables have one partition per batch, so a batch retried after a failure overwrites its own output.
    """

    def __init__(
        self, spark: SparkSession, output: str, positions: Sequence[int] = PICKUP_FIELDS
    ):
        self._spark = spark
        self._output = output
        self._positions = positions
        lineage_schema = "file_name string, line_no bigint"
        self.points = NumberedTable(
            spark,
            f"{output}/points",
            "batch",
            f"{lineage_schema}, features array<double>",
        )
        self.quarantine = NumberedTable(
            spark,
            f"{output}/quarantine",
            "batch",
            f"{lineage_schema}, line string, reason string",
        )

    def start(
        self, input_dir: str, interval: str | None = None, files_per_batch: int = 10_000
    ) -> StreamingQuery:
        """Stream from ``input_dir``, where files must appear atomically. File names are relative to it."""
        options = {"recursiveFileLookup": True, "maxFilesPerTrigger": files_per_batch}
        text_df = self._spark.readStream.options(**options).text(input_dir)
        splits = split_columns(
            text_df, below_depth=Folder(self._spark, input_dir).depth()
        )
        return (
            create_stream_writer(splits, self._output, "ingest", interval)
            .foreachBatch(self._append)
            .start()
        )

    def _append(self, splits: DataFrame, batch_id: int) -> None:
        lines = validate_lines(Lines.of_splits(splits), self._positions)
        numbered_df = lines.numbered_per_file()
        self.points.write(batch_id, numbered_df.filter(F.col("reason").isNull()))
        self.quarantine.write(batch_id, numbered_df.filter(F.col("reason").isNotNull()))
        lines.release()
