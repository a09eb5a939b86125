"""Shared helpers for streaming jobs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter


def create_stream_writer(
    stream: DataFrame, output: str, name: str, interval: str | None
) -> DataStreamWriter:
    """Create a stream writer that checkpoints to ``<output>/progress/<name>``."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return stream.writeStream.option(
        "checkpointLocation", f"{output}/progress/{name}"
    ).trigger(**trigger)


def deduplicate_within_batches(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate rows by ``key`` within each Arrow batch.

    Spark's streaming deduplication has no map-side step before its shuffle, so all copies of a
    heavily duplicated row would otherwise be shuffled to a single task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key], return_index=True)[1])

    return df.mapInArrow(deduplicate, df.schema)
