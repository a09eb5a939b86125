"""Helpers for applying a function to a text column in size-bounded Arrow batches."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pointfold.llm.expressions import text_or_empty

# Maximum slice size, in bytes for strings or elements for lists. A single larger value is never split.
_SLICE_LENGTH = 512 << 10


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(text_or_empty(text))


def map_slices(
    df: DataFrame,
    values: Column,
    func: Callable[[pa.Array], Sequence[pa.Array]],
    schema: str,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Apply ``func`` to slices of the string or list column ``values``.

    The result has the ``keep`` columns (all by default), then the ``schema`` columns, which replace
    any with the same name. ``func`` must return one array per ``schema`` column. If no columns are
    kept, it may return any number of rows.
    """
    added_schema = StructType.fromDDL(schema)
    added_names = {name.lower() for name in added_schema.names}
    names = [
        name
        for name in (df.columns if keep is None else keep)
        if name.lower() not in added_names
    ]
    quoted_cols = [F.col("`{}`".format(name.replace("`", "``"))) for name in names]
    input_df = df.select(*quoted_cols, values).toDF(
        *[f"_{i}" for i in range(len(names) + 1)]
    )
    output_schema = StructType(input_df.schema.fields[:-1] + added_schema.fields)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in _iter_slices(batch):
                *passthrough, input_array = batch_slice.columns
                yield pa.RecordBatch.from_arrays(
                    [*passthrough, *func(input_array)], output_schema.names
                )
            # Release unused memory so an idle worker does not hold its peak allocation alongside the JVM.
            pa.default_memory_pool().release_unused()

    return input_df.mapInArrow(process_batches, output_schema).toDF(
        *names, *added_schema.names
    )


def get_offsets(values: pa.Array) -> np.ndarray:
    """Return each string's or list's start offset in the underlying buffer, plus the final end offset."""
    is_large = pa.types.is_large_string(values.type) or pa.types.is_large_list(
        values.type
    )
    offsets = np.frombuffer(values.buffers()[1], np.int64 if is_large else np.int32)
    return offsets[values.offset : values.offset + len(values) + 1]


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of ``texts`` and the offsets that delimit them."""
    offsets = get_offsets(texts)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from bytes and offsets. Inverse of ``to_byte_buffer``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def offsets_from_lengths(lengths: Sequence[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def _iter_slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    offsets = get_offsets(batch.columns[-1]).astype(np.int64)
    start = 0
    while start < batch.num_rows:
        stop = max(
            start + 1,
            np.searchsorted(offsets, offsets[start] + _SLICE_LENGTH, "right") - 1,
        )
        yield batch.slice(start, stop - start)
        start = stop
