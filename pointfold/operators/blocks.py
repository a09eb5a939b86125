"""Points packed into cached Arrow blocks for iterative algorithms.

Converting rows to Arrow costs far more than the arithmetic of one k-means pass, so it is done once,
much as Spark ML stacks its input into blocks. Later passes copy whole blocks to Python and need no
further code generation. The cache keeps its lineage, so blocks lost with an executor are recomputed.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointfold.functions.kernels import EUCLIDEAN
from pointfold.operators.layout import parallelism
from pointfold.session import defaults

BLOCK_SCHEMA = "group bigint, n bigint, points binary"

_BLOCK_BYTES = 1 << 20
_BUFFER_BYTES = 16 << 20
_TASK_BYTES, _MOST_TASKS = 8 << 20, 32_768
# Aggregation retains no blocks, so a task can stream many. Task startup costs more than summing 8 MB.
_AGGREGATION_TASK_BYTES = 128 << 20
_AGGREGATION_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * _BLOCK_BYTES)
}
# Partial sums with at most this many values across all tasks are collected without a shuffle.
_SMALL_TOTALS_THRESHOLD = 1 << 16

# Allow adaptive query execution to coalesce small shuffle partitions in the cached plan.
_PACKING_CONF = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}
# With a byte limit, Spark measures the Arrow batch after every row, which doubles packing time. The
# row limit alone is only enough to bound the batch size for low-dimensional points.
_UNLIMITED_BATCH_BYTES_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)
}
_FEW_VALUES_THRESHOLD = 256


class Block(NamedTuple):
    """A batch of points from one group: ``features``, plus optional ``weight`` and passthrough columns."""

    group: int
    rows: pa.RecordBatch

    @property
    def vectors(self) -> pa.Array:
        return self.rows["features"]

    @property
    def weights(self) -> np.ndarray:
        has_weights = "weight" in self.rows.column_names
        return (
            np.asarray(self.rows["weight"]) if has_weights else np.ones(len(self.rows))
        )

    def matrix(self) -> np.ndarray:
        """Return a dense matrix with one point per column."""
        return EUCLIDEAN.load(self.vectors)


class GroupSize(NamedTuple):
    points: int
    bytes: int
    blocks: int


class PointBlocks:
    """A cached DataFrame of blocks, with the ``sizes`` of its non-empty groups.

    Use it as a context manager to unpersist the cache on exit.
    """

    def __init__(self, df: DataFrame):
        self._cached = df.persist()
        try:
            sizes = (
                df.groupBy("group")
                .agg(F.sum("n"), F.sum(F.length("points")), F.count("*"))
                .collect()
            )
        except BaseException:
            df.unpersist()
            raise
        self.sizes = {group: GroupSize(*size) for group, *size in sizes}

    @classmethod
    def pack(
        cls,
        points: DataFrame,
        *,
        group: str | None = None,
        weight: str | None = None,
        carry: Sequence[str] = (),
        dim: int | None = None,
    ) -> PointBlocks:
        """Pack valid points into blocks within each partition, without a shuffle.

        ``group`` names an integer grouping column (by default all points are in group 0), ``weight``
        a column of positive weights, and ``carry`` any passthrough columns. If ``dim`` is given,
        packing fails unless every point has exactly that many finite values and a positive weight.
        """
        columns = ["features", *carry]
        if weight:
            columns.append(F.col(weight).cast("double").alias("weight"))
        if group:
            columns.append(F.col(group).alias("group"))

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            batches = (
                (_validate_batch(rows, dim) for rows in batches) if dim else batches
            )
            if not group:
                return encode(Block(0, rows) for rows in batches)
            parts = (
                split_by_group(rows.drop_columns("group"), rows["group"].to_numpy())
                for rows in batches
            )
            return encode(block for part in parts for block in part)

        is_narrow = dim is not None and dim <= _FEW_VALUES_THRESHOLD and not carry
        with defaults(
            points.sparkSession,
            _PACKING_CONF | (_UNLIMITED_BATCH_BYTES_CONF if is_narrow else {}),
        ):
            return cls(points.select(columns).mapInArrow(pack_blocks, BLOCK_SCHEMA))

    def __enter__(self) -> PointBlocks:
        return self

    def __exit__(self, *_) -> None:
        self._cached.unpersist()

    @property
    def table(self) -> DataFrame:
        """The blocks as ``BLOCK_SCHEMA`` rows, coalesced so that task scheduling does not dominate a pass."""
        return self._cached.coalesce(self._tasks(_TASK_BYTES))

    def count(self, group: int = 0) -> int:
        return self.sizes[group].points if group in self.sizes else 0

    def scan(self, func: Callable[[Block], pa.RecordBatch], schema: str) -> DataFrame:
        """Apply ``func`` to each block and return the resulting rows as a DataFrame."""
        return self.table.mapInArrow(lambda batches: map(func, decode(batches)), schema)

    def total(
        self,
        func: Callable[[Block], dict[int, np.ndarray]],
        group: int | None = None,
        size: float = math.inf,
    ) -> dict[int, np.ndarray]:
        """Apply ``func`` to each block, optionally of one group only, and sum the resulting arrays by key.

        Each task pre-aggregates its own blocks; the partial sums are then shuffled by key and array position.
        The shuffle is skipped if ``size``, the number of values in all results, is known to be small.
        The results are flattened.
        """

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = defaultdict(float)
            for block in decode(batches):
                for key, term in func(block).items():
                    totals[key] = totals[key] + term.ravel()
            for key, values in totals.items():
                columns = [np.full(len(values), key), np.arange(len(values)), values]
                yield pa.record_batch(columns, ["key", "position", "value"])

        n_tasks = self._tasks(_AGGREGATION_TASK_BYTES)
        key_cols = ["key", "position"]
        df = (
            self._cached
            if group is None
            else self._cached.filter(F.col("group") == group)
        )
        partials = df.coalesce(n_tasks).mapInArrow(
            sum_partition, "key bigint, position bigint, value double"
        )
        with defaults(df.sparkSession, _AGGREGATION_CONF):
            if n_tasks * size <= _SMALL_TOTALS_THRESHOLD:
                merged = (
                    partials.toArrow()
                    .group_by(key_cols, use_threads=False)
                    .aggregate([("value", "sum")])
                )
            else:
                merged = (
                    partials.groupBy(key_cols)
                    .agg(F.sum("value").alias("value_sum"))
                    .toArrow()
                )
        keys, positions, values = (
            merged[name].to_numpy() for name in (*key_cols, "value_sum")
        )
        order = np.lexsort((positions, keys))
        unique_keys, starts = np.unique(keys[order], return_index=True)
        return dict(
            zip(unique_keys.tolist(), np.split(values[order], starts)[1:], strict=True)
        )

    def flat_map(self, func: Callable[[Block], Iterable[Block]]) -> PointBlocks:
        """Apply ``func`` to each block and cache the resulting blocks as a new ``PointBlocks``."""

        def transform_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return encode(
                transformed for block in decode(batches) for transformed in func(block)
            )

        return PointBlocks(self.table.mapInArrow(transform_blocks, BLOCK_SCHEMA))

    def _tasks(self, bytes_per_task: int) -> int:
        n_tasks = sum(size.bytes for size in self.sizes.values()) // bytes_per_task
        return max(parallelism(self._cached), min(n_tasks, _MOST_TASKS))


def split_by_group(rows: pa.RecordBatch, groups: np.ndarray) -> Iterator[Block]:
    order = np.argsort(groups, kind="stable")
    unique_groups, starts = np.unique(groups[order], return_index=True)
    for group, indices in zip(
        unique_groups.tolist(), np.split(order, starts)[1:], strict=True
    ):
        yield Block(group, rows.take(indices))


def encode(blocks: Iterable[Block]) -> Iterator[pa.RecordBatch]:
    """Serialize blocks to ``BLOCK_SCHEMA`` rows, merging small blocks per group and splitting large ones."""
    buffers, buffered_bytes = defaultdict(list), 0
    for group, rows in blocks:
        if len(rows):
            buffers[group].append(rows)
            buffered_bytes += rows.nbytes
        if buffered_bytes >= _BUFFER_BYTES:
            yield from _serialize(buffers)
            buffers, buffered_bytes = defaultdict(list), 0
    yield from _serialize(buffers)


def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    """Deserialize ``BLOCK_SCHEMA`` rows into blocks."""
    for batch in batches:
        for group, payload in zip(
            batch["group"].to_pylist(), batch["points"], strict=True
        ):
            if payload.is_valid:
                yield Block(
                    group, pa.ipc.open_stream(payload.as_buffer()).read_next_batch()
                )


def _serialize(buffers: dict[int, list[pa.RecordBatch]]) -> Iterator[pa.RecordBatch]:
    for group, batches in buffers.items():
        rows = pa.concat_batches(batches)
        rows_per_block = math.ceil(len(rows) / math.ceil(rows.nbytes / _BLOCK_BYTES))
        for start in range(0, len(rows), rows_per_block):
            block = rows.slice(start, rows_per_block)
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, block.schema) as writer:
                writer.write_batch(block)
            payload = sink.getvalue().to_pybytes()
            yield pa.record_batch(
                {"group": [group], "n": [len(block)], "points": [payload]}
            )


def _validate_batch(rows: pa.RecordBatch, dim: int) -> pa.RecordBatch:
    vectors = rows["features"]
    if (
        np.any(np.asarray(vectors.value_lengths()) != dim)
        or not np.isfinite(vectors.flatten()).all()
    ):
        raise ValueError(
            f"every point must be {dim} finite values; select such rows with valid_points"
        )
    if not (Block(0, rows).weights > 0).all():
        raise ValueError("every weight must be positive")
    return rows
