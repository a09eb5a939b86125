"""Fit one k-means model per group, for any number of groups with heavily skewed sizes.

One scan computes each group's size and bounding box. Small groups are shuffled once and fitted
within tasks, in batches of bounded size. Large groups stay distributed across the cluster and
share passes over the data.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql import functions as F

from pointfold.functions.distances import Metric, get_kernel
from pointfold.functions.kernels import Kernel, find_two_smallest
from pointfold.functions.vectors import hash_to_unit_interval
from pointfold.model import MAX_MODEL_VALUES, Model, to_arrow_vectors
from pointfold.operators.blocks import PointBlocks
from pointfold.operators.kmeans import fit_many
from pointfold.operators.layout import create_local_df, lookup_join, parallelism
from pointfold.operators.lloyd import UNTIL_CONVERGED, StoppingCriteria
from pointfold.operators.points import get_dimension
from pointfold.workspace import checkpoint

# Maps the min and max corners of bounding boxes, one per row, to centres of shape (box, centre, dimension).
CentreInitializer = Callable[[np.ndarray, np.ndarray], np.ndarray]

# Sizes are in values (points times dimensions). A group is large if it exceeds a quarter of
# the data per core, with that threshold clamped to these two limits.
_LEAST_LARGE_VALUES = 1 << 16
_MOST_SMALL_VALUES = 1 << 20
_TASK_VALUES, _RUN_VALUES = 1 << 22, 1 << 17
_LARGE_GROUPS_AT_ONCE = 4096

_FIT_COLUMNS = ["cluster_id", "center", "n", "rounds"]


def fit_groups(
    points: DataFrame,
    key: str,
    start: Model | CentreInitializer,
    *,
    metric: Metric | str = "euclidean",
    stopping: StoppingCriteria = UNTIL_CONVERGED,
    large_from: int | None = None,
) -> DataFrame:
    """Fit each group and return ``(key, cluster_id, center, n, rounds)`` for its non-empty clusters.

    ``start`` is either an initial model shared by all groups or a function that derives centres, numbered
    from 0, from each group's bounding box. Points with a null key are dropped. ``large_from`` overrides
    the size threshold, in values, above which a group uses the distributed fit instead of a single task.
    """
    points = points.filter(F.col(key).isNotNull()).select(key, "features")
    dim = get_dimension(points) or max(
        [len(row.features) for row in points.take(1)], default=1
    )
    bounds = [
        F.array(*[agg_fn(F.col("features")[axis]) for axis in range(dim)])
        for agg_fn in (F.min, F.max)
    ]
    stats_df = (
        points.groupBy(key)
        .agg(F.count("*") * dim, *bounds)
        .toDF("key", "size", "lo", "hi")
    )
    observation = Observation()
    stats_df = stats_df.observe(
        observation, F.sum("size").alias("total"), F.max("size").alias("largest")
    )
    candidates_df = checkpoint(
        stats_df.filter(F.col("size") > (large_from or _LEAST_LARGE_VALUES))
    )
    total_size, max_size = (
        observation.get.get(name) or 0 for name in ("total", "largest")
    )
    num_partitions = max(parallelism(points), math.ceil(total_size / _TASK_VALUES))
    threshold = large_from or min(
        max(total_size / (4 * parallelism(points)), _LEAST_LARGE_VALUES),
        _MOST_SMALL_VALUES,
    )
    if max_size <= threshold:
        return _fit_small_groups(
            points, key, num_partitions, start, get_kernel(metric), stopping
        )

    large_groups = candidates_df.filter(F.col("size") > threshold)
    small_group_points = lookup_join(
        points, large_groups.select(F.col("key").alias(key)), [key], "left_anti"
    )
    results = [
        _fit_small_groups(
            small_group_points, key, num_partitions, start, get_kernel(metric), stopping
        )
    ]
    model_size = _initial_centres(start, np.zeros((1, dim)), np.ones((1, dim)))[1].size
    for groups in batched(
        large_groups.toLocalIterator(),
        min(_LARGE_GROUPS_AT_ONCE, MAX_MODEL_VALUES // model_size),
    ):
        results.append(_fit_large_groups(points, key, groups, start, metric, stopping))
    return reduce(DataFrame.unionByName, results)


def _initial_centres(
    start: Model | CentreInitializer, lo: np.ndarray, hi: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cluster ids shared by all groups and each group's initial centres."""
    if isinstance(start, Model):
        return start.ids, np.tile(start.centres, (len(lo), 1, 1))
    centres = start(lo, hi)
    return np.arange(centres.shape[1]), centres


def _fit_small_groups(
    points: DataFrame,
    key: str,
    num_partitions: int,
    start: Model | CentreInitializer,
    kernel: Kernel,
    stopping: StoppingCriteria,
) -> DataFrame:
    """Fit groups within tasks. Sorting by key lets a worker hold one batch of groups instead of the whole partition."""

    def fit_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys = batch[key].dictionary_encode()
        matrix = kernel.load(batch["features"])
        group_ids = keys.indices.to_numpy().astype(np.intp)
        group_offsets = np.flatnonzero(np.diff(group_ids, prepend=-1))
        lo, hi = (
            ufunc.reduceat(matrix, group_offsets, axis=1).T
            for ufunc in (np.minimum, np.maximum)
        )
        cluster_ids, centres = _initial_centres(start, lo, hi)
        counts, iterations = _iterate_groups(
            kernel, matrix, group_ids, centres, stopping
        )
        group_indices, cluster_indices = np.nonzero(counts)
        columns = [
            keys.dictionary.take(group_indices),
            cluster_ids[cluster_indices],
            to_arrow_vectors(centres[group_indices, cluster_indices]),
            counts[group_indices, cluster_indices],
            iterations[group_indices],
        ]
        return pa.record_batch(columns, [key, *_FIT_COLUMNS])

    schema = f"{_column_ddl(points, key)}, cluster_id bigint, center array<double>, n bigint, rounds int"
    sorted_df = points.repartition(num_partitions, key).sortWithinPartitions(key)
    return sorted_df.mapInArrow(
        lambda batches: map(fit_batch, _rebatch_by_group(batches, key)), schema
    )


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``key``, splitting at a group boundary once ``_RUN_VALUES`` values are buffered."""
    buffer, num_values = [], 0
    for batch in batches:
        if num_values >= _RUN_VALUES:
            group_ids = (
                pa.concat_arrays([buffer[-1][key][-1:], batch[key]])
                .dictionary_encode()
                .indices.to_numpy()
            )
            if group_ids[-1]:
                split_index = np.count_nonzero(group_ids == 0) - 1
                yield pa.concat_batches([*buffer, batch.slice(0, split_index)])
                buffer = []
                num_values = 0
                batch = batch.slice(split_index)
        buffer.append(batch)
        num_values += len(batch["features"].flatten())
    if buffer:
        yield pa.concat_batches(buffer)


def _iterate_groups(
    kernel: Kernel,
    points: np.ndarray,
    group_ids: np.ndarray,
    centres: np.ndarray,
    stopping: StoppingCriteria,
) -> tuple[np.ndarray, np.ndarray]:
    """Run k-means on all groups in lockstep, updating ``centres`` (group, centre, dimension) in place.

    The centre of an empty cluster becomes NaN, and points of finished groups are removed from the working
    arrays. Returns the cluster sizes and each group's iteration count.
    """
    num_groups, k, _ = centres.shape
    counts = np.zeros((num_groups, k), np.int64)
    iterations = np.zeros(num_groups, np.int32)
    active_groups = np.arange(num_groups)

    def compute_distances(tile: slice) -> np.ndarray:
        distances = kernel.distance(
            points[:, None, tile], old_centres.T.take(group_ids[tile], axis=2)
        )
        return np.fmin(distances, np.inf, out=distances)

    while len(active_groups):
        old_centres = np.asfortranarray(centres[active_groups])
        with np.errstate(all="ignore"):
            flat_labels = (
                group_ids * k
                + find_two_smallest(compute_distances, len(group_ids), k)[0]
            )
            cluster_sizes = np.bincount(
                flat_labels, minlength=len(old_centres) * k
            ).reshape(-1, k)
            sums = kernel.sums(
                points, flat_labels, np.ones(len(flat_labels)), cluster_sizes.size
            )
            centres[active_groups] = (
                sums.reshape(old_centres.shape) / cluster_sizes[:, :, None]
            )
        counts[active_groups] = cluster_sizes
        iterations[active_groups] += 1
        has_moved = (
            np.abs(centres[active_groups] - old_centres).sum(axis=2)
            > stopping.tolerance
        ).any(axis=1)
        is_active = (has_moved | (not stopping.early)) & (
            iterations[active_groups] < stopping.max_iterations
        )
        if not is_active.all():
            point_indices = np.flatnonzero(is_active[group_ids])
            points, group_ids = (
                points.take(point_indices, axis=1),
                (np.cumsum(is_active) - 1)[group_ids[point_indices]],
            )
            active_groups = active_groups[is_active]
    return counts, iterations


def _fit_large_groups(
    points: DataFrame,
    key: str,
    group_stats: Sequence[Row],
    start: Model | CentreInitializer,
    metric: Metric | str,
    stopping: StoppingCriteria,
) -> DataFrame:
    """Run distributed fits for the groups in ``group_stats``, which must be small enough to broadcast."""
    keys, sizes, lo, hi = zip(*group_stats, strict=True)
    spark = points.sparkSession
    total_size = sum(sizes)
    num_partitions = max(parallelism(points), math.ceil(total_size / _TASK_VALUES))
    # Give each group a contiguous partition range proportional to its size, which keeps its blocks large.
    bounds = np.cumsum([0, *sizes]) / total_size * num_partitions
    partition_ranges = [
        (value, group, bounds[group], bounds[group + 1])
        for group, value in enumerate(keys)
    ]
    schema = f"{_column_ddl(points, key)}, group int, lo double, hi double"
    lookup_df = F.broadcast(create_local_df(spark, partition_ranges, schema))
    partition_id = F.col("lo") + (F.col("hi") - F.col("lo")) * hash_to_unit_interval(
        F.struct("features", F.spark_partition_id())
    )
    group_points = points.join(lookup_df, key).select(
        "group", "features", partition_id.cast("int").alias("task")
    )

    cluster_ids, centres = _initial_centres(start, np.array(lo), np.array(hi))
    initial_models = {
        group: Model.of(group_centres, cluster_ids)
        for group, group_centres in enumerate(centres)
    }
    with PointBlocks.pack(
        group_points.repartitionById(num_partitions, "task"), group="group"
    ) as blocks:
        fits = fit_many(
            blocks, initial_models, group_of=int, metric=metric, stopping=stopping
        )
    tables = [
        fit.to_arrow().append_column("group", [[group] * fit.model.k])
        for group, fit in fits.items()
    ]
    fitted_df = spark.createDataFrame(pa.concat_tables(tables).combine_chunks())
    return checkpoint(fitted_df.join(lookup_df, "group").select(key, *_FIT_COLUMNS))


def _column_ddl(df: DataFrame, name: str) -> str:
    return f"`{name}` {df.schema[name].dataType.simpleString()}"
