"""Cluster membership queries: member lists, outliers, exemplars and transitions between clusters."""

import math
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pointfold.functions.vectors import square
from pointfold.model import Model
from pointfold.operators.assign import assign, recompute_distances
from pointfold.operators.centroids import cluster_means
from pointfold.operators.layout import parallelism
from pointfold.operators.numbering import with_row_number

_TASK_ROWS = 1 << 20


def paginate_members(
    points: DataFrame, model: Model, key: str, page_size: int = 1000
) -> DataFrame:
    """Return each cluster's ``key`` values in ascending order, as ``(cluster_id, page, members, n)``.

    All members are included, with at most ``page_size`` per row regardless of cluster size.
    """
    numbered = with_row_number(
        assign(points, model).select("cluster_id", key), ["cluster_id", key]
    )
    cluster_offsets = numbered.groupBy("cluster_id").agg(F.min("row_no").alias("start"))
    page = F.floor((F.col("row_no") - F.col("start")) / page_size).cast("int")
    return (
        _with_cluster_stats(numbered, cluster_offsets)
        .groupBy("cluster_id", page.alias("page"))
        .agg(F.sort_array(F.collect_list(key)).alias("members"))
        .withColumn("n", F.size("members"))
    )


def find_outliers(points: DataFrame, model: Model, factor: float = 3.0) -> DataFrame:
    """Return points whose ``distance`` exceeds ``factor`` times their cluster's root-mean-square ``radius``."""
    labelled = assign(points, model)
    radius = F.sqrt(F.avg(square(F.col("distance"))))
    radii = labelled.groupBy("cluster_id").agg(radius.alias("radius"))
    return _with_cluster_stats(labelled, radii).filter(
        F.col("distance") > factor * F.col("radius")
    )


def find_exemplars(
    points: DataFrame, model: Model, key: str, count: int = 5
) -> DataFrame:
    """Return the ``count`` members nearest to each cluster's mean, as ``(cluster_id, place, key, distance)``.

    Spark applies the limit on ``place`` in each task first, so only candidate rows are shuffled.
    """
    labelled = assign(points, model)
    with_distances = recompute_distances(
        labelled, Model.collect(cluster_means(labelled, model.dim))
    )
    rank = F.row_number().over(
        Window.partitionBy("cluster_id").orderBy("distance", key)
    )
    return with_distances.select(
        "cluster_id", rank.alias("place"), key, "distance"
    ).filter(F.col("place") <= count)


def count_cluster_transitions(
    snapshots: DataFrame, key: str, iterations: list[int]
) -> DataFrame:
    """Count transitions between consecutive ``iterations``, as ``(iteration, from_cluster, to_cluster, n)``.

    Rows with the same ``key`` are duplicates of one point. They are aggregated rather than
    self-joined, which keeps the cost linear when one point has many duplicates.

    The aggregation holds an entry for every key in its partition, so the rows are repartitioned
    first, with a partition count that scales with the row count.
    """
    assignments = snapshots.select(F.col(key).alias("point"), "iteration", "cluster_id")
    num_partitions = max(
        parallelism(assignments), math.ceil(assignments.count() / _TASK_ROWS)
    )
    counts = assignments.mapInArrow(
        _count_duplicates, assignments.withColumn("n", F.lit(1).cast("bigint")).schema
    )
    labels = [
        F.max(F.when(F.col("iteration") == i, F.col("cluster_id"))).alias(f"in_{i}")
        for i in iterations
    ]
    num_copies = F.sum(
        F.when(F.col("iteration") == iterations[0], F.col("n")).otherwise(0)
    ).alias("copies")
    transitions = [
        F.struct(
            F.lit(current).alias("iteration"),
            F.col(f"in_{previous}").alias("from_cluster"),
            F.col(f"in_{current}").alias("to_cluster"),
        )
        for previous, current in pairwise(iterations)
    ]
    return (
        counts.repartition(num_partitions, "point")
        .groupBy("point")
        .agg(num_copies, *labels)
        .select("copies", F.inline(F.array(*transitions)))
        .groupBy("iteration", "from_cluster", "to_cluster")
        .agg(F.sum("copies").alias("n"))
    )


def _count_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate identical rows within each batch, so duplicates of one point do not skew the shuffle."""
    for batch in batches:
        counts = (
            pa.table(batch)
            .group_by(batch.column_names, use_threads=False)
            .aggregate([([], "count_all")])
        )
        yield from counts.select(batch.column_names).append_column(
            "n", counts["count_all"]
        ).to_batches()


def _with_cluster_stats(labelled: DataFrame, stats: DataFrame) -> DataFrame:
    """Broadcast-join ``stats``, which has at most one row per centre of a size-checked ``Model``."""
    return labelled.join(F.broadcast(stats), "cluster_id")
