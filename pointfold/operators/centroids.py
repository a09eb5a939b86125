"""Centroid aggregations over labelled points: partial sums, means, cluster sizes and centre shifts.

All of these pre-aggregate before the shuffle, so skewed cluster sizes add no cost. Window functions
run over the centres of one model, never over points.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pointfold.functions.distances import manhattan
from pointfold.functions.kernels import EUCLIDEAN
from pointfold.functions.vectors import divide, vector_sum
from pointfold.model import Model

CLUSTER_KEYS = ("cluster_id",)


def partial_sums(
    labelled: DataFrame, dim: int, keys: Sequence[str] = CLUSTER_KEYS
) -> DataFrame:
    """Return the element-wise ``total`` and point count ``n`` for each group."""
    total = vector_sum("features", dim)
    return labelled.groupBy(*keys).agg(total.alias("total"), F.count("*").alias("n"))


def as_partial_sums(centres: DataFrame) -> DataFrame:
    """Convert stored centres to partial sums, weighting each centre by its point count ``n``."""
    total = F.transform("center", lambda value: value * F.col("n"))
    return centres.select("cluster_id", total.alias("total"), "n")


def merge_partials(
    partials: DataFrame, dim: int, keys: Sequence[str] = CLUSTER_KEYS
) -> DataFrame:
    """Return each group's count-weighted mean ``center``, point count ``n`` and number of merged ``parts``."""
    sums = [
        vector_sum("total", dim).alias("total"),
        F.sum("n").alias("n"),
        F.count("*").alias("parts"),
    ]
    return (
        partials.groupBy(*keys).agg(*sums).select(*keys, _mean_centre(), "n", "parts")
    )


def cluster_means(
    labelled: DataFrame, dim: int, keys: Sequence[str] = CLUSTER_KEYS
) -> DataFrame:
    """Return the mean ``center`` and point count ``n`` for each group."""
    return partial_sums(labelled, dim, keys).select(*keys, _mean_centre(), "n")


def centre_shifts(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str] = CLUSTER_KEYS,
    threshold: float = 1e-5,
) -> DataFrame:
    """Return each old centre's ``shift`` and a ``moved`` flag for shifts above ``threshold``.

    The shift is the square root of the Manhattan distance, or null if the centre is missing from ``new_df``.
    """
    joined = old_df.select(*keys, F.col("center").alias("old_center")).join(
        new_df, list(keys), "left"
    )
    shifts = joined.select(
        *keys, F.sqrt(manhattan(F.col("old_center"), F.col("center"))).alias("shift")
    )
    return shifts.withColumn(
        "moved", F.coalesce(F.col("shift") > threshold, F.lit(False))
    )


def compute_cluster_stats(
    points: DataFrame, models: Mapping[str | int, Model], model_col: str = "model_name"
) -> DataFrame:
    """Return every ``center`` of every model with the count ``n`` and ``sse`` of its assigned valid points.

    All models share one scan, and each task emits one row per centre instead of one per point.
    """
    tables = [
        model.to_arrow().append_column(model_col, pa.repeat(key, model.k))
        for key, model in models.items()
    ]
    combined = pa.concat_tables(tables).combine_chunks()
    # A centre's slot is its row index in the combined table.
    offsets = np.cumsum([0, *(model.k for model in models.values())])
    searches = [
        (deduplicated.centres, offset + np.searchsorted(model.ids, deduplicated.ids))
        for offset, model in zip(offsets[:-1], models.values(), strict=True)
        if (deduplicated := model.distinct()).k
    ]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        n = np.zeros(offsets[-1], np.int64)
        sse = np.zeros(offsets[-1])
        for batch in batches:
            matrix = EUCLIDEAN.load(batch["features"])
            for centres, slots in searches:
                labels, _ = EUCLIDEAN.rank(matrix, centres)
                errors = np.square(EUCLIDEAN.gaps(matrix, centres, labels))
                n[slots] += np.bincount(labels, minlength=len(slots))
                sse[slots] += np.bincount(labels, errors, len(slots))
        yield pa.record_batch({"slot": np.arange(len(n)), "n": n, "sse": sse}).filter(
            n > 0
        )

    partials = points.select("features").mapInArrow(
        aggregate_partition, "slot bigint, n bigint, sse double"
    )
    stats = partials.groupBy("slot").agg(
        F.sum("n").alias("n"), F.sum("sse").alias("sse")
    )
    centres = points.sparkSession.createDataFrame(
        combined.append_column("slot", [np.arange(len(combined))])
    )
    return (
        centres.drop("n")
        .join(stats, "slot", "left")
        .drop("slot")
        .fillna(0, ["n", "sse"])
    )


def renumber_non_empty_clusters(
    sizes: DataFrame, model_col: str = "model_name"
) -> DataFrame:
    """Add ``new_id``, numbering each model's non-empty clusters from 0, and their count ``n_live``."""
    non_empty = F.col("n") > 0
    window = Window.partitionBy(model_col)
    new_id = F.when(
        non_empty, F.count_if(non_empty).over(window.orderBy("cluster_id")) - 1
    )
    return sizes.withColumns(
        {
            "new_id": new_id.cast("int"),
            "n_live": F.count_if(non_empty).over(window).cast("int"),
        }
    )


def _mean_centre() -> Column:
    return divide(F.col("total"), F.col("n")).alias("center")
