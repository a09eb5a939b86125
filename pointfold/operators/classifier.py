"""Nearest-centroid classification: one centre per class, learned from the labelled points."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointfold.functions.distances import MetricLike
from pointfold.operators.assign import assign_from_table
from pointfold.operators.centroids import cluster_means
from pointfold.operators.layout import lookup_join
from pointfold.operators.numbering import with_row_number


def class_centres(points: DataFrame, dim: int, label_col: str) -> DataFrame:
    """Return ``(class_name, center, n, cluster_id)`` per class, with ids in code point order of the names."""
    labelled = points.select(F.col(label_col).alias("class_name"), "features").dropna(
        subset=["class_name"]
    )
    return with_row_number(
        cluster_means(labelled, dim, ["class_name"]), ["class_name"], "cluster_id"
    )


def classify(
    points: DataFrame, centres: DataFrame, metric: MetricLike = "euclidean"
) -> DataFrame:
    """Add the ``predicted`` class and the ``distance`` to its centre; both are null if there are no classes."""
    class_names = centres.select("cluster_id", F.col("class_name").alias("predicted"))
    # An empty set of classes is allowed, so clear the dimension metadata to skip model validation.
    labelled = assign_from_table(points.withMetadata("features", {}), centres, metric)
    return lookup_join(labelled, class_names, ["cluster_id"], "left").drop("cluster_id")
