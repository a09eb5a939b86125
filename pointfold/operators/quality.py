"""Clustering evaluation metrics: error, separation and agreement between two labellings.

All metrics are computed from per-cluster aggregates, without pairwise comparison of points.
"""

from collections.abc import Callable, Mapping
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pointfold.functions.vectors import (
    divide,
    square,
    squared_distance,
    squared_norm,
    vector_sum,
)
from pointfold.model import Model
from pointfold.operators.assign import assign_by_models, with_matches
from pointfold.operators.centroids import cluster_means

_CLUSTER_KEYS = ["model_name", "cluster_id"]


def evaluate_models(points: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Return ``n``, the non-empty cluster count ``k``, ``cost``, ``sse`` and two separation indices per model.

    ``cost`` is measured to the stored centres and ``sse`` to the clusters' means. Higher is better
    for ``calinski_harabasz``, lower for ``davies_bouldin``; either is null where it is undefined.
    """
    dim = next(iter(models.values())).dim
    labelled = assign_by_models(points.select("features"), models)
    means = cluster_means(labelled, dim, _CLUSTER_KEYS).drop("n")
    residuals = [F.col("features")[i] - F.col("center")[i] for i in range(dim)]
    squared_error = squared_norm(residuals)
    # Correct for rounding error in the mean, so a cluster of identical points has an SSE of exactly 0.
    correction = squared_norm([F.sum(residual) for residual in residuals]) / F.count(
        "*"
    )
    # The means are safe to broadcast: there is one row per centre, and model sizes are checked.
    cluster_stats = (
        labelled.join(F.broadcast(means), _CLUSTER_KEYS)
        .groupBy(_CLUSTER_KEYS)
        .agg(
            F.count("*").alias("n"),
            vector_sum("features", dim).alias("total"),
            F.sum(square(F.col("distance"))).alias("cost"),
            (F.sum(squared_error) - correction).alias("sse"),
            F.avg(F.sqrt(squared_error)).alias("scatter"),
        )
        .withColumn("center", divide(F.col("total"), F.col("n")))
    )
    model_stats = cluster_stats.groupBy("model_name").agg(
        *[F.sum(name).alias(name) for name in ("n", "cost", "sse")],
        F.count("*").cast("int").alias("k"),
        vector_sum("total", dim).alias("total"),
        F.collect_list(F.struct("cluster_id", "n", "center", "scatter")).alias(
            "clusters"
        ),
    )
    n = F.col("n")
    k = F.col("k")
    clusters = F.col("clusters")
    global_mean = divide(F.col("total"), n)
    between_cluster_ss = _sum_over(
        clusters, lambda c: c["n"] * squared_distance(c["center"], global_mean)
    )
    variance_ratio = F.try_divide(
        F.try_divide(between_cluster_ss, k - 1), F.try_divide(F.col("sse"), n - k)
    )
    davies_bouldin = (
        _sum_over(
            clusters, lambda cluster: _max_davies_bouldin_ratio(cluster, clusters)
        )
        / k
    )
    return model_stats.select(
        "model_name",
        "n",
        "k",
        "cost",
        "sse",
        variance_ratio.alias("calinski_harabasz"),
        F.nanvl(davies_bouldin, F.lit(None)).alias("davies_bouldin"),
    )


def pairwise_agreement(points: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Return ``n``, the ``adjusted_rand`` index and normalised mutual information ``nmi`` per pair of models.

    Both metrics are derived from contingency tables built in a single scan. A metric whose
    denominator is 0 is reported as 1, since the two labellings then agree trivially.
    """
    names = sorted(models)
    grouped = with_matches(
        points, [(models[name], "euclidean") for name in names]
    ).groupBy(
        [F.col(f"match{i}.cluster_id").alias(f"label{i}") for i in range(len(names))]
    )
    pairs = [
        F.struct(
            F.lit(names[i]).alias("model_a"),
            F.lit(names[j]).alias("model_b"),
            F.col(f"label{i}").alias("a"),
            F.col(f"label{j}").alias("b"),
        )
        for i, j in combinations(range(len(names)), 2)
    ]
    contingency = grouped.count().select("count", F.inline(F.array(*pairs)))
    contingency = contingency.groupBy("model_a", "model_b", "a", "b").agg(
        F.sum("count").alias("both")
    )
    marginals = {
        name: F.sum("both").over(Window.partitionBy("model_a", "model_b", *keys))
        for name, keys in {"in_a": ["a"], "in_b": ["b"], "all": []}.items()
    }
    return (
        contingency.withColumns(marginals)
        .groupBy("model_a", "model_b")
        .agg(*_agreement_metrics())
    )


def _agreement_metrics() -> list[Column]:
    n_ab, n_a, n_b, n = (
        F.col(name).cast("double") for name in ("both", "in_a", "in_b", "all")
    )
    # Pair confusion matrix: ordered pairs of points, by which labellings put them in the same cluster.
    both, only_a, only_b = (
        F.sum(n_ab * n_other) for n_other in (n_ab - 1, n_a - n_ab, n_b - n_ab)
    )
    neither = F.sum(n_ab * (n - n_a - n_b + n_ab))
    denominator = (both + only_a) * (only_a + neither) + (both + only_b) * (
        only_b + neither
    )
    adjusted_rand = F.try_divide(2 * (both * neither - only_a * only_b), denominator)
    mutual_information = F.sum(n_ab * F.log(n_ab * n / (n_a * n_b)))
    entropy_sum = F.sum(n_ab * (F.log(n / n_a) + F.log(n / n_b)))
    return [
        F.sum("both").alias("n"),
        F.coalesce(adjusted_rand, F.lit(1.0)).alias("adjusted_rand"),
        F.coalesce(F.try_divide(2 * mutual_information, entropy_sum), F.lit(1.0)).alias(
            "nmi"
        ),
    ]


def _sum_over(items: Column, func: Callable[[Column], Column]) -> Column:
    return F.aggregate(items, F.lit(0.0), lambda acc, item: acc + func(item))


def _max_davies_bouldin_ratio(cluster: Column, clusters: Column) -> Column:
    """Return the largest Davies-Bouldin ratio between ``cluster`` and any other cluster.

    The result is null if there is no other cluster, and NaN if another has the same mean.
    """

    def compute_ratio(other: Column) -> Column:
        distance = F.sqrt(squared_distance(cluster["center"], other["center"]))
        return F.coalesce(
            F.try_divide(cluster["scatter"] + other["scatter"], distance),
            F.lit(float("nan")),
        )

    other_clusters = F.filter(
        clusters, lambda other: other["cluster_id"] != cluster["cluster_id"]
    )
    return F.array_max(F.transform(other_clusters, compute_ratio))
