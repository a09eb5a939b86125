"""Assign points to their nearest centre without shuffling the points.

Ties go to the lowest cluster id, and an undefined distance is null and ranks last. Points that are
malformed or do not match the model's dimension are kept with a null label. Sparse points are
assigned using ``sparse_metric``.

Small models are unrolled into arithmetic expressions and compiled with the scan. Larger models are
searched by a numpy kernel on Arrow batches or, for a custom metric, by a higher-order array function.
"""

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointfold.functions.distances import Metric, MetricLike, resolve_metric
from pointfold.functions.kernels import Kernel
from pointfold.functions.vectors import constant_array, well_formed
from pointfold.model import MAX_MODEL_VALUES, Model, ModelTooLarge, to_arrow_vectors
from pointfold.operators.layout import with_columns_evaluated_once
from pointfold.operators.points import get_dimension
from pointfold.workspace import checkpoint

_MATCH_SCHEMA = "struct<cluster_id: bigint, distance: double>"


def assign(
    points: DataFrame, model: Model, metric: MetricLike = "euclidean"
) -> DataFrame:
    """Add the ``cluster_id`` of each point's nearest centre and the ``distance`` to it.

    Existing columns with those names are overwritten, so rename them first if you need them later.
    Points from ``assemble_features`` or ``filter_valid_points`` have dimension metadata; for those,
    an empty model or a dimension mismatch raises ``ValueError``.
    """
    if (dim := get_dimension(points)) and (model.k or not points.isEmpty()):
        model.require(dim)
    return _explode_matches(points, [(model, metric)]).drop("_search")


def assign_by_models(
    points: DataFrame,
    models: Mapping[str | int, Model],
    model_col: str = "model_name",
    metric: MetricLike = "euclidean",
) -> DataFrame:
    """Assign with several models in one scan. Return a row per point and model, keyed by ``model_col``."""
    labelled = _explode_matches(points, [(model, metric) for model in models.values()])
    return labelled.withColumn(model_col, F.lit(list(models))[F.col("_search")]).drop(
        "_search"
    )


def assign_by_metrics(
    points: DataFrame, model: Model, metrics: Sequence[str]
) -> DataFrame:
    """Assign with several named metrics in one scan. Return a row per point and ``metric``."""
    labelled = _explode_matches(points, [(model, metric) for metric in metrics])
    return labelled.withColumn("metric", F.lit(list(metrics))[F.col("_search")]).drop(
        "_search"
    )


def assign_from_table(
    points: DataFrame, centres: DataFrame, metric: MetricLike = "euclidean"
) -> DataFrame:
    """Assign points using a ``(cluster_id, center, n)`` DataFrame of any size."""
    try:
        return assign(points, Model.collect(centres), metric)
    except ModelTooLarge:
        n_values = centres.agg(F.sum(F.size("center"))).first()[0]
        return assign_in_pages(
            points, centres, math.ceil(2 * n_values / MAX_MODEL_VALUES), metric
        )


def assign_in_pages(
    points: DataFrame,
    centres: DataFrame,
    n_pages: int,
    metric: MetricLike = "euclidean",
) -> DataFrame:
    """Hash-partition the centres into pages and search each in turn, keeping each point's best match."""
    distance = F.col("distance")
    cluster_id = F.col("cluster_id")
    is_undefined = distance.isNull().alias("undefined")
    match = F.when(cluster_id.isNotNull(), F.struct(is_undefined, distance, cluster_id))
    points = points.withColumn("_best", F.lit(None))
    for page in range(n_pages):
        model = Model.collect(
            centres.filter(F.pmod(F.xxhash64(cluster_id), n_pages) == page)
        )
        labelled = _explode_matches(points, [(model, metric)]).withColumn(
            "_best", F.least("_best", match)
        )
        points = checkpoint(labelled.drop("cluster_id", "distance", "_search"))
    return points.select("*", "_best.cluster_id", "_best.distance").drop("_best")


def with_matches(
    points: DataFrame, searches: Sequence[tuple[Model, MetricLike]]
) -> DataFrame:
    """Add a ``struct<cluster_id, distance>`` column per search, named ``match0``, ``match1``, ..."""
    searches = [
        (model.distinct(), resolve_metric(metric)) for model, metric in searches
    ]
    n_values = sum(model.centres.size for model, _ in searches)
    matches = {}
    for index, (model, metric) in enumerate(searches):
        name = f"match{index}"
        if model.k == 0:
            matches[name] = F.lit(None).cast(_MATCH_SCHEMA)
        elif n_values <= metric.spelled_out:
            points = _with_unrolled_distances(points, name, model, metric)
            matches[name] = _nearest_match(
                F.col(name), model, metric.accepts(F.col("features"), model.dim)
            )
        elif metric.kernel:
            valid_features = F.when(
                metric.accepts(F.col("features"), model.dim), F.col("features")
            )
            matches[name] = _nearest_by_kernel(valid_features, model, metric.kernel)
        else:
            points = points.withColumn(name, _distances(model, metric))
            matches[name] = _nearest_match(F.col(name), model, F.col(name).isNotNull())
    return points.withColumns(matches)


def distances_to_centres(
    points: DataFrame, model: Model, metric: MetricLike = "euclidean"
) -> DataFrame:
    """Return a row per valid point and centre, with ``distance`` and its rank ``place`` (1 is nearest)."""
    resolved_metric = resolve_metric(metric)
    valid_df = points.filter(resolved_metric.accepts(F.col("features"), model.dim))
    entries = F.arrays_zip(
        F.coalesce(_distances(model, resolved_metric), F.array()).alias("distance"),
        constant_array(model.ids, "bigint").alias("cluster_id"),
    )
    ranked = valid_df.select(
        "*", F.posexplode(F.sort_array(entries)).alias("_rank", "_entry")
    )
    distance = F.nanvl("_entry.distance", F.lit(None)).alias("distance")
    return ranked.select(
        *points.columns,
        "_entry.cluster_id",
        distance,
        (F.col("_rank") + 1).alias("place"),
    )


def with_centres(labelled: DataFrame, model: Model) -> DataFrame:
    """Add the model's ``center`` for each row's ``cluster_id`` using a broadcast join."""
    centres = model.to_table(labelled.sparkSession).select("cluster_id", "center")
    return labelled.join(F.broadcast(centres), "cluster_id", "left")


def recompute_distances(
    labelled: DataFrame, model: Model, metric: MetricLike = "euclidean"
) -> DataFrame:
    """Recompute the ``distance`` from each valid point to the centre of its ``cluster_id`` in ``model``."""
    resolved_metric = resolve_metric(metric)
    ids = model.ids
    centres = model.centres
    if not (kernel := resolved_metric.kernel):
        index = (
            F.array_position(constant_array(ids, "bigint"), F.col("cluster_id")).cast(
                "int"
            )
            - 1
        )
        centre = F.slice(
            constant_array(centres.ravel()), index * model.dim + 1, model.dim
        )
        return labelled.withColumn(
            "distance", resolved_metric.distance(F.col("features"), centre)
        )

    @F.arrow_udf("double")
    def distance_to_assigned_centre(vectors: pa.Array, labels: pa.Array) -> pa.Array:
        distances = kernel.gaps(
            kernel.load(vectors), centres, np.searchsorted(ids, labels.to_numpy())
        )
        return pa.array(distances, mask=np.isnan(distances))

    return labelled.withColumn(
        "distance", distance_to_assigned_centre("features", "cluster_id")
    )


def _explode_matches(
    points: DataFrame, searches: Sequence[tuple[Model, MetricLike]]
) -> DataFrame:
    """Explode the matches into one row per point and search.

    The generator also blocks predicate pushdown, which would evaluate the search a second time.
    """
    points = points.drop("cluster_id", "distance")
    exploded = F.posexplode(
        F.array(*[f"match{index}" for index in range(len(searches))])
    )
    matches = with_matches(points, searches).select(
        *points.columns, exploded.alias("_search", "_match")
    )
    return matches.select(*points.columns, "_search", "_match.*")


def _nearest_match(distances: Column, model: Model, is_valid: Column) -> Column:
    min_distance = F.array_min(distances)
    position = F.coalesce(F.array_position(distances, min_distance), F.lit(1)).cast(
        "int"
    )
    cluster_id = F.element_at(constant_array(model.ids, "bigint"), position).alias(
        "cluster_id"
    )
    return F.when(
        is_valid,
        F.struct(cluster_id, F.nanvl(min_distance, F.lit(None)).alias("distance")),
    )


def _with_unrolled_distances(
    points: DataFrame, output_col: str, model: Model, metric: Metric
) -> DataFrame:
    # Non-nullable scalar columns keep the generated code to a few instructions per centre.
    values = {
        f"_value{i}": F.expr(f"coalesce(get(features, {i}), double('NaN'))")
        for i in range(model.dim)
    }
    point = [F.col(name) for name in values]
    distances = F.array(
        *[metric.distance(point, centre) for centre in model.centres.tolist()]
    )
    return (
        with_columns_evaluated_once(points, values)
        .withColumn(output_col, distances)
        .drop(*values)
    )


def _distances(model: Model, metric: Metric) -> Column:
    """Return the distances from ``features`` to all centres, with NaN where undefined."""
    features = F.col("features")
    kernel = metric.kernel
    centres = model.centres
    if kernel:

        @F.arrow_udf("array<double>")
        def all_distances(vectors: pa.Array) -> pa.Array:
            return to_arrow_vectors(kernel.table(kernel.load(vectors), centres).T)

        return all_distances(features)

    def distance_to_centre(start: Column) -> Column:
        centre = F.slice(constant_array(centres.ravel()), start, model.dim)
        return F.coalesce(metric.distance(features, centre), F.lit(math.nan))

    starts = constant_array(range(1, centres.size + 1, model.dim), "int")
    return F.when(
        well_formed(features, model.dim), F.transform(starts, distance_to_centre)
    )


def _nearest_by_kernel(features: Column, model: Model, kernel: Kernel) -> Column:
    ids, centres = model.ids, model.centres

    @F.arrow_udf(_MATCH_SCHEMA)
    def nearest_centre(vectors: pa.Array) -> pa.Array:
        is_null = vectors.is_null().to_numpy(zero_copy_only=False)
        cluster_ids = np.zeros(len(vectors), np.int64)
        distances = np.full(len(vectors), np.nan)
        if not is_null.all():
            points = kernel.load(vectors.drop_null())
            labels, _ = kernel.rank(points, centres)
            cluster_ids[~is_null], distances[~is_null] = ids[labels], kernel.gaps(
                points, centres, labels
            )
        columns = [
            pa.array(cluster_ids, mask=is_null),
            pa.array(distances, mask=np.isnan(distances)),
        ]
        return pa.StructArray.from_arrays(columns, ["cluster_id", "distance"])

    return nearest_centre(features)
