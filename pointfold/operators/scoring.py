"""Distance and similarity scores for DataFrames of vector pairs.

The score is null, never an error or NaN, if either vector is null or contains a non-finite value,
or if the vectors differ in length.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointfold.functions.distances import MetricLike, resolve_metric
from pointfold.functions.vectors import are_comparable, compare_by_sum, divide, max_abs
from pointfold.operators.layout import with_columns_evaluated_once

# Outside this range, squared values or their products would overflow or underflow.
_SAFE_RANGE = (1e-60, 1e60)


def with_distance(
    pairs: DataFrame, metric: MetricLike, a: str = "a", b: str = "b"
) -> DataFrame:
    """Add the ``distance`` between the array columns ``a`` and ``b``."""
    return _with_scores(
        pairs, a, b, {"distance": _distance(metric, F.col(a), F.col(b))}
    )


def with_similarities(
    pairs: DataFrame, metrics: Sequence[str | Callable], a: str = "a", b: str = "b"
) -> DataFrame:
    """Add a ``sim_<name>`` column per metric, computed as ``1 - distance`` and not clipped at 0."""
    scores = {
        f"sim_{getattr(metric, '__name__', metric)}": 1.0
        - _distance(metric, F.col(a), F.col(b))
        for metric in metrics
    }
    return _with_scores(pairs, a, b, scores)


def with_comparison(pairs: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Add ``cmp``, the integer part of the sum of the element-wise differences ``a - b``."""
    return _with_scores(pairs, a, b, {"cmp": compare_by_sum(F.col(a), F.col(b))})


def _with_scores(
    pairs: DataFrame, a: str, b: str, scores: dict[str, Column]
) -> DataFrame:
    """Add the score columns, validating each pair only once, in generated code."""
    left, right = F.col(a), F.col(b)
    helper_cols = {
        "_comparable": are_comparable(left, right),
        "_size_a": max_abs(left),
        "_size_b": max_abs(right),
    }
    guarded_scores = {
        name: F.when(F.col("_comparable"), score) for name, score in scores.items()
    }
    return (
        with_columns_evaluated_once(pairs, helper_cols)
        .withColumns(guarded_scores)
        .drop(*helper_cols)
    )


def _distance(metric: MetricLike, a: Column, b: Column) -> Column:
    """Build the distance expression for ``metric``.

    Metrics that square their input fall back to a slower, numerically stable form for extreme magnitudes.
    """
    distance_fn = resolve_metric(metric).distance
    max_abs_a = F.col("_size_a")
    max_abs_b = F.col("_size_b")
    if metric == "cosine":
        scaled_distance = distance_fn(divide(a, max_abs_a), divide(b, max_abs_b))
        edge_cases = F.when(F.least(max_abs_a, max_abs_b) == 0, 1.0).when(
            _is_extreme_magnitude(max_abs_a) | _is_extreme_magnitude(max_abs_b),
            scaled_distance,
        )
    elif metric == "euclidean":
        # Subtract first: scaling by the vectors' magnitude would make a small difference underflow.
        differences = F.zip_with(a, b, lambda x, y: x - y)
        edge_cases = F.when(
            _is_extreme_magnitude(F.greatest(max_abs_a, max_abs_b)),
            F.aggregate(differences, F.lit(0.0), F.hypot),
        )
    elif metric == "tanimoto":
        scale = F.greatest(max_abs_a, max_abs_b)
        edge_cases = F.when(
            _is_extreme_magnitude(scale),
            distance_fn(divide(a, scale), divide(b, scale)),
        )
    elif metric in ("great_circle", "great_circle_lat_first"):
        edge_cases = F.when(F.size(a) < 2, None)
    else:
        return distance_fn(a, b)
    return edge_cases.otherwise(distance_fn(a, b))


def _is_extreme_magnitude(magnitude: Column) -> Column:
    return (magnitude > 0) & ~magnitude.between(*_SAFE_RANGE)
