"""Distance metrics as Column expressions, with lookup by name.

The metrics expect finite vectors of equal length; the operators validate this first.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from pointfold.functions import kernels
from pointfold.functions.kernels import EARTH_RADIUS_METRES, Kernel
from pointfold.functions.vectors import (
    Vector,
    dot,
    sum_elementwise,
    square,
    squared_distance,
    squared_norm,
    well_formed,
)


def euclidean(a: Vector, b: Vector) -> Column:
    """Return the Euclidean (L2) distance."""
    return F.sqrt(squared_distance(a, b))


def manhattan(a: Vector, b: Vector) -> Column:
    """Return the Manhattan (L1) distance, the sum of absolute differences."""
    return sum_elementwise(a, b, lambda p, q: F.abs(p - q))


def cosine(a: Vector, b: Vector) -> Column:
    """Return the cosine distance in the range [0, 2], or 1 if either vector is all zeros."""
    similarity = F.coalesce(
        F.try_divide(dot(a, b), F.sqrt(squared_norm(a) * squared_norm(b))), F.lit(0.0)
    )
    return F.greatest(1.0 - similarity, F.lit(0.0))


def tanimoto(a: Vector, b: Vector) -> Column:
    """Return the Jaccard distance extended to real values, or null if both vectors are all zeros."""
    return 1.0 - F.try_divide(
        dot(a, b), sum_elementwise(a, b, lambda p, q: p * p + q * q - p * q)
    )


def great_circle(a: Vector, b: Vector) -> Column:
    """Return the great-circle distance in metres between two (longitude, latitude) positions in degrees.

    The haversine formula stays accurate at short distances and returns exactly 0 for equal positions.
    """
    lon_a, lat_a, lon_b, lat_b = (
        F.radians(angle) for angle in (a[0], a[1], b[0], b[1])
    )
    sin_half_dlat = F.sin((lat_b - lat_a) * 0.5)
    sin_half_dlon = F.sin((lon_b - lon_a) * 0.5)
    haversine = square(sin_half_dlat) + F.cos(lat_a) * F.cos(lat_b) * square(
        sin_half_dlon
    )
    clamped = F.least(F.greatest(haversine, F.lit(0.0)), F.lit(1.0))
    return F.asin(F.sqrt(clamped)) * (2 * EARTH_RADIUS_METRES)


def great_circle_lat_first(a: Vector, b: Vector) -> Column:
    """Return the ``great_circle`` distance for (latitude, longitude) positions."""
    return great_circle([a[1], a[0]], [b[1], b[0]])


def zero(a: Vector, b: Vector) -> Column:
    """Return a constant 0, a baseline that assigns every point to the first centre."""
    return F.lit(0.0)


@dataclass(frozen=True)
class Metric:
    """A distance metric as a Column expression and, for built-in metrics, a numpy kernel.

    The expression may be inlined per centre for up to ``spelled_out`` centre coordinates in total. Beyond
    that, the generated method would be too large for the JVM to compile. ``accepts`` checks whether a point
    is valid for centres of a given dimension.
    """

    distance: Callable[[Vector, Vector], Column]
    kernel: Kernel | None = None
    spelled_out: int = 0
    accepts: Callable[[Column, int], Column] = well_formed


# A Metric, the name of a built-in metric, or a function from two array columns to a distance.
MetricLike = Metric | str | Callable[[Column, Column], Column]

METRICS = {
    "euclidean": Metric(euclidean, kernels.EUCLIDEAN, spelled_out=96),
    "manhattan": Metric(manhattan, kernels.MANHATTAN, spelled_out=96),
    "cosine": Metric(cosine, kernels.COSINE),
    "tanimoto": Metric(tanimoto, kernels.TANIMOTO),
    "great_circle": Metric(great_circle, kernels.GREAT_CIRCLE),
    "great_circle_lat_first": Metric(
        great_circle_lat_first, kernels.GREAT_CIRCLE_LAT_FIRST
    ),
    "zero": Metric(zero, kernels.ZERO, spelled_out=96),
}


def approximate_euclidean(excess: float = 0.1) -> Metric:
    """Return a Euclidean metric with a faster search, accurate to ``1 + excess`` times the nearest distance."""
    return Metric(euclidean, kernels.QuantizedKernel(excess), spelled_out=96)


def resolve_metric(metric: MetricLike) -> Metric:
    """Look up a metric by name, or wrap a custom distance function."""
    if isinstance(metric, Metric):
        return metric
    if callable(metric):
        return Metric(
            lambda a, b: metric(_as_array(a), _as_array(b)).cast("double"),
            spelled_out=48,
        )
    if metric not in METRICS:
        raise ValueError(f"unknown metric {metric!r}; choose from {', '.join(METRICS)}")
    return METRICS[metric]


def get_kernel(metric: MetricLike) -> Kernel:
    """Return the metric's numpy kernel, for operators that require one."""
    if (kernel := resolve_metric(metric).kernel) is None:
        raise ValueError(
            "here a measure of your own must be given as Metric(distance, Kernel(...))"
        )
    return kernel


def _as_array(vector: Vector) -> Column:
    return vector if isinstance(vector, Column) else F.array(*map(F.lit, vector))
