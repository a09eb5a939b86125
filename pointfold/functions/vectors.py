"""Column expressions over dense vectors."""

import math
import operator
from collections.abc import Callable, Iterable, Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# An array column, or a sequence of scalars for a short vector. Scalar arithmetic supports
# whole-stage code generation, which Spark's higher-order functions do not.
Vector = Column | Sequence[Column | float]

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


def all_finite(*values: Column | str) -> Column:
    """Return true if no value is null, NaN or infinite. Supports Parquet predicate pushdown."""
    columns = [F.col(value) if isinstance(value, str) else value for value in values]
    return reduce(
        operator.and_,
        [(column > -math.inf) & (column < math.inf) for column in columns],
    )


def well_formed(vector: Column, dim: int | None = None) -> Column:
    """Return true if all elements are finite and, when ``dim`` is given, the array has that length."""
    # If the array contains a null, array_contains returns null instead of false, so the check fails.
    checks = [
        ~F.array_contains(vector, value) for value in (math.nan, math.inf, -math.inf)
    ]
    if dim is not None:
        checks.insert(0, F.size(vector) == dim)
    return F.coalesce(reduce(operator.and_, checks), F.lit(False))


def are_comparable(a: Column, b: Column) -> Column:
    """Return true if both arrays are well formed and have the same length."""
    return well_formed(a) & well_formed(b) & (F.size(a) == F.size(b))


def sum_elementwise(
    a: Vector, b: Vector, term: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``term`` to each pair of elements and sum the results from left to right."""
    if isinstance(a, Column):
        return F.aggregate(F.zip_with(a, b, term), F.lit(0.0), lambda acc, x: acc + x)
    return reduce(operator.add, map(term, a, b))


def square(value: Column) -> Column:
    return value * value


def dot(a: Vector, b: Vector) -> Column:
    return sum_elementwise(a, b, lambda x, y: x * y)


def squared_norm(a: Vector) -> Column:
    if isinstance(a, Column):
        return F.aggregate(a, F.lit(0.0), lambda acc, x: acc + square(x))
    return F.lit(dot(a, a))


def max_abs(vector: Column) -> Column:
    """Return the maximum absolute value in an array."""
    return F.greatest(F.array_max(vector), -F.array_min(vector))


def squared_distance(a: Vector, b: Vector) -> Column:
    return sum_elementwise(a, b, lambda x, y: square(x - y))


def compare_by_sum(a: Column, b: Column) -> Column:
    """Return the sum of element-wise differences, truncated toward zero and clamped to the int32 range.

    Vectors whose sums differ by less than 1 compare as equal, so this is not a valid sort comparator.
    """
    difference = sum_elementwise(a, b, lambda x, y: x - y)
    clamped = F.greatest(
        F.least(F.nanvl(difference, F.lit(0.0)), F.lit(_INT_MAX)), F.lit(_INT_MIN)
    )
    return clamped.cast("int")


def vector_sum(col_name: str, dim: int) -> Column:
    """Return an aggregate expression for the element-wise sum of the array column ``col_name``."""
    return F.expr(f"array({', '.join(f'sum(`{col_name}`[{i}])' for i in range(dim))})")


def divide(vector: Column, divisor: Column) -> Column:
    return F.zip_with(
        vector, F.array_repeat(divisor, F.size(vector)), lambda x, y: x / y
    )


def constant_array(values: Iterable[float], element_type: str = "double") -> Column:
    """Build an array literal from one string that Catalyst constant-folds, avoiding a JVM call per element."""
    text = ",".join(map(str, values))
    return (F.split(F.lit(text), ",") if text else F.array()).cast(
        f"array<{element_type}>"
    )


def format_vector(vector: Column, dim: int) -> Column:
    """Format a vector with six decimal places regardless of locale, e.g. ``[1.500000, -2.000000]``."""
    values = F.concat_ws(", ", *[_format_six_decimals(vector[i]) for i in range(dim)])
    return F.concat(F.lit("["), values, F.lit("]"))


def hash_to_unit_interval(value: Column | str) -> Column:
    """Hash ``value`` to a pseudo-random number in [0, 1] that is deterministic across runs."""
    return F.xxhash64(value) / 2.0**64 + 0.5


def _format_six_decimals(value: Column) -> Column:
    """Format to six decimal places. Typical magnitudes use fixed-point math, which is much faster than printf."""
    millionths = F.rint(value * 1e6).cast("bigint").cast("decimal(11, 0)")
    fast_path = (millionths * F.lit(Decimal("0.000001"))).cast("string")
    # Adding zero normalizes -0.0 to 0.0.
    return F.when(F.abs(value).between(1e-6, 1e4), fast_path).otherwise(
        F.format_string("%.6f", value + 0.0)
    )
