"""Global row numbers and running totals, without shuffling the table into a single partition.

The table is range-partitioned, sorted and checkpointed, because range boundaries are sampled and
would change on recomputation. Only one total per partition is collected to the driver.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pointfold.functions.vectors import constant_array
from pointfold.operators.layout import lookup_join, salted_sort
from pointfold.workspace import checkpoint

# monotonically_increasing_id stores a row's offset within its partition in the lower 33 bits.
_ROW_OFFSET_MASK = (1 << 33) - 1


def with_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str = "row_no"
) -> DataFrame:
    """Add a zero-based row number ordered by ``order_by``. Output partitions are in row-number order."""
    row_offset = F.monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK)
    sorted_df = salted_sort(df, order_by).withColumns(
        {"_range": F.spark_partition_id(), output_col: row_offset}
    )
    sorted_df = checkpoint(sorted_df)
    return sorted_df.withColumn(
        output_col, F.col(output_col) + _range_offset(sorted_df, F.lit(1))
    ).drop("_range")


def with_prefix_sum(
    df: DataFrame, order_by: Sequence[str], count_col: str, output_col: str
) -> DataFrame:
    """Add the exclusive prefix sum of the integer column ``count_col``. ``order_by`` must be a unique key."""
    sorted_df = checkpoint(
        salted_sort(df, order_by).withColumn("_range", F.spark_partition_id())
    )
    local_sum = F.sum(count_col).over(
        Window.partitionBy("_range").orderBy(*order_by)
    ) - F.col(count_col)
    return sorted_df.withColumn(
        output_col, local_sum + _range_offset(sorted_df, F.col(count_col))
    ).drop("_range")


def require_stride(stride: int) -> None:
    if stride < 1:
        raise ValueError(f"stride must be at least 1, not {stride}")


def on_stride(row_number: Column, stride: int) -> Column:
    """Return a systematic sampling predicate: true when ``row_number`` is a multiple of ``stride``."""
    require_stride(stride)
    return row_number % stride == 0


def systematic_samples(
    df: DataFrame, row_number_col: str, strides: Sequence[int]
) -> DataFrame:
    """Take several systematic samples at once, emitting each row once per ``stride`` that selects it."""
    matching_strides = [
        F.when(on_stride(F.col(row_number_col), stride), stride)
        for stride in sorted(set(strides))
    ]
    return df.withColumn("stride", F.explode(F.array(*matching_strides))).filter(
        F.col("stride").isNotNull()
    )


def exact_medians(
    value_counts: DataFrame, key: str, value_col: str, count_col: str = "count"
) -> DataFrame:
    """Compute ``(key, median)`` from the count of each key-value pair, ignoring null values.

    For an even total count, the median is the mean of the two middle values. Ranking is distributed,
    so a key's values never have to fit in a single partition.
    """
    ranked = with_prefix_sum(
        value_counts.filter(F.col(value_col).isNotNull()),
        [key, value_col],
        count_col,
        "first",
    )
    midpoint = F.min("first") + (F.sum(count_col) - 1) / 2
    midpoints = checkpoint(ranked.groupBy(key).agg(midpoint.alias("middle")))
    start = F.col("first")
    end = F.col("first") + F.col(count_col)
    median_rows = lookup_join(ranked, midpoints, [key]).filter(
        (start <= F.ceil("middle")) & (end > F.floor("middle"))
    )
    return median_rows.groupBy(key).agg(F.avg(value_col).alias("median"))


def _range_offset(sorted_df: DataFrame, value: Column) -> Column:
    totals = dict(sorted_df.groupBy("_range").agg(F.sum(value)).collect())
    ordered_totals = (
        totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))
    )
    return constant_array(accumulate(ordered_totals, initial=0), "bigint")[
        F.col("_range")
    ]
