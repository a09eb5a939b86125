"""Partitioning utilities: repartition small inputs and handle data skew in joins and sorts."""

import heapq
import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import batched, chain, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NumericType, StructType

MAX_BROADCAST_BYTES = 128 << 20
_BYTES_PER_TASK = 16 << 20
_MAX_HOT_KEYS = 2048
_ROWS_PER_SALT = 128
_MOST_VALUES, _MOST_RANGES = 10_000, 128


def parallelism(df: DataFrame) -> int:
    """Return the number of tasks the cluster runs concurrently."""
    return df.sparkSession.sparkContext.defaultParallelism


def spread(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Repartition a small input across all cores before expensive work. Large inputs already have enough splits.

    With ``by``, an input of any size is partitioned by those keys, so a grouping that includes them needs no shuffle.
    """
    if by:
        return df.repartition(_num_aggregation_partitions(df), *by)
    num_cores = parallelism(df)
    return (
        df.repartition(num_cores)
        if _estimate_input_bytes(df) < num_cores * _BYTES_PER_TASK
        else df
    )


def estimate_num_partitions(df: DataFrame) -> int:
    """Estimate the partition count for a shuffle that must not be coalesced.

    The size-based estimate is capped at the session's setting, with a minimum of one partition per core.
    Adaptive query execution coalesces by compressed size, and duplicate rows compress to almost nothing.
    """
    return max(
        parallelism(df),
        min(_estimate_input_bytes(df) // _BYTES_PER_TASK, shuffle_partitions(df)),
    )


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def hot_key_salt(rows: DataFrame, key: str) -> Column:
    """Return a salt column for ``spread``: the source partition id plus 1 where ``key`` is null or hot, otherwise 0.

    A key is hot if it has more rows than the average partition. Hot keys are found in one pass with a
    fixed-size sketch, since exact counts would shuffle every value.
    """
    total, top_keys = rows.agg(
        F.count("*"), F.expr(f"approx_top_k(`{key}`, {_MAX_HOT_KEYS}, {_MAX_HOT_KEYS})")
    ).first()
    rows_per_partition = total / _num_aggregation_partitions(rows)
    hot_keys = [value for value, count in top_keys if count > rows_per_partition]
    return F.when(
        F.isnull(key) | F.col(key).isin(hot_keys), F.spark_partition_id() + 1
    ).otherwise(0)


def can_broadcast(df: DataFrame) -> bool:
    """Return whether ``lookup_join`` would broadcast ``df``. Runs a job to measure its size."""
    return _measure_size_bytes(df) <= MAX_BROADCAST_BYTES


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    size: int | None = None,
) -> DataFrame:
    """Join ``rows`` to the smaller ``lookup_df``, handling skewed join keys.

    The lookup table is measured unless its ``size`` in bytes is given. Up to ``MAX_BROADCAST_BYTES`` it is
    broadcast; beyond that the hot keys are salted.
    """
    if (
        _measure_size_bytes(lookup_df) if size is None else size
    ) <= MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup_df), list(on), how)
    return salted_join(rows, lookup_df, on, how)


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    count: str | None = None,
) -> DataFrame:
    """Shuffle join with hot keys salted across tasks. ``how`` is any join type except right or full.

    Only the ``lookup_df`` rows of the ``_MAX_HOT_KEYS`` most frequent keys are replicated, and only those keys
    are broadcast; any other key accounts for less than one in ``_MAX_HOT_KEYS`` rows. If ``lookup_df`` has one
    row per key, ``count`` can name its column of precomputed row counts. Otherwise ``rows`` is counted by key.
    """
    counts_df = (
        lookup_df.select(*on, F.col(count).alias("count"))
        if count
        else rows.groupBy(*on).count()
    )
    top_keys_df = (
        counts_df.where(F.col("count") > _ROWS_PER_SALT)
        .orderBy(F.desc("count"), *on)
        .limit(_MAX_HOT_KEYS)
    )
    required_salts = F.least(
        F.ceil(F.col("count") / _ROWS_PER_SALT), F.lit(shuffle_partitions(rows))
    )
    hot_keys_df = F.broadcast(
        top_keys_df.select(*on, required_salts.cast("int").alias("_salt"))
    )
    num_salts = F.coalesce("_salt", F.lit(1))
    # Rows with a null join key never match, so they can go to any partition.
    has_null_key = reduce(operator.or_, map(F.isnull, on))
    salt = F.when(has_null_key, F.spark_partition_id()).otherwise(
        F.spark_partition_id() % num_salts
    )
    salted_df = rows.join(hot_keys_df, list(on), "left").withColumn("_salt", salt)
    replicated_df = lookup_df.join(hot_keys_df, list(on), "left").withColumn(
        "_salt", F.explode(index_array(num_salts))
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def index_array(count: Column) -> Column:
    """Return the array ``[0, 1, ..., count - 1]``. ``count`` must be at least 1."""
    return F.sequence(F.lit(0), count - 1)


def salted_sort(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort globally, splitting hot sort keys across partitions to avoid skew.

    The salt is the source partition id, which, unlike a random salt, is deterministic across task retries.
    """
    salted_df = rows.withColumn("_salt", F.spark_partition_id())
    partitioned_df = salted_df.repartitionByRange(
        estimate_num_partitions(rows), *order, "_salt"
    )
    return partitioned_df.drop("_salt").sortWithinPartitions(*order)


def build_range_filter(rows: DataFrame, column: str) -> Column:
    """Build a predicate matching every integer in ``column``, with few false positives at low cardinality.

    It is a short list of ranges, so predicate pushdown can skip most of a Parquet table sorted on that column.
    """
    values = sorted(
        row[0] for row in rows.select(column).dropna().distinct().take(_MOST_VALUES + 1)
    )
    if not 0 < len(values) <= _MOST_VALUES:
        return F.lit(bool(values))
    gaps = sorted(
        heapq.nlargest(
            _MOST_RANGES - 1, pairwise(values), key=lambda gap: gap[1] - gap[0]
        )
    )
    ranges = batched([values[0], *chain.from_iterable(gaps), values[-1]], 2)
    return F.expr(
        " OR ".join(f"`{column}` >= {lo} AND `{column}` <= {hi}" for lo, hi in ranges)
    )


def range_batch_filters(df: DataFrame, order: Column, count: int) -> list[Column]:
    """Return predicates that split ``df`` into similarly sized ranges of ``order``. Each row matches exactly one."""
    probabilities = F.array(*[F.lit(batch / count) for batch in range(1, count + 1)])
    upper_bounds = (
        df.agg(F.percentile_approx(order, probabilities, 100)).first()[0] or []
    )
    batch_index = sum(
        (F.when(order > bound, 1).otherwise(0) for bound in upper_bounds[:-1]), F.lit(0)
    )
    return [batch_index == batch for batch in range(count)]


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from rows on the driver, using Arrow so that no Python task runs."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def with_columns_evaluated_once(
    rows: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add new columns that are computed exactly once per row.

    Catalyst inlines an expression into every filter and join that uses it, but cannot inline through
    a generator, so a single-row generator acts as an optimization barrier.
    """
    return rows.select(
        "*",
        F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))),
    )


def _num_aggregation_partitions(df: DataFrame) -> int:
    """Return a higher partition count, since without a shuffle a task holds both partial and final aggregates."""
    return 4 * estimate_num_partitions(df)


def _measure_size_bytes(df: DataFrame) -> int:
    """Measure ``df`` as 8 bytes per row and per field, plus the string length of non-numeric fields."""
    non_numeric_cols = [
        field.name for field in df.schema if not isinstance(field.dataType, NumericType)
    ]
    lengths = (
        F.zeroifnull(F.octet_length(df[name].cast("string")))
        for name in non_numeric_cols
    )
    return df.agg(F.sum(sum(lengths, F.lit(8 + 8 * len(df.columns))))).first()[0] or 0


def _estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the input size from Spark's plan statistics without running a job."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
