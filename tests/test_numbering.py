import numpy as np
import pytest
from pyspark.sql import functions as F

from pointfold.model import Model
from pointfold.operators.layout import create_local_df
from pointfold.operators.members import paginate_members
from pointfold.operators.numbering import (
    exact_medians,
    on_stride,
    systematic_samples,
    with_row_number,
)
from tests.compare import assert_rows
from tests.tables import make_points_df


def test_row_numbers_follow_sort_order_and_hot_key_spans_partitions(spark):
    skewed_df = spark.range(0, 9000, 1, 12).selectExpr(
        "if(id % 10 < 8, 5000, id) AS key"
    )
    numbered = (
        with_row_number(skewed_df, ["key"])
        .withColumn("part", F.spark_partition_id())
        .toArrow()
        .to_pydict()
    )
    assert numbered["row_no"] == list(range(9000))
    assert numbered["key"] == sorted(numbered["key"])
    assert np.bincount(numbered["part"]).max() < 4500


def test_exact_medians_handle_odd_and_even_counts_duplicates_and_nulls(spark):
    groups = {
        1: [5, 1, 9],
        2: [4, 1, 2, 9],
        3: [7] * 50 + [8] * 50,
        4: [None, 3],
        5: [None],
        6: range(1001),
    }
    pairs = [(key, value) for key, values in groups.items() for value in values]
    df = create_local_df(spark, pairs, "key int, value double")
    medians_df = exact_medians(df.groupBy("key", "value").count(), "key", "value")
    assert_rows(medians_df, [(1, 5.0), (2, 3.0), (3, 7.5), (4, 3.0), (6, 500.0)])


def test_systematic_samples(spark):
    assert_rows(
        systematic_samples(spark.range(7), "id", [3, 5, 3]),
        [(0, 3), (3, 3), (6, 3), (0, 5), (5, 5)],
    )
    with pytest.raises(ValueError, match="stride must be at least 1"):
        on_stride(F.col("id"), 0)


def test_pagination_restarts_per_cluster_and_preserves_duplicates(spark):
    points_df = make_points_df(
        spark, np.c_[[0, 0, 0, 0, 0, 9, 9]], trip=[7, 3, 3, 3, 1, 5, 4]
    )
    pages_df = paginate_members(
        points_df, Model.of([[0], [50], [9]]), "trip", page_size=2
    )
    assert_rows(
        pages_df,
        [(0, 0, [1, 3], 2), (0, 1, [3, 3], 2), (0, 2, [7], 1), (2, 0, [4, 5], 2)],
    )
