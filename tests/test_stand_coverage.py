"""Test pickup and cab counts per stand, and the shuffles used to compute them. All trips are synthetic."""

from math import inf, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from pointfold.model import Model
from pointfold.operators import layout
from pointfold.operators.layout import hot_key_salt, spread
from pointfold.operators.radius import join_within_radius
from pointfold.plans.labelling import stand_coverage
from pointfold.sources.tables import SCHEMAS
from tests.compare import assert_rows
from tests.tables import make_points_df

STATION = [10.0, 50.0]
HARBOUR = [10.1, 50.0]
FIELDS = [12.0, 52.0]
STANDS = {1: STATION, 2: STATION, 5: HARBOUR, 9: [0.0, 0.0]}


def write_stands_and_pickups(spark, output_dir, pickups: list[tuple]) -> str:
    """Write the stands and the ``(trip_id, cab_id, x, y)`` pickups to Parquet, with pickups in three partitions."""
    trips_df = spark.createDataFrame(
        pickups, "trip_id bigint, cab_id bigint, x double, y double"
    )
    trips_df.repartition(3).write.parquet(f"{output_dir}/trips.parquet")
    stands = [
        ("stands", stand_id, position, 1) for stand_id, position in STANDS.items()
    ]
    spark.createDataFrame(stands, SCHEMAS["centroids"]).write.parquet(
        f"{output_dir}/centroids.parquet"
    )
    return str(output_dir)


def test_stand_cab_pairs_are_partially_aggregated_before_shuffle(spark, sample_dir):
    plan = (
        stand_coverage(spark, sample_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    post_join_plan = plan[: plan.index("Inner, BuildRight")].split("Exchange")[-1]
    assert "partial_sum" in post_join_plan
    assert "RoundRobinPartitioning" not in plan
    assert "ReadSchema: struct<x:double,y:double,cab_id:bigint>" in plan


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6], ids=["salted", "broadcast"])
def test_counts_are_exact_with_skewed_null_and_duplicate_cab_ids(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(layout, "MAX_BROADCAST_BYTES", broadcast_bytes)
    hot_key_rows = [(trip_id, 7, *STATION) for trip_id in range(90)]
    null_key_rows = [
        (100 + i, None, *position) for i, position in enumerate([STATION, HARBOUR] * 10)
    ]
    duplicate_rows = [(200, 0, *STATION), (201, -(2**63), *STATION)] * 3
    unmatched_rows = [
        (300, 8, nan, 50.0),
        (301, 8, 10.0, None),
        (302, 8, inf, 50.0),
        (303, 8, *FIELDS),
    ]
    input_dir = write_stands_and_pickups(
        spark, tmp_path, hot_key_rows + null_key_rows + duplicate_rows + unmatched_rows
    )
    assert_rows(
        stand_coverage(spark, input_dir),
        [(1, 106, 3), (2, 106, 3), (5, 10, 0), (9, 0, 0)],
    )


@pytest.mark.parametrize("pickups", [[], [(1, None, *FIELDS)]], ids=["empty", "far"])
def test_stands_without_pickups_have_zero_counts(spark, tmp_path, pickups):
    assert_rows(
        stand_coverage(spark, write_stands_and_pickups(spark, tmp_path, pickups)),
        [(stand_id, 0, 0) for stand_id in STANDS],
    )


def test_radius_join_repartitions_only_points_in_range_without_duplicating_them(spark):
    captured_dfs = []

    def repartition_spy(df):
        captured_dfs.append(df)
        return df

    just_outside_radius = [10.0, 50.00226]
    points_df = make_points_df(spark, [STATION, FIELDS, just_outside_radius])
    joined_df = join_within_radius(
        points_df, Model.of([STATION, STATION]).to_table(spark), 250, repartition_spy
    )
    assert_rows(captured_dfs[0], [(0, STATION)])
    assert_rows(joined_df, [(0, STATION, 0), (0, STATION, 1)])


def test_salting_splits_only_hot_and_null_keys_across_partitions(spark):
    id_col = F.col("id")
    key = F.when(id_col % 5 == 0, -1).when(id_col % 5 > 1, id_col % 10_000)
    skewed_df = spark.range(50_000, numPartitions=10).select(key.alias("key"))
    salted_df = spread(
        skewed_df.withColumn("salt", hot_key_salt(skewed_df, "key")), by=["key", "salt"]
    )
    key_partitions_df = salted_df.select(
        "key", F.spark_partition_id().alias("task")
    ).distinct()
    assert_rows(
        key_partitions_df.groupBy("key").count().filter("count > 1").select("key"),
        [(-1,), (None,)],
    )
