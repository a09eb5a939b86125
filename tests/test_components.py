"""Tests for connected components, the underlying salted join, and materialized intermediate tables."""

import random
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from pointfold.operators import components
from pointfold.operators.density import dense_regions
from pointfold.operators.layout import create_local_df, salted_join
from pointfold.session import defaults
from pointfold.workspace import drop_materialized, materialize
from tests.compare import assert_rows
from tests.tables import make_points_df


def test_chains_stars_and_cliques_converge_in_few_iterations(spark, monkeypatch):
    lift_spy = Mock(wraps=components._lift)
    monkeypatch.setattr(components, "_lift", lift_spy)
    chain = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((node, node + 1) for node in range(200, 399)),
    ]
    edges += [(999, leaf) for leaf in range(400, 999)] * 2
    edges += [(a, b) for a in range(1000, 1030) for b in range(1000, 1030)]
    result = components.connected_components(
        create_local_df(spark, [*edges, (2000, 2000), (None, 5)], "x int, y int")
    )
    assert_rows(
        result,
        [
            (node, max(root for root in (0, 200, 400, 1000) if root <= node))
            for node in range(1030)
        ],
    )
    assert lift_spy.call_count <= 12


def test_salted_join_distributes_hot_key_without_duplicating_rows(spark):
    skewed_df = spark.range(9000, numPartitions=9).withColumn(
        "key", F.expr("if(id % 100 = 0, id, 0)")
    )
    lookup_df = spark.range(0, 5000, 100).select(
        F.col("id").alias("key"), (F.col("id") + 1).alias("value")
    )
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with defaults(spark, shuffle_join_conf):
        joined = (
            salted_join(skewed_df, lookup_df, ["key"], "left")
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert sorted(row.id for row in joined) == list(range(9000))
    assert all(row.value == (row.key + 1 if row.key < 5000 else None) for row in joined)
    assert len({row.task for row in joined if row.key == 0}) > 1


def test_only_materialized_tables_can_be_dropped(spark, tmp_path):
    materialized_df = materialize(spark.range(3))
    path = Path(materialized_df.inputFiles()[0].removeprefix("file://"))
    assert (
        path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        and materialized_df.count() == 3
    )
    with pytest.raises(KeyError):
        drop_materialized(spark.read.parquet(str(path)))
    drop_materialized(materialized_df)
    assert not path.exists()


def test_dense_cells_connect_diagonally_and_sparse_cells_are_noise(spark):
    points = [[9.5, 9.5]] * 2 + [
        [-0.5, -0.5],
        [-1, -1],
        [0, -0.0],
        [0.9, 0.9],
        [1.5, 0.5],
    ]
    points += [[1e300, 0], [2e300, 0]] * 2
    labels = [(0, 2)] * 2 + [(1, 4)] * 4 + [(None, None)] + [(2, 2), (3, 2)] * 2
    regions_df = dense_regions(
        make_points_df(spark, points),
        "point_id",
        cell=1,
        min_points=1,
        min_share=2 / 11,
    )
    assert_rows(
        regions_df.drop("features"),
        [(point_id, *label) for point_id, label in enumerate(labels)],
    )
