from pyspark.sql import functions as F

from pointfold.operators import members
from tests.compare import assert_rows


def test_cluster_transitions_scale_partitions_with_input_and_count_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(members, "_TASK_ROWS", 100)
    points_df = spark.range(1000).select(F.greatest("id", F.lit(400)).alias("trip"))
    exploded_df = points_df.withColumn("iteration", F.explode(F.lit([1, 2])))
    snapshots_df = exploded_df.withColumn(
        "cluster_id", F.col("trip") % F.col("iteration")
    )
    transitions_df = members.count_cluster_transitions(snapshots_df, "trip", [1, 2])
    assert (
        ", 20), REPARTITION_BY_NUM"
        in transitions_df._jdf.queryExecution().executedPlan().toString()
    )
    assert_rows(transitions_df, [(2, 0, 0, 700), (2, 0, 1, 300)])
