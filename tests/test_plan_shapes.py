"""Test the physical plan properties that determine how jobs scale to large inputs."""

import pytest

from pointfold.plans import hotspots, ingest, labelling, quality, scoring, updating


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_small_model_assignment_uses_pruned_scan_without_shuffle_or_python_udf(
    spark, sample_dir
):
    plan = get_executed_plan(labelling.assign_custom_metric(spark, sample_dir))
    assert "ReadSchema: struct<trip_id:bigint,x:double,y:double>" in plan
    assert "PushedFilters: [IsNotNull(x)" in plan
    assert "Exchange" not in plan
    assert "Python" not in plan


@pytest.mark.parametrize("job", [scoring.score_similarity, scoring.score_great_circle])
def test_scoring_has_no_shuffle_or_python_udf(spark, sample_dir, job):
    assert not {"Exchange", "ArrowEvalPython"} & set(
        get_executed_plan(job(spark, sample_dir)).split()
    )


@pytest.mark.parametrize(
    "job",
    [
        labelling.assign_named_metrics,
        labelling.nearest_stand,
        labelling.centroid_distances,
    ],
)
def test_plan_has_single_python_udf_node(spark, sample_dir, job):
    assert get_executed_plan(job(spark, sample_dir)).count("ArrowEvalPython") == 1


@pytest.mark.parametrize("job", [ingest.csv_scan, ingest.ingest_counts])
def test_each_line_is_parsed_once(spark, sample_dir, job):
    assert get_executed_plan(job(spark, sample_dir)).count("from_csv") == 1


def test_partial_aggregation_and_group_limit_run_before_shuffle(spark, sample_dir):
    assert (
        "partial_sum"
        in get_executed_plan(updating.partial_sums(spark, sample_dir)).split(
            "Exchange"
        )[1]
    )
    assert (
        "WindowGroupLimit"
        in get_executed_plan(quality.cluster_exemplars(spark, sample_dir)).split(
            "Exchange"
        )[1]
    )


@pytest.mark.parametrize(
    "job",
    [
        ingest.sample_every_nth,
        labelling.cluster_members,
        labelling.stand_coverage,
        hotspots.hotspot_profile,
        quality.cluster_quality,
    ],
)
def test_plan_has_no_single_partition_or_cross_join(spark, sample_dir, job):
    plan = get_executed_plan(job(spark, sample_dir))
    assert not [
        node
        for node in ("SinglePartition", "CartesianProduct", "NestedLoop")
        if node in plan
    ]
