"""Tests for jobs that depend on ordering or cached state, under repeated loss of cached blocks and shuffle files."""

import pytest

from pointfold.plans import comparing, hotspots, ingest, labelling, variants
from tests.compare import assert_matches_sql
from tests.test_jobs_against_sql import SQL_BY_JOB

JOBS = [
    ingest.prepare_points,
    labelling.order_by_cluster,
    labelling.cluster_members,
    hotspots.hotspot_profile,
    comparing.sample_fit_full_assign,
    variants.kmeans_per_fleet,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_result_is_unchanged_after_executor_loss(spark, sample_dir, losses, job):
    result = job(spark, sample_dir)
    assert losses
    for _ in range(2):
        assert_matches_sql(result, SQL_BY_JOB[job], sample_dir)
