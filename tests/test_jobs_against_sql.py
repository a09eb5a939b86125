"""Compare every exact-result job with its DuckDB reference query, on sample and edge-case data."""

import pytest

from pointfold.plans import (
    comparing,
    comparing_sql,
    fitting,
    fitting_sql,
    hotspots,
    hotspots_sql,
    ingest,
    ingest_sql,
    labelling,
    labelling_sql,
    quality,
    quality_sql,
    scoring,
    scoring_sql,
    updating,
    updating_sql,
    variants,
    variants_sql,
)
from tests.compare import assert_matches_sql

SQL_BY_JOB = {
    ingest.csv_scan: ingest_sql.TYPED_CSV_ROWS,
    ingest.ingest_counts: ingest_sql.ROW_COUNTS_PER_FILE,
    ingest.rejected_rows: ingest_sql.REJECTED_ROWS,
    ingest.sample_every_nth: ingest_sql.EVERY_TENTH_ROW,
    ingest.prepare_points: ingest_sql.PREPARED_POINTS,
    ingest.assemble_vectors: ingest_sql.ASSEMBLED_VECTORS,
    ingest.feature_bounds: ingest_sql.EMBEDDING_BOUNDS,
    ingest.group_by_vector: ingest_sql.DISTINCT_VECTORS,
    scoring.score_euclidean: scoring_sql.EUCLIDEAN_DISTANCES,
    scoring.score_manhattan: scoring_sql.MANHATTAN_DISTANCES,
    scoring.score_cosine: scoring_sql.COSINE_DISTANCES,
    scoring.score_tanimoto: scoring_sql.TANIMOTO_DISTANCES,
    scoring.score_zero: scoring_sql.ZERO_DISTANCES,
    scoring.score_similarity: scoring_sql.SIMILARITIES,
    scoring.compare_by_sum: scoring_sql.SUM_COMPARISONS,
    scoring.score_great_circle: scoring_sql.TRIP_METRES,
    scoring.score_euclidean_sparse: scoring_sql.SPARSE_DISTANCES,
    labelling.assign_nearest: labelling_sql.NEAREST_HOTSPOTS,
    labelling.centroid_distances: labelling_sql.DISTANCES_TO_SHIFTS,
    labelling.assign_named_metrics: labelling_sql.NEAREST_SHIFT_PER_METRIC,
    labelling.assign_custom_metric: labelling_sql.NEAREST_HOTSPOTS_BY_CHEBYSHEV,
    labelling.nearest_stand: labelling_sql.NEAREST_STANDS,
    labelling.stand_coverage: labelling_sql.STAND_COVERAGE,
    labelling.cluster_members: labelling_sql.MEMBER_PAGES,
    labelling.order_by_cluster: labelling_sql.PICKUPS_IN_CLUSTER_ORDER,
    labelling.result_report: labelling_sql.LISTING_LINES,
    labelling.assignments_upsert: labelling_sql.CORRECTED_TRIPS,
    updating.cluster_sizes: updating_sql.CLUSTER_SIZES,
    updating.centroid_update: updating_sql.LABEL_MEANS,
    updating.partial_sums: updating_sql.SUMS_PER_VENDOR,
    updating.merge_partials: updating_sql.REFRESHED_HOTSPOTS,
    updating.convergence_check: updating_sql.CENTRE_SHIFTS,
    fitting.kmeans_fit: fitting_sql.FITTED_HOTSPOTS,
    fitting.kmeans_step: fitting_sql.PICKUPS_AFTER_ONE_ITERATION,
    fitting.kmeans_resume: fitting_sql.RESUMED_FIT,
    fitting.kmeans_history: fitting_sql.FIT_HISTORY,
    fitting.iteration_snapshots: fitting_sql.SNAPSHOT_SIZES,
    fitting.cluster_migration: fitting_sql.MIGRATIONS,
    variants.kmeans_fit_manhattan: variants_sql.MANHATTAN_HOTSPOTS,
    variants.kmeans_fit_great_circle: variants_sql.GREAT_CIRCLE_HOTSPOTS,
    variants.kmeans_fit_custom_metric: variants_sql.CHEBYSHEV_HOTSPOTS,
    variants.kmeans_fit_weighted: variants_sql.PASSENGER_WEIGHTED_HOTSPOTS,
    variants.kmeans_fit_routes: variants_sql.ROUTES,
    variants.kmeans_fit_standardized: variants_sql.TRIP_SEGMENTS,
    variants.kmeans_fit_wide: variants_sql.FITTED_SHIFTS,
    variants.kmeans_fit_tanimoto: variants_sql.TANIMOTO_SHIFTS,
    variants.kmeans_fit_cosine: variants_sql.COSINE_EMBEDDING_CLUSTERS,
    variants.kmeans_per_day: variants_sql.DAILY_HOTSPOTS,
    variants.kmeans_per_fleet: variants_sql.FLEET_HOTSPOTS,
    comparing.kmeans_sweep: comparing_sql.SWEEP_ERRORS,
    comparing.kmeans_best_restart: comparing_sql.RESTART_ERRORS,
    comparing.holdout_error: comparing_sql.HOLDOUT_ERRORS,
    comparing.sample_fit_full_assign: comparing_sql.SAMPLED_FITS_ON_ALL_PICKUPS,
    hotspots.hotspot_profile: hotspots_sql.HOTSPOT_PROFILES,
    hotspots.hotspot_flows: hotspots_sql.HOTSPOT_FLOWS,
    hotspots.hotspot_daily_drift: hotspots_sql.DAILY_DRIFT,
    hotspots.density_hotspots: hotspots_sql.DENSE_REGIONS,
    hotspots.cluster_outliers: hotspots_sql.OUTLIERS,
    quality.cluster_quality: quality_sql.MODEL_METRICS,
    quality.model_agreement: quality_sql.MODEL_AGREEMENT,
    quality.cluster_exemplars: quality_sql.EXEMPLARS,
    quality.cluster_silhouette: quality_sql.SQUARED_SILHOUETTES,
}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), SQL_BY_JOB[job], data_dir)
