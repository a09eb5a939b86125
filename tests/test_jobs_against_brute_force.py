"""Test jobs with no SQL equivalent: approximate jobs against their error bounds, the rest against NumPy."""

from math import ceil, floor

import numpy as np
import pytest
from pytest import approx

from pointfold.plans import (
    comparing,
    ingest,
    inputs_sql,
    labelling,
    learning,
    quality,
    scoring,
    variants,
)
from pointfold.plans import hotspots as reports
from pointfold.sources.models import load_model
from tests import brute
from tests.compare import assert_rows, run_sql


@pytest.fixture(params=["sample", "odd", "uniform"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def columns(df, *sort_cols):
    return {
        name: np.array(values)
        for name, values in df.orderBy(*sort_cols).toArrow().to_pydict().items()
    }


def get_centres(result):
    return np.column_stack([result["center_x"], result["center_y"]])


def assert_metrics_match_brute_force(result, points, centres):
    labels = brute.nearest(points, centres)
    cluster_sse = np.bincount(
        labels, ((points - centres[labels]) ** 2).sum(axis=1), len(centres)
    )
    assert result["cluster_id"].tolist() == list(range(len(centres)))
    assert result["n"].tolist() == np.bincount(labels, minlength=len(centres)).tolist()
    assert result["sse"] == approx(cluster_sse)


def test_seeds_are_deterministic_distinct_and_within_bounding_box(
    spark, data_dir, tmp_path
):
    seeds = columns(
        ingest.seed_centroids(spark, data_dir, str(tmp_path)), "cluster_id", "dim"
    )
    query = f"SELECT min(x), min(y), max(x), max(y) FROM {inputs_sql.CSV_ROWS} WHERE is_valid"
    _, [bounds] = run_sql(query, data_dir)
    assert (seeds["lo"].tolist(), seeds["hi"].tolist()) == (
        list(bounds[:2]) * 10,
        list(bounds[2:]) * 10,
    )
    if bounds[:2] == bounds[2:]:
        assert seeds["value"].tolist() == seeds["lo"].tolist()
    else:
        assert ((seeds["lo"] < seeds["value"]) & (seeds["value"] < seeds["hi"])).all()
        assert len(set(seeds["value"])) == 20
    ingest.seed_centroids(spark, data_dir, str(tmp_path))
    assert (
        load_model(spark, str(tmp_path), "seeds").centres.ravel().tolist()
        == seeds["value"].tolist()
    )


def test_fit_with_thousands_of_centres(spark, data_dir):
    ids, stands = brute.model(data_dir, "stands")
    history = brute.lloyd(brute.pickups(data_dir), stands, limit=10)
    indices, centres, counts, _ = history[-1]
    final_clusters = zip(
        ids[indices].tolist(), centres.tolist(), counts.tolist(), strict=True
    )
    expected = [
        (cluster_id, *centre, n, len(history))
        for cluster_id, centre, n in final_clusters
    ]
    assert_rows(variants.kmeans_fit_large_k(spark, data_dir), expected)


def load_dense_counts(data_dir):
    query = f"SELECT point_id, pickups FROM cab_visits WHERE {inputs_sql.is_valid_sparse('pickups')}"
    _, sparse_rows = run_sql(query, data_dir)
    dense = np.zeros((len(sparse_rows), 4096))
    for row, (_, entries) in enumerate(sparse_rows):
        for entry in entries:
            dense[row, entry["idx"]] += entry["val"]
    return [point_id for point_id, _ in sparse_rows], dense


def test_sparse_labels_match_dense_labels(spark, data_dir):
    (point_ids, dense), (ids, centres) = load_dense_counts(data_dir), brute.model(
        data_dir, "blocks"
    )
    expected = {
        row["point_id"]: (None, None) for row in brute.rows(data_dir, "cab_visits")
    }
    for point_id, distances in zip(
        point_ids, brute.distances(dense, centres), strict=True
    ):
        expected[point_id] = (int(ids[distances.argmin()]), distances.min())
    assert_rows(
        labelling.assign_sparse(spark, data_dir),
        [(point_id, *label) for point_id, label in expected.items()],
    )


def test_sparse_fit_matches_dense_fit(spark, data_dir):
    _, dense = load_dense_counts(data_dir)
    history = brute.lloyd(dense, brute.model(data_dir, "blocks")[1])
    ids, centres, counts, _ = history[-1]
    non_zero = np.argwhere(centres).tolist()
    expected = [
        (int(ids[j]), i, centres[j, i], int(counts[j]), len(history))
        for j, i in non_zero
    ]
    assert_rows(variants.kmeans_fit_sparse(spark, data_dir), expected)


def test_fit_on_principal_components(spark, data_dir):
    point_ids, points = brute.profiles(data_dir)
    mean = points.mean(axis=0)
    components = np.linalg.svd(points - mean, full_matrices=False)[2][:5].T
    projected = (points - mean) @ components
    final = brute.lloyd(
        projected, (brute.model(data_dir, "shifts")[1] - mean) @ components
    )[-1]
    distances = np.linalg.norm(
        projected - final.centres[np.searchsorted(final.ids, final.labels)], axis=1
    )
    expected = list(
        zip(point_ids.tolist(), final.labels.tolist(), distances, strict=True)
    )
    assert_rows(variants.kmeans_principal_components(spark, data_dir), expected)


def test_farthest_first_seeding(spark, data_dir):
    point_ids, points = brute.profiles(data_dir)
    seed_indices = [0]
    expected = [(0, int(point_ids[0]), None)]
    while (
        len(seed_indices) < 10
        and (
            distances := brute.distances(points, points[seed_indices]).min(axis=1)
        ).any()
    ):
        expected.append(
            (len(seed_indices), int(point_ids[distances.argmax()]), distances.max())
        )
        seed_indices.append(distances.argmax())
    assert_rows(learning.seed_farthest_first(spark, data_dir), expected)


def test_nearest_centroid_classifier(spark, data_dir):
    point_ids, points = brute.profiles(data_dir)
    label_by_id = {
        row["point_id"]: row["shift_kind"]
        for row in brute.rows(data_dir, "cab_profiles")
    }
    labels = [label_by_id[point_id] for point_id in point_ids]
    classes = sorted(set(labels) - {None})
    expected = [(point_id, None, None, None) for point_id in point_ids.tolist()]
    if classes:
        distances = brute.distances(
            points, [points[np.array(labels) == name].mean(axis=0) for name in classes]
        )
        expected = [
            (
                point_id,
                classes[row.argmin()],
                row.min(),
                label and label == classes[row.argmin()],
            )
            for point_id, label, row in zip(
                point_ids.tolist(), labels, distances, strict=True
            )
        ]
    assert_rows(learning.nearest_centroid_classifier(spark, data_dir), expected)


def test_approx_nearest_centre_distance_is_within_ten_percent(spark, data_dir):
    point_ids, points = brute.profiles(data_dir)
    distances = brute.distances(points, brute.model(data_dir, "codebook")[1])
    result = columns(labelling.approx_nearest_centre(spark, data_dir), "point_id")
    assert result["point_id"].tolist() == point_ids.tolist()
    assert result["distance"] == approx(
        distances[np.arange(len(point_ids)), result["cluster_id"]]
    )
    assert (result["distance"] <= 1.1 * distances.min(axis=1)).all()


def test_approx_similar_profiles_meets_recall_threshold(spark, data_dir):
    point_ids, points = brute.profiles(data_dir)
    point_ids = point_ids[points.any(axis=1)]
    points = points[points.any(axis=1)]
    assert (
        brute.neighbour_recall(
            scoring.approx_similar_profiles(spark, data_dir), point_ids, points
        )
        >= 0.9
    )


def test_radius_percentiles_are_within_rank_tolerance(spark, data_dir):
    query = f"SELECT cluster_id, list(gap ORDER BY gap) FROM {inputs_sql.HOTSPOT_MEMBERS} GROUP BY 1"
    _, exact = run_sql(query, data_dir)
    estimates = {
        row.cluster_id: row
        for row in reports.approx_cluster_radius(spark, data_dir).collect()
    }
    assert {key: row.n for key, row in estimates.items()} == {
        key: len(distances) for key, distances in exact
    }
    for key, distances in exact:
        for percentile in (50, 90, 99):
            rank = percentile / 100 * len(distances)
            tolerance = 0.002 * len(distances)
            lo, hi = (
                np.clip(
                    [floor(rank - tolerance), ceil(rank + tolerance + 1)],
                    1,
                    len(distances),
                )
                - 1
            )
            assert (
                distances[lo] - 1e-12
                <= estimates[key][f"r{percentile}"]
                <= distances[hi] + 1e-12
            )


def test_distinct_cabs_are_within_five_percent(spark, data_dir):
    query = f"""
        SELECT cluster_id, period, count(*), count(DISTINCT cab_id)
        FROM {inputs_sql.HOTSPOT_MEMBERS}, unnest([pickup_ts::DATE::VARCHAR, 'all']) AS periods(period)
        WHERE pickup_ts IS NOT NULL AND cab_id IS NOT NULL GROUP BY ALL"""
    estimates = sorted(reports.approx_distinct_cabs(spark, data_dir).collect())
    for estimate, exact in zip(
        estimates, sorted(run_sql(query, data_dir)[1]), strict=True
    ):
        assert estimate[:3] == exact[:3]
        assert estimate.n_cabs == approx(exact[3], rel=0.05, abs=2)


def test_approx_silhouette_is_within_tolerance(spark, data_dir):
    points, (ids, centres) = brute.pickups(data_dir), brute.model(data_dir, "hotspots")
    labels = ids[brute.nearest(points, centres)]
    scores = brute.silhouettes(points, labels)
    result = columns(quality.approx_silhouette(spark, data_dir), "cluster_id")
    cluster_ids, sizes = np.unique_counts(labels)
    assert (result["cluster_id"].tolist(), result["n"].tolist()) == (
        cluster_ids.tolist(),
        sizes.tolist(),
    )
    assert result["mean_silhouette"] == approx(
        [scores[labels == key].mean() for key in cluster_ids], abs=0.01
    )


def test_point_summary_approximates_full_clustering_cost(spark, data_dir, tmp_path):
    points = brute.pickups(data_dir)
    result = columns(learning.approx_point_summary(spark, data_dir, str(tmp_path)), "x")
    summary = np.column_stack([result["x"], result["y"]])
    assert len(np.unique(summary, axis=0)) == len(summary) <= 5000
    assert result["weight"].sum() == len(points)
    report = spark.read.parquet(str(tmp_path / "summary_errors")).collect()
    assert len(report) == 7
    for row in report:
        centres = brute.model(data_dir, row.model_name)[1]
        assert row.cost == approx(brute.cost(points, centres))
        assert row.summary_cost == approx(
            brute.cost(summary, centres, result["weight"])
        )
        assert abs(row.relative_error) < 0.02


def test_approx_fit_cost_is_within_five_percent_of_full_fit(spark, data_dir):
    points = brute.pickups(data_dir)
    result = columns(learning.approx_kmeans_fit(spark, data_dir), "cluster_id")
    full_fit = brute.lloyd(points, brute.model(data_dir, "start")[1])[-1]
    assert len(result["n"]) == 10
    assert_metrics_match_brute_force(result, points, get_centres(result))
    assert result["sse"].sum() <= 1.05 * brute.cost(points, full_fit.centres) + 1e-20


def test_full_k_returns_k_non_empty_clusters(spark, data_dir):
    points = brute.pickups(data_dir)
    result = columns(learning.kmeans_full_k(spark, data_dir), "cluster_id")
    assert len(result["n"]) == min(20, len(np.unique(points, axis=0)))
    assert_metrics_match_brute_force(result, points, get_centres(result))
    assert result["n"].min() >= 1
    assert brute.gain(points, get_centres(result)) <= 1e-3 * result["sse"].sum() + 1e-20
    assert result["baseline"] == approx(
        brute.cost(points, brute.model(data_dir, "hotspots")[1])
    )
    assert result["sse"].sum() <= result["baseline"][0]


def test_choose_k_scores_converged_fits(spark, data_dir):
    _, points = brute.profiles(data_dir)
    result = columns(learning.choose_k(spark, data_dir), "k", "cluster_id")
    ks = [k for k in range(2, 11) if k < len(np.unique(points, axis=0))]
    assert result["cluster_id"].tolist() == [
        cluster_id for k in ks for cluster_id in range(k)
    ]
    for k in ks:
        fit = {name: values[result["k"] == k] for name, values in result.items()}
        sse = brute.cost(points, fit["center"])
        total_ss = brute.cost(points, [points.mean(axis=0)])
        assert (
            fit["n"].tolist()
            == np.unique_counts(brute.nearest(points, fit["center"])).counts.tolist()
        )
        assert fit["sse"] == approx(sse)
        assert fit["score"] == approx(
            (total_ss - sse) / (k - 1) / (sse / (len(points) - k))
        )
        assert brute.gain(points, fit["center"]) <= 1e-3 * sse
        assert (fit["chosen"] == (k == result["k"][result["score"].argmax()])).all()


def test_bisecting_kmeans_split_quality(spark, data_dir, tmp_path):
    point_ids, points = brute.profiles(data_dir)
    result = columns(
        learning.bisecting_kmeans(spark, data_dir, str(tmp_path)), "point_id"
    )
    paths = result["path"]
    assert result["point_id"].tolist() == point_ids.tolist()
    assert len(set(paths)) == min(8, len(np.unique(points, axis=0)))

    def compute_sse(*clusters):
        return sum(
            ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters
        )

    for node in spark.read.parquet(str(tmp_path / "tree")).collect():
        members = points[np.char.startswith(paths, node.path)]
        assert (node.n, node.center) == (len(members), approx(members.mean(axis=0)))
        if node.poles:
            children = [
                points[np.char.startswith(paths, node.path + child)] for child in "01"
            ]
            means = [child.mean(axis=0) for child in children]
            assert (
                sum((brute.nearest(children[j], means) == j).sum() for j in (0, 1))
                >= 0.95 * node.n
            )
            max_variance_feature = members[:, members.var(axis=0).argmax()]
            lower_mask = max_variance_feature <= max_variance_feature.mean()
            assert compute_sse(*children) <= compute_sse(
                members[lower_mask], members[~lower_mask]
            ) * (1 + 1e-9)


def test_gaussian_mixture_converges(spark, data_dir, tmp_path):
    points = brute.pickups(data_dir)
    result = columns(
        learning.soft_clusters(spark, data_dir, str(tmp_path)), "cluster_id"
    )
    means = np.column_stack([result["mean_x"], result["mean_y"]])
    covariances = np.array(
        [[result["var_x"], result["cov_xy"]], [result["cov_xy"], result["var_y"]]]
    ).T
    joint = brute.gaussian_joint(points, result["weight"], means, covariances)
    log_density = np.log(joint.sum(axis=1)).mean()
    labels = brute.nearest(points, brute.model(data_dir, "hotspots")[1])
    assert result["weight"].sum() == approx(1)
    assert result["log_density"] == approx(log_density)
    assert (
        log_density
        >= brute.density_after_update(points, labels[:, None] == np.unique(labels))
        - 1e-6
    )
    assert brute.density_after_update(points, joint) - log_density < 0.002
    memberships = columns(
        spark.read.parquet(str(tmp_path / "memberships")), "cluster_id"
    )
    assert memberships["cluster_id"].tolist() == sorted(
        result["cluster_id"][joint.argmax(axis=1)]
    )
    assert memberships["probability"].sum() == approx(
        (joint.max(axis=1) / joint.sum(axis=1)).sum()
    )


def test_timings_cover_same_fits_as_sweep(spark, sample_dir):
    param_grid = {"ks": (2, 5), "strides": (1, 50)}
    timings_df = comparing.fit_time_comparison(spark, sample_dir, **param_grid)
    shared_cols = ["k", "stride", "n_points", "rounds"]
    sweep_df = comparing.kmeans_sweep(spark, sample_dir, **param_grid)
    assert_rows(timings_df.select(shared_cols), sweep_df.select(shared_cols).collect())
    for row in timings_df.collect():
        assert len(row.round_seconds) == row.rounds
        assert 0 < row.fit_seconds == approx(sum(row.round_seconds))
        assert row.total_seconds == approx(row.prepare_seconds + row.fit_seconds)
