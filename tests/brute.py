"""Brute-force, single-machine reference implementations for verifying the library's results."""

from typing import NamedTuple

import numpy as np
import pyarrow.parquet as pq


class Iteration(NamedTuple):
    ids: np.ndarray
    centres: np.ndarray
    counts: np.ndarray
    labels: np.ndarray


def distances(points, centres, metric: str = "euclidean") -> np.ndarray:
    """Return the distance matrix, with one row per point and NaN where the metric is undefined."""
    a = np.asarray(points, float)[:, None, :]
    b = np.asarray(centres, float)[None, :, :]
    if metric == "euclidean":
        return np.sqrt(((a - b) ** 2).sum(axis=2))
    if metric == "manhattan":
        return np.abs(a - b).sum(axis=2)
    if metric == "great_circle":
        a, b = np.radians(a), np.radians(b)
        half_angle_sin_sq = np.sin((a - b) / 2) ** 2
        haversine = (
            half_angle_sin_sq[..., 1]
            + np.cos(a[..., 1]) * np.cos(b[..., 1]) * half_angle_sin_sq[..., 0]
        )
        return 2 * 6372797.560856 * np.arcsin(np.sqrt(haversine))
    ab = (a * b).sum(axis=2)
    aa = (a * a).sum(axis=2)
    bb = (b * b).sum(axis=2)
    with np.errstate(all="ignore"):
        cosine = np.where(aa * bb == 0, 1, np.maximum(1 - ab / np.sqrt(aa * bb), 0))
        return {"cosine": cosine, "tanimoto": 1 - ab / (aa + bb - ab), "zero": 0 * ab}[
            metric
        ]


def nearest(points, centres, metric: str = "euclidean") -> np.ndarray:
    return np.nan_to_num(distances(points, centres, metric), nan=np.inf).argmin(axis=1)


def cost(points, centres, weights=1.0) -> float:
    return float((distances(points, centres).min(axis=1) ** 2 * weights).sum())


def lloyd(
    points, centres, metric: str = "euclidean", limit: int = 300, weights=None
) -> list[Iteration]:
    """Run Lloyd's algorithm and return every iteration. The initial centres have IDs 0, 1, 2, ..."""
    points, centres = np.asarray(points, float), np.asarray(centres, float)
    weights = np.ones(len(points)) if weights is None else np.asarray(weights, float)
    ids, history = np.arange(len(centres)), []
    while len(history) < limit:
        labels = nearest(points, centres, metric)
        non_empty, counts = np.unique(labels, return_counts=True)
        means = np.array(
            [
                np.average(points, axis=0, weights=weights * (labels == j))
                for j in non_empty
            ]
        )
        history.append(Iteration(ids[non_empty], means, counts, ids[labels]))
        if np.abs(means - centres[non_empty]).sum(axis=1).max() <= 1e-10:
            break
        ids, centres = ids[non_empty], means
    return history


def gain(points, centres) -> float:
    """Return the cost reduction from moving each centre to the mean of its assigned points."""
    step = lloyd(points, centres, limit=1)[0]
    return float(
        ((step.centres - np.asarray(centres)[step.ids]) ** 2).sum(axis=1) @ step.counts
    )


def silhouettes(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    cluster_ids, cluster_idx, sizes = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    if len(cluster_ids) == 1:
        return np.zeros(len(points))
    dist_sums = np.array(
        [np.bincount(cluster_idx, np.hypot(*(points - point).T)) for point in points]
    )
    is_member = cluster_idx[:, None] == np.arange(len(cluster_ids))
    intra_dist = dist_sums[is_member] / np.maximum(sizes[cluster_idx] - 1, 1)
    inter_dist = np.where(is_member, np.inf, dist_sums / sizes).min(axis=1)
    return np.where(
        sizes[cluster_idx] > 1,
        (inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist),
        0,
    )


def gaussian_joint(points, weights, means, covariances) -> np.ndarray:
    """Return the weighted density of each component, with one row per point."""
    joint = []
    for weight, mean, covariance in zip(weights, means, covariances, strict=True):
        mahalanobis_sq = (
            (points - mean) @ np.linalg.inv(covariance) * (points - mean)
        ).sum(axis=1)
        joint.append(
            weight
            * np.exp(-mahalanobis_sq / 2)
            / np.sqrt(np.linalg.det(2 * np.pi * covariance))
        )
    return np.transpose(joint)


def density_after_update(points, joint) -> float:
    """Return the mean log density after one expectation-maximisation update."""
    responsibilities = (joint / joint.sum(axis=1, keepdims=True)).T
    means = [np.average(points, axis=0, weights=resp) for resp in responsibilities]
    covariances = [
        np.cov(points.T, aweights=resp, bias=True) + 1e-8 * np.eye(2)
        for resp in responsibilities
    ]
    return float(
        np.log(
            gaussian_joint(
                points, responsibilities.mean(axis=1), means, covariances
            ).sum(axis=1)
        ).mean()
    )


def neighbour_recall(
    result_df, point_ids: np.ndarray, points: np.ndarray, k: int = 5
) -> float:
    """Assert that a nearest-neighbour result is complete and consistent, then return its recall at ``k``."""
    k = min(k, len(point_ids) - 1)
    result_table = result_df.orderBy("point_id", "place").toArrow()
    assert result_table["point_id"].to_pylist() == np.repeat(point_ids, k).tolist()
    assert result_table["place"].to_pylist() == list(range(1, k + 1)) * len(point_ids)
    neighbours = np.searchsorted(point_ids, result_table["neighbor_id"]).reshape(-1, k)
    actual_similarities = result_table["similarity"].to_numpy().reshape(-1, k)
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T
    np.fill_diagonal(similarities, -np.inf)
    np.testing.assert_allclose(
        actual_similarities,
        np.take_along_axis(similarities, neighbours, axis=1),
        atol=1e-12,
    )
    assert (np.diff(actual_similarities) <= 0).all()
    assert (np.diff(np.sort(neighbours)) > 0).all()
    return float(
        (actual_similarities >= np.partition(similarities, -k)[:, [-k]] - 1e-9).mean()
    )


def rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def pickups(data_dir: str) -> np.ndarray:
    coordinates = np.array(
        [(row["x"], row["y"]) for row in rows(data_dir, "trips")], float
    ).reshape(-1, 2)
    return coordinates[np.isfinite(coordinates).all(axis=1)]


def profiles(data_dir: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the IDs and feature vectors of the valid cab profiles, sorted by ID."""
    valid_profiles = sorted(
        (row["point_id"], row["features"])
        for row in rows(data_dir, "cab_profiles")
        if len(row["features"] or ()) == 24
        and np.isfinite(np.array(row["features"], float)).all()
    )
    return np.array([key for key, _ in valid_profiles]), np.array(
        [vector for _, vector in valid_profiles]
    ).reshape(-1, 24)


def model(data_dir: str, name: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the cluster IDs and centres of a stored model, sorted by ID."""
    table = pq.read_table(
        f"{data_dir}/centroids.parquet", filters=[("model_name", "=", name)]
    )
    columns = table.sort_by("cluster_id").to_pydict()
    return np.array(columns["cluster_id"]), np.array(columns["center"])
