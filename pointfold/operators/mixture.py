"""Gaussian mixtures with full covariances, fitted by expectation-maximisation."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointfold.functions.kernels import EUCLIDEAN, tile_slices
from pointfold.model import MAX_MODEL_VALUES, Model, ModelTooLarge
from pointfold.operators.blocks import Block, PointBlocks
from pointfold.operators.layout import create_local_df

# Added to every variance, so the covariance stays invertible when a component's points are identical.
VARIANCE_FLOOR = 1e-8


@dataclass(frozen=True, eq=False)
class GaussianMixture:
    """A Gaussian mixture whose components keep the ids of the clusters that initialised them."""

    ids: np.ndarray
    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    def memberships(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's responsibilities (posterior component probabilities) and log-likelihood."""
        log_joint = np.empty((len(self.ids), points.shape[1]))
        variances, eigenvectors = np.linalg.eigh(self.covariances)
        variances = np.maximum(variances, VARIANCE_FLOOR)
        log_scales = (
            np.log(self.weights) - np.log(2 * np.pi * variances).sum(axis=1) / 2
        )
        for i, mean in enumerate(self.means):
            whitened = (eigenvectors[i] / np.sqrt(variances[i])).T @ (
                points - mean[:, None]
            )
            log_joint[i] = log_scales[i] - np.square(whitened).sum(axis=0) / 2
        max_log_joint = log_joint.max(axis=0)
        # Clamp the exponent to avoid subnormal floats, which are very slow to process.
        unnormalised = np.exp(np.maximum(log_joint - max_log_joint, -300))
        normaliser = unnormalised.sum(axis=0)
        return unnormalised / normaliser, max_log_joint + np.log(normaliser)

    def label(self, points: DataFrame) -> DataFrame:
        """Add each valid point's most likely component as ``cluster_id``, and its ``probability``."""

        @F.arrow_udf("struct<cluster_id: bigint, probability: double>")
        def predict_component(vectors: pa.Array) -> pa.Array:
            responsibilities, _ = self.memberships(EUCLIDEAN.load(vectors))
            columns = [
                self.ids[responsibilities.argmax(axis=0)],
                responsibilities.max(axis=0),
            ]
            return pa.StructArray.from_arrays(columns, ["cluster_id", "probability"])

        return points.withColumn("_best", predict_component("features")).select(
            *points.columns, "_best.*"
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        columns = (self.ids, self.weights, self.means, self.covariances)
        schema = "cluster_id bigint, weight double, mean array<double>, covariance array<array<double>>"
        return create_local_df(
            spark, zip(*(column.tolist() for column in columns), strict=True), schema
        )


def fit_mixture(
    points: DataFrame,
    initial_model: Model,
    *,
    tolerance: float = 1.5e-3,
    max_iterations: int = 1000,
) -> tuple[GaussianMixture, float]:
    """Fit a mixture starting from ``initial_model`` and return it with the points' mean log-likelihood.

    The fit converges when another EM step would raise that mean by less than ``tolerance``. Each
    step is one pass over the data that aggregates the components' first and second moments.
    """
    if initial_model.k * initial_model.dim**2 > MAX_MODEL_VALUES:
        raise ModelTooLarge(
            f"{initial_model.k} covariances of dimension {initial_model.dim} do not fit in one model"
        )

    def assign_to_nearest(batch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        labels, _ = EUCLIDEAN.rank(batch, initial_model.centres)
        return labels == np.arange(initial_model.k)[:, None], np.zeros(len(labels))

    with PointBlocks.pack(points) as blocks:
        mixture, _ = _em_step(
            blocks, initial_model.ids, initial_model.centres, assign_to_nearest
        )
        candidate, log_likelihood = _em_step(
            blocks, mixture.ids, mixture.means, mixture.memberships
        )
        for _ in range(max_iterations):
            next_candidate, new_log_likelihood = _em_step(
                blocks, candidate.ids, candidate.means, candidate.memberships
            )
            if not new_log_likelihood - log_likelihood >= tolerance:
                return mixture, log_likelihood
            mixture, log_likelihood, candidate = (
                candidate,
                new_log_likelihood,
                next_candidate,
            )
    raise RuntimeError(f"the mixture did not settle in {max_iterations} updates")


def _em_step(
    blocks: PointBlocks, ids: np.ndarray, origins: np.ndarray, e_step: Callable
) -> tuple[GaussianMixture, float]:
    """Run one EM step, returning the updated mixture and the mean log-likelihood reported by ``e_step``.

    Moments are computed around ``origins``, which lie near the means, to avoid catastrophic cancellation.
    """
    k, dim = origins.shape

    def compute_sufficient_stats(block: Block) -> dict[int, np.ndarray]:
        points = block.matrix()
        moments = np.zeros((k, dim + 1, dim + 1))
        log_likelihood = np.zeros(1)
        for tile in (
            points[:, tile_slice] for tile_slice in tile_slices(points.shape[1], k)
        ):
            responsibilities, log_densities = e_step(tile)
            log_likelihood += log_densities.sum()
            # Prepend a 1 so a single matrix product gives the weight, the sums and the second moments.
            augmented = np.ones((dim + 1, tile.shape[1]))
            for i, origin in enumerate(origins):
                np.subtract(tile, origin[:, None], out=augmented[1:])
                moments[i] += (augmented * responsibilities[i]) @ augmented.T
        return {0: moments, 1: log_likelihood}

    if not (totals := blocks.total(compute_sufficient_stats)):
        return (
            GaussianMixture(ids[:0], np.empty(0), origins[:0], np.empty((0, dim, dim))),
            np.nan,
        )
    moments = totals[0].reshape(k, dim + 1, dim + 1)
    weights = moments[:, 0, 0]
    active = weights > 0
    moments = moments[active] / weights[active, None, None]
    shifts = moments[:, 0, 1:]
    covariances = (
        moments[:, 1:, 1:]
        - shifts[:, :, None] * shifts[:, None, :]
        + VARIANCE_FLOOR * np.eye(dim)
    )
    mixture = GaussianMixture(
        ids[active],
        weights[active] / weights.sum(),
        origins[active] + shifts,
        covariances,
    )
    return mixture, float(totals[1].item() / weights.sum())
