"""Model selection: fit k-means without user-supplied centres and choose the number of clusters.

Restarts run on a bounded summary, where they are cheap. Only the best one is refined on the full data.
"""

from collections.abc import Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from pointfold.functions.kernels import EUCLIDEAN
from pointfold.model import Model
from pointfold.operators.blocks import Block, PointBlocks
from pointfold.operators.lloyd import UNTIL_CONVERGED, FitState, cluster_totals
from pointfold.operators.seeding import farthest_point, kmeans_plus_plus

_MAX_PASSES = 1000


@dataclass(frozen=True)
class ModelStats:
    """A model with its exact per-cluster counts, sums of squared ``errors`` and ``means``."""

    model: Model
    errors: np.ndarray
    means: np.ndarray

    @property
    def sse(self) -> float:
        return float(self.errors.sum())

    @property
    def gain(self) -> float:
        """The reduction in ``sse`` from moving every centre to its cluster mean."""
        return float(
            np.square(self.means - self.model.centres).sum(axis=1) @ self.model.counts
        )

    @property
    def variance_ratio(self) -> float:
        """The Calinski-Harabasz score; higher is better."""
        counts, k = self.model.counts, self.model.k
        global_mean = np.average(self.means, axis=0, weights=counts)
        explained_ss = (
            np.square(self.means - global_mean).sum(axis=1) @ counts - self.gain
        )
        return float(explained_ss / (k - 1) / (self.sse / (counts.sum() - k)))


def fit_summary(
    summary: Model, k: int, *, restarts: int = 6, also_from: Sequence[Model] = ()
) -> Model:
    """Fit ``k`` centres to a weighted summary from several initialisations and return the lowest-cost model.

    The result has fewer than ``k`` centres only if the summary has fewer than ``k`` points.
    """
    if summary.k == 0:
        return summary
    points = np.ascontiguousarray(summary.centres.T)
    weights = summary.counts.astype(float)

    def fit_to_convergence(initial_model: Model) -> Model:
        state = FitState.starting_at(initial_model.distinct())
        while not UNTIL_CONVERGED.reached(state):
            labels, _ = EUCLIDEAN.rank(points, state.model.centres)
            totals = cluster_totals(EUCLIDEAN, points, labels, weights, state.model.k)
            state = state.advance(totals, UNTIL_CONVERGED.tolerance)
        return kmeans_plus_plus(summary, k, seed=0, taken=state.model.centres)

    initial_models = [
        *map(fit_to_convergence, also_from),
        *(kmeans_plus_plus(summary, k, seed) for seed in range(restarts)),
    ]
    # Compare in float32 so rounding error does not break ties between restarts with the same clusters.
    return min(
        map(fit_to_convergence, initial_models),
        key=lambda model: np.float32(summary_cost(summary, model)),
    )


def summary_cost(summary: Model, model: Model) -> float:
    """Return the weighted sum of squared distances from the summary points to their nearest centres."""
    labels, _ = EUCLIDEAN.rank(summary.centres.T, model.centres)
    return float(
        np.square(summary.centres - model.centres[labels]).sum(axis=1) @ summary.counts
    )


def learn(
    blocks: PointBlocks, summary: Model, ks: Iterable[int], tolerance: float = 5e-4
) -> dict[int, ModelStats]:
    """For each ``k``, fit ``k`` non-empty clusters, or one per distinct point if there are fewer.

    All fits share each pass over the data. A fit converges when another iteration would give a relative
    SSE reduction of at most ``tolerance``. An empty cluster is reseeded at the point farthest from its
    nearest centre.
    """
    pending = {k: fit_summary(summary, k) for k in ks} if summary.k else {}
    converged = {}
    for _ in range(_MAX_PASSES):
        if not pending:
            return converged
        for k, stats in compute_model_stats(blocks, pending).items():
            means = stats.means
            if (
                len(means) < k
                and (farthest := farthest_point(blocks, stats.model.centres)).gap > 0
            ):
                pending[k] = Model.of([*means, farthest.features])
            elif stats.gain > tolerance * stats.sse:
                pending[k] = Model.of(means)
            else:
                converged[k] = stats
                del pending[k]
    raise RuntimeError(f"the fits for k in {sorted(pending)} did not settle")


def compute_model_stats[Name: Hashable](
    blocks: PointBlocks, models: Mapping[Name, Model]
) -> dict[Name, ModelStats]:
    """Compute statistics for several models in one pass, dropping empty clusters and renumbering the rest."""
    names = list(models)
    all_centres = [model.centres for model in models.values()]

    def compute_partial_sums(block: Block) -> dict[int, np.ndarray]:
        points, partial_sums = block.matrix(), {}
        for index, centres in enumerate(all_centres):
            labels, _ = EUCLIDEAN.rank(points, centres)
            residuals = points - centres.T.take(labels, axis=1)
            weights = [None, np.square(residuals).sum(axis=0), *residuals]
            partial_sums[index] = np.column_stack(
                [np.bincount(labels, w, len(centres)) for w in weights]
            )
        return partial_sums

    stats_by_name = {}
    for index, totals in blocks.total(compute_partial_sums).items():
        totals = totals.reshape(len(all_centres[index]), -1)
        non_empty = totals[:, 0] > 0
        totals, centres = totals[non_empty], all_centres[index][non_empty]
        means = centres + totals[:, 2:] / totals[:, :1]
        stats_by_name[names[index]] = ModelStats(
            Model.of(centres, counts=totals[:, 0]), totals[:, 1], means
        )
    return stats_by_name
