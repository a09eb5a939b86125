"""An inverted multi-index (Babenko and Lempitsky, 2012): two codebooks whose product is a grid of cells."""

import math
from dataclasses import dataclass, replace
from typing import Self

import numpy as np

_LLOYD_ITERATIONS = 12
_BLOCK_VALUES = 1 << 21


@dataclass(frozen=True)
class MultiIndex:
    """A codebook for each half of a unit vector, and the number of cells to probe per vector."""

    codebooks: tuple[np.ndarray, np.ndarray]
    probes: int = 1

    @classmethod
    def fit(cls, sample: np.ndarray, n_cells: int, rng: np.random.Generator) -> Self:
        """Run k-means separately on each half of the ``sample`` vectors to build a grid of about ``n_cells``."""
        n_codewords = min(len(sample), math.ceil(math.sqrt(n_cells)))
        return cls(
            tuple(
                _train_codebook(half, n_codewords, rng)
                for half in np.array_split(sample, 2, axis=1)
            )
        )

    @property
    def dim(self) -> int:
        return sum(codebook.shape[1] for codebook in self.codebooks)

    @property
    def is_exhaustive(self) -> bool:
        return self.probes == len(self.codebooks[0]) ** 2

    def widened(self) -> Self:
        return replace(
            self, probes=min(math.ceil(1.25 * self.probes), len(self.codebooks[0]) ** 2)
        )

    def traverse(self, vectors: np.ndarray) -> np.ndarray:
        """Return the ``probes`` nearest cells for each vector, nearest first. Column 0 is its assigned cell.

        This is a vectorized form of the multi-sequence algorithm. The cell of the i-th and j-th nearest
        codewords ranks after i * j - 1 closer cells, so only rank pairs with i * j <= probes are considered.
        """
        n_codewords = len(self.codebooks[0])
        max_rank = min(self.probes, n_codewords)
        ranks = np.nonzero(
            np.outer(np.arange(1, max_rank + 1), np.arange(1, max_rank + 1))
            <= self.probes
        )

        def find_nearest_cells(block: np.ndarray) -> np.ndarray:
            cells, cell_distances = 0, 0.0
            for half, codebook, rank in zip(
                np.array_split(block, 2, axis=1), self.codebooks, ranks, strict=True
            ):
                distances = _codeword_distances(half, codebook)
                codes = np.argsort(distances, axis=1, kind="stable")[:, rank]
                cells = cells * n_codewords + codes
                cell_distances = cell_distances + np.take_along_axis(
                    distances, codes, 1
                )
            return np.take_along_axis(
                cells,
                np.argsort(cell_distances, axis=1, kind="stable")[:, : self.probes],
                1,
            )

        resized = np.pad(
            vectors[:, : self.dim], ((0, 0), (0, max(0, self.dim - vectors.shape[1])))
        )
        return np.concatenate(
            list(
                map(
                    find_nearest_cells,
                    _split_into_blocks(resized, n_codewords + len(ranks[0])),
                )
            )
        ).astype(np.int32)

    def tuned(
        self,
        sample: np.ndarray,
        threshold: float,
        target_recall: float,
        rng: np.random.Generator,
    ) -> Self:
        """Return an index with enough probes to reach ``target_recall``.

        Recall is estimated on synthetic worst-case pairs, whose cosine similarity is exactly ``threshold``.
        """
        orthogonal = rng.standard_normal(sample.shape)
        orthogonal -= (orthogonal * sample).sum(axis=1, keepdims=True) * sample
        orthogonal /= np.maximum(
            np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12
        )
        neighbours = threshold * sample + math.sqrt(1 - threshold**2) * orthogonal
        index = self
        while not index.is_exhaustive:
            cells = index.traverse(sample)
            neighbour_cells = index.traverse(neighbours)
            if (
                (cells == neighbour_cells[:, :1]) | (neighbour_cells == cells[:, :1])
            ).any(axis=1).mean() >= target_recall:
                break
            index = index.widened()
        return index


def probe_mask(probed_cells: np.ndarray, assigned_cells: np.ndarray) -> np.ndarray:
    """Return a boolean matrix where ``[i, j]`` is true if ``probed_cells[i]`` contains ``assigned_cells[j]``."""
    unique_cells, inverse_indices = np.unique(assigned_cells, return_inverse=True)
    positions = np.minimum(
        np.searchsorted(unique_cells, probed_cells), len(unique_cells) - 1
    )
    rows, columns = np.nonzero(unique_cells[positions] == probed_cells)
    mask = np.zeros((len(probed_cells), len(unique_cells)), bool)
    mask[rows, positions[rows, columns]] = True
    return mask[:, inverse_indices]


def _split_into_blocks(vectors: np.ndarray, values_per_row: int) -> list[np.ndarray]:
    return np.array_split(vectors, 1 + len(vectors) * values_per_row // _BLOCK_VALUES)


def _codeword_distances(vectors: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return squared distances to the codewords, omitting the vector's squared norm as it does not affect ranking."""
    return (codebook**2).sum(axis=1) - 2 * vectors @ codebook.T


def _train_codebook(
    vectors: np.ndarray, n_codewords: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = vectors[rng.choice(len(vectors), n_codewords, replace=False)]
    for _ in range(_LLOYD_ITERATIONS):
        assignments = np.concatenate(
            [
                _codeword_distances(block, centroids).argmin(axis=1)
                for block in _split_into_blocks(vectors, n_codewords)
            ]
        )
        sums = np.zeros_like(centroids)
        counts = np.bincount(assignments, minlength=n_codewords)[:, None]
        np.add.at(sums, assignments, vectors)
        centroids = np.divide(sums, counts, out=centroids, where=counts > 0)
    return centroids
