"""In-memory models of cluster centres that are small enough to broadcast."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

# Limit on centres times dimensions (16 MB of doubles). Larger sets of centres stay in a DataFrame.
MAX_MODEL_VALUES = 1 << 21

MODEL_SCHEMA = "cluster_id bigint, center array<double>, n bigint"

_INITIAL_FETCH_ROWS = 64


class ModelTooLarge(ValueError):
    """The centres exceed ``MAX_MODEL_VALUES``; use the operators that accept them as a DataFrame."""


@dataclass(frozen=True, eq=False)
class Model:
    """Cluster centres (one per row) and their point counts, in ascending id order.

    The size is checked on construction, so a model, and any DataFrame with one row per centre,
    is safe to broadcast.
    """

    ids: np.ndarray
    centres: np.ndarray
    counts: np.ndarray

    def __post_init__(self) -> None:
        if self.centres.size > MAX_MODEL_VALUES:
            raise ModelTooLarge(
                f"{self.k} centres of {self.dim} values do not fit in one model"
            )

    @classmethod
    def of(
        cls,
        centres: ArrayLike,
        ids: ArrayLike | None = None,
        counts: ArrayLike | None = None,
    ) -> Model:
        """Build a validated model from centres in any order. Ids default to 0, 1, 2, ... and counts to 1."""
        k = len(centres)
        if len({np.shape(centre) for centre in centres}) > 1:
            raise ValueError("all centres of a model must have the same dimension")
        centres = np.array(centres, dtype=float).reshape(k, -1 if k else 0)
        ids = np.arange(k) if ids is None else np.array(ids, dtype=np.int64)
        counts = (
            np.ones(k, np.int64) if counts is None else np.array(counts, dtype=np.int64)
        )
        if not np.isfinite(centres).all():
            raise ValueError("centres must be finite")
        if len(np.unique(ids)) < k:
            raise ValueError("cluster ids must not repeat")
        return cls(ids, centres, counts).take(np.argsort(ids))

    @classmethod
    def from_rows(cls, rows: list[Row]) -> Model:
        """Build a model from ``(cluster_id, center, n)`` rows."""
        return cls.of(
            [r.center for r in rows], [r.cluster_id for r in rows], [r.n for r in rows]
        )

    @classmethod
    def collect(cls, df: DataFrame) -> Model:
        """Collect a ``(cluster_id, center, n)`` DataFrame into a model, failing fast if it is too large."""
        return cls.from_rows(
            _collect_bounded_rows(df.select("cluster_id", "center", "n"))
        )

    @classmethod
    def collect_each(
        cls, df: DataFrame, model_col: str = "model_name"
    ) -> dict[str, Model]:
        """Collect models of the same dimension, keyed by name. The size limit applies to their total."""
        rows_by_model = defaultdict(list)
        for row in _collect_bounded_rows(
            df.select(model_col, "cluster_id", "center", "n")
        ):
            rows_by_model[row[model_col]].append(row)
        return {key: cls.from_rows(rows_by_model[key]) for key in sorted(rows_by_model)}

    @property
    def k(self) -> int:
        return len(self.ids)

    @property
    def dim(self) -> int:
        return self.centres.shape[1]

    def require(self, dim: int) -> Model:
        """Check that the model is non-empty and has dimension ``dim``, and return it."""
        if self.k == 0:
            raise ValueError("the model has no centres")
        if self.dim != dim:
            raise ValueError(
                f"the model has dimension {self.dim}, the points have {dim}"
            )
        return self

    def take(self, indexer: np.ndarray | slice) -> Model:
        """Select centres by boolean mask, slice or ascending indices."""
        return Model(self.ids[indexer], self.centres[indexer], self.counts[indexer])

    def distinct(self) -> Model:
        """Deduplicate centres, keeping the lowest id. The others would never be assigned a point."""
        return self.take(np.sort(np.unique(self.centres, axis=0, return_index=True)[1]))

    def renumbered(self) -> Model:
        """Return the same centres in the same order, with ids reset to 0, 1, 2, ..."""
        return replace(self, ids=np.arange(self.k))

    def to_rows(self) -> list[tuple[int, list[float], int]]:
        return list(
            zip(
                self.ids.tolist(),
                self.centres.tolist(),
                self.counts.tolist(),
                strict=True,
            )
        )

    def to_arrow(self) -> pa.Table:
        return pa.table(
            {
                "cluster_id": self.ids,
                "center": to_arrow_vectors(self.centres),
                "n": self.counts,
            }
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the model as a ``(cluster_id, center, n)`` DataFrame."""
        return spark.createDataFrame(self.to_arrow())


def to_arrow_vectors(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as an Arrow column that Spark reads as ``array<double>``."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), pa.float64()))


def _collect_bounded_rows(df: DataFrame) -> list[Row]:
    """Collect centre rows up to the model size limit.

    Most models fit in the initial fetch. For the rest, it provides the dimension that sets the row limit.
    """
    rows = df.take(_INITIAL_FETCH_ROWS)
    if len(rows) < _INITIAL_FETCH_ROWS:
        return rows
    dim = max(len(rows[0].center or ()), 1)
    max_rows = MAX_MODEL_VALUES // dim
    rows = df.withColumn("center", F.slice("center", 1, dim + 1)).take(max_rows + 1)
    if len(rows) > max_rows:
        raise ModelTooLarge(
            f"more than {max_rows} centres of {dim} values do not fit in one model"
        )
    return rows
