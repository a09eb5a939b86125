"""Feature transforms that are fitted on the points and saved alongside a model."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pointfold.functions.kernels import EUCLIDEAN
from pointfold.model import MAX_MODEL_VALUES, Model, ModelTooLarge, to_arrow_vectors
from pointfold.operators.blocks import Block, PointBlocks
from pointfold.operators.layout import create_local_df


@dataclass(frozen=True, eq=False)
class Standardizer:
    """Scales features to zero mean and unit standard deviation. Constant features map to 0."""

    means: np.ndarray
    deviations: np.ndarray

    @classmethod
    def learn(cls, points: DataFrame, dim: int) -> Standardizer:
        def stddev_or_null(column: Column) -> Column:
            # Rounding can give a constant feature a tiny non-zero stddev; dividing by it would amplify the error.
            return F.when(F.min(column) < F.max(column), F.stddev_pop(column))

        feature_cols = [F.col("features")[i] for i in range(dim)]
        agg_exprs = [
            F.array(*[F.zeroifnull(agg_fn(column)) for column in feature_cols])
            for agg_fn in (F.avg, stddev_or_null)
        ]
        return cls(*map(np.array, points.agg(*agg_exprs).first()))

    def apply(self, features: Column) -> Column:
        feature_stats = enumerate(
            zip(self.means.tolist(), self.deviations.tolist(), strict=True)
        )
        return F.array(
            *[
                (features[i] - mean) / stddev if stddev else F.lit(0.0)
                for i, (mean, stddev) in feature_stats
            ]
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        row = (self.means.tolist(), self.deviations.tolist())
        return create_local_df(
            spark, [row], "means array<double>, deviations array<double>"
        )

    @classmethod
    def from_table(cls, df: DataFrame, dim: int) -> Standardizer:
        """Load a scaler from ``to_table`` output, raising ``ValueError`` unless it has ``dim`` features."""
        means, deviations = df.select("means", "deviations").first()
        if not len(means) == len(deviations) == dim:
            raise ValueError(
                f"the scale has dimension {len(means)}, the points have {dim}"
            )
        return cls(np.array(means), np.array(deviations))


@dataclass(frozen=True, eq=False)
class Projection:
    """PCA transform that centres vectors and projects them onto ``directions`` (one unit vector per row)."""

    mean: np.ndarray
    directions: np.ndarray

    @classmethod
    def learn(cls, blocks: PointBlocks, dim: int, n_components: int) -> Projection:
        """Compute the principal components from a covariance matrix aggregated across executors."""
        if dim**2 > MAX_MODEL_VALUES:
            raise ModelTooLarge(
                f"a covariance of dimension {dim} does not fit in one model"
            )
        if not (n := blocks.count()):
            return cls(np.zeros(dim), np.eye(n_components, dim))
        mean = blocks.total(lambda block: {0: block.matrix().sum(axis=1)})[0] / n

        def compute_scatter_matrix(block: Block) -> dict[int, np.ndarray]:
            centred = block.matrix() - mean[:, None]
            return {0: centred @ centred.T}

        _, eigenvectors = np.linalg.eigh(
            blocks.total(compute_scatter_matrix)[0].reshape(dim, dim)
        )
        return cls(mean, eigenvectors.T[::-1][:n_components].copy())

    def apply(self, features: Column) -> Column:
        @F.arrow_udf("array<double>")
        def project(vectors: pa.Array) -> pa.Array:
            return to_arrow_vectors(self._project(EUCLIDEAN.load(vectors).T))

        return project(features)

    def apply_to_blocks(self, blocks: PointBlocks) -> PointBlocks:
        def project_block(block: Block) -> list[Block]:
            vectors = to_arrow_vectors(self._project(block.matrix().T))
            rows = block.rows.drop_columns("features").append_column(
                "features", vectors
            )
            return [Block(block.group, rows)]

        return blocks.flat_map(project_block)

    def apply_to_model(self, model: Model) -> Model:
        # Deduplicate first: matrix multiplication may round identical rows differently.
        model = model.distinct()
        return replace(model, centres=self._project(model.centres))

    def to_table(self, spark: SparkSession) -> DataFrame:
        row = (self.mean.tolist(), self.directions.tolist())
        return create_local_df(
            spark, [row], "mean array<double>, directions array<array<double>>"
        )

    @classmethod
    def from_table(cls, df: DataFrame) -> Projection:
        """Load a projection from ``to_table`` output."""
        return cls(*map(np.array, df.select("mean", "directions").first()))

    def _project(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.mean) @ self.directions.T
