"""Hierarchical clustering with bisecting k-means (Steinbach, Karypis and Kumar 2000)."""

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pointfold.functions.kernels import EUCLIDEAN
from pointfold.model import Model
from pointfold.operators.blocks import Block, PointBlocks, split_by_group
from pointfold.operators.kmeans import fit_many
from pointfold.operators.layout import create_local_df
from pointfold.operators.lloyd import FitState, StoppingCriteria
from pointfold.operators.seeding import require_k

# A split is refined until at most this fraction of its points is closer to the sibling cluster's mean.
# The fraction is checked at each of the iteration limits.
_MAX_MISASSIGNED_FRACTION = 0.02
_ITERATION_LIMITS = (3, 8, 20, 60, 1000)


@dataclass
class Node:
    """A cluster in the tree. ``path`` records the branch taken at each split from the root.

    After a split, each point is routed to the child matching the nearer of the two centres in ``poles``.
    """

    path: str
    centre: np.ndarray
    n: int
    poles: np.ndarray | None = None
    first_child: int | None = None


@dataclass
class ClusterTree:
    """A binary tree of clusters, stored as a list with parents before their children."""

    nodes: list[Node] = field(default_factory=list)

    @property
    def n_leaves(self) -> int:
        return (len(self.nodes) + 1) // 2

    def route(self, points: np.ndarray) -> np.ndarray:
        """Return the index of each point's leaf node."""
        node_ids = np.zeros(points.shape[1], np.int64)
        for index, node in enumerate(self.nodes):
            if node.poles is not None:
                rows = np.flatnonzero(node_ids == index)
                node_ids[rows] = (
                    node.first_child
                    + EUCLIDEAN.rank(points.take(rows, axis=1), node.poles)[0]
                )
        return node_ids

    def path_of(self, features: Column) -> Column:
        """Return the path of the leaf that each valid point belongs to."""
        paths = [node.path for node in self.nodes]

        @F.arrow_udf("string")
        def leaf_path(vectors: pa.Array) -> pa.Array:
            return pa.array(paths).take(self.route(EUCLIDEAN.load(vectors)))

        return leaf_path(features)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one ``(path, center, n, poles)`` row per cluster; ``poles`` is null for a leaf."""
        rows = [
            (
                node.path,
                node.centre.tolist(),
                node.n,
                None if node.poles is None else node.poles.tolist(),
            )
            for node in self.nodes
        ]
        schema = (
            "path string, center array<double>, n bigint, poles array<array<double>>"
        )
        return create_local_df(spark, rows, schema)

    @classmethod
    def from_table(cls, df: DataFrame) -> "ClusterTree":
        """Rebuild a tree from the output of ``to_table``."""
        rows = sorted(df.collect(), key=lambda row: (len(row.path), row.path))
        index_by_path = {row.path: index for index, row in enumerate(rows)}
        tree = cls([Node(row.path, np.array(row.center), row.n) for row in rows])
        for node, row in zip(tree.nodes, rows, strict=True):
            if row.poles:
                node.poles, node.first_child = (
                    np.array(row.poles),
                    index_by_path[f"{row.path}0"],
                )
        return tree


def bisect(blocks: PointBlocks, k: int) -> ClusterTree:
    """Split clusters until there are ``k`` leaves, or one per distinct point.

    Each round splits the leaves whose squared error is at least half the maximum, sharing data passes.
    A split is initialised at the mean of the leaf's highest-variance dimension and refined with 2-means.
    """
    require_k(k)
    if not (n := blocks.count()):
        return ClusterTree()
    mean = blocks.total(lambda block: {0: block.matrix().sum(axis=1)})[0] / n
    tree, indivisible = ClusterTree([Node("", mean, n)]), set()
    while tree.n_leaves < k:
        errors = {
            leaf: e
            for leaf, e in _leaf_squared_errors(blocks, tree).items()
            if leaf not in indivisible and e.any()
        }
        if not errors:
            break
        ranked = sorted(errors, key=lambda leaf: -errors[leaf].sum())[
            : k - tree.n_leaves
        ]
        to_split = [
            leaf for leaf in ranked if 2 * errors[leaf].sum() >= errors[ranked[0]].sum()
        ]
        indivisible |= _split_leaves(
            blocks,
            tree,
            {
                leaf: _initial_split_model(tree.nodes[leaf], errors[leaf])
                for leaf in to_split
            },
        )
    return tree


def _leaf_squared_errors(
    blocks: PointBlocks, tree: ClusterTree
) -> dict[int, np.ndarray]:
    """Return the sum of squared errors around each leaf's centre, per dimension."""

    def compute_block_errors(block: Block) -> dict[int, np.ndarray]:
        points = block.matrix()
        leaf_ids = tree.route(points)
        return {
            leaf: np.square(
                points[:, leaf_ids == leaf].T - tree.nodes[leaf].centre
            ).sum(axis=0)
            for leaf in np.unique(leaf_ids).tolist()
        }

    return blocks.total(compute_block_errors)


def _initial_split_model(node: Node, errors: np.ndarray) -> Model:
    offset = np.zeros_like(errors)
    offset[errors.argmax()] = np.sqrt(errors.max() / node.n)
    return Model.of([node.centre - offset, node.centre + offset])


def _split_leaves(
    blocks: PointBlocks, tree: ClusterTree, initial_models: dict[int, Model]
) -> set[int]:
    """Split the given leaves in place, and return those that contain only one distinct point."""

    def select_leaf_blocks(block: Block) -> list[Block]:
        leaves = split_by_group(block.rows, tree.route(block.matrix()))
        return [leaf for leaf in leaves if leaf.group in initial_models]

    with blocks.flat_map(select_leaf_blocks) as leaf_blocks:
        fits = initial_models
        for limit in _ITERATION_LIMITS:
            fits = fit_many(
                leaf_blocks, fits, group_of=int, stopping=StoppingCriteria(limit)
            )
            if (
                all(fit.converged for fit in fits.values())
                or _max_misassigned_fraction(leaf_blocks, fits)
                <= _MAX_MISASSIGNED_FRACTION
            ):
                break
        else:
            raise RuntimeError(f"the splits did not settle in {limit} iterations")
    for leaf, fit in fits.items():
        if fit.model.k == 2:
            parent = tree.nodes[leaf]
            parent.poles, parent.first_child = fit.previous, len(tree.nodes)
            for branch, centre, n in zip(
                "01", fit.model.centres, fit.model.counts.tolist(), strict=True
            ):
                tree.nodes.append(Node(parent.path + branch, centre, n))
    return {leaf for leaf, fit in fits.items() if fit.model.k < 2}


def _max_misassigned_fraction(
    leaf_blocks: PointBlocks, fits: dict[int, FitState]
) -> float:
    """Return the largest fraction of any leaf's points that one more iteration would reassign."""

    def count_reassigned(block: Block) -> dict[int, np.ndarray]:
        points, fit = block.matrix(), fits[block.group]
        before, after = (
            EUCLIDEAN.rank(points, centres)[0]
            for centres in (fit.previous, fit.model.centres)
        )
        return {block.group: np.sum(before != after)}

    return max(
        n.item() / leaf_blocks.count(leaf)
        for leaf, n in leaf_blocks.total(count_reassigned).items()
    )
