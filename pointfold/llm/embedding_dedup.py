"""Find near-duplicate embeddings using an inverted multi-index.

Identical vectors are deduplicated first. Each distinct vector is then assigned to one index cell and also
probes the nearest other cells, where ``cell_join`` compares it with the indexed vectors in double precision.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointfold.functions.vectors import max_abs, hash_to_unit_interval, well_formed
from pointfold.llm.batches import map_slices
from pointfold.llm.cell_join import link_similar_vectors, quantize_rows, normalize_rows
from pointfold.llm.classes import with_component_id
from pointfold.llm.multi_index import MultiIndex, probe_mask
from pointfold.operators.layout import salted_join
from pointfold.workspace import drop_materialized, materialize

_log = logging.getLogger(__name__)

_BLOCK_ROWS = 2048
_MAX_CELLS = 4096**2
_MAX_SAMPLE_VALUES = 1 << 23
_TUNING_ROWS, _AUDIT_QUERIES = 4096, 1024
# This many near-duplicates in one sample block indicate a large cluster in the full table.
_MIN_BALL_SIZE = 4


@dataclass(frozen=True)
class NearDuplicateResult:
    """The output ``rows``, the number of cells probed per vector, and the recall measured by brute force."""

    rows: DataFrame
    probes: int
    recall: float


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.98,
    cell_rows: int = 256,
    sample_rows: int = 32_768,
    key: str = "vec_id",
    vector_col: str = "embedding",
) -> NearDuplicateResult:
    """Link vectors with cosine similarity >= ``threshold`` and return ``(key, n_links, component_id, kept)`` per row.

    Codebooks are fitted on at most ``sample_rows`` vectors, targeting about ``cell_rows`` per cell; all rows
    are indexed. The probe count is tuned to reach the target ``recall`` for pairs exactly at the threshold.
    Recall is then measured by comparing up to 1,024 sampled vectors against all rows, and the probe count is
    increased until the measured recall also meets the target. Pairs below the threshold are never linked.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links, and vectors
    of different dimensions never link. Every row counts as a separate vector, so duplicate rows link to
    each other. A null key is never used as a component id and has ``kept`` false. Other columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < recall <= 1):
        raise ValueError("threshold and recall must be above 0 and at most 1")
    df = embeddings.select(F.col(key).alias("id"), F.col(vector_col).alias("vector"))
    df = df.withColumn(
        "vector", F.when(_is_valid_nonzero(F.col("vector")), F.col("vector"))
    )
    df = df.withColumn(
        "fingerprint", F.struct(F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector"))
    )
    deduplicated = df.groupBy("fingerprint").agg(
        F.min("id").alias("first_id"),
        F.count("*").alias("copies"),
        F.first("vector").alias("vector"),
    )
    nodes = materialize(
        deduplicated.withColumn("node", F.monotonically_increasing_id())
    )
    valid_nodes = nodes.filter(F.col("vector").isNotNull())

    sample, count = _sample_unit_vectors(valid_nodes, sample_rows)
    index, measured_recall = _build_index_with_recall(
        valid_nodes, sample, math.ceil(count / cell_rows), threshold, recall
    )
    assignments = materialize(
        _assign_cells(
            valid_nodes, index, _find_ball_centres(sample, threshold), threshold
        )
    )
    links = materialize(
        link_similar_vectors(
            assignments, valid_nodes.select("node", "vector"), threshold
        )
    )
    drop_materialized(assignments)
    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    labeled_nodes = with_component_id(
        nodes.drop("vector"), links.select("node", "root")
    ).join(degrees, "node", "left")

    members = df.select(
        "id", "fingerprint", F.col("vector").isNotNull().alias("is_usable")
    )
    n_links = F.when(
        F.col("is_usable"), F.col("copies") - 1 + F.zeroifnull("n_links")
    ).otherwise(0)
    component_id = F.when(F.col("is_usable"), F.col("component_id")).otherwise(
        F.col("id")
    )
    result = salted_join(
        members, labeled_nodes, ["fingerprint"], count="copies"
    ).select(
        F.col("id").alias(key),
        n_links.alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("id") == component_id, F.lit(False)).alias("kept"),
    )
    return NearDuplicateResult(result, index.probes, measured_recall)


def _is_valid_nonzero(vector: Column) -> Column:
    return well_formed(vector) & (max_abs(vector) > 0)


def _iter_normalized_blocks(
    vectors: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and L2-normalized vectors in size-bounded blocks of equal dimension."""
    dims = pc.list_value_length(vectors).to_numpy()
    for dim in np.unique(dims):
        same_dim_indices = np.flatnonzero(dims == dim)
        for indices in np.array_split(
            same_dim_indices, math.ceil(len(same_dim_indices) / _BLOCK_ROWS)
        ):
            yield indices, normalize_rows(vectors.take(indices))


def _sample_unit_vectors(
    vectors: DataFrame, sample_rows: int
) -> tuple[np.ndarray, int]:
    """Return a normalized, hash-based sample of the vectors with the most common dimension, and their total count."""
    dim_counts = vectors.groupBy(F.size("vector").alias("dim")).count()
    dim, count = dim_counts.orderBy(F.desc("count"), "dim").first() or (2, 0)
    if not count:
        return np.zeros((0, dim)), 0
    size = max(1, min(sample_rows, _MAX_SAMPLE_VALUES // dim))
    sample = vectors.filter(
        (F.size("vector") == dim)
        & (hash_to_unit_interval("fingerprint") <= (size + 64) / count)
    )
    return (
        normalize_rows(
            sample.orderBy(hash_to_unit_interval("fingerprint"))
            .limit(size)
            .select("vector")
            .toArrow()["vector"]
        ),
        count,
    )


def _build_index_with_recall(
    vectors: DataFrame,
    sample: np.ndarray,
    n_cells: int,
    threshold: float,
    recall: float,
) -> tuple[MultiIndex, float]:
    """Return a tuned index and its measured recall. The index pads or truncates vectors to the sample's dimension."""
    if not len(sample):
        return MultiIndex((np.zeros((1, 1)), np.zeros((1, 1)))), 1.0
    rng = np.random.default_rng(0)
    index = MultiIndex.fit(sample, min(n_cells, _MAX_CELLS), rng)
    index = index.tuned(
        np.resize(sample, (_TUNING_ROWS, index.dim)), threshold, recall, rng
    )
    while (
        measured_recall := _measure_recall(
            vectors, index, sample[:_AUDIT_QUERIES], threshold
        )
    ) < recall:
        index = index.widened().widened()
    _log.info("%d probes reach a recall of %.4f", index.probes, measured_recall)
    return index, measured_recall


def _measure_recall(
    vectors: DataFrame, index: MultiIndex, queries: np.ndarray, threshold: float
) -> float:
    """Return the fraction of true links the index finds for ``queries``, which must be a subset of ``vectors``."""
    query_cells = index.traverse(queries)

    def count_links(batch: pa.Array) -> list[np.ndarray]:
        counts = []
        for _, block in _iter_normalized_blocks(batch):
            cells = index.traverse(block)
            is_linked = queries @ block.T >= threshold
            is_probed = (
                probe_mask(query_cells, cells[:, 0])
                | probe_mask(cells, query_cells[:, 0]).T
            )
            counts.append((is_linked.sum(), (is_linked & ~is_probed).sum()))
        return list(np.array(counts).T)

    same_dim_vectors = vectors.filter(F.size("vector") == index.dim)
    counts = map_slices(
        same_dim_vectors,
        F.col("vector"),
        count_links,
        "links bigint, missed bigint",
        [],
    )
    n_links, n_missed = counts.agg(F.sum("links"), F.sum("missed")).first()
    return 1 - n_missed / max(n_links - len(queries), n_missed, 1)


def _find_ball_centres(sample: np.ndarray, threshold: float) -> np.ndarray:
    """Return the normalized centroid of each near-duplicate cluster in the first block of the sample."""
    block, centroids = sample[:_BLOCK_ROWS], []
    adjacency = block @ block.T >= threshold
    for neighbours in adjacency:
        if neighbours.sum() >= _MIN_BALL_SIZE:
            cluster_sum = block[neighbours].sum(axis=0)
            centroids.append(cluster_sum / np.linalg.norm(cluster_sum))
            adjacency[:, np.flatnonzero(neighbours)] = False
    return np.reshape(centroids, (-1, sample.shape[1]))


def _assign_cells(
    vectors: DataFrame, index: MultiIndex, centroids: np.ndarray, threshold: float
) -> DataFrame:
    """Compute each node's quantized ``sketch``, the ``cells`` to probe, and its ``ball``.

    ``ball`` is the index of a centroid within half the threshold angle, or null if there is none.
    """
    min_cosine = math.sqrt((1 + threshold) / 2) + 1e-9

    def assign_batch(batch: pa.Array) -> list[pa.Array]:
        cells = np.empty((len(batch), index.probes), np.int32)
        balls = np.full(len(batch), -1, np.int32)
        sketches = np.empty(len(batch), object)
        for indices, block in _iter_normalized_blocks(batch):
            cells[indices] = index.traverse(block)
            sketches[indices] = [sketch.tobytes() for sketch in quantize_rows(block)]
            if block.shape[1] == index.dim:
                members, ball_ids = np.nonzero(block @ centroids.T >= min_cosine)
                balls[indices[members]] = ball_ids
        offsets = np.arange(len(batch) + 1) * index.probes
        probed_cells = pa.ListArray.from_arrays(offsets, cells.ravel())
        return [
            pa.array(sketches, pa.binary()),
            probed_cells,
            pa.array(balls, mask=balls < 0),
        ]

    schema = "sketch binary, cells array<int>, ball int"
    return map_slices(
        vectors, F.col("vector"), assign_batch, schema, ["node", "copies"]
    )
