import math
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from pointfold.llm import cell_join, jobs
from pointfold.llm.embedding_dedup import find_near_duplicate_vectors
from pointfold.llm.multi_index import MultiIndex
from tests.llm.corpus import to_multiset, connected_components, with_clashing_columns

SCHEMA = "vec_id bigint, embedding array<double>"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def true_links(vectors):
    return (unit(vectors) @ unit(vectors).T >= 0.95) & ~np.eye(len(vectors), dtype=bool)


def test_traverse_returns_nearest_cells_in_distance_order():
    rng = np.random.default_rng(0)
    vectors = unit(rng.normal(size=(300, 9)))
    index = replace(MultiIndex.fit(vectors, 49, rng), probes=20)
    centroids = np.array(
        [
            [*first, *second]
            for first in index.codebooks[0]
            for second in index.codebooks[1]
        ]
    )
    distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert (index.traverse(vectors) == distances.argsort(axis=1)[:, :20]).all()


def test_finds_borderline_pairs_with_few_probes_and_no_false_positives(table):
    rng = np.random.default_rng(1)
    originals = unit(rng.normal(size=(1500, 64)))
    vectors = np.vstack(
        [originals, originals + rng.normal(size=originals.shape) * 0.04]
    )
    result = find_near_duplicate_vectors(
        table(enumerate(vectors.tolist()), SCHEMA), cell_rows=8
    )
    degrees = np.array([row.n_links for row in sorted(result.rows.collect())])
    expected = true_links(vectors).sum(1)
    assert 0.3 < expected.mean() < 0.9
    assert (degrees <= expected).all() and degrees.sum() >= 0.97 * expected.sum()
    assert result.recall >= 0.98 and result.probes < 40


@pytest.mark.parametrize("dim", [2, 3, 64, 1000])
@pytest.mark.parametrize("noise", [0.001, 0.3])
def test_sketch_filter_keeps_pairs_exactly_at_threshold(dim, noise):
    rng = np.random.default_rng(dim)
    for original in unit(rng.standard_cauchy(size=(300, dim))):
        pair = unit(original + noise * unit(rng.normal(size=(2, dim))))
        sketches = [sketch.tobytes() for sketch in cell_join.quantize_rows(pair)]
        tile = {
            "node": [1, 2],
            "resides": [False, True],
            "ball": pa.nulls(2, pa.int32()),
            "sketch": sketches,
        }
        assert cell_join._may_link(pa.table(tile), min(pair[0] @ pair[1], 1)).all()


def test_shuffles_full_vectors_only_for_candidate_pairs(spark, table, monkeypatch):
    full_vector_count = spark.sparkContext.accumulator(0)
    compare = cell_join._compare_tile

    def compare_spy(tile, threshold):
        full_vector_count.add(len(tile))
        return compare(tile, threshold)

    monkeypatch.setattr(cell_join, "_compare_tile", compare_spy)
    # Zero-pad the vectors so that every sketch ends in NUL bytes.
    originals = np.pad(
        np.random.default_rng(4).normal(size=(1000, 30)), ((0, 0), (0, 2))
    )
    vectors = np.vstack([originals, originals[:5] + 0.01])
    result = find_near_duplicate_vectors(
        table(enumerate(vectors.tolist()), SCHEMA), cell_rows=32
    )
    assert [row.n_links for row in sorted(result.rows.collect())] == true_links(
        vectors
    ).sum(1).tolist()
    assert 10 <= full_vector_count.value <= 20


@pytest.fixture
def small_tiles(monkeypatch):
    monkeypatch.setattr(cell_join, "_TILE_RESIDENTS", 40)
    monkeypatch.setattr(cell_join, "_TILE_VISITORS", 90)


def test_counts_links_in_dense_cluster_without_all_pairs_comparison(
    spark, table, small_tiles, monkeypatch
):
    comparisons = spark.sparkContext.accumulator(0)

    def compare_spy(compare, tile, threshold):
        n_indexed = sum(tile["resides"].to_pylist())
        comparisons.add(n_indexed * (len(tile) - n_indexed))
        return compare(tile, threshold)

    for name in ("_may_link", "_compare_tile"):
        monkeypatch.setattr(
            cell_join, name, partial(compare_spy, getattr(cell_join, name))
        )
    rng = np.random.default_rng(3)
    vectors = np.vstack(
        [1 + rng.normal(size=(2000, 16)) * 0.05, rng.normal(size=(300, 16))]
    )
    result = find_near_duplicate_vectors(table(enumerate(vectors.tolist()), SCHEMA))
    assert [row.n_links for row in sorted(result.rows.collect())] == true_links(
        vectors
    ).sum(1).tolist()
    assert 0 < comparisons.value < 2000**2 / 8


def test_tiling_skewed_cell_counts_each_link_once(table, small_tiles):
    rng = np.random.default_rng(2)
    cluster = 1 + rng.normal(size=(300, 16)) * rng.uniform(0.05, 0.35, (300, 1))
    chain = np.array(
        [[math.cos(step / 4), math.sin(step / 4), *[0] * 14] for step in range(20)]
    )
    vectors = rng.permutation(
        np.vstack([cluster, cluster[:50], chain, rng.normal(size=(500, 16))])
    )
    links = true_links(vectors)
    components = connected_components(
        len(vectors), zip(*np.nonzero(links), strict=True)
    )
    result = find_near_duplicate_vectors(
        table(enumerate(vectors.tolist()), SCHEMA), recall=1, cell_rows=100
    )
    assert to_multiset(result.rows) == to_multiset(
        (i, links[i].sum(), component_id, i == component_id)
        for i, component_id in enumerate(components)
    )


def test_invalid_and_edge_case_vectors(table):
    invalid_vectors = [
        None,
        None,
        [],
        [0.0, 0.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        (10, [1e300, 2e300]),
        (11, [1e-300, 2e-300]),
        (12, [1.0, 2.0]),
        (12, [1.0, 2.0]),
        (None, [2.0, 4.0]),
    ]
    rows += [
        (13, [1.0, 2.0, 0.0]),
        (14, [1.0, 2.0, 0.1]),
        (15, [-1.0, -2.0]),
        (16, [3.0]),
        (17, [4.0]),
    ]
    expected = [
        (10, 4, 10, True),
        (11, 4, 10, False),
        (12, 4, 10, False),
        (12, 4, 10, False),
        (None, 4, 10, False),
    ]
    expected += [
        (13, 1, 13, True),
        (14, 1, 13, False),
        (15, 0, 15, True),
        (16, 1, 16, True),
        (17, 1, 16, False),
    ]
    result = find_near_duplicate_vectors(
        with_clashing_columns(table([*enumerate(invalid_vectors), *rows], SCHEMA))
    )
    assert to_multiset(result.rows) == to_multiset(
        expected + [(vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))]
    )


def test_job_returns_every_vector(spark, sample_dir):
    result_df = jobs.embedding_duplicates(spark, sample_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
        "double",
    ]
    assert to_multiset(result_df.select("vec_id")) == to_multiset(
        jobs.read_corpus(spark, sample_dir, "embeddings").select("vec_id")
    )


def test_empty_input_and_invalid_threshold(table):
    assert find_near_duplicate_vectors(table([], SCHEMA)).rows.collect() == []
    with pytest.raises(ValueError, match="threshold"):
        find_near_duplicate_vectors(table([], SCHEMA), threshold=0)
