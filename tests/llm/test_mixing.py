import math
from collections import Counter

import numpy as np
import pytest
from pytest import approx

from pointfold.llm.mixing import MixtureConfig, mix_sources, temperature_weights
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    to_multiset,
    with_clashing_columns,
)

TOKENS = np.array([900_000, 90_000, 10_000])
SCHEMA = "doc_id bigint, source string, text string"


def test_exponent_achieves_target_entropy():
    weights = temperature_weights(
        TOKENS, MixtureConfig(entropy=0.8, max_epochs=100).exponent(TOKENS)
    )
    assert -(weights @ np.log(weights)) == approx(0.8 * math.log(3))
    assert MixtureConfig(entropy=0.1).exponent(TOKENS) == 1
    assert MixtureConfig(entropy=1, max_epochs=100).exponent(TOKENS) == approx(
        0, abs=1e-6
    )


def test_max_epochs_overrides_target_entropy():
    weights = temperature_weights(
        TOKENS, MixtureConfig(entropy=1, max_epochs=4).exponent(TOKENS)
    )
    assert (weights * TOKENS.sum() / TOKENS).max() == approx(4)
    with pytest.raises(ValueError, match="epochs"):
        MixtureConfig(max_epochs=2, budget=2_000_001).exponent(TOKENS)


def test_sampling_meets_token_budgets_and_is_independent_of_partitioning(table):
    sources = ["web"] * 4000 + ["books"] * 500 + [None] * 100
    docs_df = table(
        [(doc_id, source, 1 + doc_id % 20) for doc_id, source in enumerate(sources)],
        "doc_id int, source string, n int",
    )
    config = MixtureConfig(entropy=0.9, max_epochs=6, budget=30_000, block_documents=16)
    rows = mix_sources(docs_df, config, tokens="n").collect()

    token_counts = np.array([42_000, 5250, 1050])
    weights = temperature_weights(token_counts, config.exponent(token_counts))
    for source, token_count, weight in zip(
        ("web", "books", None), token_counts, weights, strict=True
    ):
        source_rows, budget = [
            row for row in rows if row.source == source
        ], weight * 30_000
        assert source_rows[0].weight == approx(weight)
        assert abs(sum(row.n_tokens for row in source_rows) - budget) <= 10
        assert (
            abs(
                sum(row.n_tokens for row in source_rows if row.position < 0.3)
                - 0.3 * budget
            )
            <= 20
        )
        assert set(Counter(row.doc_id for row in source_rows).values()) <= {
            budget // token_count,
            budget // token_count + 1,
        }
    sorted_rows = sorted(
        (row for row in rows if row.source is None), key=lambda row: row.position
    )
    first_epoch, second_epoch = (
        [row.doc_id for row in sorted_rows if row.epoch == epoch] for epoch in (0, 1)
    )
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(
        second_epoch
    ) == list(range(4500, 4600))
    assert to_multiset(
        mix_sources(docs_df.repartition(7), config, tokens="n")
    ) == to_multiset(rows)


def test_weights_match_reference_when_sources_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr("pointfold.operators.layout.MAX_BROADCAST_BYTES", 0)
    docs_df = spark.range(330_000).selectExpr(
        "id AS doc_id", "least(id, 220000) AS source", "9000 + id % 7919 AS n"
    )
    doc_ids = np.arange(330_000)
    config = MixtureConfig(entropy=0.9)
    token_counts = np.bincount(np.minimum(doc_ids, 220_000), 9000 + doc_ids % 7919)
    expected_weights = temperature_weights(token_counts, config.exponent(token_counts))

    source_totals = (
        mix_sources(docs_df, config, tokens="n")
        .groupBy("source", "weight")
        .sum("n_tokens")
        .toArrow()
    )
    sources, weights, sampled_tokens = (
        column.to_numpy() for column in source_totals.sort_by("source")
    )
    assert sources.tolist() == list(range(220_001))
    np.testing.assert_allclose(weights, expected_weights, rtol=1e-6)
    assert (
        np.abs(sampled_tokens - weights * token_counts.sum()).max() <= (9000 + 7919) / 2
    )


def test_max_epochs_is_exact_for_similarly_sized_sources(table):
    token_counts = [1_000_000, 1_000_020, 1_000_040, 10**9]
    docs_df = table(
        [(doc_id, str(doc_id), count) for doc_id, count in enumerate(token_counts)],
        "doc_id int, source string, n int",
    )
    weight = (
        mix_sources(docs_df, MixtureConfig(entropy=1, max_epochs=4), tokens="n")
        .filter("doc_id = 0")
        .first()
        .weight
    )
    assert weight * sum(token_counts) / token_counts[0] == approx(4, rel=1e-9)


def test_edge_case_rows(table):
    rows = [
        (1, "a", "one two"),
        (1, "a", "one two"),
        (None, "a", "three"),
        (2, None, "word " * 100_000),
    ]
    docs_df = with_clashing_columns(
        table([*rows, (3, "a", None), (4, "blank", ""), (5, "blank", " \n")], SCHEMA)
    )
    sampled_df = mix_sources(
        docs_df.withColumn("epoch", docs_df.text), MixtureConfig(entropy=0)
    )
    assert to_multiset(
        sampled_df.select("doc_id", "source", "text", "epoch")
    ) == to_multiset((*row, 0) for row in rows)
    assert_clashing_columns_preserved(sampled_df)


def test_empty_input_and_invalid_config(table):
    assert mix_sources(table([], SCHEMA)).collect() == []
    for options in (
        {"entropy": 1.5},
        {"max_epochs": 0},
        {"budget": -1},
        {"block_documents": 0},
    ):
        with pytest.raises(ValueError):
            MixtureConfig(**options)
