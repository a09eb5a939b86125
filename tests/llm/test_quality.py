import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from pointfold.llm import quality
from tests.llm.corpus import to_multiset, random_text, with_clashing_columns

EXAMPLES_SCHEMA = "statistics array<double>, label int"
LABELS_SCHEMA = "doc_id bigint, label int"


def test_text_statistics_match_hand_computed_values(table):
    rows = (
        table([(1, "No no no 42!\nÉnde."), (2, None)])
        .select(quality.text_statistics("text"))
        .collect()
    )
    ratios = [4 / 5, 1 / 5, 4 / 5, 2 / 18, 2 / 18, 1 / 18, 1 / 18]
    assert rows[0][0] == approx(
        [*map(math.log1p, (5, 18 / 5, 5 / 2)), *map(math.sqrt, ratios)]
    )
    assert rows[1][0] == [0] * len(quality.STATISTICS)


def test_aggregated_normal_equations_match_ridge_solution(table):
    rng = np.random.default_rng(0)
    values = rng.normal(size=(300, 10))
    labels = rng.integers(0, 2, 300)
    model = quality._random_features(np.zeros(10), np.full(10, 3.0), 24, seed=1)
    train_df = table(
        zip(values.tolist(), labels.tolist(), strict=True),
        "statistics array<double>, label double",
    )
    features = np.cos(values @ model.frequencies.T + model.phases)
    expected = np.linalg.solve(
        features.T @ features + 2 * np.eye(24), features.T @ labels
    )
    assert quality._fit_ridge_weights(train_df.repartition(5), model, 2.0) == approx(
        expected
    )


def test_isotonic_pools_violators_by_weight():
    assert quality.isotonic_regression(
        np.array([0, 3, 0, 1, 2]), np.array([1, 3, 1, 4, 2])
    ) == approx([0, 0.5, 0.5, 0.5, 1])


def test_learns_circular_decision_boundary_with_calibrated_probabilities(table):
    rng = np.random.default_rng(1)
    values = np.pad(rng.normal(size=(8000, 2)), ((0, 0), (0, 8)))
    true_probs = np.where(np.linalg.norm(values, axis=1) < 1.2, 0.9, 0.2)
    rows = list(
        zip(
            values.tolist(),
            (rng.random(8000) < true_probs).astype(int).tolist(),
            strict=True,
        )
    )
    model = quality.fit_quality(
        table([*rows[:6000], (None, 1), ([9.0] * 10, None)], EXAMPLES_SCHEMA),
        bandwidth=1.5,
    )
    scores = (
        table(rows[6000:], EXAMPLES_SCHEMA)
        .select(model.probability(F.col("statistics")))
        .collect()
    )
    assert np.abs(np.ravel(scores) - true_probs[6000:]).mean() < 0.06


def test_scores_all_edge_case_rows(table):
    # Simulate low-quality documents by uppercasing every third text.
    docs = [
        (
            doc_id,
            (
                random_text(doc_id, 40 + doc_id)
                if doc_id % 3
                else random_text(doc_id, 40).upper() + "!!"
            ),
        )
        for doc_id in range(90)
    ]
    edge_cases = [
        (100, None),
        (101, ""),
        (None, docs[1][1]),
        docs[1],
        (102, random_text(0, 200_000)),
    ]
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(60)] + [
        (None, 1),
        (0, 1),
        (1, None),
    ]
    scored_rows = quality.fit_and_score_corpus(
        with_clashing_columns(table(docs + edge_cases)), table(labels, LABELS_SCHEMA)
    ).collect()
    scores = dict(scored_rows)
    assert len(scored_rows) == 95 and all(0 <= row.score <= 1 for row in scored_rows)
    assert (scores[100], scores[None]) == (scores[101], scores[1])
    assert [scores[doc_id] > 0.5 for doc_id in range(60, 90)] == [
        doc_id % 3 > 0 for doc_id in range(60, 90)
    ]


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([1], 1.0), ([0, 0], 0.0)])
def test_insufficient_labels_produce_constant_score(table, labels, score):
    model = quality.fit_quality(
        table([([1.0] * 10, label) for label in labels], EXAMPLES_SCHEMA)
    )
    docs_df = table([(1, "some text")]).withColumn("score", F.lit("earlier"))
    assert to_multiset(quality.score_quality(docs_df, model)) == to_multiset(
        [(1, "some text", score)]
    )


def test_empty_inputs(table):
    assert (
        quality.fit_and_score_corpus(table([]), table([], LABELS_SCHEMA)).collect()
        == []
    )
