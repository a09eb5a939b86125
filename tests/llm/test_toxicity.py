"""The toxic terms in these tests, and their obfuscated spellings, are synthetic."""

import random

import pytest
from pyspark.sql import functions as F
from pytest import approx

from pointfold.llm.folding import normalize_words
from pointfold.llm.lexicon_learning import learn_lexicon
from pointfold.llm.toxicity import Lexicon, drop_toxic, score_toxicity
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    to_multiset,
    random_text,
    with_clashing_columns,
)

LEXICON = Lexicon(
    {"toad": 1.0, "slime*": 0.5, "slimeball": 2.0, "go away": 3.0},
    ["cane toad"],
    0.01,
    96,
)
LABELS_SCHEMA = "doc_id bigint, label int"


@pytest.mark.parametrize(
    "disguise",
    [
        "SLIMEBALL!!",
        "5l1m3b4ll",
        "$!ime8@11",
        "ѕlіmеbаll",
        "slímé​ball",
        "ｓｌｉｍｅ𝐛𝐚𝐥𝐥",
    ],
)
def test_normalizes_obfuscated_spellings(disguise):
    assert normalize_words(f"You, {disguise}.") == normalize_words("you slimeball")


def test_numbers_are_not_decoded_as_leetspeak():
    assert normalize_words("7040 and $455!") == ["7040", "and", "$455"]


def test_scores_match_hand_computed_values(table):
    expected_by_text = {
        "a T0AD is here": (1, 1 / 100),
        "toadstool on the road": (0, 0),
        "the cane toad, toad": (1, 1 / 100),
        "slimeball slimes; GO\n away": (3, 5.5 / 100),
        f"{random_text(0, 399_903)} toad": (1, 1 / 400_000),
        "": (0, 0),
        None: (0, 0),
    }
    scored_df = score_toxicity(table(enumerate(expected_by_text)), LEXICON)
    assert (
        scored_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("lexicon_matches")
        == 1
    )
    rows = sorted(scored_df.collect())
    assert [(row.n_matches, row.density) for row in rows] == list(
        expected_by_text.values()
    )
    assert [row.score for row in rows[:2]] == approx([0.5, 0])


def test_drop_toxic_keeps_non_toxic_rows_unchanged(table):
    rows = [
        (1, "toad toad"),
        (2, "a toad is here"),
        (3, "fine"),
        (3, "fine"),
        (None, None),
    ]
    docs_df = with_clashing_columns(table(rows)).withColumn("score", F.lit("own"))
    filtered_df = drop_toxic(docs_df, LEXICON)
    assert filtered_df.columns == docs_df.columns
    assert to_multiset(filtered_df.select("doc_id", "text", "score")) == to_multiset(
        (*row, "own") for row in rows[2:]
    )
    assert_clashing_columns_preserved(filtered_df)


def test_learned_lexicon_generalizes_to_held_out_documents(table):
    rng = random.Random(5)

    def make_document(doc_id):
        toxic_phrase = " ".join(
            rng.choices(["toad", "zorpan", "zorpel", "zorpus"], k=3)
        )
        return (
            doc_id,
            f"{random_text(doc_id, 50)} {toxic_phrase if doc_id % 5 == 0 else 'cane toad' * (doc_id % 50 == 1)} {random_text(-doc_id, 20)}",
        )

    duplicated_text = f"{random_text(0.5, 200)} unusual zorpan zorpel zorpan zorpel"
    train_docs = [make_document(doc_id) for doc_id in range(600)] + [
        (600 + 5 * i, f"{duplicated_text} {i}") for i in range(40)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in train_docs] + [
        (None, 1),
        (1, None),
        (0, 0),
    ]
    lexicon = learn_lexicon(
        table([*train_docs, (None, "toad"), (2, None)]), table(labels, LABELS_SCHEMA)
    )
    assert "cane toad" in lexicon.exceptions
    assert not any(term.startswith("unus") for term in lexicon.weights)

    held_out_docs = [make_document(doc_id) for doc_id in range(1000, 1300)] + [
        (2000, "you z0rpish Z0RPO"),
        (2001, "a cane toad"),
    ]
    non_toxic_ids = {
        row.doc_id for row in drop_toxic(table(held_out_docs), lexicon).collect()
    }
    assert non_toxic_ids == {doc_id for doc_id, _ in held_out_docs if doc_id % 5}


def test_empty_inputs_and_invalid_weights(table):
    lexicon = learn_lexicon(table([(1, "toad")]), table([], LABELS_SCHEMA))
    assert score_toxicity(table([(1, "toad")]), lexicon).first().score == 0
    assert drop_toxic(table([]), LEXICON).collect() == []
    with pytest.raises(ValueError, match="positive"):
        Lexicon({"toad": 0})
