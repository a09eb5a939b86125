import random
from fractions import Fraction
from itertools import combinations

import pytest

from pointfold.llm import jobs, jobs_sql, set_join
from pointfold.llm.ngram_join import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_similar_pairs,
)
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    to_multiset,
    query_documents,
    random_text,
    connected_components,
    with_clashing_columns,
)


def shingles_of(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, min(len(words), 1)))
    }


def brute_force(texts, width, threshold):
    sets = [shingles_of(text, width) for text in texts]
    min_jaccard = Fraction(str(threshold))
    pairs = combinations(enumerate(sets), 2)
    links = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a & b and len(a & b) >= min_jaccard * len(a | b)
    ]
    return to_multiset(
        zip(
            range(len(texts)),
            map(len, sets),
            connected_components(len(texts), links),
            strict=True,
        )
    )


def make_near_duplicate_texts():
    """Generate texts of varying length with small successive edits, so many pairs fall near the threshold."""
    rng = random.Random(7)
    texts = []
    shared_passage = random_text(-1, 30)
    for seed, size in enumerate(
        [1, 2, 4, 6, 8, 10, 13, 17, 24, 30, 40, 55, 70, 100, 150, 300] * 2
    ):
        variants = [
            (
                random_text(seed, size, 40) + f" {shared_passage}" * (seed % 3 == 0)
            ).split()
        ]
        for _ in range(14):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(0, 1 + size // 35)):
                position = rng.choice([0, len(words), rng.randint(0, len(words))])
                words[position : position + rng.randint(0, 1)] = [
                    random_text(rng.random(), 1, 40)
                ]
            variants.append(words)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return texts


def test_job_matches_reference_sql(spark, sample_dir):
    expected = query_documents(jobs_sql.SIMILAR_DOCUMENTS, sample_dir)
    assert to_multiset(jobs.similar_documents(spark, sample_dir)) == expected
    assert any(doc_id != component_id for doc_id, _, component_id in expected)


@pytest.mark.parametrize(
    ("width", "threshold", "boundary"),
    [(4, 0.85, None), (5, 0.8, 0), (3, 0.8, 1000), (1, 0.6, 12)],
)
def test_groups_match_brute_force_for_any_size_boundary(
    table, width, threshold, boundary
):
    texts = make_near_duplicate_texts()
    groups_df = near_duplicate_groups(
        table(enumerate(texts)), width, threshold, boundary
    )
    assert to_multiset(groups_df) == brute_force(texts, width, threshold)


def test_returns_each_similar_pair_of_distinct_sets_once(table):
    texts = make_near_duplicate_texts()
    sets = [shingles_of(text, 3) for text in texts]
    canonical_ids = list(map(sets.index, sets))
    pairs = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sorted(set(canonical_ids)), 2)
    ]
    result = find_similar_pairs(table(enumerate([*texts, None, ""])), width=3)
    assert to_multiset(result.pairs) == to_multiset(
        pair for pair in pairs if pair[2] >= 0.8
    )
    assert to_multiset(result.members) == to_multiset(enumerate(canonical_ids))


def test_edge_case_rows_and_pairs_at_threshold(table):
    words = random_text(1, 20).split()
    long_text = random_text(2, 150_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "Two  words"),
        (5, "two\x0bWORDS\r\n"),
        (6, "two\xa0words"),
    ]
    rows += [
        (7, " ".join(words)),
        (8, " ".join(words[:17])),
        (9, " ".join(words[4:])),
        (10, "É"),
        (11, "é"),
    ]
    rows += [
        (None, "two words"),
        (None, "alone"),
        (12, "two words"),
        (12, "two words"),
        (12, "other"),
    ]
    rows += [(13, long_text), (14, f"{long_text} more")]
    expected = [
        (1, 0, 1),
        (2, 0, 2),
        (3, 0, 3),
        (4, 2, 4),
        (5, 2, 4),
        (6, 1, 6),
        (7, 20, 7),
        (8, 17, 7),
    ]
    expected += [
        (9, 16, 9),
        (10, 1, 10),
        (11, 1, 11),
        (None, 2, 4),
        (None, 1, None),
        (12, 2, 4),
        (12, 2, 4),
    ]
    expected += [(12, 1, 12), (13, 3000, 13), (14, 3001, 13)]
    assert to_multiset(
        near_duplicate_groups(with_clashing_columns(table(rows)), 1, 0.85)
    ) == to_multiset(expected)


@pytest.fixture
def compared(monkeypatch):
    """Record the number of distinct candidate pairs in each set-intersection verification."""
    counts, verify = [], set_join._verified

    def verify_spy(candidates_df, *args):
        counts.append(candidates_df.distinct().count())
        return verify(candidates_df, *args)

    monkeypatch.setattr(set_join, "_verified", verify_spy)
    return counts


def test_large_group_just_below_threshold_avoids_all_pairs_comparison(table, compared):
    rng, texts = random.Random(1), []
    for doc_id in range(500):
        edit_positions = rng.sample(range(300), 4)
        texts.append(
            " ".join(
                f"{doc_id}-{i}" if i in edit_positions else word
                for i, word in enumerate(random_text(0, 300).split())
            )
        )
    assert to_multiset(
        near_duplicate_groups(table(enumerate(texts)), 4, 0.85)
    ) == brute_force(texts, 4, 0.85)
    assert sum(compared) < 500**2 / 2 / 10


def test_large_near_duplicate_group_avoids_all_pairs_comparison(table, compared):
    rows = [
        (doc_id, f"{random_text(doc_id % 2, 100)} page {doc_id}")
        for doc_id in range(1500)
    ] + [(None, random_text(0, 100)), (-1, "")]
    deduped_df = drop_near_duplicates(with_clashing_columns(table(rows)))
    assert {row.doc_id for row in deduped_df.collect()} == {0, 1, None, -1}
    assert sum(compared) < 3 * len(rows)
    assert_clashing_columns_preserved(deduped_df)


def test_size_boundary_increases_with_posting_list_length(table):
    def find_boundary(list_length):
        rows = [
            (size, size // 5 + 1, (size // 5 + 1) * list_length)
            for size in range(1, 400)
        ]
        ranked_df = table(rows, "size bigint, prefix int, list_entries bigint")
        return set_join.find_optimal_boundary(
            ranked_df, set_join.JaccardBounds(Fraction(4, 5))
        )

    assert find_boundary(2) < 10 < find_boundary(500) < find_boundary(5000)


def test_empty_input_and_invalid_parameters(table):
    assert drop_near_duplicates(table([])).collect() == []
    for options in ({"threshold": 0.5}, {"threshold": 1.1}, {"width": 0}):
        with pytest.raises(ValueError, match="must be"):
            near_duplicate_groups(table([]), **options)


def test_groups_near_duplicates_without_enumerating_subsets(table, monkeypatch):
    counts = []
    subset_entries = set_join._subset_entries

    def subset_entries_spy(*args):
        entries_df = subset_entries(*args)
        counts.append(entries_df.count())
        return entries_df

    monkeypatch.setattr(set_join, "_subset_entries", subset_entries_spy)
    rows = [(doc_id, f"{random_text(0, 100)} page {doc_id}") for doc_id in range(1000)]
    assert [
        row.component_id for row in near_duplicate_groups(table(rows)).collect()
    ] == [0] * len(rows)
    assert sum(counts) == 0
