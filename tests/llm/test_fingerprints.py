import hashlib
import re

from pyspark.sql import functions as F
from pytest import approx

from pointfold.llm.fingerprints import (
    tree_similarity,
    locate_edits,
    merkle_tree,
    with_fingerprints,
)
from tests.llm.corpus import to_multiset, random_text, with_clashing_columns

PARAGRAPHS = [random_text(seed, 3 + seed % 9) + " é🙂" for seed in range(60)]


def merkle_root(text):
    def hash_node(node_type, content, length):
        return hashlib.sha256(f"{node_type} {content}".encode()).hexdigest()[:32] + str(
            length
        )

    def hash_parent(node_type, children, line_breaks=0):
        return hash_node(
            node_type,
            " ".join(children),
            line_breaks + sum(int(child[32:]) for child in children),
        )

    lines = (text or "").split("\n")
    section_hashes = []
    paragraph_hashes = []
    for line_number, line in enumerate(lines, 1):
        sentences = filter(None, re.split(r"(?<=\. )", line))
        paragraph_hashes.append(
            hash_parent(
                "paragraph",
                [
                    hash_node("sentence", sentence, len(sentence))
                    for sentence in sentences
                ],
                1,
            )
        )
        if paragraph_hashes[-1][0] in "0123" or not line or line_number == len(lines):
            section_hashes.append(hash_parent("section", paragraph_hashes))
            paragraph_hashes = []
    return hash_parent("document", section_hashes)


def test_merkle_roots_match_reference_and_distinguish_texts(table):
    long_text = "\n".join(map(str, range(50_000)))
    texts = [
        None,
        "",
        "\n",
        "\n\n",
        "a",
        "a",
        "a\n",
        "a\nb",
        "b\na",
        "a. b",
        "\n".join(PARAGRAPHS),
        long_text,
    ]
    docs_df = with_clashing_columns(table((None, text) for text in texts)).withColumn(
        "tree", F.lit(1)
    )
    roots = to_multiset(with_fingerprints(docs_df).select("text", "fingerprint"))
    assert roots == to_multiset((text, merkle_root(text)) for text in texts)
    assert len({root for _, root in roots}) == len(texts) - 2


def test_inserting_paragraph_changes_at_most_one_section(table):
    versions = [
        "\n".join(PARAGRAPHS),
        "\n".join([*PARAGRAPHS[:5], "inserted", *PARAGRAPHS[5:]]),
    ]
    trees = sorted(
        with_fingerprints(table(enumerate(versions)))
        .select("doc_id", "tree.children.label")
        .collect()
    )
    before, after = (set(row.label) for row in trees)
    assert len(before) > 8 and len(before - after) <= 1


def test_similarity_weights_sentences_by_length(table):
    pairs = [
        ("abc\nde", "abc\nde"),
        ("abc\nde", "abc\nxyzw"),
        ("abc", "abd"),
        (None, ""),
        ("a\nb", "b\na\na"),
    ]
    pairs += [("One. Two.", "One. Three."), ("", "\n")]
    similarity_df = table(pairs, "a string, b string").select(
        tree_similarity(merkle_tree("a"), merkle_tree("b"))
    )
    assert [row[0] for row in similarity_df.collect()] == approx(
        [1, 3 / 9, 0, 1, 1, 5 / 15, 0]
    )


def test_locates_edits_at_sentence_level(table):
    old_df, new_df = (
        with_fingerprints(table([(1, f"Title\nOne. {word}!? Three.")]))
        for word in ("Two", "Deux")
    )
    assert to_multiset(locate_edits(old_df, new_df, "sentence")) == to_multiset(
        [(1, "removed", 11, 6), (1, "added", 11, 7)]
    )


def test_locates_edits_from_changed_subtrees(table):
    old_text = "\n".join(PARAGRAPHS)
    new_text = "\n".join(
        [*PARAGRAPHS[:20], "reworded", *PARAGRAPHS[21:45], "added", *PARAGRAPHS[45:]]
    )
    old_rows = [
        (1, old_text),
        (1, old_text),
        (2, old_text),
        (3, "gone"),
        (4, "moved\nround"),
        (None, "no key"),
        (6, None),
    ]
    new_rows = [
        (1, new_text),
        (2, old_text),
        (4, "round\nmoved"),
        (5, "new\ndocument"),
        (6, ""),
    ]
    edits_df = locate_edits(
        with_fingerprints(table(old_rows)), with_fingerprints(table(new_rows))
    )
    expected = [
        (1, "removed", old_text.index(PARAGRAPHS[20]), len(PARAGRAPHS[20])),
        (3, "removed", 0, 4),
    ]
    expected += [
        (1, "added", new_text.index("\nreworded") + 1, 8),
        (1, "added", new_text.index("\nadded") + 1, 5),
    ]
    assert to_multiset(edits_df) == to_multiset(
        [*expected, (5, "added", 0, 3), (5, "added", 4, 8)]
    )


def test_empty_inputs(table):
    assert (
        locate_edits(
            with_fingerprints(table([])), with_fingerprints(table([]))
        ).collect()
        == []
    )
