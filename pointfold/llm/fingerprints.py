"""Merkle tree fingerprints for documents: equal roots mean equal texts, and differing subtrees locate edits.

The hierarchy is document, section, paragraph (one line), sentence. Sentence leaves allow edits to be
located even in a text without line breaks. Sections use content-defined chunking: they end at a blank line
or at a paragraph whose hash is below a threshold (one in four), so inserting a paragraph affects only its
own section. A node's label is 32 hex digits of SHA-256 followed by the number of code points it covers,
including a line break after each paragraph.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointfold.llm.expressions import let, split_lines, running_totals, total
from pointfold.operators.layout import index_array
from pointfold.workspace import materialize

LEVELS = ("section", "paragraph", "sentence")

_HASH_HEX_DIGITS = 32
_SECTION_BOUNDARY_THRESHOLD = "4"
_SENTENCE_PATTERN = "[^.!?。]+[.!?。]* *|[.!?。]+ *"


def merkle_tree(text: Column | str) -> Column:
    """Build the Merkle tree for a text of any length.

    Nodes are ``struct<label, children>``; sentence leaves have only a label. Null is treated as an empty
    text, which yields a single paragraph with no sentences.
    """

    def build_paragraph(line: Column) -> Column:
        sentences = F.regexp_extract_all(line, F.lit(_SENTENCE_PATTERN), 0)
        leaves = F.transform(
            sentences,
            lambda s: F.struct(_build_label("sentence", s, F.length(s)).alias("label")),
        )
        return _build_parent_node("paragraph", leaves, line_breaks=1)

    return _build_parent_node(
        "document",
        let(F.transform(split_lines(text), build_paragraph), _build_sections),
    )


def with_fingerprints(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``tree`` and ``fingerprint`` (the root label) columns, replacing existing columns with those names.

    Rows are processed independently, so duplicates are preserved and no shuffle is needed.
    """
    return docs.withColumn("tree", merkle_tree(text)).withColumn(
        "fingerprint", F.col("tree.label")
    )


def tree_similarity(tree: Column, other: Column) -> Column:
    """Return the length-weighted Jaccard similarity (0 to 1) of two trees' sentence sets.

    Equal roots short-circuit to 1. Duplicate sentences and sentence order are ignored. Different texts
    with no sentences score 0.
    """

    def weighted_jaccard(pair: Column) -> Column:
        union_length = _total_length(F.array_union(pair[0], pair[1]))
        return _total_length(F.array_intersect(pair[0], pair[1])) / F.greatest(
            union_length, F.lit(1)
        )

    def leaf_labels(root: Column) -> Column:
        return F.flatten(F.flatten(root["children"]["children"])["children"])["label"]

    return F.when(tree["label"] == other["label"], 1.0).otherwise(
        let(F.array(leaf_labels(tree), leaf_labels(other)), weighted_jaccard)
    )


def locate_edits(
    before: DataFrame, after: DataFrame, level: str = "paragraph", key: str = "doc_id"
) -> DataFrame:
    """Diff two fingerprinted versions of a corpus at one of ``LEVELS``, without reading the texts.

    Returns one ``(key, change, start, length)`` row per ``removed`` or ``added`` node. Offsets are zero-based,
    in code points, and refer to the version containing the node. Only documents with a changed root are
    traversed, and within them only subtrees with a changed label. Moved or duplicated nodes are not edits.

    A document missing from one version is reported as entirely removed or added. Duplicate rows count once,
    different texts with the same key are pooled for comparison, and rows with a null key are excluded.
    """
    old_roots, new_roots = (
        df.select(
            F.col(key).alias("doc"),
            F.lit(change).alias("change"),
            F.lit(0).alias("start"),
            "tree.*",
        )
        for change, df in (("removed", before), ("added", after))
    )
    nodes = _find_unmatched_nodes(
        old_roots.union(new_roots).filter(F.col("doc").isNotNull())
    )
    for _ in range(LEVELS.index(level) + 1):
        nodes = _find_unmatched_nodes(_explode_children(materialize(nodes)))
    length = _label_length(F.col("label")) - int(level != "sentence")
    return nodes.select(
        F.col("doc").alias(key), "change", "start", length.alias("length")
    ).distinct()


def _build_label(node_type: str, content: Column, length: Column) -> Column:
    content_hash = F.sha2(F.concat(F.lit(f"{node_type} "), content), 256)
    return F.concat(
        F.substring(content_hash, 1, _HASH_HEX_DIGITS), length.cast("string")
    )


def _label_length(label: Column) -> Column:
    return F.substr(label, F.lit(_HASH_HEX_DIGITS + 1)).cast("bigint")


def _total_length(labels: Column) -> Column:
    return total(F.transform(labels, _label_length))


def _build_parent_node(
    node_type: str, children: Column, line_breaks: int = 0
) -> Column:
    def build_node(nodes: Column) -> Column:
        label = _build_label(
            node_type,
            F.array_join(nodes["label"], " "),
            _total_length(nodes["label"]) + line_breaks,
        )
        return F.struct(label.alias("label"), nodes.alias("children"))

    return let(children, build_node)


def _build_sections(paragraphs: Column) -> Column:
    def is_section_end(i: Column) -> Column:
        label = paragraphs[i]["label"]
        return (
            (label < _SECTION_BOUNDARY_THRESHOLD)
            | (_label_length(label) == 1)
            | (i == F.size(paragraphs) - 1)
        )

    def split_sections(end_indices: Column) -> Column:
        def build_section(end: Column, section_index: Column) -> Column:
            previous_end = F.coalesce(F.get(end_indices, section_index - 1), F.lit(-1))
            return _build_parent_node(
                "section", F.slice(paragraphs, previous_end + 2, end - previous_end)
            )

        return F.transform(end_indices, build_section)

    return let(
        F.filter(index_array(F.size(paragraphs)), is_section_end), split_sections
    )


def _find_unmatched_nodes(nodes: DataFrame) -> DataFrame:
    """Return nodes whose label does not appear in the other version of the same document."""
    opposite_change = (
        F.when(F.col("change") == "added", "removed").otherwise("added").alias("change")
    )
    return nodes.join(
        nodes.select("doc", "label", opposite_change),
        ["doc", "label", "change"],
        "left_anti",
    )


def _explode_children(nodes: DataFrame) -> DataFrame:
    ends = running_totals(F.transform("children.label", _label_length)).alias("end")
    exploded = nodes.select(
        "doc",
        "change",
        "start",
        F.inline(F.arrays_zip(F.col("children").alias("child"), ends)),
    )
    start = F.col("start") + F.col("end") - _label_length(F.col("child.label"))
    return exploded.select("doc", "change", start.alias("start"), "child.*")
