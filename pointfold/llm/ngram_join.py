"""Exact similarity join and grouping of documents by word shingles. The filters have no false negatives.

Identical sets are deduplicated first. A cheap prefix filter then prunes most of the others, and only the
remaining candidates are fully shingled and passed to ``set_join``.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointfold.llm.batches import map_slices, offsets_from_lengths, sanitize_text
from pointfold.llm.classes import with_component_id
from pointfold.llm.expressions import pack_columns
from pointfold.llm.set_join import JaccardBounds, find_all_links, find_spanning_links
from pointfold.llm.shingles import shingle_sets
from pointfold.operators.layout import salted_join
from pointfold.workspace import drop_materialized, materialize

# Prefixes are extended by _MARGIN shingles, plus one per _SHINGLES_PER_MARGIN shingles in the set. The
# margin prevents a single shared line or passage from making a document a candidate.
_MARGIN, _SHINGLES_PER_MARGIN = 8, 32


class SimilarPairs(NamedTuple):
    """``pairs`` (a, b, similarity) of representatives, a < b, and ``members`` (key, representative)."""

    pairs: DataFrame
    members: DataFrame


def near_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    boundary: int | None = None,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``(key, n_shingles, component_id)`` per row, labelling connected components by their smallest key.

    Each document is represented by its set of ``width``-word shingles (see ``shingle_sets``). Two documents
    are linked if their Jaccard similarity is at least ``threshold`` (inclusive). ``boundary`` overrides the
    size boundary that ``set_join`` chooses by cost.

    Null, empty and blank texts have no shingles and match nothing. Rows sharing a key are each compared by
    their own text. Rows with a null key are linked normally, but ``component_id`` is null only if the
    component has no non-null key. Other columns are ignored.
    """
    jaccard = JaccardBounds(Fraction(threshold).limit_denominator(10**6))
    rows, unique_sets, candidate_sets = _deduplicate_shingle_sets(
        docs, width, jaccard, key, text
    )
    links = find_spanning_links(candidate_sets, jaccard, boundary)
    drop_materialized(candidate_sets)
    components = with_component_id(unique_sets, links).select(
        "fingerprint", "copies", "component_id"
    )
    return salted_join(rows, components, ["fingerprint"], count="copies").select(
        F.col("doc").alias(key),
        F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id"))
        .otherwise(F.col("doc"))
        .alias("component_id"),
    )


def find_similar_pairs(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    key: str = "doc_id",
    text: str = "text",
) -> SimilarPairs:
    """Find all similar pairs. Documents with identical shingle sets are represented by their smallest key.

    Edge cases are handled as in ``near_duplicate_groups``; rows without shingles have no representative.
    The pair count is quadratic in the number of near-duplicates, so use the groups for deduplication.
    """
    jaccard = JaccardBounds(Fraction(threshold).limit_denominator(10**6))
    rows, unique_sets, candidate_sets = _deduplicate_shingle_sets(
        docs, width, jaccard, key, text
    )
    links = materialize(find_all_links(candidate_sets, jaccard))
    drop_materialized(candidate_sets)
    for side in ("a", "b"):
        links = salted_join(
            links,
            unique_sets.select("node", "first_id").toDF(side, f"{side}_id"),
            [side],
        )
    pairs = links.select(
        F.least("a_id", "b_id").alias("a"),
        F.greatest("a_id", "b_id").alias("b"),
        "similarity",
    )
    members = salted_join(
        rows.filter("size > 0"),
        unique_sets.drop("size"),
        ["fingerprint"],
        count="copies",
    )
    return SimilarPairs(
        pairs, members.select("doc", "first_id").toDF(key, "representative")
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the document with the smallest key in each ``near_duplicate_groups`` group, with all its columns.

    Rows with a null key are retained, as are exact duplicates of a retained row.
    """
    groups = near_duplicate_groups(docs, width, threshold, key=key, text=text).toDF(
        "doc", "size", "first"
    )
    duplicates = (
        groups.groupBy("doc")
        .agg(F.every(F.col("doc") != F.col("first")).alias("goes"))
        .filter("goes")
    )
    # Salt null keys with a hash of the text to avoid skewing the join.
    salt = F.when(F.col(key).isNull(), F.xxhash64(text)).otherwise(F.xxhash64(key))
    keys_to_drop = materialize(
        duplicates.select("doc", F.xxhash64("doc").alias("spread"))
    )
    return (
        pack_columns(docs, doc=F.col(key), spread=salt)
        .join(keys_to_drop, ["doc", "spread"], "left_anti")
        .select("row.*")
    )


def _deduplicate_shingle_sets(
    docs: DataFrame, width: int, jaccard: JaccardBounds, key: str, text: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's fingerprint, one record per distinct fingerprint, and the candidate shingle sets."""
    if width < 1:
        raise ValueError(f"width must be at least 1, not {width}")
    texts = docs.select(
        F.col(key).alias("doc"),
        F.xxhash64(text).alias("version"),
        F.col(text).alias("text"),
    )
    profiles = materialize(_profile_shingle_sets(texts, width, jaccard.threshold))
    merged = materialize(_merge_duplicate_sets(profiles))
    rows = materialize(profiles.select("doc", "size", "fingerprint"))
    unique_sets = materialize(_flag_candidates(merged, jaccard))
    drop_materialized(profiles, merged)
    return (
        rows,
        unique_sets,
        materialize(
            _candidate_shingle_sets(texts, unique_sets.filter("is_suspect"), width)
        ),
    )


def _to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        offsets_from_lengths(list(map(len, arrays))), np.concatenate(arrays)
    )


def _profile_shingle_sets(
    texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Compute each shingle set's size, fingerprint and prefix (``head``).

    The prefix contains the set's smallest hashes, more of them than a matching set can be missing.
    """
    numerator, denominator = threshold.as_integer_ratio()

    def get_prefix(shingles: np.ndarray) -> np.ndarray:
        size = len(shingles)
        return shingles[
            : size * (denominator - numerator) // denominator
            + size // _SHINGLES_PER_MARGIN
            + _MARGIN
        ]

    def profile_batch(batch: pa.Array) -> list[pa.Array]:
        sets = list(shingle_sets(batch, width))
        fingerprints = pa.array(
            [xxhash.xxh3_128_digest(shingles) for shingles in sets], pa.binary()
        )
        return [
            pa.array(map(len, sets), pa.int64()),
            fingerprints,
            _to_list_array(list(map(get_prefix, sets))),
        ]

    schema = "size bigint, fingerprint binary, head array<bigint>"
    return map_slices(
        texts, sanitize_text("text"), profile_batch, schema, ["doc", "version"]
    )


def _merge_duplicate_sets(profiles: DataFrame) -> DataFrame:
    merged = profiles.groupBy("fingerprint", "size").agg(
        F.min("doc").alias("first_id"),
        F.count("*").alias("copies"),
        F.first(_origin()).alias("origin"),
        F.first("head").alias("head"),
    )
    return merged.withColumn("node", F.monotonically_increasing_id())


def _origin() -> Column:
    return F.struct("doc", "version")


def _flag_candidates(unique_sets: DataFrame, jaccard: JaccardBounds) -> DataFrame:
    """Flag the sets that pass the prefix filter and drop the ``head`` column.

    If each of two prefixes is k longer than the number of shingles the other set can be missing, both contain
    the k smallest shared shingles. A set with fewer than k shingles in other prefixes therefore has no match.
    """
    by_shingle = unique_sets.select("node", F.explode("head").alias("shingle")).groupBy(
        "shingle"
    )
    singletons = by_shingle.agg(
        F.count("*").alias("heads"), F.max("node").alias("node")
    ).filter("heads = 1")
    counts = unique_sets.withColumn("head", F.size("head")).join(
        singletons.groupBy("node").count(), "node", "left"
    )
    min_overlap = jaccard.least_overlap(F.col("size"))
    min_shared = F.least(
        F.floor(min_overlap / _SHINGLES_PER_MARGIN) + _MARGIN, min_overlap
    )
    n_shared = F.col("head") - F.zeroifnull("count")
    return counts.withColumn(
        "is_suspect", n_shared >= F.greatest(min_shared, F.lit(1))
    ).drop("head", "count")


def _candidate_shingle_sets(
    texts: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    lookup = candidates.select("origin", "node", "size")
    candidate_texts = (
        texts.select(_origin().alias("origin"), "text")
        .join(lookup, "origin")
        .dropDuplicates(["origin"])
    )

    def shingle_batch(batch: pa.Array) -> list[pa.Array]:
        return [_to_list_array(list(shingle_sets(batch, width)))]

    return map_slices(
        candidate_texts,
        sanitize_text("text"),
        shingle_batch,
        "elements array<bigint>",
        ["node", "size"],
    )
