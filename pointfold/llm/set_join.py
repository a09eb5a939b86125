"""An exact, size-aware Jaccard self-join of distinct sets.

Elements are sorted by ascending frequency, so two sets can only reach the threshold if their prefixes
overlap (prefix filtering). *Small* sets enumerate the 2-subsets of their leading elements and join on those,
which avoids long posting lists. *Large* sets would have too many subsets, so they join through an inverted
index of single elements. The size boundary between the two minimizes an estimated cost (Deng, Tao and Li,
"Overlap set similarity joins with theoretical guarantees", 2018).

Finding connected components does not require all pairs in a posting list. Its members are first compared
with a pivot, the most representative member, which connects near-duplicates with one link each. Only members
still in different components are then paired. Near-duplicates share subsets as well as elements, so they are
connected before any subsets are enumerated, and the cost estimate counts only the remaining scans.
"""

import logging
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointfold.llm.expressions import total
from pointfold.operators.components import connected_components
from pointfold.operators.layout import index_array, salted_join
from pointfold.workspace import drop_materialized, materialize

_log = logging.getLogger(__name__)

# The cost of scanning one posting, relative to shuffling one row.
_SCAN_COST = 0.02
# Larger sets have too many subsets to be worth considering in the cost estimate.
_MAX_BOUNDARY = 256
_TILE_ROWS = 512
_BITMAP_WORDS = tuple(f"word{i}" for i in range(8))


@dataclass(frozen=True)
class JaccardBounds:
    """Size and overlap bounds for a Jaccard threshold. Integer arithmetic keeps them exact at the threshold."""

    threshold: Fraction

    def __post_init__(self):
        if not Fraction(1, 2) < self.threshold <= 1:
            raise ValueError(
                f"the threshold must be above 0.5 and at most 1, not {float(self.threshold)}"
            )

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum overlap required for a match, which is also the minimum size of a matching set."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return _floor_divide(size * numerator + (denominator - 1), denominator)

    def reach(self, size: Column, overlap: Column) -> Column:
        """Return the maximum size of a matching set, given its ``overlap`` with a set of this ``size``."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            _floor_divide(overlap.cast("bigint") * (numerator + denominator), numerator)
            - size
        )


def find_spanning_links(
    sets: DataFrame, jaccard: JaccardBounds, boundary: int | None = None
) -> DataFrame:
    """Return links ``(a, b)`` with the same connected components as all pairs that reach the threshold.

    ``sets`` is a materialized table (node, size, elements) of distinct sets. ``boundary`` is the maximum size
    of a small set; it affects performance but never the resulting components.
    """
    ranked = _sort_by_frequency(sets, jaccard)
    element_postings = _candidate_postings(_build_prefix_postings(ranked, jaccard, 0))
    components = connected_components(
        _links_to_pivots(element_postings, ranked, jaccard)
    )
    postings = _multi_component_postings(
        _with_components(element_postings, components), ranked
    )

    scan_count = F.sum(
        F.when(_is_outside_main_component(), F.col("length")).otherwise(0)
    ).alias("list_entries")
    unresolved = ranked.drop("list_entries").join(
        postings.groupBy("node").agg(scan_count), "node"
    )
    if boundary := _resolve_boundary(unresolved, jaccard, boundary):
        subset_postings = _candidate_postings(
            _subset_entries(unresolved, jaccard, boundary)
        )
        if not subset_postings.isEmpty():
            components = connected_components(
                _links_to_pivots(subset_postings, ranked, jaccard).union(components)
            )
        small = subset_postings.drop("pivot")
        members = small.union(
            postings.filter(F.col("size") > boundary).select(small.columns)
        )
        postings = _multi_component_postings(
            _with_components(members, components), ranked
        )
    return (
        _verified(_cross_component_pairs(postings, jaccard), ranked, jaccard)
        .select("a", "b")
        .union(components)
    )


def find_all_links(
    sets: DataFrame, jaccard: JaccardBounds, boundary: int | None = None
) -> DataFrame:
    """Return ``(a, b, similarity)`` for every pair that reaches the threshold; see ``find_spanning_links``."""
    ranked = _sort_by_frequency(sets, jaccard)
    boundary = _resolve_boundary(ranked, jaccard, boundary)
    entries = _subset_entries(ranked, jaccard, boundary).union(
        _build_prefix_postings(ranked, jaccard, boundary)
    )
    postings = _multi_component_postings(
        _candidate_postings(entries).withColumn("component", F.col("node")), ranked
    )
    return _verified(_cross_component_pairs(postings, jaccard), ranked, jaccard)


def find_optimal_boundary(ranked: DataFrame, jaccard: JaccardBounds) -> int:
    """Return the size boundary that minimizes the total cost of subset enumeration and posting list scans.

    Sets just above the boundary incur both costs, because they can match sets on either side of it.
    """
    prefix = F.col("prefix")
    costs = ranked.filter(F.col("size") <= 2 * _MAX_BOUNDARY).groupBy("size")
    costs = costs.agg(
        F.sum(prefix * (prefix + 1) / 2),
        F.sum(prefix + _SCAN_COST * F.col("list_entries")),
    )
    sizes, subset_costs, scan_costs = np.array(costs.collect()).reshape(-1, 3).T

    def estimate_cost(boundary: int) -> float:
        return (
            subset_costs[sizes <= boundary // jaccard.threshold].sum()
            + scan_costs[sizes > boundary].sum()
        )

    return min(range(_MAX_BOUNDARY + 1), key=estimate_cost)


def _resolve_boundary(
    ranked: DataFrame, jaccard: JaccardBounds, override: int | None
) -> int:
    boundary = find_optimal_boundary(ranked, jaccard) if override is None else override
    _log.info("sets of up to %d elements are small", boundary)
    return boundary


def _floor_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _sort_by_frequency(sets: DataFrame, jaccard: JaccardBounds) -> DataFrame:
    """Sort each set's ``shared`` elements by global frequency. Any match contains one of the first ``prefix``.

    Elements unique to one set would sort first and do not need to be stored. Sets with too many unique
    elements cannot match and are dropped.
    """
    elements = sets.select("node", "size", F.explode("elements").alias("element"))
    frequencies = materialize(
        elements.groupBy("element").agg(F.count("*").alias("sets")).filter("sets > 1")
    )
    with_frequencies = salted_join(elements, frequencies, ["element"], count="sets")
    sorted_elements = F.sort_array(F.collect_list(F.struct("sets", "element"))).alias(
        "in_order"
    )
    prefix = (F.size("in_order") - jaccard.least_overlap(F.col("size")) + 1).cast("int")
    candidate_sets = (
        with_frequencies.groupBy("node", "size").agg(sorted_elements).filter(prefix > 0)
    )
    list_entries = total(F.slice("in_order.sets", 1, prefix)).alias("list_entries")
    shared = F.col("in_order.element").alias("shared")
    ranked = materialize(
        candidate_sets.select(
            "node", "size", shared, prefix.alias("prefix"), list_entries
        )
    )
    drop_materialized(frequencies)
    return ranked


def _entry(
    key: Column, max_overlap: Column, jaccard: JaccardBounds
) -> list[Column | str]:
    unique_ratio = (
        (1 - F.col("n_shared") / F.col("size")).cast("float").alias("oddness")
    )
    return [
        key.alias("key"),
        "node",
        "size",
        jaccard.reach(F.col("size"), max_overlap).alias("reach"),
        unique_ratio,
    ]


def _build_prefix_postings(
    ranked: DataFrame, jaccard: JaccardBounds, boundary: int
) -> DataFrame:
    """Index large sets by their prefix elements. The position of the first common element bounds the overlap."""
    large = ranked.filter(F.col("size") > boundary).withColumn(
        "n_shared", F.size("shared")
    )
    exploded = large.select(
        "*",
        F.posexplode(F.slice("shared", 1, F.col("prefix"))).alias("place", "element"),
    )
    return exploded.select(
        _entry(F.col("element"), F.col("n_shared") - F.col("place"), jaccard)
    )


def _subset_entries(
    ranked: DataFrame, jaccard: JaccardBounds, boundary: int
) -> DataFrame:
    """Index small sets by 2-subsets. Matching sets share at least two of their first ``prefix + 1`` elements."""
    small = ranked.filter(F.col("size") <= boundary // jaccard.threshold).withColumn(
        "n_shared", F.size("shared")
    )
    exploded = small.select(
        "*",
        F.posexplode(F.slice("shared", 2, F.col("prefix"))).alias("place", "second"),
    )
    subsets = exploded.withColumn(
        "first", F.explode(F.slice("shared", 1, F.col("place") + 1))
    )
    return subsets.select(
        _entry(
            F.xxhash64("first", "second"), F.col("n_shared") - F.col("place"), jaccard
        )
    )


def _passes_positional_filter(other: Column) -> Column:
    return (other["size"] <= F.col("reach")) & (F.col("size") <= other["reach"])


def _candidate_postings(entries: DataFrame) -> DataFrame:
    """Keep postings that may have a match in their list. ``pivot`` is null if it fails the positional filter."""
    stats = entries.groupBy("key").agg(
        F.count("*").alias("length"),
        F.struct(F.min("size").alias("size"), F.max("reach").alias("reach")).alias(
            "best_case"
        ),
        F.min(F.struct("oddness", "node", "size", "reach")).alias("pivot"),
    )
    stats = materialize(stats.filter("length > 1"))
    filtered = salted_join(entries, stats, ["key"], count="length").filter(
        _passes_positional_filter(F.col("best_case"))
    )
    pivot = F.when(
        _passes_positional_filter(F.col("pivot")), F.col("pivot.node")
    ).alias("pivot")
    members = materialize(filtered.select("key", "node", "size", "reach", pivot))
    drop_materialized(stats)
    return members


def _links_to_pivots(
    members: DataFrame, ranked: DataFrame, jaccard: JaccardBounds
) -> DataFrame:
    pivot_pairs = members.filter(F.col("pivot") != F.col("node")).select(
        "node", "pivot"
    )
    return _verified(pivot_pairs, ranked, jaccard).select("a", "b")


def _with_components(members: DataFrame, components: DataFrame) -> DataFrame:
    labeled = members.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    return materialize(labeled.drop("pivot"))


def _build_bitmaps(ranked: DataFrame) -> DataFrame:
    """Build a 512-bit XOR bitmap of each set's shared elements (Sandes, Teodoro and Melo, "Bitmap filter", 2020)."""
    elements = ranked.select("node", F.explode("shared").alias("element"))
    word = F.pmod(F.shiftright("element", 6), len(_BITMAP_WORDS))
    bit = F.expr("shiftleft(1L, int(element & 63))")
    words = [
        F.bit_xor(F.when(word == i, bit).otherwise(0)).alias(name)
        for i, name in enumerate(_BITMAP_WORDS)
    ]
    return elements.groupBy("node").agg(F.count("*").alias("n_shared"), *words)


def _passes_bitmap_filter(other: Column, jaccard: JaccardBounds) -> Column:
    """Check whether a pair can still match, given that each differing bit implies an element in only one set."""
    hamming_distance = sum(
        F.bit_count(F.col(name).bitwiseXOR(other[name])) for name in _BITMAP_WORDS
    )
    max_overlap = F.shiftright(
        F.col("n_shared") + other["n_shared"] - hamming_distance, 1
    )
    return other["size"] <= jaccard.reach(F.col("size"), max_overlap)


def _multi_component_postings(postings: DataFrame, ranked: DataFrame) -> DataFrame:
    """Keep posting lists that span multiple components, adding bitmaps, list ``length`` and ``main`` component."""
    stats = postings.groupBy("key", "component").count().groupBy("key")
    stats = stats.agg(
        F.count("*").alias("n_groups"),
        F.sum("count").alias("length"),
        F.max_by("component", "count").alias("main"),
    )
    filtered = salted_join(
        postings, materialize(stats.filter("n_groups > 1")), ["key"], count="length"
    )
    return materialize(filtered.join(_build_bitmaps(ranked), "node"))


def _is_outside_main_component() -> Column:
    return F.col("component") != F.col("main")


def _cross_component_pairs(postings: DataFrame, jaccard: JaccardBounds) -> DataFrame:
    """Generate candidate pairs by joining postings outside a list's main component to each tile of that list."""
    n_tiles = F.ceil(F.col("length") / _TILE_ROWS)
    is_outside = _is_outside_main_component()
    left = postings.filter(is_outside).withColumn(
        "tile", F.explode(index_array(n_tiles))
    )
    posting_columns = ("node", "size", "reach", "component", "n_shared", *_BITMAP_WORDS)
    other = F.struct(*posting_columns, is_outside.alias("is_outside")).alias("other")
    right = postings.select(
        "key", F.pmod(F.xxhash64("node"), n_tiles).alias("tile"), other
    )
    is_ordered = ~F.col("other.is_outside") | (
        F.col("component") < F.col("other.component")
    )
    can_match = (
        is_ordered
        & _passes_positional_filter(F.col("other"))
        & _passes_bitmap_filter(F.col("other"), jaccard)
    )
    candidates = left.join(right, ["key", "tile"]).filter(can_match)
    return candidates.select(
        F.least("node", "other.node"), F.greatest("node", "other.node")
    )


def _verified(
    candidates: DataFrame, ranked: DataFrame, jaccard: JaccardBounds
) -> DataFrame:
    pairs = materialize(candidates.toDF("a", "b").distinct())
    for side in ("a", "b"):
        side_sets = ranked.select("node", "size", "shared").toDF(
            side, f"{side}_size", f"{side}_shared"
        )
        pairs = salted_join(pairs, side_sets, [side])
    overlap = F.size(F.array_intersect("a_shared", "b_shared"))
    similarity = (overlap / (F.col("a_size") + F.col("b_size") - overlap)).alias(
        "similarity"
    )
    return pairs.filter(
        F.col("b_size") <= jaccard.reach(F.col("a_size"), overlap)
    ).select("a", "b", similarity)
