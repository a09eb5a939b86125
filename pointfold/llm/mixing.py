"""Temperature sampling: fill a token budget from multiple sources using smoothed weights.

A source's weight is proportional to its token share raised to an exponent, from 1 (the natural
distribution) down to 0 (uniform). Its documents are hashed into blocks, and each epoch reads the blocks in a
new permutation until the source's budget is exhausted. Only block totals are sorted globally, so even the
largest source is distributed across tasks. Sources stay in a DataFrame, so their number is not limited.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pointfold.llm.expressions import pack_columns, unpack_columns, split_words
from pointfold.operators.layout import index_array, lookup_join
from pointfold.operators.numbering import with_prefix_sum
from pointfold.workspace import materialize

# Resolution of the log2 histogram of source sizes used to solve for the exponent (fewer than 63 doublings).
_BINS_PER_DOUBLING = 2048
_BISECTION_STEPS = 60


@dataclass(frozen=True)
class MixtureConfig:
    """Targets and limits for source mixing.

    ``entropy`` is the minimum entropy of the weights, as a fraction of the entropy of uniform weights. The
    default target is three quarters of the way from the natural entropy to the uniform one. ``max_epochs``
    limits how often any source is repeated and takes precedence if the two conflict. ``budget`` is the number
    of tokens to sample and defaults to the total available.
    """

    entropy: float | None = None
    max_epochs: float = 4.0
    budget: int | None = None
    block_documents: int = 64
    seed: int = 0

    def __post_init__(self):
        if not 0 <= (self.entropy or 0) <= 1:
            raise ValueError(f"entropy must lie between 0 and 1, not {self.entropy}")
        if self.max_epochs <= 0 or self.block_documents < 1 or (self.budget or 0) < 0:
            raise ValueError(
                "max_epochs and block_documents must be positive, and budget not negative"
            )

    def tokens_to_draw(self, total_tokens: int) -> int:
        return total_tokens if self.budget is None else self.budget

    def exponent(
        self, tokens: np.ndarray, source_counts: np.ndarray | int = 1
    ) -> float:
        """Return the largest exponent that meets the entropy target, increased if ``max_epochs`` requires it.

        ``source_counts`` gives the number of sources for each size in ``tokens``.
        """
        total_tokens = round((source_counts * tokens).sum())
        budget = self.tokens_to_draw(total_tokens)
        if budget > self.max_epochs * total_tokens:
            raise ValueError(
                f"{budget} tokens are more than {self.max_epochs} epochs of {total_tokens}"
            )

        def entropy_at(exponent: float) -> float:
            weights = temperature_weights(tokens, exponent, source_counts)
            return -(source_counts * weights) @ np.log(weights)

        natural_entropy = entropy_at(1)
        max_entropy = entropy_at(0)
        target_entropy = (
            (natural_entropy + 3 * max_entropy) / 4
            if self.entropy is None
            else self.entropy * max_entropy
        )

        def is_below_target_entropy(exponent: float) -> bool:
            return entropy_at(exponent) < target_entropy - 1e-14

        def is_within_epoch_limit(exponent: float) -> bool:
            return (
                temperature_weights(tokens, exponent, source_counts) * budget
                <= self.max_epochs * tokens
            ).all()

        return max(
            _bisect_exponent(is_below_target_entropy),
            _bisect_exponent(is_within_epoch_limit),
        )


DEFAULT_MIXTURE = MixtureConfig()


def temperature_weights(
    tokens: np.ndarray, exponent: float, source_counts: np.ndarray | int = 1
) -> np.ndarray:
    """Return the per-source weight for each size in ``tokens``, given ``source_counts`` sources of that size."""
    raw_weights = tokens**exponent
    return raw_weights / (source_counts * raw_weights).sum()


def mix_sources(
    docs: DataFrame,
    mixture: MixtureConfig = DEFAULT_MIXTURE,
    tokens: str | None = None,
    source: str = "source",
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Resample ``docs``, returning a row each time a document is sampled. Deterministic for a given seed.

    Adds ``n_tokens`` (the ``tokens`` column if given, otherwise the word count of ``text``), the zero-based
    ``epoch``, the source's ``weight``, the ``exponent`` and ``position``, the fraction of the source's budget
    consumed before the row. Ordered by ``position``, any contiguous range of the result follows the target
    weights. Each source meets its budget to within half a document, and documents are never truncated.

    Rows with no tokens, such as null and empty texts, are never sampled, and empty input gives empty output.
    A null source is treated as its own source. Duplicate rows and rows with a null key count as separate
    documents. Existing columns with the same name as an output column are replaced.
    """
    # Wrap the source in a struct for null-safe grouping and joins.
    source_key = F.struct(F.col(source).cast("string").alias("name"))
    sampling_key = F.coalesce(
        F.col(key).cast("string"), F.col(tokens or text).cast("string")
    )
    n_tokens = F.greatest(
        F.col(tokens) if tokens else F.size(split_words(text)), F.lit(0)
    ).cast("bigint")
    rows = pack_columns(
        docs,
        origin=source_key,
        draw=F.xxhash64(F.lit(mixture.seed), sampling_key),
        n_tokens=n_tokens,
    )
    rows = _with_blocks(rows, mixture.block_documents)

    blocks = materialize(
        rows.groupBy("origin", "block")
        .agg(F.sum("n_tokens").alias("size"))
        .filter("size > 0")
    )
    block_window = Window.partitionBy("origin", "block").orderBy("draw", "n_tokens")
    offset = F.sum("n_tokens").over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("n_tokens")
    scheduled = rows.withColumn("offset", offset).join(
        _schedule_blocks(blocks, mixture), ["origin", "block"]
    )

    tokens_consumed = F.col("start") + F.col("offset")
    sampled = scheduled.filter(
        (F.col("n_tokens") > 0)
        & (tokens_consumed + F.col("n_tokens") / 2 <= F.col("budget"))
    )
    output_columns = {
        name: F.col(name) for name in ("n_tokens", "epoch", "weight", "exponent")
    }
    return unpack_columns(
        sampled, output_columns | {"position": tokens_consumed / F.col("budget")}
    )


def _bisect_exponent(predicate: Callable[[float], bool]) -> float:
    """Bisect for the smallest value in [0, 1] satisfying a monotonic ``predicate``; return 1 if there is none."""
    low, high = 0.0, 0.0 if predicate(0.0) else 1.0
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def _with_blocks(rows: DataFrame, block_documents: int) -> DataFrame:
    """Assign each row to a ``block`` (hash bucket) within its source."""
    block_counts = materialize(
        rows.groupBy("origin").agg(
            F.ceil(F.count("*") / block_documents).alias("n_blocks")
        )
    )
    return lookup_join(rows, block_counts, ["origin"]).withColumn(
        "block", F.pmod("draw", "n_blocks")
    )


def _schedule_blocks(blocks: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Return each (block, epoch) pair whose ``start`` token offset falls within its source's budget."""
    budgets = _allocate_token_budgets(
        blocks.groupBy("origin").agg(F.sum("size").alias("tokens")), mixture
    )
    block_epochs = lookup_join(blocks, budgets, ["origin"]).withColumn(
        "epoch", F.explode(index_array(F.col("epochs")))
    )
    permuted = block_epochs.withColumn(
        "turn", F.xxhash64(F.lit(mixture.seed), "origin", "epoch", "block")
    )
    ordered = materialize(
        with_prefix_sum(permuted, ["origin", "epoch", "turn", "block"], "size", "start")
    )
    source_offsets = ordered.groupBy("origin").agg(F.min("start").alias("earlier"))
    schedule = lookup_join(ordered, source_offsets, ["origin"]).withColumn(
        "start", F.col("start") - F.col("earlier")
    )
    return materialize(schedule.filter("start < budget"))


def _allocate_token_budgets(sources: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Compute each source's weight, token budget and epoch count (rounded up) from its ``tokens``."""
    tokens = F.col("tokens")
    exponent = _solve_exponent(sources, mixture)
    total_tokens, normalizer = sources.agg(
        F.sum(tokens), F.sum(tokens**exponent)
    ).first()
    weight = tokens**exponent / F.lit(normalizer)
    budget = weight * mixture.tokens_to_draw(total_tokens or 0)
    epochs = F.greatest(F.ceil(budget / tokens), F.lit(1)).cast("int")
    return sources.withColumns(
        {
            "exponent": F.lit(exponent),
            "weight": weight,
            "budget": budget,
            "epochs": epochs,
        }
    )


def _solve_exponent(sources: DataFrame, mixture: MixtureConfig) -> float:
    """Solve for the exponent using a histogram of source sizes.

    Sources within 0.04% of each other are binned at their mean size, which changes the entropy by less than
    1e-7. The smallest size gets its own bin because it alone determines whether the epoch limit is met.
    """
    min_tokens = sources.agg(F.min("tokens")).first()[0]
    if min_tokens is None:
        return 1.0
    size_bin = F.when(
        F.col("tokens") > min_tokens, F.floor(F.log2("tokens") * _BINS_PER_DOUBLING)
    )
    bins = sources.groupBy(size_bin).agg(
        F.avg("tokens").alias("size"), F.count("*").alias("sources")
    )
    return mixture.exponent(
        *np.array(sorted(bins.select("size", "sources").collect())).T
    )
