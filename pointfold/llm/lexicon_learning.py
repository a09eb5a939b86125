"""Learn a toxicity lexicon, its exceptions and its midpoint (decision threshold) from labelled documents."""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointfold.llm.batches import map_slices, sanitize_text
from pointfold.llm.folding import normalize_words
from pointfold.llm.shingles import shingle_sets
from pointfold.llm.toxicity import (
    Lexicon,
    LexiconMatcher,
    score_toxicity,
    join_with_boundaries,
)
from pointfold.workspace import drop_materialized, materialize

_STEM_LENGTHS = (4, 5, 6, 7)
_MIN_DOCUMENTS = 3
# Minimum increase in toxic rate for a term, as a fraction of the gap between the base rate and 1.
_MIN_LIFT = 0.35
_LENGTH_EXPONENT = 0.75
_DEDUP_SHINGLE_WORDS = 8
_DENSITY_STEPS_PER_DOUBLING = 16


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_terms: int = 20_000,
    exceptions: Sequence[str] = (),
    key: str = "doc_id",
    text: str = "text",
) -> Lexicon:
    """Fit a lexicon to the documents that ``labels`` (key, label) marks toxic (1) or clean (0).

    At most ``max_examples`` labels are sampled by hash. Near-duplicates count as one example, so that rare
    words in a heavily duplicated text are not mistaken for toxic terms. A word or stem is included if the
    toxic rate of documents containing it is both well above the base rate and statistically significant.
    Its weight is that rate, smoothed. A bigram of a term and its neighbour is added to the given
    ``exceptions`` if it appears in several documents and all are clean. The midpoint is the density
    threshold that misclassifies the fewest examples.

    Null labels and keys are ignored, and conflicting labels resolve to toxic. The lexicon is empty unless
    both classes are present.
    """
    examples = materialize(
        _deduplicate_by_minhash(
            _sample_labelled_docs(docs, labels, max_examples, key, text)
        )
    )
    n_examples, base_rate = examples.agg(F.count("*"), F.avg("label")).first()
    lexicon = Lexicon({}, tuple(exceptions), length_power=_LENGTH_EXPONENT)
    if base_rate not in (None, 0, 1):
        lexicon = replace(
            lexicon,
            weights=_learn_term_weights(examples, n_examples, base_rate, max_terms),
        )
        lexicon = replace(
            lexicon,
            exceptions=(*exceptions, *_learn_exceptions(examples, lexicon, max_terms)),
        )
        lexicon = replace(lexicon, midpoint=_fit_density_threshold(examples, lexicon))
    drop_materialized(examples)
    return lexicon


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int, key: str, text: str
) -> DataFrame:
    valid_labels = labels.filter(F.col(key).isNotNull() & F.col("label").isin(0, 1))
    doc_labels = valid_labels.groupBy(F.col(key).alias("doc")).agg(
        F.max("label").alias("label")
    )
    sample = doc_labels.orderBy(F.xxhash64("doc"), "doc").limit(max_examples)
    return docs.select(F.col(key).alias("doc"), F.col(text).alias("text")).join(
        F.broadcast(sample), "doc"
    )


def _deduplicate_by_minhash(examples: DataFrame) -> DataFrame:
    """Keep one text per label and minimum shingle hash, since near-duplicates usually share that hash."""

    def compute_minhashes(texts: pa.Array) -> list[pa.Array]:
        sets = shingle_sets(texts, _DEDUP_SHINGLE_WORDS)
        return [
            pa.array(
                [shingles[0] if len(shingles) else 0 for shingles in sets], pa.int64()
            )
        ]

    hashed = map_slices(
        examples,
        sanitize_text("text"),
        compute_minhashes,
        "family bigint",
        ["label", "text"],
    )
    return (
        hashed.groupBy("family", "label")
        .agg(F.min("text").alias("text"))
        .drop("family")
    )


def _document_frequencies(
    examples: DataFrame, extract_terms: Callable[[list[str]], Iterable[str]]
) -> DataFrame:
    """Return ``(term, n, n_toxic)`` counts. ``extract_terms`` maps a text's normalized words to distinct terms."""

    def count_terms(texts: pa.Array) -> list[pa.Array]:
        counts = Counter()
        for text in texts.to_pylist():
            counts.update(extract_terms(normalize_words(text)))
        return [
            pa.array(counts.keys(), pa.string()),
            pa.array(counts.values(), pa.int64()),
        ]

    clean_counts, toxic_counts = (
        map_slices(
            examples.filter(F.col("label") == label),
            sanitize_text("text"),
            count_terms,
            "term string, n bigint",
            [],
        )
        for label in (0, 1)
    )
    all_counts = clean_counts.withColumn("n_toxic", F.lit(0)).union(
        toxic_counts.withColumn("n_toxic", F.col("n"))
    )
    return all_counts.groupBy("term").agg(
        F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic")
    )


def _words_and_stems(words: list[str]) -> set[str]:
    unique_words = {word for word in set(words) if word.isalpha()}
    return unique_words | {
        f"{word[:size]}*"
        for size in _STEM_LENGTHS
        for word in unique_words
        if len(word) >= size
    }


def _learn_term_weights(
    examples: DataFrame, n_examples: int, base_rate: float, max_terms: int
) -> dict[str, float]:
    """Return weights for the terms that predict toxicity.

    The significance threshold grows with ``n_examples`` because larger samples contain more rare words
    that could appear toxic by chance.
    """
    n, n_toxic = F.col("n"), F.col("n_toxic")
    llr = _log_likelihood_term(n_toxic, n * base_rate) + _log_likelihood_term(
        n - n_toxic, n * (1 - base_rate)
    )
    # Smooth towards the base rate by adding a few pseudo-documents.
    weight = (n_toxic + _MIN_DOCUMENTS * base_rate) / (n + _MIN_DOCUMENTS)
    is_predictive = (n_toxic >= _MIN_DOCUMENTS) & (
        n_toxic / n >= base_rate + _MIN_LIFT * (1 - base_rate)
    )
    terms = _document_frequencies(examples, _words_and_stems).filter(
        is_predictive & (llr >= math.log(n_examples))
    )
    return dict(
        terms.orderBy(F.desc(llr), "term")
        .limit(max_terms)
        .select("term", weight)
        .collect()
    )


def _log_likelihood_term(observed: Column, expected: Column) -> Column:
    return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)


def _matches_with_neighbours(matcher: LexiconMatcher, words: list[str]) -> set[str]:
    text, bigrams, word_index, previous_start = join_with_boundaries(words), set(), 0, 0
    for start, _ in matcher.matches(text):
        word_index, previous_start = (
            word_index + text.count(" ", previous_start, start),
            start,
        )
        bigrams.update(
            " ".join(words[i : i + 2])
            for i in (word_index - 1, word_index)
            if 0 <= i < len(words) - 1
        )
    return bigrams


def _learn_exceptions(
    examples: DataFrame, lexicon: Lexicon, max_phrases: int
) -> list[str]:
    bigram_counts = _document_frequencies(
        examples, partial(_matches_with_neighbours, LexiconMatcher(lexicon))
    )
    clean_bigrams = bigram_counts.filter(
        (F.col("n") >= _MIN_DOCUMENTS) & (F.col("n_toxic") == 0)
    )
    return [
        row.term
        for row in clean_bigrams.orderBy(F.desc("n"), "term")
        .limit(max_phrases)
        .collect()
    ]


def _fit_density_threshold(examples: DataFrame, lexicon: Lexicon) -> float:
    """Return the midpoint of the lowest and highest density thresholds that minimize classification errors."""
    density_bin = F.floor(F.log2("density") * _DENSITY_STEPS_PER_DOUBLING)
    histogram = (
        score_toxicity(examples, lexicon)
        .groupBy(density_bin)
        .agg(F.sum(2 * F.col("label") - 1))
        .collect()
    )
    bins = sorted(row for row in histogram if row[0] is not None)
    if not bins:
        return lexicon.midpoint
    errors = 0
    min_errors = math.inf
    lower_bound = 0.0
    best_range = (0.0, 0.0)
    for bin_index, error_delta in bins:
        upper_bound = 2 ** (bin_index / _DENSITY_STEPS_PER_DOUBLING)
        if errors <= min_errors:
            min_errors, best_range = errors, (
                lower_bound if errors < min_errors else best_range[0],
                upper_bound,
            )
        errors = errors + error_delta
        lower_bound = 2 ** ((bin_index + 1) / _DENSITY_STEPS_PER_DOUBLING)
    return sum(best_range) / 2
