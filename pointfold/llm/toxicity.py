"""Toxicity scoring with a weighted lexicon. Each text is scanned once, with no shuffle."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointfold.llm.batches import sanitize_text
from pointfold.llm.folding import normalize_words

# Limit the lexicon size because it is serialized with every task.
MAX_ENTRIES = 200_000


@dataclass(frozen=True)
class Lexicon:
    """Word and phrase ``weights``, plus ``exceptions``: allowlisted phrases within which matches are ignored.

    An entry ending in ``*`` is a stem and matches any suffix. A text's density is its total match weight
    per word. ``padding`` is added to the word count as smoothing, so that one borderline word does not flag
    a short text. The padded length is raised to ``length_power``; values below 1 reduce how much benign
    text dilutes toxic terms. A density of ``midpoint`` scores 0.5.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    midpoint: float = 0.005
    padding: int = 100
    length_power: float = 1.0

    def __post_init__(self):
        if len(self.weights) + len(self.exceptions) > MAX_ENTRIES:
            raise ValueError(f"a lexicon holds at most {MAX_ENTRIES} entries")
        if not all(
            value > 0 for value in (self.midpoint, self.padding, *self.weights.values())
        ):
            raise ValueError("weights, midpoint and padding must be positive")


class LexiconMatcher:
    """An Aho-Corasick automaton over the normalized entries of a lexicon. Exceptions have weight 0."""

    def __init__(self, lexicon: Lexicon):
        self._automaton = ahocorasick.Automaton()
        sorted_entries = sorted(lexicon.weights.items(), key=lambda entry: entry[1])
        for entry, weight in [
            *sorted_entries,
            *((phrase, 0.0) for phrase in lexicon.exceptions),
        ]:
            if words := normalize_words(entry):
                pattern = (
                    join_with_boundaries(words).rstrip()
                    if entry.endswith("*")
                    else join_with_boundaries(words)
                )
                self._automaton.add_word(pattern, (len(pattern), weight))
        self._automaton.make_automaton()

    def matches(self, text: str) -> Iterator[tuple[int, float]]:
        """Yield ``(start, weight)`` for the highest-weight match at each word, skipping matches within exceptions.

        ``text`` must be formatted by ``join_with_boundaries``.
        """
        raw_matches = self._automaton.iter(text) if len(self._automaton) else ()
        spans = sorted(
            (end - length + 1, weight > 0, -weight, end)
            for end, (length, weight) in raw_matches
        )
        exception_end = last_start = -1
        for start, is_term, negated_weight, end in spans:
            if not is_term:
                exception_end = max(exception_end, end)
            elif end > exception_end and start > last_start:
                last_start = start
                yield start, -negated_weight


def join_with_boundaries(words: Sequence[str]) -> str:
    """Join words with single spaces, adding one at each end so that spaces mark all word boundaries."""
    return f" {' '.join(words)} "


def toxicity(text: Column | str, lexicon: Lexicon) -> Column:
    """Compute ``struct<n_matches, density, score>`` over the full text. The score rises from 0 towards 1 with density.

    Identical texts score the same. Null and empty texts score 0, as do all texts if the lexicon is empty.
    """
    matcher = LexiconMatcher(lexicon)
    padding = lexicon.padding
    power = lexicon.length_power
    midpoint = lexicon.midpoint

    def compute_metrics(content: str) -> dict[str, float]:
        words = normalize_words(content)
        weights = [weight for _, weight in matcher.matches(join_with_boundaries(words))]
        density = sum(weights) / (len(words) + padding) ** power
        return {
            "n_matches": len(weights),
            "density": density,
            "score": density**2 / (density**2 + midpoint**2),
        }

    @F.arrow_udf("struct<n_matches: bigint, density: double, score: double>")
    def lexicon_matches(texts: pa.Array) -> pa.Array:
        return pa.array([compute_metrics(content.as_py()) for content in texts])

    return lexicon_matches(sanitize_text(text))


def score_toxicity(docs: DataFrame, lexicon: Lexicon, text: str = "text") -> DataFrame:
    """Add or replace the ``n_matches``, ``density`` and ``score`` columns, as computed by ``toxicity``."""
    metrics = toxicity(text, lexicon)
    return docs.withColumns(
        {name: metrics[name] for name in ("n_matches", "density", "score")}
    )


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon, threshold: float = 0.5, text: str = "text"
) -> DataFrame:
    """Keep the rows that score below ``threshold``, leaving all columns unchanged."""
    return docs.filter(toxicity(text, lexicon)["score"] < threshold)
