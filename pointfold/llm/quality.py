"""A quality classifier based on document statistics, using only DataFrame operations.

Random Fourier features (Rahimi and Recht, 2007) approximate ridge regression with a Gaussian kernel.
The normal equations are aggregated on the executors, so the driver collects only a small matrix regardless
of the number of labels. Isotonic regression on a holdout set then calibrates the scores into probabilities.
"""

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointfold.functions.vectors import constant_array, dot
from pointfold.llm.expressions import let, text_or_empty, split_words
from pointfold.workspace import drop_materialized, materialize

STATISTICS = (
    "log_words",
    "log_word_length",
    "log_line_words",
    "distinct_words",
    "repeated_words",
    "short_words",
    "capitals",
    "digits",
    "stops",
    "symbols",
)
# Ridge scores are calibrated at evenly spaced knots over this range, and clamped to it.
_LOWEST, _HIGHEST, _KNOTS = -0.5, 1.5, 201
_CALIBRATION_MODULUS = 4
# Floor the standard deviation so that a near-constant statistic does not dominate the kernel distance.
_MIN_STDDEV = 0.05


@dataclass(frozen=True)
class QualityModel:
    """The features ``cos(frequencies @ statistics + phases)``, their ridge weights and the calibration curve."""

    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    calibration: np.ndarray

    def features(self, statistics: Column) -> Column:
        rows = F.array(*[constant_array(row.tolist()) for row in self.frequencies])
        phases = constant_array(self.phases.tolist())
        return let(
            statistics,
            lambda x: F.zip_with(
                rows, phases, lambda row, phase: F.cos(dot(row, x) + phase)
            ),
        )

    def knot(self, statistics: Column) -> Column:
        """Return the ridge score as a fractional index into the calibration knots."""
        ridge_score = dot(
            self.features(statistics), constant_array(self.weights.tolist())
        )
        clamped = F.least(F.greatest(ridge_score, F.lit(_LOWEST)), F.lit(_HIGHEST))
        return (clamped - _LOWEST) / (_HIGHEST - _LOWEST) * (_KNOTS - 1)

    def probability(self, statistics: Column) -> Column:
        knot_values = constant_array(self.calibration.tolist())

        def interpolate(position: Column) -> Column:
            lower = knot_values[F.floor(position)]
            upper = knot_values[F.ceil(position)]
            return lower + (position - F.floor(position)) * (upper - lower)

        return let(self.knot(statistics), interpolate)


def text_statistics(text: Column | str) -> Column:
    """Compute ``STATISTICS`` over the full text as an array of finite numbers. Null is treated as empty.

    Word and character ratios are square-root transformed to spread out small values.
    """

    def compute_statistics(parts: Column) -> Column:
        words = parts["words"]
        marks = parts["marks"]
        n_chars = parts["n_chars"]
        n_words = F.greatest(F.size(words), F.lit(1))

        def count_chars(char_class: str) -> Column:
            return F.length(F.regexp_replace(marks, f"[^{char_class}]+", ""))

        word_subsets = (
            F.array_distinct(words),
            F.filter(words, lambda word, i: word == F.get(words, i - 1)),
            F.filter(words, lambda word: F.length(word) <= 3),
        )
        char_classes = (r"\p{Lu}", r"\p{N}", ".,;:?", r"[\p{P}\p{S}&&[^.,;:?]]")
        return F.array(
            F.log1p(F.size(words)),
            F.log1p(n_chars / n_words),
            F.log1p(F.size(words) / (count_chars(r"\n") + 1)),
            *[F.sqrt(F.size(subset) / n_words) for subset in word_subsets],
            *[
                F.sqrt(count_chars(char_class) / F.greatest(n_chars, F.lit(1)))
                for char_class in char_classes
            ],
        )

    content = text_or_empty(text)
    # Strip lowercase letters and spaces once, so the remaining regex passes scan a much shorter string.
    marks = F.regexp_replace(content, r"[\p{Ll} ]+", "")
    parts = F.struct(
        split_words(content).alias("words"),
        marks.alias("marks"),
        F.length(content).alias("n_chars"),
    )
    return let(parts, compute_statistics)


def fit_quality(
    examples: DataFrame,
    n_features: int = 96,
    bandwidth: float = 4.0,
    l2_penalty: float = 1.0,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on all ``examples``: rows of ``statistics`` and a ``label`` (1 for good, 0 for bad).

    ``bandwidth`` is the kernel width in standard deviations. A quarter of the rows is held out for
    calibration, selected by a hash of their statistics so that duplicates land in the same split. If either
    split is empty, all rows are used for both. Rows with any other label or null statistics are ignored, and
    duplicates are kept. With a single class, every text scores that label; with no examples, 0.5.
    """
    valid = examples.filter(F.col("label").isin(0, 1) & F.col("statistics").isNotNull())
    is_holdout = (F.pmod(F.xxhash64("statistics"), _CALIBRATION_MODULUS) == 0).alias(
        "held_back"
    )
    df = materialize(
        valid.select("statistics", F.col("label").cast("double"), is_holdout)
    )
    values = [F.col("statistics")[i] for i in range(len(STATISTICS))]
    has_both_splits, means, stddevs = df.agg(
        F.max("held_back") > F.min("held_back"),
        F.array(*[F.zeroifnull(F.avg(value)) for value in values]),
        F.array(*[F.zeroifnull(F.stddev_pop(value)) for value in values]),
    ).first()
    train, holdout = (
        (df.filter("NOT held_back"), df.filter("held_back"))
        if has_both_splits
        else (df, df)
    )

    length_scales = bandwidth * np.maximum(stddevs, _MIN_STDDEV)
    model = _random_features(np.array(means), length_scales, n_features, seed)
    model = replace(model, weights=_fit_ridge_weights(train, model, l2_penalty))
    model = replace(model, calibration=_fit_calibration(holdout, model))
    drop_materialized(df)
    return model


def score_quality(
    docs: DataFrame, model: QualityModel, text: str = "text"
) -> DataFrame:
    """Add or replace the ``score`` column with the probability that the text is of good quality.

    The score depends only on the full text, so identical texts score the same. Null is treated as empty.
    """
    return docs.withColumn("score", model.probability(text_statistics(text)))


def fit_and_score_corpus(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Fit a model on the documents in ``labels`` (key, label) and return ``(key, score)`` for all ``docs``.

    Texts are read once and never shuffled. Rows with a null key are scored but excluded from training.
    Conflicting labels resolve to bad. Other columns are ignored.
    """
    doc_stats = materialize(
        docs.select(F.col(key).alias("doc"), text_statistics(text).alias("statistics"))
    )
    deduplicated_labels = labels.groupBy(F.col(key).alias("doc")).agg(
        F.min("label").alias("label")
    )
    model = fit_quality(doc_stats.join(deduplicated_labels, "doc"))
    return doc_stats.select(
        F.col("doc").alias(key), model.probability(F.col("statistics")).alias("score")
    )


def isotonic_regression(sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit a non-decreasing sequence to ``sums / counts`` with the pool adjacent violators algorithm (PAVA)."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([sums, counts, np.ones(len(sums))]):
        while pools and pools[-1][0] / pools[-1][1] >= pool[0] / pool[1]:
            pool = pool + pools.pop()
        pools.append(pool)
    return np.concatenate(
        [np.full(int(width), total / count) for total, count, width in pools]
    )


def _random_features(
    means: np.ndarray, length_scales: np.ndarray, n_features: int, seed: int
) -> QualityModel:
    """Sample random Fourier features with input scaling built in. The first is constant and acts as the intercept."""
    rng = np.random.default_rng(seed)
    frequencies = rng.standard_normal((n_features, len(means))) / length_scales
    phases = rng.uniform(0, 2 * np.pi, n_features) - frequencies @ means
    frequencies[0] = phases[0] = 0.0
    return QualityModel(frequencies, phases, np.zeros(n_features), np.full(_KNOTS, 0.5))


def _fit_ridge_weights(
    df: DataFrame, model: QualityModel, l2_penalty: float
) -> np.ndarray:
    n_features = len(model.phases)
    augmented = df.select(
        F.array_append(model.features(F.col("statistics")), F.col("label")).alias("z")
    )
    factors = augmented.select(
        "z", F.posexplode(F.slice("z", 1, n_features)).alias("equation", "factor")
    )
    sums = factors.groupBy("equation").agg(
        *[F.sum(F.col("factor") * F.col("z")[i]) for i in range(n_features + 1)]
    )
    equations = np.zeros((n_features, n_features + 1))
    for equation, *coefficients in sums.collect():
        equations[equation] = coefficients
    return np.linalg.solve(
        equations[:, :-1] + l2_penalty * np.eye(n_features), equations[:, -1]
    )


def _fit_calibration(df: DataFrame, model: QualityModel) -> np.ndarray:
    nearest_knot = F.round(model.knot(F.col("statistics")))
    knot_stats = sorted(
        df.groupBy(nearest_knot).agg(F.sum("label"), F.count("*")).collect()
    )
    if not knot_stats:
        return model.calibration
    knots, sums, counts = np.array(knot_stats).T
    return np.interp(np.arange(_KNOTS), knots, isotonic_regression(sums, counts))
