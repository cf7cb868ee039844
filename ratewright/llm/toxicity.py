"""Toxicity severity scoring with cumulative-link ordinal regression on bag-of-words features.

A text's score is the sum of its feature weights. Ordered thresholds map the score to grade
probabilities: P(grade > k) = sigmoid(score - threshold k), as in McCullagh's proportional odds
model (1980). Weights are non-negative, so benign words cannot offset toxic ones.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    array_remove,
    array_repeat,
    broadcast,
    col,
    concat,
    count_if,
    desc,
    exp,
    explode,
    flatten,
    least,
    lit,
    map_from_arrays,
    size,
    sort_array,
    split,
    sqrt,
    transform,
    when,
    xxhash64,
)

from ratewright.llm.documents import words
from ratewright.llm.workspace import Workspace

_STEM_CHARS = (5, 7)
# A stem counts once per distinct word that shares it. Cap the count so long texts don't inflate it.
_MAX_COUNT = 3
_STEPS = 600
_LEARNING_RATE = 0.2


def extract_features(text: Column) -> Column:
    """Return a text's distinct words plus their prefixes, used as stems to match inflections."""

    def extract_stems(tokens: Column, length: int) -> Column:
        long_tokens = F.filter(tokens, lambda word: F.length(word) >= length)
        return transform(
            long_tokens, lambda word: concat(word.substr(1, length), lit("-"))
        )

    return _evaluate_once(
        array_distinct(words(text)),
        lambda tokens: concat(
            tokens, *(extract_stems(tokens, length) for length in _STEM_CHARS)
        ),
    )


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model: ascending ``grades``, a threshold per adjacent pair and shared ``weights``."""

    grades: tuple[float, ...]
    thresholds: tuple[float, ...]
    weights: dict[str, float]

    def score(self, text: Column) -> Column:
        if not self.weights:
            return lit(0.0)
        vocab = _string_array_literal(list(self.weights))
        values = _string_array_literal(list(map(repr, self.weights.values()))).cast(
            "array<double>"
        )
        weight_map = map_from_arrays(vocab, values)
        features = _match_features(text, vocab)
        return aggregate(
            features, lit(0.0), lambda acc, feature: acc + weight_map[feature]
        )

    def expected_severity(self, score: Column) -> Column:
        expected = lit(float(self.grades[0]))
        for (lower, upper), threshold in zip(pairwise(self.grades), self.thresholds):
            expected += (upper - lower) / (1 + exp(threshold - score))
        return expected

    def median_grade(self, score: Column) -> Column:
        grade = lit(self.grades[0])
        for next_grade, threshold in zip(self.grades[1:], self.thresholds):
            grade = when(score >= threshold, next_grade).otherwise(grade)
        return grade


def fit_severity(
    docs: DataFrame,
    labels: DataFrame,
    grade: str = "severity",
    max_examples: int = 40_000,
    max_features: int = 2_000,
    l1_penalty: float = 0.3,
) -> SeverityModel:
    """Fit a model on ``docs``, joined on ``doc_id`` to the numeric ``grade`` column of ``labels``.

    Trains on at most ``max_examples`` documents, sampled by a hash of their id. Spark selects the
    ``max_features`` features most correlated with high grades, and only those are collected to the
    driver. ``l1_penalty`` drives most of their weights to zero.

    Labels with a null id, a null grade or no matching document are ignored. If a document has
    several labels, the highest is used. With fewer than two distinct grades, the model always
    predicts the only grade, or 0 if there is none.
    """
    labels_df = labels.select("doc_id", col(grade).alias("grade")).dropna()
    labels_df = labels_df.groupBy("doc_id").agg(F.max("grade").alias("grade"))
    labels_df = labels_df.join(docs.select("doc_id"), "doc_id", "left_semi")
    with Workspace() as workspace:
        sample_df = labels_df.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
        sample_df = workspace.store(sample_df, "labels")
        grades = tuple(
            sorted(row.grade for row in sample_df.select("grade").distinct().collect())
        )
        if len(grades) < 2:
            return SeverityModel(grades or (0,), (), {})
        # Deduplicate examples, or every rare word in a repeated text would look toxic.
        texts_df = docs.select("doc_id", "text").join(broadcast(sample_df), "doc_id")
        train_df = workspace.store(
            texts_df.select("grade", "text").distinct(), "examples"
        )
        vocab = _select_top_features(train_df, grades, max_features)
        design = _Design.of(train_df, vocab, grades)
    weights, thresholds = _maximise_likelihood(
        design, len(vocab), len(grades), l1_penalty
    )
    nonzero_weights = {
        name: weight for name, weight in zip(vocab, weights.tolist()) if weight > 0
    }
    return SeverityModel(grades, tuple(thresholds.tolist()), nonzero_weights)


def predict_severity(
    docs: DataFrame, model: SeverityModel, cutoff: float = 0.5
) -> DataFrame:
    """Add ``expected_severity``, the median ``grade`` and a ``toxic`` flag to every row.

    A text is toxic if its expected severity is at least ``cutoff``. Each row is scored
    independently on its full text, regardless of its id and without a shuffle. A null or empty text
    has no features and gets the model's lowest severity. Existing output columns are overwritten.
    """
    scored_df = docs.withColumn("expected_severity", model.score(col("text")))
    score = col("expected_severity")
    predictions_df = scored_df.withColumns(
        {
            "expected_severity": model.expected_severity(score),
            "grade": model.median_grade(score),
        }
    )
    return predictions_df.withColumn("toxic", col("expected_severity") >= cutoff)


def drop_toxic(docs: DataFrame, model: SeverityModel, cutoff: float = 0.5) -> DataFrame:
    """Filter out rows that ``predict_severity`` would flag as toxic, without adding columns."""
    return docs.filter(
        _evaluate_once(model.score(col("text")), model.expected_severity) < cutoff
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), func)[0]


def _match_features(text: Column, vocab: Column) -> Column:
    """Return the text's features that are in ``vocab``, each at most ``_MAX_COUNT`` times."""

    def filter_and_cap(features: Column) -> Column:
        def repeat_capped(feature: Column) -> Column:
            count = size(features) - size(array_remove(features, feature))
            return array_repeat(feature, least(count, lit(_MAX_COUNT)))

        return flatten(transform(array_intersect(features, vocab), repeat_capped))

    return _evaluate_once(extract_features(text), filter_and_cap)


def _string_array_literal(values: list[str]) -> Column:
    """Build a string array literal without a JVM call per element. Values must have no spaces."""
    return split(lit(" ".join(values)), " ")


def _select_top_features(
    train_df: DataFrame, grades: tuple[float, ...], top_k: int
) -> list[str]:
    """Return the ``top_k`` features most correlated with exceeding any one grade threshold."""
    positive_counts = [count_if(col("grade") > grade) for grade in grades[:-1]]
    freq = F.count("*")
    n, *positive_totals = train_df.agg(freq, *positive_counts).first()
    corrs = [
        (pos_freq - freq * n_pos / n)
        / sqrt(freq * (n - freq + 1.0) * n_pos * (n - n_pos))
        for pos_freq, n_pos in zip(positive_counts, positive_totals)
    ]
    feature = explode(array_distinct(extract_features(col("text")))).alias("name")
    stats = train_df.select("grade", feature).groupBy("name")
    stats = stats.agg(freq.alias("uses"), array_max(array(*corrs)).alias("tie"))
    top_df = (
        stats.filter("uses > 1 AND tie > 0").orderBy(desc("tie"), "name").limit(top_k)
    )
    return [row.name for row in top_df.collect()]


@dataclass(frozen=True)
class _Design:
    """Sparse design matrix of feature counts in COO format (``rows``, ``columns``).

    ``levels`` holds each row's grade index, and ``copies`` the number of examples it represents.
    """

    rows: np.ndarray
    columns: np.ndarray
    levels: np.ndarray
    copies: np.ndarray

    @classmethod
    def of(
        cls, train_df: DataFrame, vocab: list[str], grades: tuple[float, ...]
    ) -> "_Design":
        vocab_array = _string_array_literal(vocab)
        feature_indices = transform(
            sort_array(_match_features(col("text"), vocab_array)),
            lambda feature: (array_position(vocab_array, feature) - 1).cast("int"),
        )
        counts_df = train_df.groupBy("grade", feature_indices.alias("columns")).count()
        table = counts_df.orderBy("grade", "columns").toArrow()
        index_lists = table["columns"].combine_chunks()
        return cls(
            rows=np.repeat(
                np.arange(len(index_lists)), index_lists.value_lengths().to_numpy()
            ),
            columns=index_lists.flatten().to_numpy(),
            levels=np.searchsorted(grades, table["grade"].to_numpy()),
            copies=table["count"].to_numpy(),
        )


def _maximise_likelihood(
    design: _Design, width: int, num_levels: int, l1_penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit ``width`` non-negative feature weights and increasing thresholds with projected Adam."""
    cdf = (
        np.cumsum(np.bincount(design.levels, design.copies))[:-1] / design.copies.sum()
    )
    parameters = np.concatenate([np.zeros(width), np.log(cdf / (1 - cdf))])
    weights = parameters[:width]
    thresholds = parameters[width:]
    spacing = 1e-3 * np.arange(num_levels - 1)
    moment1 = np.zeros_like(parameters)
    moment2 = np.zeros_like(parameters)
    for step in range(1, _STEPS + 1):
        gradient = _gradient(design, weights, thresholds)
        gradient[:width] += l1_penalty
        moment1 += 0.1 * (gradient - moment1)
        moment2 += 0.05 * (gradient**2 - moment2)
        direction = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.95**step)) + 1e-8)
        )
        parameters -= _LEARNING_RATE * (1 - step / _STEPS) * direction
        np.maximum(weights, 0, out=weights)
        thresholds[:] = np.maximum.accumulate(thresholds - spacing) + spacing
    return weights, thresholds


def _gradient(
    design: _Design, weights: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return the negative log-likelihood gradient with respect to weights, then thresholds."""
    score = np.bincount(design.rows, weights[design.columns], len(design.levels))
    edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
    cdf_lo, cdf_hi = (
        0.5 + np.tanh((edges[design.levels + i] - score) / 2) / 2 for i in (0, 1)
    )
    scale = design.copies / np.maximum(cdf_hi - cdf_lo, 1e-12)
    score_grad = design.copies * (1 - cdf_lo - cdf_hi)
    edge_grad = np.bincount(design.levels, scale * cdf_lo * (1 - cdf_lo), len(edges))
    edge_grad -= np.bincount(
        design.levels + 1, scale * cdf_hi * (1 - cdf_hi), len(edges)
    )
    weight_grad = np.bincount(design.columns, score_grad[design.rows], len(weights))
    return np.concatenate([weight_grad, edge_grad[1:-1]])
