"""A quality classifier over document statistics: kernel ridge regression with calibrated scores.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel over the statistics with a linear model.
Its normal equations are sums over documents, so they are aggregated per partition and only a fixed-size system is
solved. Isotonic regression on the leave-one-out predictions then calibrates ridge scores into probabilities.
"""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.llm.arrays import (
    lengths_to_offsets,
    map_slices,
    sequence_indices,
    concat_ranges,
    segment_unique,
)
from starmill.llm.documents import deduplicate_labels
from starmill.llm.words import (
    Words,
    gram_hashes,
    is_space,
    encode_lines,
    tokenize_by_mask,
)
from starmill.sources.scratch import short_lived_tables

STATISTICS = (
    "log words",
    "log bytes per word",
    "log words per line",
    "share of capitals",
    "share of digits",
    "share of punctuation",
    "share of symbols",
    "share of short words",
    "share of words that start with a symbol",
    "share of words equal to the one before",
    "share of distinct words",
    "share of distinct word triples",
    "share of distinct lines",
)
_PUNCTUATION = b".,;:'\"()-"
_SHORT_WORD_BYTES = 3

_ROWS_PER_PARTITION = 25_000
_ROWS_PER_BATCH = 2_048
# Features are quantised to this step so that their products sum exactly, regardless of task completion order.
_FEATURE_STEP = 2.0**-14
# Bin width and range for calibrating ridge scores. Binning bounds the data collected to the driver.
_BIN_WIDTH = 1 / 1024
_SCORE_RANGE = (-1.0, 2.0)


class FourierFeatureMap(NamedTuple):
    """Maps statistics to features whose inner products approximate a Gaussian kernel, plus an intercept term."""

    centre: np.ndarray
    frequencies: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = (statistics - self.centre) @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / math.sqrt(
            self.frequencies.shape[1]
        )
        return np.hstack(
            [
                np.round(features / _FEATURE_STEP) * _FEATURE_STEP,
                np.ones((len(features), 1)),
            ]
        )


class QualityModel(NamedTuple):
    """Ridge weights on Fourier features, and the isotonic calibration curve from ridge score to probability."""

    features: FourierFeatureMap
    weights: np.ndarray
    ridge_scores: np.ndarray
    probabilities: np.ndarray


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    column: str = "quality",
    frequencies: int = 192,
    bandwidth: float = 4.0,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Train a quality model on all labelled documents. `bandwidth` is the kernel width in standard deviations.

    Null labels are ignored, and duplicate rows each count as an example. Without labels, every score is 0.5.
    """

    @F.arrow_udf("array<double>")
    def compute_statistics(texts: pa.Array) -> pa.Array:
        values = map_slices(
            lambda chunk: pa.array(compute_document_statistics(chunk).ravel()), texts
        )
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1, dtype=np.int32) * len(STATISTICS), values
        )

    with short_lived_tables(docs.sparkSession) as store:
        doc_statistics = docs.select(
            "doc_id", compute_statistics("text").alias("statistics")
        )
        examples = store(
            doc_statistics.join(deduplicate_labels(labels, column), "doc_id").drop(
                "doc_id"
            )
        )
        count, means, stddevs = _compute_moments(examples)
        directions = np.random.default_rng(seed).standard_normal(
            (len(STATISTICS), frequencies)
        )
        feature_map = FourierFeatureMap(
            means, directions / (bandwidth * stddevs[:, None])
        )

        examples = examples.repartition(max(math.ceil(count / _ROWS_PER_PARTITION), 1))
        gram_matrix = _build_normal_equations(examples, feature_map)
        inverse = np.linalg.inv(
            gram_matrix[:-1, :-1] + ridge * np.eye(len(gram_matrix) - 1)
        )
        weights = inverse @ gram_matrix[:-1, -1]
        bins = _bin_leave_one_out_scores(examples, feature_map, weights, inverse)
    return QualityModel(feature_map, weights, *fit_isotonic_curve(bins))


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Add `score` (the probability of label 1 for the full text) and `predicted` (1 if `score >= threshold`).

    A null text is scored as an empty string, whose statistics are all 0.
    """

    def predict_probabilities(texts: pa.Array) -> pa.Array:
        ridge_scores = (
            model.features(compute_document_statistics(texts)) @ model.weights
        )
        return pa.array(
            np.interp(ridge_scores, model.ridge_scores, model.probabilities).round(9)
        )

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return map_slices(predict_probabilities, texts)

    return docs.withColumn("score", score("text")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def compute_document_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of language-independent `STATISTICS` for each text."""
    data, bounds = encode_lines(texts)
    spaces = is_space(data)
    words = tokenize_by_mask(data, bounds, ~spaces)
    lines = tokenize_by_mask(data, bounds, data != ord("\n"))
    uppercase, lowercase, digits = (
        (data >= ord(low)) & (data <= ord(high)) for low, high in ("AZ", "az", "09")
    )
    punctuation = np.logical_or.reduce([data == char for char in _PUNCTUATION])
    symbols = ~(uppercase | lowercase | digits | punctuation | spaces | (data >= 0x80))
    hashes = words.hashes()
    n_bytes = np.diff(bounds) - 1
    n_words = words.counts()
    repeats_previous = np.append(
        False,
        (hashes[1:] == hashes[:-1]) & (np.diff(sequence_indices(words.bounds)) == 0),
    )[: len(hashes)]

    def compute_ratio(
        mask: np.ndarray, offsets: np.ndarray, total: np.ndarray
    ) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), offsets)) / total.clip(1)

    word_masks = (
        words.ends - words.starts <= _SHORT_WORD_BYTES,
        symbols[words.starts],
        repeats_previous,
    )
    return np.column_stack(
        [
            np.log1p(n_words),
            np.log1p(n_bytes / n_words.clip(1)),
            np.log1p(n_words / lines.counts().clip(1)),
            *(
                compute_ratio(mask, bounds, n_bytes)
                for mask in (uppercase, digits, punctuation, symbols)
            ),
            *(compute_ratio(mask, words.bounds, n_words) for mask in word_masks),
            _distinct_ngram_ratio(words, hashes, 1),
            _distinct_ngram_ratio(words, hashes, 3),
            _distinct_ngram_ratio(lines, lines.hashes(), 1),
        ]
    )


def fit_isotonic_curve(
    bins: Iterable[tuple[float, int, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators on ascending (score, rows, positives) bins; return each pool's mean score and label."""
    pools = []
    for score, n_rows, positives in bins:
        pool = np.array([score * n_rows, positives, n_rows], float)
        while pools and pools[-1][1] * pool[2] >= pool[1] * pools[-1][2]:
            pool += pools.pop()
        pools.append(pool)
    score_sums, positives, n_rows = np.array(pools or [[0, 1, 2]]).T
    return score_sums / n_rows, positives / n_rows


def _distinct_ngram_ratio(
    words: Words, hashes: np.ndarray, ngram_size: int
) -> np.ndarray:
    counts = np.maximum(words.counts() - ngram_size + 1, 0)
    _, distinct_offsets = segment_unique(
        gram_hashes(hashes, ngram_size)[concat_ranges(words.bounds[:-1], counts)],
        lengths_to_offsets(counts),
    )
    return np.diff(distinct_offsets) / counts.clip(1)


def _compute_moments(examples: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the example count and each statistic's mean and standard deviation, rounded for reproducibility."""
    columns = [F.col("statistics")[i] for i in range(len(STATISTICS))]
    means_expr, stddevs_expr = (
        F.array(*(F.zeroifnull(agg_fn(column)) for column in columns))
        for agg_fn in (F.avg, F.stddev_pop)
    )
    count, means, stddevs = examples.agg(F.count("*"), means_expr, stddevs_expr).first()
    return count, np.round(means, 4), np.round(stddevs, 4).clip(0.01)


def _blocks(
    batches: Iterable[pa.RecordBatch], feature_map: FourierFeatureMap
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            block = batch.slice(start, _ROWS_PER_BATCH)
            statistics = (
                block["statistics"].flatten().to_numpy().reshape(len(block), -1)
            )
            yield feature_map(statistics), block["label"].to_numpy()


def _build_normal_equations(
    examples: DataFrame, feature_map: FourierFeatureMap
) -> np.ndarray:
    """Return the Gram matrix of the features, augmented with the label in the last row and column."""
    size = 2 * feature_map.frequencies.shape[1] + 2

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram_matrix = np.zeros((size, size))
        for block in _blocks(batches, feature_map):
            augmented = np.column_stack(block)
            gram_matrix += augmented.T @ augmented
        yield pa.record_batch(
            {"cell": np.arange(gram_matrix.size), "value": gram_matrix.ravel()}
        )

    totals = (
        examples.mapInArrow(aggregate_partition, "cell long, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    return np.bincount(
        *(column.to_numpy() for column in totals.columns), size * size
    ).reshape(size, size)


def _bin_leave_one_out_scores(
    examples: DataFrame,
    feature_map: FourierFeatureMap,
    weights: np.ndarray,
    inverse: np.ndarray,
) -> list:
    """Bin the examples by leave-one-out score, which has a closed form for ridge regression."""

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for features, labels in _blocks(batches, feature_map):
            leverage = ((features @ inverse) * features).sum(axis=1)
            scores = ((features @ weights - leverage * labels) / (1 - leverage)).clip(
                *_SCORE_RANGE
            )
            yield pa.record_batch(
                {"score": np.round(scores / _BIN_WIDTH) * _BIN_WIDTH, "label": labels}
            )

    predictions = examples.mapInArrow(predict, "score double, label int")
    return sorted(
        predictions.groupBy("score").agg(F.count("*"), F.sum("label")).collect()
    )
