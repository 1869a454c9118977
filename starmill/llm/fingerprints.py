"""Similarity digests from statistically improbable features (Roussev, 2010).

Each byte window is ranked by how rare its entropy is in the corpus. A window that outranks its neighbours often
enough is selected as a feature. Selection depends only on nearby bytes, so a passage yields the same features
regardless of its position. A text's features are inserted into a chain of small Bloom filters, and the similarity of
two chains is measured by their bit overlap in excess of that expected by chance.
"""

import base64
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    map_slices,
    to_byte_buffer,
    hash_spans,
    concat_ranges,
    run_offsets,
    sliding_min,
    iter_text_slices,
)

_WINDOW_BYTES = 32
_ENTROPY_CLASSES = 1000
# Each run of `_WINDOW_BYTES` windows votes for its rarest window, which needs this many votes to become a feature.
_MIN_VOTES = 8
_FILTER_BITS = 2048
_FEATURES_PER_FILTER = 160
_BITS_PER_FEATURE = 5

# Windows are ranked in chunks of this size, which fits in the CPU cache and leaves 12 of 32 bits for the rank.
_CHUNK_WINDOWS = 2**16
_BIT_INDEX_BITS = 20
# Entropies are summed in fixed point with this many fractional bits, so rounding does not depend on adjacent texts.
_FRACTION_BITS = 8
# Two filters count as unrelated unless their overlap exceeds chance by this many standard deviations plus bits.
_NOISE_DEVIATIONS = 4
_NOISE_BITS = 3
_FILTER_PAIRS_PER_BATCH = 2**16


def compute_entropy_ranks(docs: DataFrame) -> list[int]:
    """Return the rank of each entropy class by its frequency across all windows in the corpus (0 is the rarest).

    Store the ranks with the fingerprints: fingerprints are only comparable if they were built with the same ranks.
    """

    def count_entropy_classes(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_ENTROPY_CLASSES + 1, np.int64)
        for batch in iter_text_slices(batches):
            data, offsets = _pad_texts(batch["text"])
            for start in range(0, len(data), _CHUNK_WINDOWS):
                counts += np.bincount(
                    _entropy_classes(data, offsets, start, start + _CHUNK_WINDOWS),
                    minlength=len(counts),
                )
        yield pa.record_batch(
            {"entropy": np.arange(_ENTROPY_CLASSES), "windows": counts[:-1]}
        )

    histogram = (
        docs.select("text")
        .mapInArrow(count_entropy_classes, "entropy long, windows long")
        .groupBy("entropy")
        .sum("windows")
    )
    window_counts = dict(histogram.collect())
    rarest_first = sorted(
        range(_ENTROPY_CLASSES),
        key=lambda entropy: (window_counts.get(entropy, 0), entropy),
    )
    return np.argsort(rarest_first).tolist()


def fingerprint(text: Column | str, ranks: Sequence[int]) -> Column:
    """Compute the Base64 similarity digest of a text, about a tenth of its length and at least 344 characters.

    Identical texts have identical digests. Text shorter than a window is one feature; null or empty text yields "".
    """

    @F.arrow_udf("string")
    def digest_udf(texts: pa.Array) -> pa.Array:
        return map_slices(partial(_compute_digests, ranks=ranks), texts)

    return digest_udf(text)


def fingerprint_similarity(
    left: Column | str, right: Column | str, containment: bool = False
) -> Column:
    """Estimate the fraction of features, from 0 to 1, shared by two fingerprints. Null is treated as empty.

    With `containment`, compute the fraction for each side separately and return the higher, which detects excerpts.
    Identical fingerprints score 1, even if empty. An empty fingerprint scores 0 against any non-empty one.
    """

    @F.arrow_udf("double")
    def similarity_udf(left_digests: pa.Array, right_digests: pa.Array) -> pa.Array:
        pairs = zip(
            left_digests.fill_null("").to_pylist(),
            right_digests.fill_null("").to_pylist(),
        )
        return pa.array(
            [_digest_similarity(*pair, containment) for pair in pairs], pa.float64()
        )

    return similarity_udf(left, right)


def _pad_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte buffer and offsets, padding short non-empty texts to one window with 0xFF (unused in UTF-8)."""
    data, offsets = to_byte_buffer(texts)
    lengths = np.diff(offsets)
    padding = np.where(lengths > 0, np.maximum(_WINDOW_BYTES - lengths, 0), 0)
    return np.insert(data, np.repeat(offsets[1:], padding), 0xFF), lengths_to_offsets(
        lengths + padding
    )


def _entropy_classes(
    data: np.ndarray, offsets: np.ndarray, first: int, end: int
) -> np.ndarray:
    """Return the entropy class of each window in [`first`, `end`), or `_ENTROPY_CLASSES` if not within one text."""
    classes = np.full(end - first, _ENTROPY_CLASSES, np.int32)
    in_bounds_classes = _rolling_entropy(data[max(first, 0) : end + _WINDOW_BYTES - 1])
    classes[max(-first, 0) :][: len(in_bounds_classes)] = in_bounds_classes
    text_ends = offsets[(offsets > first) & (offsets < end + _WINDOW_BYTES)]
    straddling = (text_ends[:, None] - first - np.arange(1, _WINDOW_BYTES)).ravel()
    classes[straddling[(straddling >= 0) & (straddling < len(classes))]] = (
        _ENTROPY_CLASSES
    )
    return classes


def _rolling_entropy(data: np.ndarray) -> np.ndarray:
    """Compute the entropy class of each sliding window incrementally.

    Entropy decreases with the sum of n * log(n) over a window's byte counts. Each byte updates that sum twice:
    on entering the window and on leaving it.
    """
    matches_before, matches_after = np.zeros((2, len(data)), np.uint8)
    for distance in range(1, _WINDOW_BYTES):
        equal = (data[distance:] == data[:-distance]).view(np.uint8)
        matches_before[distance:] += equal
        matches_after[:-distance] += equal
    counts = np.arange(_WINDOW_BYTES + 1)
    n_log_n = counts * np.log(counts.clip(1))
    increments = np.diff(
        (n_log_n / n_log_n[-1] * ((_ENTROPY_CLASSES - 1) << _FRACTION_BITS)).round()
    ).astype(np.int32)
    deltas = increments.take(matches_before)
    deltas[_WINDOW_BYTES:] -= increments.take(matches_after[:-_WINDOW_BYTES])
    return (
        _ENTROPY_CLASSES
        - 1
        - (np.cumsum(deltas, dtype=np.int32)[_WINDOW_BYTES - 1 :] >> _FRACTION_BITS)
    )


def _select_features(
    data: np.ndarray, offsets: np.ndarray, ranks: Sequence[int]
) -> np.ndarray:
    """Return the start offsets of the selected features. Ties between equally rare windows go to the first."""
    rank_keys = np.array([*ranks, _ENTROPY_CLASSES], np.uint32) << _BIT_INDEX_BITS
    margin = _WINDOW_BYTES - 1
    positions = np.arange(_CHUNK_WINDOWS + 2 * margin, dtype=np.uint32)
    feature_starts = [np.zeros(0, np.int64)]
    for start in range(0, len(data), _CHUNK_WINDOWS):
        classes = _entropy_classes(
            data, offsets, start - margin, start + _CHUNK_WINDOWS + margin
        )
        votes = sliding_min(rank_keys.take(classes) | positions, _WINDOW_BYTES)
        runs = run_offsets(votes)
        rank, position = np.divmod(
            votes[runs[:-1][np.diff(runs) >= _MIN_VOTES]].astype(np.int64),
            2**_BIT_INDEX_BITS,
        )
        is_chunk_feature = (
            (rank < _ENTROPY_CLASSES)
            & (position >= margin)
            & (position < margin + _CHUNK_WINDOWS)
        )
        feature_starts.append(start - margin + position[is_chunk_feature])
    return np.concatenate(feature_starts)


def _compute_digests(texts: pa.Array, ranks: Sequence[int]) -> pa.Array:
    data, offsets = _pad_texts(texts)
    starts = _select_features(data, offsets, ranks)
    hashes = hash_spans(data, starts, np.full(len(starts), _WINDOW_BYTES))
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    first_seen = np.sort(
        np.unique(
            hashes + text_indices.astype(np.uint64) * GOLDEN_GAMMA, return_index=True
        )[1]
    )
    hashes = hashes[first_seen]
    text_indices = text_indices[first_seen]

    feature_counts = np.bincount(text_indices, minlength=len(texts))
    chain_offsets = lengths_to_offsets(-(-feature_counts // _FEATURES_PER_FILTER))
    filter_indices = (
        chain_offsets[text_indices]
        + concat_ranges(0, feature_counts) // _FEATURES_PER_FILTER
    )
    bits = np.zeros((chain_offsets[-1], _FILTER_BITS), bool)
    for _ in range(_BITS_PER_FEATURE):
        hashes, bit_indices = np.divmod(hashes, _FILTER_BITS)
        bits[filter_indices, bit_indices] = True
    filters = np.packbits(bits, axis=1)
    return pa.array(
        [
            base64.b64encode(filters[start:end])
            for start, end in zip(chain_offsets, chain_offsets[1:])
        ],
        pa.string(),
    )


def _digest_similarity(left: str, right: str, containment: bool) -> float:
    if left == right or not (left and right):
        return float(left == right)
    chains = [
        np.frombuffer(base64.b64decode(digest), np.uint64).reshape(
            -1, _FILTER_BITS // 64
        )
        for digest in (left, right)
    ]
    batch_size = max(_FILTER_PAIRS_PER_BATCH // len(chains[1]), 1)
    left_overlap, right_overlap = 0.0, 0.0
    for start in range(0, len(chains[0]), batch_size):
        shared = _shared_bits(chains[0][start : start + batch_size, None], chains[1])
        left_overlap += shared.max(axis=1).sum()
        right_overlap = np.maximum(right_overlap, shared.max(axis=0))
    overlaps = np.array([left_overlap, right_overlap.sum()])
    totals = np.array([_popcount(chain).sum() for chain in chains])
    return min(
        float(
            (overlaps / totals).max() if containment else overlaps.sum() / totals.sum()
        ),
        1.0,
    )


def _shared_bits(left_filters: np.ndarray, right_filters: np.ndarray) -> np.ndarray:
    """Count the bits shared beyond chance, scaled so that a filter contained in another scores its full popcount."""
    left_bits = _popcount(left_filters)
    right_bits = _popcount(right_filters)
    expected_overlap = left_bits * right_bits / _FILTER_BITS
    excess = _popcount(left_filters & right_filters) - expected_overlap
    is_significant = (
        excess > _NOISE_DEVIATIONS * np.sqrt(expected_overlap) + _NOISE_BITS
    )
    return (
        is_significant * excess / (1 - np.maximum(left_bits, right_bits) / _FILTER_BITS)
    )


def _popcount(filters: np.ndarray) -> np.ndarray:
    return np.bitwise_count(filters).sum(axis=-1)
