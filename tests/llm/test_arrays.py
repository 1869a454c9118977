"""Test the array helpers against pure Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starmill.llm.arrays import (
    lengths_to_offsets,
    find_hashes,
    sliding_min,
    segment_unique,
    segment_sums,
    iter_text_slices,
)
from starmill.llm.words import split_words

many_examples = settings(max_examples=200)
texts = st.lists(st.none() | st.text(" \t\n\x0b\x00aé\xa0𝄞", max_size=40))
sequences = st.lists(st.lists(st.integers(0, 9)))


@many_examples
@given(texts)
def test_split_words_splits_on_ascii_whitespace_and_hashes_consistently(input_texts):
    words = split_words(pa.array(["sliced off", *input_texts], pa.string())[1:])
    expected = [(text or "").encode().split() for text in input_texts]
    actual = [
        words.data[start:end].tobytes() for start, end in zip(words.starts, words.ends)
    ]
    assert actual == sum(expected, []) and words.counts().tolist() == list(
        map(len, expected)
    )
    assert (
        len(set(actual))
        == len(set(words.hashes()))
        == len(set(zip(actual, words.hashes())))
    )


@many_examples
@given(sequences)
def test_segment_sums_and_segment_unique_match_reference(segments):
    values = np.array(sum(segments, []), int)
    offsets = lengths_to_offsets(np.array(list(map(len, segments)), int))
    assert segment_sums(values, offsets).tolist() == list(map(sum, segments))
    unique_values, unique_offsets = segment_unique(values, offsets)
    assert [
        unique_values[start:end].tolist()
        for start, end in zip(unique_offsets, unique_offsets[1:])
    ] == [sorted(set(segment)) for segment in segments]


@many_examples
@given(st.lists(st.integers(0, 99)), st.integers(1, 13))
def test_sliding_min_matches_reference(values, width):
    expected = [
        min(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    assert sliding_min(np.array(values, int), width).tolist() == expected


def test_find_hashes_excludes_prefilter_false_positives():
    match_indices, lookup_indices = find_hashes(
        np.array([5, 2**40 + 5, 2**63 + 5, 9], np.uint64),
        np.array([1, 2**40 + 5], np.uint64),
    )
    assert (match_indices.tolist(), lookup_indices.tolist()) == ([1], [1])


def test_text_slices_have_bounded_size_and_preserve_all_rows():
    batch = pa.record_batch({"text": ["x" * 300_000, None, ""] * 20})
    slices = list(iter_text_slices([batch, batch[:0]]))
    assert (
        pa.concat_batches(slices) == batch
        and max(batch_slice.nbytes for batch_slice in slices) < 1_500_000
    )
