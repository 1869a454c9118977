"""Vectorised tokenization of text batches into word byte offsets and hashes."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmill.llm.arrays import GOLDEN_GAMMA, to_byte_buffer, hash_spans, mix64


class Words(NamedTuple):
    """Word `i` is `data[starts[i]:ends[i]]`, and text `t` has the words from `bounds[t]` up to `bounds[t + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends - self.starts)


def encode_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as a byte buffer and offsets, appending a line feed to each so that no word spans two texts."""
    return to_byte_buffer(
        pc.binary_join_element_wise(texts.cast(pa.binary()).fill_null(b""), b"", b"\n")
    )


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace. A null text has no words."""
    data, bounds = encode_lines(texts)
    return tokenize_by_mask(data, bounds, ~is_space(data))


def tokenize_by_mask(
    data: np.ndarray, bounds: np.ndarray, word_mask: np.ndarray
) -> Words:
    """Tokenize the output of `encode_lines`, treating each run of true values in `word_mask` as a word."""
    edges = np.flatnonzero(np.diff(word_mask, prepend=False))
    starts = edges[::2].copy()
    ends = edges[1::2].copy()
    return Words(data, starts, ends, np.searchsorted(starts, bounds))


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and the control characters from tab to carriage return."""
    return (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))


def gram_hashes(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a hash of each complete n-gram of `ngram_size` consecutive words."""
    count = max(len(word_hashes) - ngram_size + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for offset in range(ngram_size):
        hashes *= GOLDEN_GAMMA
        hashes += word_hashes[offset : offset + count]
    return mix64(hashes)
