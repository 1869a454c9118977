"""Trie-based set similarity join over the few thousand sorted sets held by a single task."""

from collections.abc import Iterator
from typing import TypeVar

import numpy as np
from pyspark.sql import Column

from starmill.llm.arrays import sequence_indices, run_offsets

Counts = TypeVar("Counts", np.ndarray, Column)


def is_similar(
    overlap: Counts, size: Counts, other_size: Counts, threshold_percent: int
) -> Counts:
    """Return whether the Jaccard similarity of two sets is at least `threshold_percent`."""
    return 100 * overlap >= threshold_percent * (size + other_size - overlap)


class PrefixTreeJoin:
    """Similarity join over sets of ascending token IDs, where set `i` is `tokens[bounds[i]:bounds[i + 1]]`.

    `sizes` includes tokens that were dropped because they occur in only one set. A pair is emitted only if its
    first common token is `owned` by this task, so a pair seen by several tasks is counted exactly once.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        bounds: np.ndarray,
        sizes: np.ndarray,
        owned: np.ndarray,
        threshold_percent: int,
    ):
        self._tokens = tokens
        self._bounds = bounds
        self._sizes = sizes
        self._owned = owned
        self._percent = threshold_percent
        self._lengths = np.diff(bounds)
        set_ids = sequence_indices(bounds)
        self._places = set_ids * len(owned) + tokens
        self._bits = np.zeros((len(owned) // 64 + 1, len(sizes)), np.uint64)
        run_starts = run_offsets(set_ids, tokens // 64)[:-1]
        self._bits[tokens[run_starts] // 64, set_ids[run_starts]] = _pack_bitset_words(
            tokens, run_starts
        )

    def partners(
        self, indexed: np.ndarray, probes: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield indexed sets with their similar probe sets. Two sets present on both sides are compared only once.

        In lexicographic order, each node of the compressed trie is a range of the indexed sets. All probes traverse
        the trie together, and their overlap with a node's path is computed once for the whole subtree. A probe is
        pruned from the subtree as soon as the remaining tokens on either side cannot reach the required overlap.
        """
        indexed = np.array(
            sorted(
                indexed, key=lambda set_id: self._set(set_id).astype(">u4").tobytes()
            ),
            int,
        )
        rank = np.full(len(self._sizes), len(indexed))
        rank[indexed] = np.arange(len(indexed))
        stack = (
            [(indexed, 0, probes, np.zeros(len(probes), int))] if len(indexed) else []
        )
        while stack:
            set_ids, depth, probes, overlaps = stack.pop()
            is_later = rank[probes] > rank[set_ids[0]]
            if not is_later.any():
                continue
            depth, probes, overlaps = self._follow_edge(
                set_ids, depth, probes[is_later], overlaps[is_later]
            )
            if not len(probes):
                continue
            is_terminal = self._lengths[set_ids] == depth
            for set_id in set_ids[is_terminal]:
                similar = is_similar(
                    overlaps, self._sizes[set_id], self._sizes[probes], self._percent
                )
                yield set_id, probes[similar & (rank[probes] > rank[set_id])]
            set_ids = set_ids[~is_terminal]
            child_offsets = run_offsets(self._tokens[self._bounds[set_ids] + depth])
            stack += [
                (set_ids[start:end], depth, probes, overlaps)
                for start, end in zip(child_offsets, child_offsets[1:])
            ]

    def _set(self, set_id: int) -> np.ndarray:
        return self._tokens[self._bounds[set_id] : self._bounds[set_id + 1]]

    def _follow_edge(
        self, set_ids: np.ndarray, depth: int, probes: np.ndarray, overlaps: np.ndarray
    ) -> tuple[int, np.ndarray, np.ndarray]:
        """Advance past the sets' common prefix and return the new depth, the unpruned probes and their overlaps."""
        edge = _common_prefix(
            self._set(set_ids[0])[depth:], self._set(set_ids[-1])[depth:]
        )
        if not len(edge):
            return depth, probes, overlaps
        run_starts = run_offsets(edge // 64)[:-1]
        word_indices = edge[run_starts] // 64
        common_bits = (
            self._bits[word_indices[:, None], probes]
            & _pack_bitset_words(edge, run_starts)[:, None]
        )
        edge_overlaps = np.bitwise_count(common_bits).sum(axis=0, dtype=int)

        newly_overlapping = np.flatnonzero((overlaps == 0) & (edge_overlaps > 0))
        first_word = (common_bits[:, newly_overlapping] != 0).argmax(axis=0)
        bits = common_bits[first_word, newly_overlapping]
        is_owned = np.ones(len(probes), bool)
        is_owned[newly_overlapping] = self._owned[
            64 * word_indices[first_word] + np.bitwise_count(~bits & (bits - 1))
        ]

        depth = depth + len(edge)
        overlaps = overlaps + edge_overlaps
        next_positions = np.searchsorted(
            self._places, probes * len(self._owned) + edge[-1], "right"
        )
        remaining = np.minimum(
            self._bounds[probes + 1] - next_positions,
            self._lengths[set_ids].max() - depth,
        )
        can_match = is_similar(
            overlaps + remaining,
            self._sizes[set_ids].min(),
            self._sizes[probes],
            self._percent,
        )
        return depth, probes[is_owned & can_match], overlaps[is_owned & can_match]


def _common_prefix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left = left[: len(right)]
    mismatches = np.flatnonzero(left != right[: len(left)])
    return left[: mismatches[0]] if len(mismatches) else left


def _pack_bitset_words(tokens: np.ndarray, run_starts: np.ndarray) -> np.ndarray:
    """Pack each run of tokens, delimited by `run_starts`, into one 64-bit word."""
    return np.bitwise_or.reduceat(
        np.uint64(1) << (tokens % 64).astype(np.uint64), run_starts
    )
