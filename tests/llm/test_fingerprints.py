"""Test fingerprint feature selection and document similarity scoring."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from starmill.llm import fingerprints
from starmill.llm.fingerprints import (
    compute_entropy_ranks,
    fingerprint,
    fingerprint_similarity,
)
from tests.llm.support import DOCS_SCHEMA, prose

RANKS = random.Random(0).sample(range(1_000), 1_000)


def generate_text(seed, n_words):
    return " ".join(prose(random.Random(seed), n_words))


def test_rolling_entropy_matches_per_window_entropy():
    data = (generate_text(1, 60) + "x" * 40 + "".join(map(chr, range(48, 90)))).encode()
    window_counts = [
        Counter(data[start : start + 32]).values() for start in range(len(data) - 31)
    ]
    expected = [
        999 * -sum(n / 32 * math.log2(n / 32) for n in counts) / 5
        for counts in window_counts
    ]
    assert np.allclose(
        fingerprints._rolling_entropy(np.frombuffer(data, np.uint8)),
        expected,
        atol=1.01,
    )


def test_selects_features_by_vote_threshold_independently_of_adjacent_texts(
    monkeypatch,
):
    monkeypatch.setattr(fingerprints, "_CHUNK_WINDOWS", 50)
    data, offsets = fingerprints._pad_texts(
        pa.array(
            [generate_text(2, 90), "", "tiny", None, generate_text(3, 7), "z" * 200]
        )
    )
    expected = []
    for start, end in zip(offsets, offsets[1:]):
        entropies = fingerprints._rolling_entropy(data[start:end])
        ranked_windows = [
            (RANKS[entropy], start + n) for n, entropy in enumerate(entropies)
        ]
        votes = Counter(
            min(ranked_windows[max(n, 0) : n + 32])[1]
            for n in range(-31, len(ranked_windows))
            if ranked_windows
        )
        expected += sorted(position for position, count in votes.items() if count >= 8)
    assert fingerprints._select_features(data, offsets, RANKS).tolist() == expected


def test_similarity_reflects_text_overlap(frame):
    text = generate_text(4, 400)
    other_text = generate_text(5, 400)
    long_text = generate_text(6, 300_000)
    pairs = {
        "equal": (text, text),
        "half": (text, text[: len(text) // 2] + other_text[len(other_text) // 2 :]),
        "shifted": (text, "New start. " + text),
        "unrelated": (text, other_text),
        "book": (
            long_text,
            long_text[: len(long_text) // 2] + generate_text(7, 150_000),
        ),
        "excerpt": (long_text[-1_500:], long_text),
        "book and page": (long_text, text),
        "both empty": (None, ""),
        "one empty": (text, None),
        "tiny": ("a", "b"),
    }
    pairs_df = frame(
        [(name, *pair) for name, pair in pairs.items()],
        "name string, text string, other string",
    )
    left, right = (
        fingerprint(column, compute_entropy_ranks(pairs_df))
        for column in ("text", "other")
    )
    scores = pairs_df.select(
        "name",
        fingerprint_similarity(left, right),
        fingerprint_similarity(right, left),
        fingerprint_similarity(left, right, containment=True),
    ).collect()
    similarity = {row[0]: row[1] for row in scores}
    containment = {row[0]: row[3] for row in scores}
    assert all(row[1] == pytest.approx(row[2]) for row in scores)
    assert [
        similarity[name]
        for name in ("equal", "both empty", "unrelated", "one empty", "tiny")
    ] == [1, 1, 0, 0, 0]
    assert (
        0.4 < similarity["half"] < 0.6
        and 0.45 < similarity["book"] < 0.55
        and similarity["shifted"] > 0.95
    )
    assert (
        similarity["excerpt"] < 0.01 < 0.5 < containment["excerpt"]
        and containment["book and page"] < 0.05
    )


def test_entropy_ranking_puts_common_values_last_and_handles_empty_table(frame):
    assert (
        compute_entropy_ranks(frame([(1, "z" * 100), (2, None)], DOCS_SCHEMA))[0] == 999
    )
    empty_df = frame([], DOCS_SCHEMA)
    assert (
        empty_df.select(fingerprint("text", compute_entropy_ranks(empty_df))).count()
        == 0
    )
