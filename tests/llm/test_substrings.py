"""Repeated passage removal matches a brute-force reference that indexes every window."""

import random

import numpy as np
import pyarrow as pa
import pytest

from starmill.llm import substrings
from starmill.llm.buckets import plan_bucket_layout
from starmill.llm.substrings import remove_repeated_passages
from starmill.llm.words import split_words
from tests.llm.support import (
    DOCS_SCHEMA,
    find_changed_columns,
    apply_random_edits,
    prose,
    add_conflicting_columns,
)
from tests.support import to_multiset


def brute_force(rows, window):
    tokenized = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, words in sorted(row for row in tokenized if row[0] is not None):
        for start in range(len(words) - window + 1):
            first_doc_ids.setdefault(tuple(words[start : start + window]), doc_id)
    for doc_id, words in tokenized:
        starts = range(len(words) - window + 1 if doc_id is not None else 0)
        duplicate_starts = (
            start
            for start in starts
            if first_doc_ids[tuple(words[start : start + window])] < doc_id
        )
        removed = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        yield doc_id, len(words), len(removed), [
            word for index, word in enumerate(words) if index not in removed
        ]


def assert_matches_brute_force(frame, rows, window=13, **options):
    actual = remove_repeated_passages(
        frame(rows, DOCS_SCHEMA).repartition(3), window, **options
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, (row.text or "").encode().split())
        for row in actual
    ]
    assert to_multiset(actual) == to_multiset(brute_force(rows, window))


@pytest.mark.parametrize("window", [2, 13])
def test_handles_edge_cases_and_overlapping_duplicates(frame, window):
    rng = random.Random(window)
    passages = [prose(rng, length) for length in (12, 13, 14, 60, 200)] + [
        ["same"] * 40,
        ["a", "b"] * 20,
    ]
    texts = [
        rng.choice([" ", "\n", " \t "]).join(
            prose(rng, rng.randrange(9))
            + apply_random_edits(rng, rng.choice(passages), n % 3)
        )
        for n in range(150)
    ]
    rows = list(zip(rng.sample(range(-200, 200), len(texts)), texts))
    long_text = " ".join(passages[4])
    rows += [
        (300, None),
        (301, ""),
        (302, " \n"),
        (None, long_text),
        (2**62, long_text),
        (303, long_text.upper()),
    ]
    rows += [rows[0], rows[1], (rows[2][0], long_text), (304, "\xa0".join(passages[3]))]
    assert_matches_brute_force(frame, rows, window)


def test_handles_frequent_passage_and_very_long_document(frame):
    rng = random.Random(1)
    common = prose(rng, 30)
    long_doc = prose(rng, 200_000)
    rows = [
        (n, " ".join(prose(rng, 10) + common[: rng.randrange(4, 31)] + prose(rng, 10)))
        for n in range(3_000)
    ]
    rows += [
        (5_000, " ".join(long_doc)),
        (5_001, " ".join(apply_random_edits(rng, long_doc, 50))),
    ]
    assert_matches_brute_force(frame, rows, windows_per_bucket=30_000)


def test_hash_collisions_are_resolved_by_comparing_words(monkeypatch):
    monkeypatch.setattr(
        substrings, "gram_hashes", lambda hashes, size: np.zeros(len(hashes), np.uint64)
    )
    payloads = [b"a b ", b"a c ", b"a b "]
    runs = pa.table(
        {
            "doc_id": [1, 2, 3],
            "text_hash": [0] * 3,
            "first": [0] * 3,
            "payload": payloads,
        }
    )
    assert substrings._find_duplicate_windows(runs, 2).to_pylist() == [
        {"doc_id": 3, "text_hash": 0, "first": 0, "end": 2}
    ]


def test_bucket_layout_scales_with_corpus_and_detects_hot_hashes(frame):
    rng = random.Random(2)
    docs = frame(
        [
            (doc_id, " ".join(["hot"] * 100 + prose(rng, 200)))
            for doc_id in range(1_000)
        ],
        DOCS_SCHEMA,
    )
    layout = plan_bucket_layout(
        docs, lambda texts, split=split_words: split(texts).hashes(), per_bucket=10_000
    )
    assert 25 <= layout.buckets <= 35
    assert layout.hot.tolist() == split_words(pa.array(["hot"])).hashes().tolist()


def test_preserves_whitespace_and_other_columns(frame):
    rows = [(1, "a b c", 5), (2, " Title\n\na b\tc\nend. ", 0), (3, None, 7)]
    cleaned = remove_repeated_passages(
        add_conflicting_columns(frame(rows, f"{DOCS_SCHEMA}, n_chars long")), window=3
    )
    assert to_multiset(cleaned.select("doc_id", "text", "n_chars")) == to_multiset(
        [rows[0], (2, " Title\n\nend. ", 13), rows[2]]
    )
    assert find_changed_columns(cleaned) == {"n_words"}


def test_empty_table(frame):
    assert_matches_brute_force(frame, [])
