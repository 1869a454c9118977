"""Test that winnowing finds the same benchmark n-grams as a brute-force search."""

import random
import re

import pytest

from starmill.llm import decontamination
from starmill.llm.decontamination import compute_benchmark_overlap, drop_contaminated
from tests.llm.support import (
    DOCS_SCHEMA,
    find_changed_columns,
    prose,
    add_conflicting_columns,
)
from tests.support import to_multiset

ITEMS_SCHEMA = "item_id long, text string"


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force(docs, items, window):
    item_ids_by_ngram = {}
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + window]), set()
            ).add(item_id)
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in docs):
        matched_positions, matched_item_ids = set(), set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), sorted(
            matched_item_ids - {None}
        )


def assert_matches_brute_force(frame, docs, items, window=10):
    overlap_df = compute_benchmark_overlap(
        frame(docs, DOCS_SCHEMA).repartition(3), frame(items, ITEMS_SCHEMA), window
    )
    assert to_multiset(overlap_df.drop("spans")) == to_multiset(
        brute_force(docs, items, window)
    )


@pytest.mark.parametrize(("window", "join_bits"), [(10, 24), (4, 2)])
def test_handles_varying_item_lengths_and_edge_case_rows(
    frame, monkeypatch, window, join_bits
):
    monkeypatch.setattr(decontamination, "_JOIN_BITS", join_bits)
    rng = random.Random(window)
    passages = [prose(rng, length) for length in [*range(1, 13), 40, 40]] + [
        ["same"] * 15
    ]
    items = [(item_id, ", ".join(words)) for item_id, words in enumerate(passages)]
    items += [
        (50, None),
        (51, "?!"),
        (52, items[12][1]),
        items[13],
        (None, "Nameless Item"),
    ]
    texts = []
    for _ in range(150):
        excerpt = rng.choice(passages)[rng.choice([0, 0, 1, 5]) :][
            : rng.choice([9, 10, 11, 99])
        ]
        words = (
            prose(rng, rng.randrange(5))
            + excerpt
            + prose(rng, rng.randrange(3))
            + excerpt[: rng.randrange(12)]
        )
        texts.append(
            rng.choice([" ", "-", ".\n", "_"])
            .join(words)
            .replace("w", rng.choice("wW"))
        )
    docs = [
        *enumerate(texts),
        (200, None),
        (201, ""),
        (None, items[12][1]),
        (0, texts[0]),
        (1, "a nameless item"),
    ]
    assert_matches_brute_force(
        frame, [*docs, (202, items[12][1].upper())], items, window
    )


def test_finds_ngram_at_any_offset_in_long_text(frame):
    rng = random.Random(0)
    item = prose(rng, 10)
    docs = [
        (offset, " ".join(prose(rng, offset) + item))
        for offset in [*range(240, 260), 511, 512, 200_000]
    ]
    assert_matches_brute_force(
        frame, [*docs, (1, " ".join(item * 3_000))], [(1, " ".join(item))]
    )


def test_matches_are_extended_to_maximal_spans(frame):
    docs_df = frame([(1, "x a b c d y y b c d")], DOCS_SCHEMA)
    items_df = frame([(1, "a b c d")], ITEMS_SCHEMA)
    assert [
        tuple(span)
        for span in compute_benchmark_overlap(docs_df, items_df, window=3).first().spans
    ] == [(1, 5), (7, 10)]


def test_drops_only_contaminated_rows(frame):
    rows = [
        (1, "What is the answer?"),
        (1, "same id"),
        (2, None),
        (None, "clean"),
        (3, "the answer"),
    ]
    filtered_df = drop_contaminated(
        add_conflicting_columns(frame(rows, DOCS_SCHEMA)),
        frame([(1, "what is the answer")], ITEMS_SCHEMA),
    )
    assert (
        to_multiset(filtered_df.select("doc_id", "text")) == to_multiset(rows[1:])
        and find_changed_columns(filtered_df) == set()
    )


def test_empty_tables(frame):
    assert_matches_brute_force(frame, [], [(1, "item")])
    assert_matches_brute_force(frame, [(1, "document")], [])
