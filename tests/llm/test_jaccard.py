"""Test the prefix-tree Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmill.llm import jaccard
from starmill.llm.jaccard import drop_near_duplicates, similarity_classes
from starmill.llm.prefix_tree import PrefixTreeJoin
from tests.llm.support import (
    DOCS_SCHEMA,
    find_changed_columns,
    apply_random_edits,
    prose,
    add_conflicting_columns,
)
from tests.support import to_multiset


def brute_force(rows, shingle_size, threshold_percent):
    tokenized_docs = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
            if words
        }
        for words in tokenized_docs
    ]
    degrees = [0] * len(rows)
    components = [{index} for index in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        intersection_size = len(shingle_sets[left] & shingle_sets[right])
        if intersection_size and 100 * intersection_size >= threshold_percent * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - intersection_size
        ):
            degrees[left], degrees[right] = degrees[left] + 1, degrees[right] + 1
            if components[left] is not components[right]:
                components[left] |= components[right]
                for member in components[right]:
                    components[member] = components[left]
    for (doc_id, _), shingles, component, degree in zip(
        rows, shingle_sets, components, degrees
    ):
        yield doc_id, len(shingles), min(
            {rows[member][0] for member in component} - {None}, default=None
        ), degree


def assert_matches_brute_force(
    frame, rows, shingle_size=5, threshold_percent=75, **kwargs
):
    classes_df = similarity_classes(
        frame(rows, DOCS_SCHEMA).repartition(3),
        shingle_size,
        threshold_percent,
        **kwargs,
    )
    assert to_multiset(classes_df) == to_multiset(
        brute_force(rows, shingle_size, threshold_percent)
    )


@settings(max_examples=300)
@given(
    st.lists(
        st.sets(st.sampled_from([0, 1, 2, 63, 64, 65, 190]), min_size=1).map(sorted),
        min_size=1,
        max_size=12,
    ),
    st.sets(st.sampled_from([0, 1, 2, 63, 64, 65])),
    st.sampled_from([30, 50, 75, 100]),
    st.booleans(),
)
def test_prefix_tree_join_emits_each_owned_similar_pair_once(
    shingle_sets, unowned_shingles, threshold_percent, is_self_join
):
    sizes = np.array(
        [len(shingles) + index % 2 for index, shingles in enumerate(shingle_sets)]
    )
    set_ids = np.arange(len(shingle_sets))
    offsets = np.cumsum([0, *map(len, shingle_sets)])
    owned_mask = ~np.isin(np.arange(191), list(unowned_shingles))
    join_sides = (set_ids, set_ids) if is_self_join else (set_ids[::2], set_ids[1::2])
    matches = PrefixTreeJoin(
        np.concatenate(shingle_sets), offsets, sizes, owned_mask, threshold_percent
    ).partners(*join_sides)

    def is_expected_pair(left, right):
        intersection = set(shingle_sets[left]) & set(shingle_sets[right])
        is_similar = 100 * len(intersection) >= threshold_percent * (
            sizes[left] + sizes[right] - len(intersection)
        )
        return (
            is_similar
            and min(intersection) not in unowned_shingles
            and (is_self_join or (left + right) % 2)
        )

    pairs = sorted(
        tuple(sorted((set_id, match_id)))
        for set_id, match_ids in matches
        for match_id in match_ids
    )
    assert pairs == [
        pair for pair in combinations(set_ids, 2) if is_expected_pair(*pair)
    ]


@pytest.mark.parametrize(
    ("size", "percent", "per_tile"), [(5, 75, 1_500_000), (2, 50, 2_000)]
)
def test_handles_clusters_transitive_chains_and_edge_case_rows(
    frame, size, percent, per_tile
):
    rng = random.Random(size)
    originals = [prose(rng, length) for length in (8, 30, 60, 60, 150)]
    edit_chain = [prose(rng, 80)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    near_duplicates = [
        apply_random_edits(rng, rng.choice(originals), rng.randrange(5))
        for _ in range(200)
    ]
    small_vocab_docs = [
        prose(rng, rng.randrange(1, 12), vocabulary=2) for _ in range(80)
    ]
    texts = [
        " ".join(words) for words in near_duplicates + edit_chain + small_vocab_docs
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    rows += [(600, None), (601, None), (602, ""), (603, "\n")]
    rows += [(604, "Two Words"), (605, " two\twords"), (606, "É"), (607, "é")]
    rows += [
        rows[0],
        (rows[1][0], "another text, same id"),
        (None, texts[2]),
        (None, "alone"),
        (2**62, texts[3]),
    ]
    assert_matches_brute_force(frame, rows, size, percent, shingles_per_tile=per_tile)


def test_similarity_threshold_is_inclusive(frame):
    words = prose(random.Random(0), 104, vocabulary=10**9)
    rows = [(1, " ".join(words)), (2, " ".join(words[:79])), (3, " ".join(words[26:]))]
    assert to_multiset(similarity_classes(frame(rows, DOCS_SCHEMA))) == to_multiset(
        [(1, 100, 1, 1), (2, 75, 1, 1), (3, 74, 3, 0)]
    )


def test_handles_large_duplicate_groups_and_very_long_texts(frame):
    rng = random.Random(3)
    base_words = prose(rng, 40)
    long_doc_words = prose(rng, 150_000)
    near_duplicates = [
        (index, " ".join(apply_random_edits(rng, base_words, rng.randrange(1, 3))))
        for index in range(500)
    ]
    long_docs = [
        (500, " ".join(long_doc_words)),
        (501, " ".join(apply_random_edits(rng, long_doc_words, 100))),
    ]
    exact_duplicates = [(index, " ".join(base_words)) for index in range(1_000, 7_000)]
    docs_df = frame(
        near_duplicates + long_docs + exact_duplicates, DOCS_SCHEMA
    ).repartition(3)
    actual = similarity_classes(
        docs_df, shingles_per_bucket=25_000, shingles_per_tile=40_000
    ).collect()

    expected = {
        row[0]: row
        for row in brute_force(
            near_duplicates + long_docs + exact_duplicates[:1], 5, 75
        )
    }
    degrees_without_duplicates = {
        row[0]: row[3] for row in brute_force(near_duplicates + long_docs, 5, 75)
    }
    for doc_id, n_shingles, component_id, n_links in actual:
        _, expected_n_shingles, expected_component_id, degree = expected[
            min(doc_id, 1_000)
        ]
        matches_duplicates = (
            doc_id >= 1_000 or degree > degrees_without_duplicates[doc_id]
        )
        assert (n_shingles, component_id, n_links) == (
            expected_n_shingles,
            expected_component_id,
            degree + matches_duplicates * (len(exact_duplicates) - 1),
        )
    assert len(actual) == docs_df.count()


def test_texts_differing_only_in_unique_words_are_grouped_before_comparison(
    spark, monkeypatch
):
    rng = random.Random(5)
    tiled_counts = []
    original_tiles = jaccard._tiles
    monkeypatch.setattr(
        jaccard,
        "_tiles",
        lambda groups_df, *args: tiled_counts.append(groups_df.count())
        or original_tiles(groups_df, *args),
    )
    templates = F.lit([" ".join(prose(rng, 20)) for _ in range(3)])
    # Texts from template 0 all match each other, those from template 1 match only the unmodified template,
    # and those from template 2 have no matches.
    n_suffix_words = (
        F.when(F.col("id") % 3 == 0, 1).when(F.col("id") > 1, 4).otherwise(0)
    )
    text_col = F.concat(
        templates[F.col("id") % 3],
        F.repeat(F.format_string(" n%d", "id"), n_suffix_words),
    )
    classes_df = similarity_classes(
        spark.range(30_000).select(F.col("id").alias("doc_id"), text_col.alias("text"))
    )
    expected = [
        (n, *[(0, 9_999), (1, 9_999 if n == 1 else 1), (n, 0)][n % 3])
        for n in range(30_000)
    ]
    assert to_multiset(classes_df.drop("n_shingles")) == to_multiset(
        expected
    ) and tiled_counts == [4]


def test_indexes_only_one_text_per_candidate_shingle_set(frame, monkeypatch):
    rng = random.Random(6)
    indexed_counts = []
    original_ordered_sets = jaccard._ordered_sets

    def ordered_sets_spy(docs_df, *args):
        indexed_counts.append(docs_df.count())
        return original_ordered_sets(docs_df, *args)

    monkeypatch.setattr(jaccard, "_ordered_sets", ordered_sets_spy)
    footer = prose(rng, 10)
    originals = [prose(rng, 60, vocabulary=10**9) + footer for _ in range(300)]
    texts = (
        originals + [[*words, "more"] for words in originals[:5]] + [originals[0]] * 20
    )
    assert_matches_brute_force(
        frame,
        [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)],
        shingles_per_bucket=1_000,
    )
    assert indexed_counts == [10]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(frame):
    text = " ".join(prose(random.Random(4), 50))
    rows = [
        (7, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text),
        (8, None),
        (9, None),
        (10, "other"),
    ]
    deduplicated_df = drop_near_duplicates(
        add_conflicting_columns(frame(rows, DOCS_SCHEMA))
    )
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        [rows[1], *rows[4:]]
    )
    assert find_changed_columns(deduplicated_df) == set()


def test_empty_table(frame):
    assert_matches_brute_force(frame, [])
