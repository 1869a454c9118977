"""Test that earliest-deadline-first mixing keeps each source within one block of its target share."""

from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from starmill.llm import mixing
from starmill.llm.mixing import mix_sources, compute_temperature_shares
from tests.llm.support import (
    find_changed_columns,
    get_physical_plan,
    add_conflicting_columns,
)
from tests.support import to_multiset

DOC_SOURCES_SCHEMA = "doc_id long, source string"


def corpus(frame, source_sizes):
    return frame(list(enumerate(Counter(source_sizes).elements())), DOC_SOURCES_SCHEMA)


def earliest_deadline_first(shares, n_slots):
    scheduled_counts = dict.fromkeys(shares, 0)
    period = sum(shares.values())
    for slot in range(n_slots):
        ready_sources = [
            source
            for source, share in shares.items()
            if scheduled_counts[source] * period // share <= slot
        ]
        next_source = min(
            ready_sources,
            key=lambda source: -(
                -(scheduled_counts[source] + 1) * period // shares[source]
            ),
        )
        scheduled_counts[next_source] += 1
        yield next_source


@pytest.mark.parametrize(
    "shares", [{"a": 5, "b": 3, "c": 2, None: 1}, {"a": 194, "b": 2, "c": 26, None: 60}]
)
def test_every_prefix_is_within_one_block_of_target_weights(frame, shares):
    docs_df = corpus(frame, {"a": 400, "b": 7, "c": 40, None: 90})
    mixed_rows = (
        mix_sources(docs_df, shares, max_epochs=1_000).orderBy("slot").collect()
    )
    assert [row.slot for row in mixed_rows] == list(range(len(mixed_rows)))
    assert [row.source for row in mixed_rows] == list(
        earliest_deadline_first(shares, len(mixed_rows))
    )
    assert all(row.release <= row.slot < row.deadline for row in mixed_rows)
    assert (
        sorted(row.doc_id for row in mixed_rows if row.epoch == 0) == list(range(537))
        and mixed_rows[-1].epoch == 0
    )

    scheduled_counts = Counter()
    period = sum(shares.values())
    for prefix_length, row in enumerate(mixed_rows, start=1):
        scheduled_counts[row.source] += 1
        assert all(
            abs(scheduled_counts[source] - Fraction(share * prefix_length, period)) < 1
            for source, share in shares.items()
        )


def test_small_source_keeps_target_weight_under_skew_by_default(frame):
    docs_df = corpus(frame, {"hot": 3_000, "tiny": 2})
    shares = compute_temperature_shares(docs_df)
    mixed_rows = mix_sources(docs_df, shares).orderBy("slot").collect()
    assert [row.slot for row in mixed_rows] == list(range(len(mixed_rows)))
    assert sorted(row.doc_id for row in mixed_rows if row.epoch == 0) == list(
        range(3_002)
    )

    scheduled_counts = Counter()
    period = sum(shares.values())
    for prefix_length, row in enumerate(mixed_rows, start=1):
        scheduled_counts[row.source] += 1
        assert row.target_weight == shares[row.source] / period
        assert all(
            abs(scheduled_counts[source] - Fraction(share * prefix_length, period)) < 1
            for source, share in shares.items()
        )


def test_upsampled_source_is_fully_read_in_every_epoch(frame):
    mixed_df = mix_sources(
        corpus(frame, {"tiny": 2, "hot": 20_000}), {"hot": 1, "tiny": 1}, slots=40_000
    )
    assert to_multiset(mixed_df.select("slot")) == to_multiset(
        (slot,) for slot in range(40_000)
    )
    upsampled_df = mixed_df.filter(F.col("source") == "tiny").select("doc_id", "epoch")
    assert to_multiset(upsampled_df) == to_multiset(
        (doc_id, epoch) for doc_id in range(2) for epoch in range(10_000)
    )


def test_respects_slot_budget_and_max_epochs(frame):
    docs_df = corpus(frame, {"large": 100, "small": 2, "unwanted": 5})
    shares = {"large": 1, "small": 1, "unwanted": 0}
    assert to_multiset(
        mix_sources(docs_df, shares, slots=40, max_epochs=3).select("source")
    ) == {("large",): 20, ("small",): 6}


def test_blocks_can_be_measured_in_tokens(frame):
    rows = [(doc_id, "long", 50) for doc_id in range(20)] + [
        (doc_id, "short", 10) for doc_id in range(20, 120)
    ]
    mixed_df = mix_sources(
        frame(rows, f"{DOC_SOURCES_SCHEMA}, tokens int"),
        {"long": 1, "short": 1},
        F.col("tokens"),
        block_size=100,
    )
    blocks_df = mixed_df.groupBy("slot", "source").sum("tokens")
    assert to_multiset(blocks_df) == to_multiset(
        (slot, ["long", "short"][slot % 2], 100) for slot in range(20)
    )


def test_temperature_upweights_small_sources(frame):
    docs_df = corpus(frame, {"large": 900, None: 100})
    assert compute_temperature_shares(docs_df, exponent=0.5, resolution=100) == {
        "large": 75,
        None: 25,
    }


def test_handles_duplicate_rows_nulls_and_conflicting_columns(frame, capsys):
    docs_df = add_conflicting_columns(
        frame([(1, "a"), (1, "a"), (None, "a"), (None, None)], DOC_SOURCES_SCHEMA)
    )
    mixed_df = mix_sources(docs_df, {"a": 3, None: 1}, size=F.lit(None).cast("int"))
    assert sorted(row.slot for row in mixed_df.collect()) == [0, 1, 2, 3]
    assert find_changed_columns(mixed_df) == {"position", "slot"}
    plan = get_physical_plan(mixed_df, capsys)
    assert "SinglePartition" not in plan and "Python" not in plan


def test_output_is_independent_of_partitioning(frame, monkeypatch):
    docs_df = corpus(frame, {"a": 60, "b": 20})
    shares = {"a": 2, "b": 1}
    expected = to_multiset(mix_sources(docs_df.repartition(5), shares))
    monkeypatch.setattr(mixing, "shuffle_partitions", lambda spark: 1_000)
    assert to_multiset(mix_sources(docs_df.coalesce(1), shares)) == expected


def test_empty_table(frame):
    docs_df = corpus(frame, {})
    assert mix_sources(docs_df, compute_temperature_shares(docs_df)).count() == 0
