"""Tests that orphan detection is exact and does not shuffle order lines with valid foreign keys."""

import pytest

from starmill.plans import gold
from starmill.plans.layers import open_layers
from starmill.quality import queries
from starmill.sources.scratch import materialize
from tests.support import assert_matches_statement, to_multiset, write_feeds


@pytest.fixture
def small_broadcasts(spark):
    config_key = "spark.sql.autoBroadcastJoinThreshold"
    original_threshold = spark.conf.get(config_key)
    spark.conf.set(config_key, "16k")
    yield
    spark.conf.set(config_key, original_threshold)


def test_stored_fact_is_checked_against_large_dimensions_without_shuffle(
    spark, frame, small_broadcasts, capsys
):
    keys_df = materialize(
        spark.range(-70, 50_000)
        .filter("id <> 127")
        .union(frame([(2**62,), (5,), (None,)], "id long"))
    )
    valid_keys = [-70, -1, 0, 5, 63, 64, 49_999, 2**62]
    orphan_keys = [-71, 127, 50_000, 2**62 + 1, None]
    expected = [
        (*pair, key in orphan_keys)
        for key in valid_keys + orphan_keys
        for pair in ((key, 1), (1, key))
    ]
    fact_df = materialize(
        frame([row[:2] for row in expected], "customer_key long, product_key long")
    )
    flagged_df = gold.flag_orphans(
        fact_df, keys_df.toDF("customer_key"), keys_df.toDF("product_key")
    )
    flagged_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert to_multiset(flagged_df) == to_multiset(expected)


@pytest.fixture(scope="module")
def feeds(tmp_path_factory):
    """Write synthetic feeds with many customers. Customer 1 has three dimension rows and product B has two."""
    return write_feeds(
        tmp_path_factory.mktemp("feeds"),
        crm_cust_info=[
            (n, f"KD{n}", f"First {n}", f"Last {n}", "S", "F", None)
            for n in range(20_000)
        ],
        erp_loc_a101=[("KD1", "DE")] * 3,
        crm_prd_info=[
            (1, key, "Tent", 1, "M", None, None)
            for key in ("SH-TN-A", "SH-TN-B", "SH-BG-B")
        ],
        crm_sales_details=[
            ("SO1", product, customer, 20240101, 20240102, 20240103, 1, 1, 1)
            for product in ("A", "b ", "C", None)
            for customer in (0, 0, 1, -1, None)
        ],
    )


def test_only_orphans_are_joined_to_large_dimensions(
    spark, feeds, small_broadcasts, capsys
):
    open_layers(spark, feeds).checked_sales.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert_matches_statement(
        queries.check_fact_orphans(spark, feeds), "check_fact_orphans", feeds
    )
