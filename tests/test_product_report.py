"""Tests that the product report looks up only the customers that can affect its totals."""

import pytest

from starmill.operators import joins
from starmill.reports import products, queries
from tests.support import assert_matches_statement, to_multiset, write_feeds


@pytest.fixture(scope="module")
def feeds(tmp_path_factory):
    """Write synthetic feeds. Customer 1 has three dimension rows, -1 has none; product B has two, D has no sales."""
    customer_ids = [*range(20), 2**40]
    return write_feeds(
        tmp_path_factory.mktemp("feeds"),
        crm_cust_info=[
            (n, f"KD{n % 1000}", "First", "Last", "S", "F", None)
            for n in customer_ids * 2
        ],
        erp_loc_a101=[("KD1", "DE")] * 3,
        crm_prd_info=[
            (1, key, "Tent", 1, "M", None, None)
            for key in ("SH-TN-A", "SH-TN-B", "SH-BG-B", "SH-TN-D")
        ],
        crm_sales_details=[
            (order, product, customer, 20240101, None, None, None, quantity, 3)
            for order, quantity in (("SO1", 2), ("SO1", 2), (None, None))
            for product in ("A", "b ", "C", None)
            for customer in (*customer_ids, -1, None)
        ],
    )


def test_only_unmatched_and_duplicate_customers_are_looked_up(
    spark, feeds, as_if_large, monkeypatch
):
    captured_dfs = []
    original_times_copies = products.times_copies
    monkeypatch.setattr(
        products,
        "times_copies",
        lambda df, *args: captured_dfs.append(df) or original_times_copies(df, *args),
    )
    assert_matches_statement(
        queries.report_products(spark, feeds), "report_products", feeds
    )
    assert [set(to_multiset(df.select("customer_id"))) for df in captured_dfs] == [
        {(1,), (-1,)}
    ]


def test_saturated_bitmap_filter_does_not_change_totals(
    spark, feeds, as_if_large, monkeypatch
):
    monkeypatch.setattr(joins, "_SIEVE_BITS", 1)
    assert_matches_statement(
        queries.report_products(spark, feeds), "report_products", feeds
    )


@pytest.mark.parametrize("kind", ["awkward", "empty"])
def test_report_matches_reference_sql_on_edge_case_and_empty_feeds(
    spark, request, as_if_large, kind
):
    folder = request.getfixturevalue(kind)
    assert_matches_statement(
        queries.report_products(spark, folder), "report_products", folder
    )
