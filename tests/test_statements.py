"""Tests that each named query with reference SQL returns the same columns, types and rows as that SQL."""

from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from starmill.loads.silver import create_temp_silver_layer
from starmill.queries import named_queries
from starmill.statements import find_statement_files
from tests.support import assert_matches_statement, get_data_folder

QUERIES = named_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in find_statement_files()]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]
SENSITIVE_TO_EMPTY_FEEDS = [
    "load_bronze",
    "csv_rejects",
    "warehouse_refresh_restart",
    "cleansing_rule_counts",
    "delivery_volumes",
    "halt_on_impossible_dates",
    "fact_sales_historic_cost",
    "customer_rfm_scores",
    "product_abc_classes",
    "open_order_backlog",
    "stream_sales_files",
    "stream_dedup_sales",
    "frequent_baskets",
    "customer_identity_clusters",
]
STAR_SCHEMA_QUERIES = [
    "report_sales_monthly",
    "report_customers",
    "sales_by_demographics",
    "top_products_per_market",
    "check_fact_orphans",
]
CASES = [
    *((name, feeds) for name in QUERIES_WITH_SQL for feeds in ("supplied", "awkward")),
    *((name, "empty") for name in SENSITIVE_TO_EMPTY_FEEDS),
]


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward, empty) -> dict[tuple[str, str], Future]:
    """Return a future for each selected case. Cases run concurrently because a single one leaves most cores idle."""
    folders = {
        "supplied": get_data_folder("sf0.001"),
        "awkward": awkward,
        "empty": empty,
    }

    def compare(name: str, feeds: str) -> None:
        assert_matches_statement(
            QUERIES[name](spark, folders[feeds]), name, folders[feeds]
        )

    selected_cases = [
        test.callspec.params
        for test in request.session.items
        if "comparisons" in test.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        return {
            (case["name"], case["feeds"]): pool.submit(compare, **case)
            for case in selected_cases
        }


@pytest.mark.parametrize(("name", "feeds"), CASES)
def test_query_matches_reference_sql(comparisons, name, feeds):
    comparisons[name, feeds].result()


@pytest.mark.parametrize(
    "name",
    [
        "sales_flat_table",
        "monthly_sales_by_category",
        "shipping_lead_times",
        "product_abc_classes",
    ],
)
def test_query_matches_reference_sql_without_broadcast_joins(
    spark, as_if_large, awkward, name
):
    assert_matches_statement(QUERIES[name](spark, awkward), name, awkward)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_approximate_queries_and_models_accept_empty_feeds(spark, empty, name):
    rows = [tuple(row) for row in QUERIES[name](spark, empty).collect()]
    assert rows == ([("all", None, 0, 0)] if name == "approx_active_customers" else [])


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []


def test_every_query_is_listed_in_docs():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in QUERIES if f"`{name}`" not in docs_text] == []
