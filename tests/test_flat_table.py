"""The flat table avoids shuffling the columns of broadcast products and returns the same rows as plain joins."""

import re

import pytest
from pyspark.sql import functions as F

from starmill.operators import joins
from starmill.plans import gold
from starmill.plans.layers import Layers
from starmill.sources.scratch import materialize
from tests.support import to_multiset


@pytest.fixture(autouse=True)
def small_broadcasts(spark, as_if_large):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "16k")


@pytest.fixture(scope="module")
def sales(spark):
    """Synthetic sales lines, each duplicated. Hot product keys are P1 (two spellings), P2, an unmatched key and null."""
    number_sql = "CASE n % 7 WHEN 0 THEN 'P1' WHEN 1 THEN 'p1 ' WHEN 2 THEN 'P2' WHEN 3 THEN ' P1' WHEN 4 THEN 'P' || n END"
    join_keys = {
        "sls_prd_key": F.expr(number_sql),
        "sls_cust_id": F.expr("nullif(n % 1100, 3)"),
    }
    other_columns = {
        name: F.col("n")
        for name in gold.FACT_COLUMNS.values()
        if name.startswith("sls_")
    }
    return materialize(
        spark.range(6_000)
        .selectExpr("id div 2 AS n")
        .withColumns(join_keys | other_columns)
    )


@pytest.fixture(scope="module")
def products(spark):
    """Product dimension in which P2 and the null product number have two rows each."""
    number_sql = "'P' || nullif(if(id < 1000, id, id % 4), 3) AS product_number"
    ids = spark.range(1_004).filter("id <> 1001")
    return materialize(
        ids.selectExpr(
            "id AS product_key",
            number_sql,
            "md5(string(nullif(id, 1))) AS product_name",
        )
    )


@pytest.fixture(scope="module")
def customers(spark):
    """Customer dimension in which the first ten IDs, one of them null, have two rows each."""
    columns = (
        "id AS customer_key",
        "nullif(id % 1000, 5) AS customer_id",
        "md5(string(id)) AS last_name",
    )
    return materialize(spark.range(1_010).selectExpr(*columns))


def build_flat_table(sales_lines, *dimension_tables):
    class StubLayers(Layers):
        sales, dimensions = sales_lines, dimension_tables

    return StubLayers(sales_lines.sparkSession, raw=None).flat_sales


def build_reference_join(sales, products, customers, columns):
    joined = sales.join(
        products, F.expr("upper(rtrim(sls_prd_key)) = product_number"), "left"
    )
    joined = joined.join(customers, F.expr("sls_cust_id = customer_id"), "left")
    return joined.select(*(gold.FACT_COLUMNS.get(name, name) for name in columns))


@pytest.mark.parametrize("few_products", [False, True])
def test_broadcast_products_are_joined_after_shuffle(
    sales, products, customers, few_products, capsys
):
    products = (
        materialize(products.filter("product_key % 1000 < 5").coalesce(1))
        if few_products
        else products
    )
    flat = build_flat_table(sales, products, customers)
    flat.explain()
    last_joins = re.findall(r"(\w+Join) .*LeftOuter", capsys.readouterr().out)[:2]
    assert last_joins == ["BroadcastHashJoin", "ShuffledHashJoin"]
    assert to_multiset(flat) == to_multiset(
        build_reference_join(sales, products, customers, flat.columns)
    )


@pytest.mark.parametrize("kept", ["false", "sls_prd_key IS NULL"])
def test_preserves_rows_without_hot_product_keys(sales, products, customers, kept):
    flat = build_flat_table(sales.filter(kept), products, customers)
    assert to_multiset(flat) == to_multiset(
        build_reference_join(sales.filter(kept), products, customers, flat.columns)
    )


def test_broadcast_subset_is_bounded_and_must_match_many_rows(
    spark, products, monkeypatch
):
    def get_broadcast_subset(number_sql: str):
        probe = joins.RowSample(
            spark.range(4_000).selectExpr(f"'P' || {number_sql} AS asked")
        )
        return joins.get_frequent_key_matches(
            probe, products, F.col("asked"), F.col("product_number")
        )

    monkeypatch.setattr(joins, "_MOST_COMMON_MATCHES", 2)
    assert to_multiset(
        get_broadcast_subset("(id % 8)").select("product_number")
    ) == to_multiset([("P1",), ("P4",)])
    assert get_broadcast_subset("(id % 1000)") is None
