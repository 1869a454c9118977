"""Per-task memory usage does not grow with table size or key skew."""

import re

import pytest
from pyspark.sql import functions as F

from starmill import schemas, session, tables
from starmill.learning import queries as learning
from starmill.learning import segments
from starmill.operators import joins
from starmill.operators.cube import cube_with_distinct
from starmill.operators.joins import lookup_skewed
from starmill.periods import AS_OF
from starmill.plans import gold
from starmill.plans.layers import StoredStar, open_layers
from starmill.quality import audits
from starmill.quality.profiles import profile_columns
from starmill.reports.customers import customer_rfm_values
from starmill.sources.scratch import materialize
from tests.support import to_multiset

LINE_COUNT = 60_000


@pytest.fixture
def small_tasks(monkeypatch):
    """Lower ROWS_PER_TASK so that `lines` needs 20 tasks, more than the shuffle partition count."""
    monkeypatch.setattr(session, "ROWS_PER_TASK", LINE_COUNT // 20, raising=False)


@pytest.fixture(scope="module")
def lines(spark):
    """Return a skewed DataFrame where key 0 has a third of the rows and all other keys have two rows each."""
    key = F.when(F.col("id") % 3 > 0, F.expr("id div 3") + 1).otherwise(0)
    return materialize(spark.range(LINE_COUNT, numPartitions=8).withColumn("key", key))


@pytest.fixture
def unsplit(spark, as_if_large):
    """Force shuffle joins, with a skew threshold high enough that AQE does not split any partition."""
    spark.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "256m"
    )


def count_matching_partitions(df, condition: str) -> int:
    with_partition_id = df.withColumn("task", F.spark_partition_id())
    return with_partition_id.agg(
        F.count_distinct(F.when(F.expr(condition), F.col("task")))
    ).first()[0]


def get_physical_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_cube_aggregates_before_expanding_grouping_sets(lines, small_tasks, capsys):
    df = lines.withColumns({"a": F.col("id") % 2, "b": F.nullifzero(F.col("id") % 5)})
    cube = cube_with_distinct(df, ["a", "b"], {"amount": "id"}, "key", "keys")
    after_explode, _, before_explode = get_physical_plan(cube, capsys).partition(
        "Generate explode"
    )
    assert "key#" not in after_explode and re.search(
        r"hashpartitioning\(key#\w+, 20\)", before_explode
    )
    expected = df.cube("a", "b").agg(
        F.grouping_id().alias("rolled_up"), F.sum("id"), F.count_distinct("key")
    )
    assert to_multiset(
        cube.select("a", "b", "rolled_up", "amount", "keys")
    ) == to_multiset(expected)


def test_rfm_aggregates_sales_before_customer_join(spark, awkward, capsys):
    layers = open_layers(spark, awkward)
    plan = get_physical_plan(
        customer_rfm_values(layers.sales, layers.customer_ids, AS_OF), capsys
    )
    assert plan.index("Join ") < plan.index("HashAggregate")


def test_segmentation_aggregates_sales_before_customer_join(
    spark, awkward, monkeypatch, capsys
):
    monkeypatch.setattr(segments, "customer_segments", lambda rfm_df: rfm_df)
    plan = get_physical_plan(learning.customer_segments(spark, awkward), capsys)
    assert plan.index("Join ") < plan.index("HashAggregate")


def test_rfm_order_count_scales_partitions_with_input_size(
    spark, lines, small_tasks, capsys
):
    sales = lines.selectExpr(
        "key AS sls_cust_id", "string(id div 6) AS sls_ord_num", "2L AS sls_sales"
    )
    customer_ids = spark.range(15_000).toDF("cst_id")
    rfm_df = customer_rfm_values(
        sales.withColumn("sls_order_dt", F.date_sub(F.lit(AS_OF), 3)),
        customer_ids,
        AS_OF,
    )
    assert re.search(
        r"hashpartitioning\(customer_id#\w+, 20\)", get_physical_plan(rfm_df, capsys)
    )
    assert to_multiset(rfm_df) == to_multiset(
        [(0, 3, 10_000, 40_000), *((key, 3, 1, 4) for key in range(1, 15_000))]
    )


@pytest.fixture
def star_inputs(spark, lines):
    """Return cleaned sales lines with a hot customer key, plus the product and customer dimension keys."""
    other_columns = [
        name for name in gold.FACT_COLUMNS.values() if name.startswith("sls_")
    ]
    return (
        lines.selectExpr(
            "key AS sls_cust_id",
            "string(id % 50) AS sls_prd_key",
            *(f"id AS {name}" for name in other_columns),
        ),
        spark.range(50).selectExpr("id AS product_key", "string(id) AS product_number"),
        spark.range(15_000).selectExpr("id AS customer_key", "id AS customer_id"),
    )


def test_flat_sales_distributes_hot_key_across_partitions(star_inputs, unsplit):
    flat_df = gold.flat_sales(*star_inputs)
    assert (
        flat_df.count() == LINE_COUNT
        and count_matching_partitions(flat_df, "customer_key = 0") > 3
    )


@pytest.mark.parametrize("hot", ["0", "-1", "NULL"])
def test_lookup_skewed_distributes_hot_keys_on_either_side_and_matches_left_join(
    spark, lines, unsplit, hot
):
    left_df = lines.selectExpr("id", f"if(key = 0, {hot}, key) AS asked")
    lookup_df = spark.range(30_000).selectExpr(
        "nullif(least(id div 2, 7500), 9) AS known", "id AS found"
    )
    joined_df = lookup_skewed(
        left_df, lookup_df, F.col("asked"), F.col("known"), left_df
    )
    assert to_multiset(joined_df) == to_multiset(
        left_df.join(lookup_df, F.col("asked") == F.col("known"), "left")
    )
    assert count_matching_partitions(joined_df, f"asked <=> {hot}") > 3


def test_fact_sales_distributes_hot_key_across_partitions(star_inputs, unsplit):
    fact_df = gold.fact_sales(*star_inputs)
    assert (
        fact_df.count() == LINE_COUNT
        and count_matching_partitions(fact_df, "customer_key = 0") > 3
    )


def test_fact_sales_samples_once_to_find_hot_keys_for_both_lookups(
    star_inputs, unsplit, monkeypatch
):
    sales = star_inputs[0]
    sampled_dfs, sample = [], type(sales).sample
    monkeypatch.setattr(
        type(sales),
        "sample",
        lambda df, *args, **kwargs: sampled_dfs.append(df)
        or sample(df, *args, **kwargs),
    )
    gold.fact_sales(*star_inputs)
    assert sum(df.inputFiles() == sales.inputFiles() for df in sampled_dfs) == 1


def test_finds_hot_keys_in_materialized_sample(lines):
    sample = joins.materialize_sample(lines)
    assert [
        joins.find_hot_keys(sample, key)
        for key in (F.col("key"), F.nullifzero("key"), F.col("id"))
    ] == [[0], [None], []]
    assert (
        joins.find_hot_keys(joins.materialize_sample(lines.limit(0)), F.col("key"))
        == []
    )


@pytest.fixture
def stored(warehouse, star_inputs):
    _, products, customers = star_inputs
    star = {
        "fact_sales": gold.fact_sales(*star_inputs),
        "dim_products": products,
        "dim_customers": customers,
    }
    warehouse.commit(
        warehouse.stage_all({tables.gold(name): df for name, df in star.items()})
    )
    return warehouse


def test_stored_star_join_distributes_hot_key_across_partitions(stored, unsplit):
    sales = StoredStar(stored).sales_with("customer_id")
    assert (
        sales.count() == LINE_COUNT
        and count_matching_partitions(sales, "customer_id = 0") > 1
    )


def test_profiling_scales_partitions_for_high_cardinality_column(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 60_000, raising=False)
    number_expr = (
        "CASE WHEN id % 3 > 0 THEN string(id) WHEN id > 0 THEN ' hot' END AS number"
    )
    profile = profile_columns(
        {"lines": spark.range(1_200_000).selectExpr(number_expr, "id % 4 AS kind")}
    )
    assert re.search(
        r"hashpartitioning\(number#\w+, 20\)", get_physical_plan(profile, capsys)
    )
    expected = [
        ("number", 1_200_000, 1, 800_001, 399_999, 7, 399_999),
        ("kind", 1_200_000, 0, 4, 300_000, None, None),
    ]
    assert to_multiset(profile.drop("table_name")) == to_multiset(expected)


def test_duplicate_sales_audit_scales_partitions_with_input_size(
    lines, small_tasks, capsys
):
    raw_df = lines.select(
        *(
            F.col("key").cast(field.dataType).alias(field.name)
            for field in schemas.RAW_SCHEMAS[schemas.SALES]
        )
    )
    duplicates = audits.duplicate_sales_lines(raw_df)
    assert re.search(
        r"hashpartitioning\(sls_ord_num.*, 20\)", get_physical_plan(duplicates, capsys)
    )
    expected = [
        (key, 2 if key else LINE_COUNT // 3) for key in range(LINE_COUNT // 3 + 1)
    ]
    assert to_multiset(duplicates.select("sls_cust_id", "copies")) == to_multiset(
        expected
    )


def test_count_star_links_distributes_hot_key_across_partitions(
    stored, unsplit, capsys
):
    star = StoredStar(stored)
    link_counts = audits.count_star_links(
        star.fact_sales, star.dim_customers, star.dim_products
    )
    assert re.search(
        r"hashpartitioning\(_asked#\w+, _wanted#",
        get_physical_plan(link_counts, capsys),
    )
    expected = [
        ("dim_customers", 15_000, 15_000),
        ("dim_products", 50, 50),
        ("fact_sales", LINE_COUNT, 49_998),
    ]
    assert to_multiset(link_counts) == to_multiset(expected)
