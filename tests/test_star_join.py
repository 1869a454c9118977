"""Tests that a star join with two large dimensions matches two left joins, using one fact shuffle and no sort."""

import pytest
from pyspark.sql import functions as F

from starmill import session
from starmill.operators.grid import ROWS_PER_BAND, choose_grid_shape
from starmill.operators.joins import lookup_skewed
from starmill.plans import gold
from starmill.sources.scratch import materialize
from tests.support import to_multiset


@pytest.fixture(scope="module")
def fact(spark):
    """Build a skewed fact table: a third of the rows have customer 0, a quarter have product 1. Some keys are null."""
    keys = (
        "if(id % 3 = 0, 0, nullif(id % 700, 5)) AS customer_key",
        "if(id % 4 = 0, 1, nullif(id % 90, 7)) product_key",
    )
    return materialize(spark.range(30_000, numPartitions=8).selectExpr("id", *keys))


def test_fact_table_is_shuffled_once_for_both_dimensions(
    spark, fact, as_if_large, capsys
):
    customers_df = spark.range(610).selectExpr(
        "int(nullif(id % 600, 9)) AS customer_key", "id AS customer_id"
    )
    products_df = spark.range(84).selectExpr(
        "nullif(id % 80, 2) AS product_key", "id AS product_id"
    )
    joined_df = gold.star_join(fact, customers_df, products_df)
    joined_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 3 and "Sort" not in plan

    expected_df = fact.join(customers_df, "customer_key", "left").join(
        products_df, "product_key", "left"
    )
    assert to_multiset(joined_df) == to_multiset(
        expected_df.select(
            "id", "customer_key", "product_key", "customer_id", "product_id"
        )
    )
    by_partition = joined_df.withColumn("task", F.spark_partition_id()).groupBy("task")
    assert all(
        hot_key_count
        for _, hot_key_count in by_partition.agg(
            F.count_if(F.col("customer_key") == 0)
        ).collect()
    )


def test_hash_join_partition_count_scales_with_lookup_table_size(
    spark, fact, as_if_large, monkeypatch, capsys
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 30)
    lookup_df = spark.range(600).toDF("known")
    fact_key = F.col("customer_key")
    lookup_key = F.col("known")
    joined_df = lookup_skewed(fact, lookup_df, fact_key, lookup_key, fact)
    joined_df.explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("Exchange") == plan.count(", 20), REPARTITION_BY_NUM") == 2
        and "Sort" not in plan
    )
    assert to_multiset(joined_df) == to_multiset(
        fact.join(lookup_df, fact_key == lookup_key, "left")
    )


def test_table_just_within_broadcast_threshold_is_broadcast(
    spark, fact, as_if_large, capsys
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1000")
    lookup_df = spark.range(100).toDF("known")
    lookup_skewed(
        fact, lookup_df, F.col("customer_key"), F.col("known"), fact
    ).explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out


def test_stream_static_join_to_large_table_skips_skew_detection(spark, as_if_large):
    stream_df = spark.readStream.format("rate").load()
    assert lookup_skewed(
        stream_df, spark.range(100), F.col("value"), F.col("id"), stream_df
    ).isStreaming


def test_grid_shape_bounds_band_size_and_caps_replication_at_fact_row_count():
    dimension_sizes = [18 * ROWS_PER_BAND, 4 * ROWS_PER_BAND]
    assert choose_grid_shape(300 * ROWS_PER_BAND, dimension_sizes, tasks=12) == (18, 4)
    assert choose_grid_shape(100 * ROWS_PER_BAND, dimension_sizes, tasks=12) is None
    assert choose_grid_shape(1_000, [30, 10], tasks=12) == (6, 2)
