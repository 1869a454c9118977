"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from starmill import schemas
from starmill.operators.joins import lookup
from starmill.plans.layers import open_layers
from starmill.queries import named_queries
from starmill.sources.csv_files import read_typed_csv
from tests.support import get_data_folder


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def layers(spark):
    return open_layers(spark, get_data_folder("sf0.001"))


@pytest.mark.parametrize(
    "feed", [schemas.SALES, schemas.DEMOGRAPHICS, schemas.LOCATIONS, schemas.CATEGORIES]
)
def test_row_level_cleaning_avoids_shuffles_and_python_udfs(layers, plan_of, feed):
    plan = plan_of(layers.clean(feed))
    assert "Exchange" not in plan and "Python" not in plan


def test_customers_are_partially_deduplicated_before_shuffle(layers, plan_of):
    assert "row_number(), 1, Partial" in plan_of(layers.customers)


def test_small_dimensions_are_broadcast_without_shuffling_order_lines(layers, plan_of):
    plan = plan_of(layers.flat_sales)
    assert (
        plan.count("BroadcastHashJoin") == 2 and "Exchange hashpartitioning" not in plan
    )


def test_large_dimensions_avoid_broadcast_and_single_partition(
    layers, plan_of, as_if_large
):
    plan = plan_of(layers.flat_sales)
    assert "Broadcast" not in plan and "SinglePartition" not in plan


def test_skew_join_optimization_applies_to_aggregated_lookup_table(
    spark, plan_of, as_if_large
):
    join_key = F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0)
    skewed_df = spark.range(30_000, numPartitions=16).withColumn("key", join_key)
    joined_df = lookup(skewed_df, skewed_df.groupBy("key").count(), "key")
    assert len(joined_df.collect()) == 30_000
    assert "skew=true" in plan_of(joined_df)


def test_checks_use_column_pruning_and_predicate_pushdown(spark, plan_of):
    plan = plan_of(
        named_queries()["check_raw_due_date"](spark, get_data_folder("sf0.001"))
    )
    assert "ReadSchema: struct<sls_ord_num:string,sls_due_dt:int>" in plan
    assert "LessThan(sls_due_dt,19000101)" in plan


def test_csv_lines_are_not_shuffled(spark, plan_of, tmp_path):
    (tmp_path / "feed.csv").write_text("header\na,b\n")
    plan = plan_of(
        read_typed_csv(spark, str(tmp_path), schemas.RAW_SCHEMAS[schemas.LOCATIONS])
    )
    assert (
        plan.count("Exchange hashpartitioning") == 1
        and "hashpartitioning(first_split" in plan
    )


@pytest.mark.parametrize(
    "name", ["silver_sales_derived_price", "check_sales_date_order"]
)
def test_sales_cleaning_codegen_stays_below_jit_method_size_limit(spark, plan_of, name):
    plan = plan_of(named_queries()[name](spark, get_data_folder("sf0.001")), "codegen")
    assert 0 < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan))) < 8000


@pytest.mark.parametrize(
    "name", ["report_customers", "report_sales_monthly", "report_products"]
)
def test_reports_aggregate_order_lines_before_any_shuffle(
    spark, plan_of, as_if_large, name
):
    stages = plan_of(named_queries()[name](spark, get_data_folder("sf0.001"))).split(
        "Exchange"
    )
    sales_scan_stages = [
        stage for stage in stages if re.search(r"FileScan parquet \[sls_", stage)
    ]
    assert sales_scan_stages and all(
        "HashAggregate" in stage.partition("FileScan")[0] for stage in sales_scan_stages
    )


def test_orphan_check_scans_order_lines_once(layers, plan_of):
    plan = plan_of(layers.checked_sales)
    assert plan.count("FileScan parquet [sls_") == 1 and plan.count("Join ") == 2


def test_lookup_tables_are_not_parsed_for_each_row(layers, plan_of):
    assert "from_json" not in plan_of(layers.locations)
