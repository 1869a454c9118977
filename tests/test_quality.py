"""Tests for behavior that multiset comparisons miss: sort order, stored findings and star schema integrity."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from starmill import tables
from starmill.loads.silver import create_temp_silver_layer
from starmill.periods import LAST_DELIVERY_NIGHT
from starmill.previews.steps import sort_rows
from starmill.quality import queries
from starmill.quality.audits import count_star_links
from starmill.quality.timing import delivery_volumes
from starmill.schemas import DELIVERED_AT, SALES
from starmill.sources.feeds import find_deliveries
from tests.support import to_multiset, get_data_folder


@pytest.mark.parametrize(
    "query",
    [
        queries.check_sales_arithmetic,
        queries.profile_coded_values,
        queries.profile_country,
    ],
)
def test_results_are_sorted_with_nulls_first(spark, awkward, query):
    rows = query(spark, awkward).collect()
    assert len(rows) > 2
    assert rows == sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    )


def test_product_histories_are_sorted_by_key_start_date_and_id(spark, awkward):
    rows = [
        (row.prd_key, row.prd_start_dt, row.prd_id)
        for row in sort_rows(spark, awkward).collect()
    ]
    assert len(set(rows)) > 2 and rows == sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    )


@pytest.mark.parametrize(
    ("scale", "last_sent"),
    [("sf0.001", date(2025, 2, 19)), ("sf0.1", date(2025, 1, 26))],
)
def test_stopped_feeds_report_normal_volume_before_cutoff_and_missing_after(
    spark, scale, last_sent
):
    deliveries = find_deliveries(spark, get_data_folder(scale))
    stopped_feeds = {
        feed: df.filter(F.to_date(DELIVERED_AT) <= F.lit(last_sent))
        for feed, df in deliveries.items()
    }
    daily_volumes = delivery_volumes(stopped_feeds, LAST_DELIVERY_NIGHT).collect()
    findings_after_cutoff = [
        row.finding for row in daily_volumes if row.delivery_day > last_sent
    ]
    assert (
        findings_after_cutoff
        == ["missing"] * 3 * (LAST_DELIVERY_NIGHT - last_sent).days
    )
    assert {row.finding for row in daily_volumes if row.row_count} == {"usual"}


def test_flags_low_and_high_delivery_volumes(spark):
    row_counts = [100, 90, 20, 0, 110, 400, 100]
    delivered_at = (
        F.date_add(F.lit(date(2025, 1, 1)), F.col("pos"))
        .cast("timestamp_ntz")
        .alias(DELIVERED_AT)
    )
    df = (
        spark.range(1)
        .select(F.posexplode(F.lit(row_counts)))
        .select(delivered_at, F.explode(F.array_repeat("pos", "col")))
    )
    daily_volumes = (
        delivery_volumes({SALES: df}, date(2025, 1, 8))
        .orderBy("delivery_day")
        .collect()
    )
    assert [
        row.finding for row in daily_volumes
    ] == "usual usual light missing usual heavy usual missing".split()


def test_star_schema_with_invalid_keys_is_audited_in_single_fact_scan(
    spark, frame, tmp_path, capsys
):
    fact_rows = [(1, 1), (1, 1), (1, 9), (None, 2), (9, None)]
    frame(fact_rows, "customer_key long, product_key long").write.parquet(
        f"{tmp_path}/fact"
    )
    customers_df = frame([(1,), (1,), (2,), (None,)], "customer_key long")
    products_df = frame([(1,), (2,), (3,)], "product_key long")
    audit_df = count_star_links(
        spark.read.parquet(f"{tmp_path}/fact"), customers_df, products_df
    )
    audit_df.explain()
    assert capsys.readouterr().out.count("FileScan") == 1
    assert to_multiset(audit_df) == to_multiset(
        [("dim_customers", 4, 2), ("dim_products", 3, 2), ("fact_sales", 5, 2)]
    )
