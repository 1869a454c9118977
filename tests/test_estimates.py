"""Sketches and samples stay within their documented error bounds of the exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from starmill.reports import estimates, queries
from starmill.sources.warehouse import Warehouse
from tests.support import get_data_folder, run_statement


@pytest.fixture(params=["supplied", "awkward"])
def folder(request, awkward) -> str:
    return awkward if request.param == "awkward" else get_data_folder("sf0.01")


def test_distinct_counts_per_period(spark, folder):
    lines_by_period = defaultdict(list)
    for line in run_statement("silver_sales", folder):
        if day := line.sls_order_dt:
            starts = {
                "day": day,
                "month": day.replace(day=1),
                "year": day.replace(month=1, day=1),
                "all": None,
            }
            for period in starts.items():
                lines_by_period[period].append(line)

    rows = queries.approx_active_customers(spark, folder).collect()
    assert Counter(row[:2] for row in rows) == Counter(list(lines_by_period))
    for approx_column, column in [
        ("approx_customers", "sls_cust_id"),
        ("approx_orders", "sls_ord_num"),
    ]:
        pairs = [
            (
                row[approx_column],
                len({line[column] for line in lines_by_period[row[:2]]} - {None}),
            )
            for row in rows
        ]
        assert all(
            abs(approx - exact) <= max(2, 0.1 * exact) for approx, exact in pairs
        )
        assert sum(
            abs(approx - exact) <= max(2, 0.05 * exact) for approx, exact in pairs
        ) >= 0.95 * len(pairs)


def test_order_value_percentiles(spark, folder):
    amounts_by_year = defaultdict(list)
    for order in run_statement("fact_orders", folder):
        amounts_by_year[order.order_date and order.order_date.year].append(
            order.sales_amount
        )

    rows = queries.approx_order_value_quantiles(spark, folder).collect()
    assert Counter(row[:2] for row in rows) == Counter(
        (year, p) for year in amounts_by_year for p in estimates.PERCENTILES
    )
    for year, percentile, count, value in rows:
        values = sorted(amounts_by_year[year])
        quantile = percentile / 100
        assert count == len(values) and value in values
        assert bisect_left(values, value) <= (quantile + 0.005) * count + 1
        assert bisect_right(values, value) >= (quantile - 0.005) * count - 1


def test_hot_keys(spark, folder):
    lines = run_statement("silver_sales", folder)
    counts = Counter(
        ("sls_cust_id", str(line.sls_cust_id))
        for line in lines
        if line.sls_cust_id is not None
    )
    product_numbers = [
        line.sls_prd_key for line in lines if line.sls_prd_key is not None
    ]
    counts.update(
        ("sls_prd_key", number.rstrip(" ").upper()) for number in product_numbers
    )

    hot_keys = {
        row[:2]: row for row in queries.approx_hot_keys(spark, folder).collect()
    }
    assert {
        key for key, count in counts.items() if count >= 0.01 * len(lines)
    } <= hot_keys.keys()
    for key, row in hot_keys.items():
        assert row.total_lines == len(lines)
        assert counts[key] >= 0.005 * len(lines) >= abs(row.approx_lines - counts[key])


def test_detects_hot_key_when_cardinality_exceeds_sketch_capacity(spark):
    customer_id = F.when(F.col("id") % 100 == 0, -1).otherwise(F.col("id"))
    lines = spark.range(200_000).select(
        customer_id.alias("sls_cust_id"),
        F.lit(None).cast("string").alias("sls_prd_key"),
    )
    [(column, key, approx_lines, _)] = estimates.approx_hot_keys(lines).collect()
    assert (column, key) == ("sls_cust_id", "-1") and abs(approx_lines - 2000) <= 1000


def test_sample_writes_ten_percent_of_customers_with_all_their_sales(
    spark, folder, tmp_path
):
    rows = queries.write_customer_sample(spark, folder, target=str(tmp_path)).collect()
    customer_ids = {
        customer.cst_id for customer in run_statement("silver_customers", folder)
    }
    assert {row.customer_id for row in rows} <= customer_ids
    assert (
        abs(len(rows) - len(customer_ids) / 10)
        <= 1.5 * math.sqrt(len(customer_ids)) + 1
    )

    amounts = defaultdict(list)
    for line in run_statement("silver_sales", folder):
        amounts[line.sls_cust_id].append(line.sls_sales or 0)
    assert all(
        row[1:] == (len(amounts[row.customer_id]), sum(amounts[row.customer_id]))
        for row in rows
    )
    warehouse = Warehouse(spark, str(tmp_path))
    assert (warehouse.count("sample.customers"), warehouse.count("sample.sales")) == (
        len(rows),
        sum(row[1] for row in rows),
    )


def test_sample_membership_is_stable_when_customers_are_added_and_reordered(spark):
    def get_sampled_ids(ids) -> set[int]:
        customers, _ = estimates.sample_customers(
            ids.toDF("cst_id"), ids.toDF("sls_cust_id")
        )
        return {row.cst_id for row in customers.collect()}

    baseline_ids = get_sampled_ids(spark.range(0, 50_000, 10))
    assert baseline_ids == {
        n
        for n in get_sampled_ids(spark.range(99_990, -1, -10).repartition(3))
        if n < 50_000
    }
    assert 400 < len(baseline_ids) < 600
