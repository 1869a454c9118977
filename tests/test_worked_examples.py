"""Check reports against hand-calculated results on a small synthetic dataset."""

from datetime import date, datetime

import pytest
from starmill.loads.silver import create_temp_silver_layer
from starmill.queries import named_queries
from tests.support import to_multiset, write_feeds

QUERIES = named_queries()
DELIVERY_TIME = datetime(2025, 1, 5, 2)


@pytest.fixture(scope="module")
def feeds(tmp_path_factory) -> str:
    cost_by_version = {1: 10, 2: None, 3: 15}
    order_dates = {"SO0": 20231231, "SO1": 20240110, "SO2": 20240210, "SO3": 20240410}
    return write_feeds(
        tmp_path_factory.mktemp("worked"),
        crm_cust_info=[
            (1, "KD1", "Ana", "Berg", "S", "F", date(2020, 1, 1)),
            (1, "KD1", "Ana ", "Berg", "s", "F", date(2021, 1, 1)),
            (2, "KD1", "Anna", "Berg", "M", None, date(2022, 1, 1)),
        ],
        crm_cust_delta=[
            (1, "KD1", "Ana", "Berg", "M", "F", date(2025, 1, 2), DELIVERY_TIME),
            (1, "KD1", "Ana", "Lund", "M", "F", date(2025, 1, 4), DELIVERY_TIME),
        ],
        crm_prd_info=[
            (n, "SH-TN-P-1", "Tent", cost, "M", datetime(2024, n, 1), None)
            for n, cost in cost_by_version.items()
        ],
        crm_sales_details=[
            (order, "P-1", 1, day, day, day, 40, 2, 20)
            for order, day in order_dates.items()
        ],
        erp_px_cat_g1v2=[("SH_TN", "Shelter", "Tents", "No")],
    )


def test_sales_before_launch_flags_only_sales_before_first_product_version(
    spark, feeds
):
    prelaunch_sale = ("SO0", "P-1", date(2023, 12, 31), 40, date(2024, 1, 1))
    assert to_multiset(
        QUERIES["check_sales_before_launch"](spark, feeds)
    ) == to_multiset([prelaunch_sale])


def test_date_dimension_covers_both_years_with_iso_weeks(spark, feeds):
    dates_by_key = {
        row.date_key: tuple(row)[1:]
        for row in QUERIES["dim_dates"](spark, feeds).collect()
    }
    assert len(dates_by_key) == 365 + 366
    assert dates_by_key[20230101] == (date(2023, 1, 1), 2023, 1, 1, 2022, 52, 7, True)
    assert dates_by_key[20241230] == (
        date(2024, 12, 30),
        2024,
        4,
        12,
        2025,
        1,
        1,
        False,
    )


def test_customer_lifecycle_counts_new_retained_lapsed_and_returned(spark, feeds):
    expected_counts = [
        (1, 0, 0, 0),
        (0, 1, 0, 0),
        (0, 1, 0, 0),
        (0, 0, 0, 1),
        (0, 0, 1, 0),
        (0, 0, 0, 1),
    ]
    assert [
        row[1:] for row in sorted(QUERIES["customer_lifecycle"](spark, feeds).collect())
    ] == expected_counts


def test_master_customers_deduplicates_by_customer_number_and_keeps_latest_record(
    spark, feeds
):
    master_df = QUERIES["master_customers"](spark, feeds).select(
        "cluster_id", "cluster_size", "cst_id", "cst_firstname"
    )
    assert to_multiset(master_df) == to_multiset([(1, 2, 2, "Anna")])
