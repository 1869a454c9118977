"""Incremental merges are atomic, idempotent and independent of how deliveries are batched or ordered."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starmill import tables
from starmill.incremental.nightly import nightly_update
from starmill.loads.silver import load_silver, create_temp_silver_layer
from starmill.periods import AS_OF
from starmill.plans.layers import StoredStar, has_current_star
from starmill.schemas import CUSTOMERS, DELIVERED_AT, PRODUCTS, SALES
from starmill.sources.feeds import find_deliveries
from starmill.sources.warehouse import Warehouse
from tests.awkward import DELIVERY_TIMES
from tests.support import to_multiset, get_data_folder

DELIVERY_TIME = datetime(2025, 1, 2, 2)


def build_out_of_order_batches(deliveries):
    """Return three batches: the later deliveries, the earlier ones, then a full replay."""
    is_later = F.col(DELIVERED_AT) >= F.lit(DELIVERY_TIMES[3].isoformat()).cast(
        "timestamp_ntz"
    )
    return [deliveries.filter(is_later), deliveries.filter(~is_later), deliveries]


def make_sales_line(
    order_number: str, order_date: int, amount: int, price: int | None = None
) -> tuple:
    return order_number, "P-1", 1, order_date, None, None, amount, 1, price


def count_rows_on_disk(warehouse: Warehouse) -> int:
    files = Path(warehouse.location.removeprefix("file:")).rglob("part-*.parquet")
    return sum(pq.read_metadata(path).num_rows for path in files)


def collect_without_surrogate_keys(flat):
    return to_multiset(flat.drop("customer_key", "product_key"))


def test_nightly_update_bounds_write_amplification_and_preserves_surrogate_keys(spark):
    folder = get_data_folder("sf0.1")
    warehouse = create_temp_silver_layer(spark, folder, AS_OF)
    nightly_update(warehouse, {}, store_star=True)
    is_batch_date = F.to_date(DELIVERED_AT) == F.lit(DELIVERY_TIME.date())
    batch = {
        feed: df.filter(is_batch_date)
        for feed, df in find_deliveries(spark, folder).items()
    }
    rows_before = count_rows_on_disk(warehouse)
    old_keys = StoredStar(warehouse).customers_with("customer_key")
    nightly_update(warehouse, batch)

    assert (
        0
        < count_rows_on_disk(warehouse) - rows_before
        < 6 * sum(df.count() for df in batch.values())
    )
    assert old_keys.exceptAll(
        StoredStar(warehouse).customers_with("customer_key")
    ).isEmpty()
    assert has_current_star(warehouse)
