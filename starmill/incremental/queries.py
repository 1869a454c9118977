"""Named queries that load the feeds in `folder`, apply its incremental deliveries, and return the stored results.

Each query runs against a new temporary warehouse.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill import tables
from starmill.functions.aggregates import total
from starmill.incremental import nightly, relink, withdrawal
from starmill.loads.silver import create_temp_silver_layer
from starmill.periods import AS_OF, WITHDRAWN_NIGHT
from starmill.plans.layers import StoredLayers, open_layers
from starmill.schemas import CLEAN_SCHEMAS, CUSTOMERS, DELIVERY_TABLES, PRODUCTS, SALES
from starmill.sources.feeds import read_deliveries, read_feed
from starmill.sources.warehouse import Warehouse


def run_nightly_update(spark: SparkSession, folder: str) -> DataFrame:
    """Run the nightly incremental job and return sales by country and category from the stored star schema."""
    warehouse = _load_temporary_warehouse(spark, folder, *CLEAN_SCHEMAS)
    deliveries = {
        feed: read_deliveries(spark, folder, feed) for feed in DELIVERY_TABLES
    }
    nightly.nightly_update(warehouse, deliveries, store_star=True)
    grouped = (
        open_layers(spark, warehouse.location)
        .sales_with("country", "category")
        .groupBy("country", "category")
    )
    return grouped.agg(
        F.count("*").alias("line_count"), total("sales_amount").alias("sales_amount")
    )


def _load_temporary_warehouse(
    spark: SparkSession, folder: str, *feeds: str
) -> Warehouse:
    return create_temp_silver_layer(spark, folder, AS_OF, feeds)
