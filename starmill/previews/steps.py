"""Named queries that preview the output of a single step in a load or table model."""

import uuid
from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession

from starmill import schemas, tables
from starmill.operators import conform, numbering, rows, versions
from starmill.periods import AS_OF
from starmill.plans import gold, silver
from starmill.plans.layers import open_layers
from starmill.schemas import CUSTOMERS, LOCATIONS, PRODUCTS, SALES
from starmill.sources import catalog, csv_files
from starmill.sources.export import restore_export
from starmill.sources.feeds import read_deliveries
from starmill.sources.warehouse import Warehouse

_START_OF_AS_OF_DAY = datetime.combine(AS_OF, time())


def read_typed_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read the exported sales CSV files with the raw schema, without loading them into the warehouse."""
    return csv_files.read_typed_csv(
        spark, restore_export(spark, folder, [SALES]), schemas.RAW_SCHEMAS[SALES]
    )


def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Preview delivered product versions conformed to the raw product schema."""
    return conform.conform_schema(
        read_deliveries(spark, folder, PRODUCTS), schemas.RAW_SCHEMAS[PRODUCTS]
    )


def stamp_load_time(
    spark: SparkSession, folder: str, at: datetime = _START_OF_AS_OF_DAY
) -> DataFrame:
    """Preview silver locations with `at` as their load timestamp."""
    return conform.stamp_load_time(open_layers(spark, folder).locations, at)


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Write raw locations to a temporary table, overwrite it with silver locations and return the result."""
    layers = open_layers(spark, folder)
    warehouse = Warehouse.temporary(spark)
    table = tables.silver(LOCATIONS)
    warehouse.full_refresh(table, layers.raw(LOCATIONS))
    warehouse.full_refresh(table, layers.locations)
    return warehouse.read(table)


def publish_view(spark: SparkSession, folder: str) -> DataFrame:
    """Register the customer dimension as a session view and count its rows per country in SQL."""
    view_name = f"dim_customers_{uuid.uuid4().hex[:8]}"
    catalog.create_session_view(open_layers(spark, folder).dim_customers, view_name)
    return spark.sql(
        f"SELECT country, count(*) AS customer_count FROM {view_name} GROUP BY country"
    )


def drop_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Preview raw customer records with a non-null id."""
    return rows.drop_null_keys(open_layers(spark, folder).raw(CUSTOMERS), ["cst_id"])


def latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the latest raw record for each customer id, before standardization."""
    return silver.get_latest_customer_records(open_layers(spark, folder).raw(CUSTOMERS))


def close_validity_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Preview raw product versions with both the rebuilt and the source end date."""
    return silver.rebuild_end_dates(
        open_layers(spark, folder).raw(PRODUCTS), "rebuilt_end"
    )


def current_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the current (open-ended) silver product versions."""
    return versions.current_versions(open_layers(spark, folder).products, "prd_end_dt")


def enrich_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Preview silver customers enriched with ERP birth date and gender."""
    layers = open_layers(spark, folder)
    return gold.enrich_demographics(layers.customers, layers.demographics)


def enrich_location(spark: SparkSession, folder: str) -> DataFrame:
    """Preview silver customers enriched with ERP country."""
    layers = open_layers(spark, folder)
    return gold.enrich_location(layers.customers, layers.locations)


def enrich_category(spark: SparkSession, folder: str) -> DataFrame:
    """Preview all silver product versions enriched with their category."""
    layers = open_layers(spark, folder)
    return gold.enrich_category(layers.products, layers.categories)


def assign_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Preview silver customer ids with the surrogate keys they would get if there were no duplicate ERP rows."""
    customer_ids = open_layers(spark, folder).customers.select("cst_id")
    return numbering.assign_surrogate_keys(customer_ids, ["cst_id"], "customer_key")


def lookup_product_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each order line's product number with the surrogate key that it finds."""
    layers = open_layers(spark, folder)
    joined_df = gold.lookup_product_key(layers.sales, layers.dim_products)
    return joined_df.select("sls_ord_num", "sls_prd_key", "product_key")


def lookup_customer_key(spark: SparkSession, folder: str) -> DataFrame:
    """Preview each order line's customer id with its matching surrogate key."""
    layers = open_layers(spark, folder)
    joined_df = gold.lookup_customer_key(layers.sales, layers.dim_customers)
    return joined_df.select("sls_ord_num", "sls_cust_id", "customer_key")


def project_rename(spark: SparkSession, folder: str) -> DataFrame:
    """Preview silver order lines with the fact table's column names, before surrogate key lookup."""
    sales = open_layers(spark, folder).sales
    return rows.project_rename(
        sales, {name: c for name, c in gold.FACT_COLUMNS.items() if c in sales.columns}
    )


def star_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join the fact table to both dimensions on surrogate keys, as a reporting tool would."""
    layers = open_layers(spark, folder)
    return gold.star_join(
        layers.fact_sales, layers.dim_customers, layers.dim_products, layers.sales
    )


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Preview duplicate ids in silver locations, which cause fan-out when joined to customers."""
    return rows.duplicate_keys(open_layers(spark, folder).locations, ["cid"])


def distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the distinct combinations of category id and product line in silver product versions."""
    return rows.distinct_values(
        open_layers(spark, folder).products, ["cat_id", "prd_line"]
    )


def sort_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The clean product versions as a readable history: by product number, then start, then id."""
    return rows.sort_rows(
        open_layers(spark, folder).products, ["prd_key", "prd_start_dt", "prd_id"]
    )
