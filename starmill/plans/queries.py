"""Named queries for the table models. `folder` is a warehouse or a folder of Parquet feeds."""

from pyspark.sql import DataFrame, SparkSession

from starmill import schemas
from starmill.plans import gold, history, orders, silver
from starmill.plans.layers import open_layers


def silver_sales_derived_price(spark: SparkSession, folder: str) -> DataFrame:
    """Return silver order lines using the corrected price rule, which derives a missing price from the amount."""
    return silver.silver_sales(
        open_layers(spark, folder).raw(schemas.SALES), price_rule="derive"
    )


def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer dimension: CRM customers with surrogate keys, ERP demographics and country."""
    return open_layers(spark, folder).dim_customers


def dim_customers_single(spark: SparkSession, folder: str) -> DataFrame:
    """Return a customer dimension with one row per customer, flagging conflicting ERP rows."""
    layers = open_layers(spark, folder)
    return gold.dim_customers_single(
        layers.customers, layers.demographics, layers.locations
    )


def dim_customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every version of each customer with its validity interval (SCD Type 2)."""
    layers = open_layers(spark, folder)
    return history.dim_customer_history(
        layers.raw(schemas.CUSTOMERS), *layers.deliveries(schemas.CUSTOMERS)
    )


def dim_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return a date dimension covering every date in the fact table."""
    return history.dim_dates(open_layers(spark, folder).sales)


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the product dimension: current products with surrogate keys and categories."""
    return open_layers(spark, folder).dim_products


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return every silver order line with its product and customer surrogate keys."""
    return open_layers(spark, folder).fact_sales


def sales_flat_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fact table and both dimensions as one denormalized table for reporting tools."""
    return open_layers(spark, folder).flat_sales


def fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per order, flagging orders whose lines conflict on customer or date."""
    return orders.fact_orders(open_layers(spark, folder).sales)


def fact_sales_historic_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order line with the product version, cost and margin as of its order date."""
    layers = open_layers(spark, folder)
    return orders.fact_sales_historic_cost(layers.sales, layers.products)


def recover_order_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return silver order lines with unparseable order dates filled from other lines of the same order."""
    return orders.recover_order_dates(open_layers(spark, folder).sales)
