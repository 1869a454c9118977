"""Named queries for checks, profiles and audits. `folder` is a warehouse or a folder of Parquet feeds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill import schemas
from starmill.loads.silver import create_temp_silver_layer
from starmill.operators.rows import duplicate_keys, union_all
from starmill.periods import AS_OF, LAST_DELIVERY_NIGHT
from starmill.plans.layers import open_layers
from starmill.quality import audits, checks, profiles, timing
from starmill.sources.catalog import generate_schema_prefix
from starmill.sources.feeds import find_deliveries, read_deliveries
from starmill.sources.warehouse import Warehouse


def check_customer_id(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate or null customer IDs in the raw feed."""
    return checks.check_unique_id(
        open_layers(spark, folder).raw(schemas.CUSTOMERS), "cst_id"
    )


def check_product_id(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate or null product version IDs in the silver layer."""
    return checks.check_unique_id(open_layers(spark, folder).products, "prd_id")


def check_stray_spaces(spark: SparkSession, folder: str) -> DataFrame:
    """Return customer numbers, product names and category values that still have leading spaces after cleaning."""
    layers = open_layers(spark, folder)
    return union_all(
        [
            checks.list_untrimmed_values(
                layers.customers, schemas.CUSTOMERS, "cst_id", ["cst_key"]
            ),
            checks.list_untrimmed_values(
                layers.products, schemas.PRODUCTS, "prd_id", ["prd_nm"]
            ),
            checks.list_untrimmed_values(
                layers.categories,
                schemas.CATEGORIES,
                "id",
                checks.CATEGORY_TEXT_COLUMNS,
            ),
        ]
    )


def check_customer_number_spaces(spark: SparkSession, folder: str) -> DataFrame:
    """Return cleaned customer numbers with leading spaces, which prevent a match with ERP rows."""
    return checks.check_spaces(
        open_layers(spark, folder).customers, ["cst_key"]
    ).select("cst_key")


def check_product_name_spaces(spark: SparkSession, folder: str) -> DataFrame:
    """Return cleaned product names with leading spaces."""
    return checks.check_spaces(open_layers(spark, folder).products, ["prd_nm"]).select(
        "prd_nm"
    )


def check_category_spaces(spark: SparkSession, folder: str) -> DataFrame:
    """Return cleaned category rows with leading spaces in a text column."""
    return checks.check_spaces(
        open_layers(spark, folder).categories, checks.CATEGORY_TEXT_COLUMNS
    )


def check_product_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Return product versions with a negative or null cost after cleaning."""
    return checks.check_product_cost(open_layers(spark, folder).products)


def check_product_date_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return product versions that end before they start."""
    return checks.check_product_date_order(open_layers(spark, folder).products)


def check_raw_due_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw order lines whose integer due date is malformed or out of range."""
    return checks.check_raw_due_date(open_layers(spark, folder).raw(schemas.SALES))


def check_sales_date_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return order lines whose order date is after the ship date or due date."""
    return checks.check_sales_date_order(open_layers(spark, folder).sales)


def check_sales_arithmetic(spark: SparkSession, folder: str) -> DataFrame:
    """Return combinations of amount, quantity and price that are still invalid after cleaning."""
    return checks.check_sales_arithmetic(open_layers(spark, folder).sales)


def check_birthdate_range(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return out-of-range birth dates that remain in the cleaned demographics."""
    return checks.check_birthdate_range(
        open_layers(spark, folder, as_of).demographics, as_of
    )


def check_customer_key_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate surrogate keys in the customer dimension. A valid dimension has none."""
    return duplicate_keys(open_layers(spark, folder).dim_customers, ["customer_key"])


def check_product_key_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate surrogate keys in the product dimension. A valid dimension has none."""
    return duplicate_keys(open_layers(spark, folder).dim_products, ["product_key"])


def check_dimension_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate surrogate and business keys in both dimensions, which cause fan-out in fact joins."""
    products, customers = open_layers(spark, folder).dimensions
    return checks.check_dimension_keys(customers, products)


def check_fact_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Return fact rows missing a customer or product match, with any available dimension attributes."""
    layers = open_layers(spark, folder)
    return layers.describe_sales(checks.check_fact_orphans(layers.checked_sales))


def check_category_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return category codes that are missing from the category table, duplicated, or unused by current products."""
    layers = open_layers(spark, folder)
    return audits.check_category_links(layers.products, layers.categories)


def profile_marital_status(spark: SparkSession, folder: str) -> DataFrame:
    """The marital statuses that occur among clean customers."""
    return profiles.list_values(open_layers(spark, folder), "cst_marital_status")


def profile_product_line(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct product lines in the cleaned product versions."""
    return profiles.list_values(open_layers(spark, folder), "prd_line")


def profile_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct genders in the cleaned demographics."""
    return profiles.list_values(open_layers(spark, folder), "gen")


def profile_country(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct countries in the cleaned locations."""
    return profiles.list_values(open_layers(spark, folder), "cntry")


def profile_maintenance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct maintenance flags in the cleaned categories."""
    return profiles.list_values(open_layers(spark, folder), "maintenance")


def profile_coded_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return value counts for the five standardized columns."""
    return profiles.profile_coded_values(open_layers(spark, folder))


def profile_raw_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Profile nulls, cardinality, skew and string length for every column of the six raw tables."""
    layers = open_layers(spark, folder)
    return profiles.profile_columns(
        {feed: layers.raw(feed) for feed in schemas.RAW_SCHEMAS}
    )


def unmapped_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw values that cleaning maps to 'n/a', so that the mappings can be extended."""
    return profiles.unmapped_codes(open_layers(spark, folder))


def reconcile_sales_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile monthly sales across the three layers, showing the effects of repairs and join fan-out."""
    layers = open_layers(spark, folder)
    return audits.reconcile_sales_layers(
        layers.raw(schemas.SALES), layers.sales, layers.sales_with()
    )


def cleansing_rule_counts(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Count the raw rows affected by each drop or repair rule."""
    return audits.cleansing_rule_counts(open_layers(spark, folder, as_of))


def source_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return customer numbers that do not appear exactly once in the CRM and in each of the two ERP feeds."""
    layers = open_layers(spark, folder)
    return audits.source_coverage(
        layers.customers, layers.demographics, layers.locations
    )


def gender_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return customers whose CRM gender overrides a different gender in the ERP."""
    layers = open_layers(spark, folder)
    return audits.gender_conflicts(layers.customers, layers.demographics)


def duplicate_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate order lines and the excess revenue they add."""
    return audits.duplicate_sales_lines(open_layers(spark, folder).raw(schemas.SALES))


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return order lines whose price is an outlier relative to the product's median for the year."""
    return audits.price_outliers(open_layers(spark, folder).sales)


def check_sales_before_launch(spark: SparkSession, folder: str) -> DataFrame:
    """Return order lines that predate the product's first version, indicating a wrong date or a missing version."""
    layers = open_layers(spark, folder)
    return timing.check_sales_before_launch(layers.sales, layers.products)


def delivery_volumes(
    spark: SparkSession, folder: str, last_day: date = LAST_DELIVERY_NIGHT
) -> DataFrame:
    """Count rows per feed and day in a folder of deliveries, flagging missing, light and heavy days."""
    deliveries = {
        feed: read_deliveries(spark, folder, feed) for feed in schemas.DELIVERY_TABLES
    }
    return timing.delivery_volumes(deliveries, last_day)
