"""Named queries that apply one cleaning rule to every row of its feed and return the input and output columns."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.functions import amounts, codes, dates, identifiers, text
from starmill.periods import AS_OF
from starmill.plans.gold import enrich_demographics
from starmill.plans.layers import open_layers
from starmill.plans.silver import sales_repairs
from starmill.schemas import CUSTOMERS, DEMOGRAPHICS, LOCATIONS, PRODUCTS, SALES


def trim_text(spark: SparkSession, folder: str) -> DataFrame:
    """Preview customer last names with leading and trailing spaces trimmed."""
    return _preview(
        spark, folder, CUSTOMERS, "cst_lastname", cleaned=text.trim_text("cst_lastname")
    )


def strip_carriage_returns(spark: SparkSession, folder: str) -> DataFrame:
    """ERP countries without carriage returns."""
    return _preview(
        spark, folder, LOCATIONS, "cntry", cleaned=text.strip_carriage_returns("cntry")
    )


def decode_marital_status(spark: SparkSession, folder: str) -> DataFrame:
    """The CRM's marital status codes as words."""
    cleaned = codes.decode_marital_status("cst_marital_status")
    return _preview(spark, folder, CUSTOMERS, "cst_marital_status", cleaned=cleaned)


def decode_gender_code(spark: SparkSession, folder: str) -> DataFrame:
    """Preview CRM gender codes mapped to labels."""
    return _preview(
        spark,
        folder,
        CUSTOMERS,
        "cst_gndr",
        cleaned=codes.decode_gender_code("cst_gndr"),
    )


def decode_product_line(spark: SparkSession, folder: str) -> DataFrame:
    """Preview product line codes mapped to labels."""
    return _preview(
        spark,
        folder,
        PRODUCTS,
        "prd_line",
        cleaned=codes.decode_product_line("prd_line"),
    )


def normalize_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Preview normalized ERP gender values."""
    return _preview(
        spark, folder, DEMOGRAPHICS, "gen", cleaned=codes.normalize_gender("gen")
    )


def normalize_country(spark: SparkSession, folder: str) -> DataFrame:
    """Preview normalized ERP country names."""
    return _preview(
        spark, folder, LOCATIONS, "cntry", cleaned=codes.normalize_country("cntry")
    )


def split_product_key(spark: SparkSession, folder: str) -> DataFrame:
    """Raw product keys split into category id and product number."""
    category_id, product_number = identifiers.split_product_key("prd_key")
    return _preview(
        spark,
        folder,
        PRODUCTS,
        "prd_key",
        category_id=category_id,
        product_number=product_number,
    )


def default_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Preview product costs with nulls replaced by 0."""
    return _preview(
        spark, folder, PRODUCTS, "prd_cost", cleaned=amounts.fill_nulls("prd_cost")
    )


def timestamp_to_date(spark: SparkSession, folder: str) -> DataFrame:
    """Preview product start timestamps converted to dates."""
    return _preview(
        spark,
        folder,
        PRODUCTS,
        "prd_start_dt",
        cleaned=dates.timestamp_to_date(F.col("prd_start_dt")),
    )


def parse_int_date(spark: SparkSession, folder: str) -> DataFrame:
    """Preview integer order dates parsed as dates, or null if invalid."""
    return _preview(
        spark,
        folder,
        SALES,
        "sls_order_dt",
        cleaned=dates.parse_int_date("sls_order_dt"),
    )


def repair_sales_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the repaired sales amount of each order line."""
    cleaned = sales_repairs()["sls_sales"]
    return _preview(
        spark, folder, SALES, "sls_sales", "sls_quantity", "sls_price", cleaned=cleaned
    )


def repair_unit_price(spark: SparkSession, folder: str) -> DataFrame:
    """Preview each order line's price under the established ('literal') and corrected ('derive') rules."""
    cleaned = sales_repairs("literal")["sls_price"]
    derived = sales_repairs("derive")["sls_price"]
    return _preview(
        spark,
        folder,
        SALES,
        "sls_sales",
        "sls_quantity",
        "sls_price",
        cleaned=cleaned,
        derived=derived,
    )


def strip_key_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Preview ERP demographics ids converted to CRM customer numbers."""
    return _preview(
        spark,
        folder,
        DEMOGRAPHICS,
        "cid",
        cleaned=identifiers.strip_key_prefix(F.col("cid")),
    )


def strip_key_separator(spark: SparkSession, folder: str) -> DataFrame:
    """Preview ERP location ids converted to CRM customer numbers."""
    return _preview(
        spark, folder, LOCATIONS, "cid", cleaned=identifiers.strip_key_separator("cid")
    )


def null_future_dates(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Preview birth dates with future dates set to null."""
    return _preview(
        spark,
        folder,
        DEMOGRAPHICS,
        "bdate",
        cleaned=dates.null_future_dates(F.col("bdate"), as_of),
    )


def prefer_source(spark: SparkSession, folder: str) -> DataFrame:
    """Preview each customer's CRM and ERP gender alongside the value selected for the dimension."""
    layers = open_layers(spark, folder)
    enriched_df = enrich_demographics(layers.customers, layers.demographics)
    return enriched_df.select(
        "cst_id",
        "cst_gndr",
        "gen",
        codes.first_known_label("cst_gndr", "gen").alias("gender"),
    )


def _preview(
    spark: SparkSession, folder: str, feed: str, *inputs: str, **outputs: Column
) -> DataFrame:
    return open_layers(spark, folder).raw(feed).select(*inputs).withColumns(outputs)
