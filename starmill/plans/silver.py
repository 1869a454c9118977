"""The silver layer: one cleaning model per feed, each a function of its raw table."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill import schemas
from starmill.functions import amounts, codes, dates, identifiers, text
from starmill.operators.joins import lookup
from starmill.operators.rows import drop_null_keys
from starmill.operators.versions import close_validity_intervals, latest_per_key

PriceRule = Literal["literal", "derive"]

SALES_DATES = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")


@dataclass(frozen=True)
class CleaningRules:
    """Options for a silver load.

    `countries` maps additional case-insensitive aliases to standard country names. With `strict_dates`, an
    eight-digit sales date that is not a valid calendar date fails the load instead of being set to null.
    """

    price_rule: PriceRule = "literal"
    countries: Mapping[str, str] = field(default_factory=dict)
    strict_dates: bool = False


DEFAULT_RULES = CleaningRules()


def clean_feed(
    feed: str, raw: DataFrame, as_of: date, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Build the silver table for any of the six feeds."""
    models = {
        schemas.CUSTOMERS: silver_customers,
        schemas.PRODUCTS: silver_products,
        schemas.SALES: lambda df: silver_sales(df, rules.price_rule),
        schemas.DEMOGRAPHICS: lambda df: silver_demographics(df, as_of),
        schemas.LOCATIONS: lambda df: silver_locations(df, rules.countries),
        schemas.CATEGORIES: silver_categories,
    }
    return models[feed](raw)


def silver_customers(raw: DataFrame) -> DataFrame:
    """Keep and standardize the latest record per customer id. This is the only silver model that drops rows."""
    return standardize_customers(get_latest_customer_records(raw))


def get_latest_customer_records(raw: DataFrame, *tiebreakers: str) -> DataFrame:
    """Return the latest raw record per customer id by creation date, then by the greatest `tiebreakers` values."""
    return latest_per_key(
        drop_null_keys(raw, ["cst_id"]), ["cst_id"], ["cst_create_date", *tiebreakers]
    )


def standardize_customers(customers: DataFrame) -> DataFrame:
    """Trim the names and spell out marital status and gender. Other columns pass through."""
    return customers.withColumns(
        {
            "cst_firstname": text.trim_text("cst_firstname"),
            "cst_lastname": text.trim_text("cst_lastname"),
            "cst_marital_status": codes.decode_marital_status("cst_marital_status"),
            "cst_gndr": codes.decode_gender_code("cst_gndr"),
        }
    )


def silver_products(raw: DataFrame, default_cost: int | None = 0) -> DataFrame:
    """Clean every product version: split the key, fill null costs, decode the product line and rebuild the dates."""
    category_id, product_number = identifiers.split_product_key("prd_key")
    return rebuild_end_dates(raw, "rebuilt_end").select(
        "prd_id",
        category_id.alias("cat_id"),
        product_number.alias("prd_key"),
        "prd_nm",
        amounts.fill_nulls("prd_cost", default_cost).alias("prd_cost"),
        codes.decode_product_line("prd_line").alias("prd_line"),
        dates.timestamp_to_date(F.col("prd_start_dt")).alias("prd_start_dt"),
        F.col("rebuilt_end").alias("prd_end_dt"),
    )


def upsert_product_versions(raw: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Upsert deliveries into the raw product versions. The latest delivery of an id replaces all rows with that id."""
    latest_df = latest_per_key(
        drop_null_keys(deliveries, ["prd_id"]), ["prd_id"], [schemas.DELIVERED_AT]
    )
    return lookup(raw, deliveries.select("prd_id"), "prd_id", "left_anti").unionByName(
        latest_df.drop(schemas.DELIVERED_AT)
    )


def rebuild_end_dates(raw: DataFrame, output_column: str) -> DataFrame:
    """Add a recomputed, inclusive end date to each raw version, since the source end date often precedes the start.

    Versions are partitioned by the full raw key, so a product number listed under two categories has two histories.
    """
    tiebreakers = [
        column
        for column in schemas.RAW_SCHEMAS[schemas.PRODUCTS].names
        if column != "prd_start_dt"
    ]
    return close_validity_intervals(
        raw, text.match_key("prd_key"), "prd_start_dt", tiebreakers, output_column
    )


def silver_sales(raw: DataFrame, price_rule: PriceRule = "literal") -> DataFrame:
    """Parse the dates and repair the amount and price of every order line. Other columns pass through."""
    return raw.withColumns(sales_repairs(price_rule))


def sales_repairs(price_rule: PriceRule = "literal") -> dict[str, Column]:
    """Map each repaired sales column to its cleaning expression over the raw columns.

    'literal' applies the established price rule and computes the amount from the raw price. 'derive'
    derives the price first and computes the amount from the result.
    """
    amount = F.col("sls_sales")
    quantity = F.col("sls_quantity")
    price = F.col("sls_price")
    if price_rule == "literal":
        clean_price = amounts.repair_unit_price(price, quantity)
        billed_price = price
    elif price_rule == "derive":
        clean_price = billed_price = amounts.derive_unit_price(amount, quantity, price)
    else:
        raise ValueError(f"unknown price rule {price_rule!r}")
    return {
        **{name: dates.parse_int_date(name) for name in SALES_DATES},
        "sls_sales": amounts.repair_sales_amount(amount, quantity, billed_price),
        "sls_price": clean_price,
    }


def has_invalid_date() -> Column:
    """Return a predicate matching raw order lines with an eight-digit date that is not a valid calendar date."""
    return F.lit(True).isin(*map(dates.is_impossible_date, SALES_DATES))


def silver_demographics(raw: DataFrame, as_of: date) -> DataFrame:
    """Clean ERP demographics: convert ids to CRM customer numbers, null out future birth dates, normalize gender."""
    return raw.select(
        identifiers.strip_key_prefix(F.col("cid")).alias("cid"),
        dates.null_future_dates(F.col("bdate"), as_of).alias("bdate"),
        codes.normalize_gender("gen").alias("gen"),
    )


def silver_locations(
    raw: DataFrame, countries: Mapping[str, str] | None = None
) -> DataFrame:
    """Convert ERP location ids to CRM customer numbers and normalize country names. `countries` adds extra aliases."""
    aliases = codes.COUNTRIES | {
        alias.upper(): name for alias, name in (countries or {}).items()
    }
    return raw.select(
        identifiers.strip_key_separator("cid").alias("cid"),
        codes.normalize_country("cntry", aliases).alias("cntry"),
    )


def silver_categories(raw: DataFrame) -> DataFrame:
    """The category list without the carriage returns in its last column."""
    return raw.withColumn("maintenance", text.strip_carriage_returns("maintenance"))
