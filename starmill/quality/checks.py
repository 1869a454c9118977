"""Data quality checks that return violations. An empty result means the check passed.

Comparisons with null are not flagged unless the check states otherwise.
"""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.text import has_stray_spaces, match_key
from starmill.operators.rows import (
    distinct_values,
    drop_null_keys,
    duplicate_keys,
    sort_rows,
    stack_columns,
    union_all,
)

# Inclusive bounds for plausible values.
EARLIEST_BIRTHDATE = date(1924, 1, 1)
EARLIEST_DUE_DATE = 19000101
LATEST_DUE_DATE = 20500101

CATEGORY_TEXT_COLUMNS = ("cat", "sub_cat", "maintenance")


def check_unique_id(df: DataFrame, column: str) -> DataFrame:
    """Return duplicate or null IDs with their row counts."""
    return duplicate_keys(df, [column], flag_null=True)


def check_spaces(
    df: DataFrame, columns: Sequence[str], trailing: bool = False
) -> DataFrame:
    """Return full rows with an untrimmed value in any of the given columns."""
    return df.filter(
        reduce(or_, (has_stray_spaces(F.col(name), trailing) for name in columns))
    )


def list_untrimmed_values(
    df: DataFrame, table_name: str, id_col: str, columns: Sequence[str]
) -> DataFrame:
    """Return each untrimmed value with its table name, column name and row ID."""
    values = stack_columns(
        df, columns, "found_value", keep=[F.col(id_col).cast("string").alias("row_id")]
    )
    flagged = values.filter(has_stray_spaces(F.col("found_value")))
    return flagged.select(
        F.lit(table_name).alias("table_name"), "column_name", "row_id", "found_value"
    )


def check_product_cost(products: DataFrame) -> DataFrame:
    """Return product versions with a negative or null cost."""
    return products.filter(F.isnull("prd_cost") | (F.col("prd_cost") < 0)).select(
        "prd_id", "prd_cost"
    )


def check_product_date_order(products: DataFrame) -> DataFrame:
    """Return product versions that end before they start because the next version starts on the same day."""
    return products.filter(F.col("prd_end_dt") < F.col("prd_start_dt"))


def check_raw_due_date(raw_sales: DataFrame) -> DataFrame:
    """Return raw order lines with an out-of-range integer due date. The missing-date sentinel 0 is shown as null."""
    flagged = raw_sales.filter(
        ~F.col("sls_due_dt").between(EARLIEST_DUE_DATE, LATEST_DUE_DATE)
    )
    return flagged.select("sls_ord_num", F.nullifzero("sls_due_dt").alias("sls_due_dt"))


def has_misordered_dates() -> Column:
    """Return a predicate for cleaned order lines whose order date is after the ship date or due date."""
    return F.col("sls_order_dt") > F.least("sls_ship_dt", "sls_due_dt")


def check_sales_date_order(sales: DataFrame) -> DataFrame:
    """Return order lines whose order date is after the ship date or due date."""
    return sales.filter(has_misordered_dates())


def has_bad_arithmetic() -> Column:
    """Flag cleaned order lines unless quantity and price are positive and multiply to the amount. Nulls are flagged."""
    quantity = F.col("sls_quantity")
    price = F.col("sls_price")
    is_valid = (quantity > 0) & (price > 0) & (F.col("sls_sales") == quantity * price)
    return ~is_valid.eqNullSafe(True)


def check_sales_arithmetic(sales: DataFrame) -> DataFrame:
    """Return distinct invalid combinations of amount, quantity and price in ascending order."""
    columns = ["sls_sales", "sls_quantity", "sls_price"]
    return sort_rows(
        distinct_values(sales.filter(has_bad_arithmetic()), columns), columns
    )


def check_birthdate_range(demographics: DataFrame, as_of: date) -> DataFrame:
    """Return distinct birth dates before `EARLIEST_BIRTHDATE` or after `as_of`."""
    return distinct_values(
        demographics.filter(~F.col("bdate").between(EARLIEST_BIRTHDATE, as_of)),
        ["bdate"],
    )


def check_dimension_keys(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Return duplicate surrogate and business keys in the dimensions, which cause fan-out in fact joins."""
    products = products.withColumn("product_number", match_key("product_number"))
    keys = union_all(
        [
            stack_columns(customers, ["customer_key", "customer_id"], "key_value"),
            stack_columns(products, ["product_key", "product_number"], "key_value"),
        ]
    )
    return duplicate_keys(
        drop_null_keys(keys, ["key_value"]), ["column_name", "key_value"]
    )


def check_fact_orphans(checked_sales: DataFrame) -> DataFrame:
    """Return order lines with a missing dimension match, dropping the check columns."""
    return checked_sales.filter("is_orphan").drop("is_orphan", "fact_rows")
