"""Models derived from silver order lines: order-level facts, imputed order dates and historical margins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.functions.aggregates import (
    unique_value_or_null,
    has_conflicting_values,
    total,
)
from starmill.functions.text import match_key
from starmill.operators.joins import lookup
from starmill.operators.rows import drop_null_keys
from starmill.operators.versions import as_of_join
from starmill.plans.history import cost_history


def fact_orders(sales: DataFrame) -> DataFrame:
    """Aggregate to one row per order number. `consistent` is false if its lines conflict on customer or order date."""
    grouped_by_order = drop_null_keys(sales, ["sls_ord_num"]).groupBy(
        F.col("sls_ord_num").alias("order_number")
    )
    return grouped_by_order.agg(
        unique_value_or_null("sls_cust_id").alias("customer_id"),
        F.min("sls_order_dt").alias("order_date"),
        F.max("sls_ship_dt").alias("last_ship_date"),
        F.count("*").alias("line_count"),
        F.count_distinct(match_key("sls_prd_key")).alias("product_count"),
        total("sls_sales").alias("sales_amount"),
        (
            ~(
                has_conflicting_values("sls_cust_id")
                | has_conflicting_values("sls_order_dt")
            )
        ).alias("consistent"),
    )


def recover_order_dates(sales: DataFrame) -> DataFrame:
    """Fill null order dates with the earliest date in the same order; `date_source` is 'own', 'order' or 'none'.

    Nearly all lines already have a date and pass through without a shuffle.
    """
    is_date_missing = F.isnull("sls_order_dt")
    order_dates = (
        sales.groupBy("sls_ord_num")
        .agg(
            F.min("sls_order_dt").alias("earliest"),
            F.bool_or(is_date_missing).alias("has_gaps"),
        )
        .filter(F.col("has_gaps") & F.isnotnull("earliest"))
    )
    imputed_df = lookup(
        sales.filter(is_date_missing), order_dates, "sls_ord_num"
    ).withColumns(
        {
            "sls_order_dt": F.col("earliest"),
            "date_source": F.when(F.isnull("earliest"), "none").otherwise("order"),
        }
    )
    dated_df = sales.filter(~is_date_missing).withColumn("date_source", F.lit("own"))
    return dated_df.unionByName(imputed_df.select(*dated_df.columns))


def fact_sales_historic_cost(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Join each line to the product version valid on its order date and compute the margin at that cost.

    Ties between valid versions are broken by latest start date, then highest id, then highest cost. Rebuilt
    validity intervals have no gaps, so once zero-length intervals are excluded, an as-of join on the start
    date is sufficient.
    """
    order_lines = sales.withColumn("number", match_key("sls_prd_key"))
    return as_of_join(
        order_lines, cost_history(products), "number", "sls_order_dt", "prd_start_dt"
    ).select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("sls_prd_key").alias("product_number"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("prd_id").alias("product_id"),
        F.col("prd_cost").alias("unit_cost"),
        (
            F.col("sls_sales") - F.col("sls_quantity").cast("long") * F.col("prd_cost")
        ).alias("margin"),
    )
