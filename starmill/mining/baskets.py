"""Market basket analysis. A basket is the set of distinct products in one order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.functions.text import match_key
from starmill.operators.itemsets import Baskets
from starmill.operators.rows import drop_null_keys


def products_bought_together(sales: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least `min_orders` orders, with their lift."""
    pairs = Baskets(_to_basket_items(sales), min_orders).frequent_pairs()
    return pairs.toDF("product_a", "product_b", "order_count", "lift")


def frequent_baskets(
    sales: DataFrame, min_orders: int = 10, support_denominator: int = 10_000
) -> DataFrame:
    """Return product itemsets in at least `min_orders` orders, with support of at least 1 / `support_denominator`."""
    baskets = Baskets(_to_basket_items(sales), min_orders, support_denominator)
    return baskets.frequent_sets().select(
        F.col("items").alias("products"),
        F.size("items").alias("set_size"),
        F.col("count").alias("order_count"),
        F.try_divide("count", F.lit(baskets.count)).alias("support"),
    )


def _to_basket_items(sales: DataFrame) -> DataFrame:
    order_lines = drop_null_keys(sales, ["sls_ord_num", "sls_prd_key"])
    return order_lines.select(
        F.col("sls_ord_num").alias("basket"), match_key("sls_prd_key").alias("item")
    )
