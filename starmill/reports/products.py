"""Product reports: sales performance, market rankings and changes over time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.functions.aggregates import total
from starmill.functions.text import match_key
from starmill.operators.joins import is_too_large_to_broadcast, flag_possible_matches
from starmill.operators.numbering import running_totals
from starmill.operators.rows import drop_null_keys, union_all
from starmill.operators.versions import top_per_key
from starmill.plans.gold import FACT_COLUMNS, lookup_product_key, times_copies
from starmill.plans.history import cost_history
from starmill.reports.sales import MEASURES
from starmill.sources.scratch import materialize

# Exclusive upper bound per class on the cumulative revenue percentage of higher-ranked products.
ABC_LIMITS = {"A": 80, "B": 95}


def report_products(
    sales: DataFrame, products: DataFrame, customer_copies: DataFrame
) -> DataFrame:
    """Return order and customer counts, amount, quantity and average price per product row, including unsold ones.

    Sales are aggregated before the customer join. Surrogate keys are not needed: each customer ID counts once
    per matching dimension row.
    """
    join_key = match_key("sls_prd_key").alias("number")
    orders = sales.groupBy(join_key).agg(
        F.count_distinct("sls_ord_num").alias("order_count"),
        F.max("sls_order_dt").alias("last_order_date"),
    )
    subtotals = sales.groupBy(join_key, F.col("sls_cust_id").alias("customer_id"))
    subtotals = subtotals.agg(
        *(F.sum(FACT_COLUMNS[name]).alias(name) for name in MEASURES)
    )
    totals = _apply_customer_fanout(subtotals, sales, customer_copies).groupBy("number")
    totals = totals.agg(
        F.sum("copies").alias("customer_count"),
        *(F.sum(name).alias(name) for name in MEASURES)
    )

    metric_cols = ["order_count", "customer_count", *MEASURES]
    report = products.withColumn("number", match_key("product_number")).join(
        orders, "number", "left"
    )
    report = report.join(totals, "number", "left").fillna(0, metric_cols)
    average_price = F.when(
        F.col("quantity") > 0, F.col("sales_amount") / F.col("quantity")
    ).alias("average_price")
    return report.select(
        "product_key",
        "product_number",
        "category",
        *metric_cols,
        average_price,
        "last_order_date"
    )


def product_year_over_year(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return yearly revenue per product, with the previous calendar year's revenue and year-over-year growth."""
    sales_with_year = sales.withColumn("order_year", F.year("sls_order_dt"))
    yearly_revenue = drop_null_keys(
        _revenue_by_product(sales_with_year, products, "order_year"), ["order_year"]
    )
    previous_year_window = (
        Window.partitionBy("product_key").orderBy("order_year").rangeBetween(-1, -1)
    )
    with_previous = yearly_revenue.withColumn(
        "previous_amount", F.max("sales_amount").over(previous_year_window)
    )
    previous = F.col("previous_amount")
    return with_previous.withColumn(
        "growth", F.when(previous > 0, (F.col("sales_amount") - previous) / previous)
    )


def top_products_per_market(
    enriched_sales: DataFrame, products: DataFrame, count: int = 5
) -> DataFrame:
    """Return the top `count` products by revenue per country and category, breaking ties by lowest product key."""
    market_cols = ["country", "category"]
    revenue = enriched_sales.groupBy("country", "product_key").agg(
        total("sales_amount").alias("sales_amount")
    )
    joined = revenue.join(
        products.select("product_key", "product_name", "category"), "product_key"
    )
    top_products = top_per_key(
        joined,
        market_cols,
        [F.desc("sales_amount"), "product_key"],
        count,
        "sales_rank",
    )
    return top_products.select(
        *market_cols, "sales_rank", "product_key", "product_name", "sales_amount"
    )


def product_abc_classes(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by the revenue share of higher-ranked products."""
    positive_revenue = _revenue_by_product(sales, products).filter(
        F.col("sales_amount") > 0
    )
    ranked = running_totals(
        positive_revenue, [F.desc("sales_amount"), "product_key"], "sales_amount"
    )

    def to_decimal(amount: Column) -> Column:
        return amount.cast("decimal(25, 0)")

    preceding = to_decimal(F.col("running_total") - F.col("sales_amount"))
    overall = to_decimal(F.col("grand_total"))
    classes = [
        F.when(preceding * 100 < overall * percent, name)
        for name, percent in ABC_LIMITS.items()
    ]
    return ranked.select(
        "product_key",
        "sales_amount",
        F.col("rank").alias("sales_rank"),
        F.try_divide("running_total", "grand_total").alias("cumulative_share"),
        F.coalesce(*classes, F.lit("C")).alias("abc_class"),
    )


def product_cost_changes(product_versions: DataFrame) -> DataFrame:
    """Return one row per product and date on which its unit cost changed.

    `change` is relative to the old cost, or null if that is not positive. Versions with a null cost are skipped
    because their cost is unknown.
    """
    history_window = Window.partitionBy("number").orderBy("prd_start_dt")
    costs = drop_null_keys(cost_history(product_versions), ["prd_cost"]).select(
        F.col("number").alias("product_number"),
        F.col("prd_start_dt").alias("changed_on"),
        F.lag("prd_cost").over(history_window).alias("old_cost"),
        F.col("prd_cost").alias("new_cost"),
    )
    old = F.col("old_cost")
    new = F.col("new_cost").cast("long")
    return costs.filter(old != new).withColumn(
        "change", F.when(old > 0, (new - old) / old)
    )


def _apply_customer_fanout(
    subtotals: DataFrame, sales: DataFrame, customer_copies: DataFrame
) -> DataFrame:
    """Apply `times_copies` to subtotals per product `number` and customer, ahead of the final aggregation.

    An ID with exactly one dimension row causes no fan-out and counts as one customer. If the lookup is too large
    to broadcast, such IDs are pre-aggregated into one row per `number`, and only IDs that may be unmatched or
    duplicated are joined.
    """
    if not is_too_large_to_broadcast(customer_copies):
        return times_copies(subtotals, customer_copies, MEASURES)
    id_col = F.col("customer_id")
    customer_ids = sales.select(F.col("sls_cust_id").alias("customer_id")).distinct()
    ids_to_look_up = customer_ids.join(
        customer_copies.filter(F.col("copies") == 1), "customer_id", "left_anti"
    )
    flagged = flag_possible_matches(
        ids_to_look_up, subtotals, id_col, id_col, "needs_lookup"
    )
    grouped = flagged.groupBy(
        "number", F.when(F.col("needs_lookup"), id_col).alias("customer_id")
    )
    totals = materialize(
        grouped.agg(
            F.count(id_col).alias("copies"),
            *(F.sum(name).alias(name) for name in MEASURES)
        )
    )
    scaled_totals = times_copies(
        totals.filter(id_col.isNotNull()), customer_copies, MEASURES
    )
    return union_all([totals.filter(id_col.isNull()), scaled_totals])


def _revenue_by_product(
    sales: DataFrame, products: DataFrame, *extra_keys: str
) -> DataFrame:
    """Sum revenue by `product_key` and `extra_keys`, pre-aggregating so that only subtotals are joined."""
    subtotals = sales.groupBy("sls_prd_key", *extra_keys).agg(
        F.sum("sls_sales").alias("subtotal")
    )
    matched = drop_null_keys(lookup_product_key(subtotals, products), ["product_key"])
    return matched.groupBy("product_key", *extra_keys).agg(
        total("subtotal").alias("sales_amount")
    )
