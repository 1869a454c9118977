"""Sales reports by period and market."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.functions.aggregates import total
from starmill.functions.codes import UNKNOWN
from starmill.functions.dates import age_on, month_start
from starmill.functions.text import match_key
from starmill.operators.cube import cube_with_distinct
from starmill.operators.joins import preaggregate_for_lookup
from starmill.operators.rows import drop_null_keys, union_all
from starmill.plans.gold import FACT_COLUMNS, lookup_product_key, times_copies

MEASURES = ("sales_amount", "quantity")

# Minimum age per band, in descending order.
AGE_BANDS = {"60+": 60, "45-59": 45, "30-44": 30, "under 30": 0}


def report_sales_monthly(
    sales: DataFrame, product_copies: DataFrame, customer_copies: DataFrame
) -> DataFrame:
    """Return the fact table's amount, quantity, order count and customer count per order month.

    Rows without an order date are grouped under a null month. Sales are aggregated before the customer join.
    Surrogate keys are not needed: each customer ID counts once per matching dimension row.
    """
    month = month_start("sls_order_dt").alias("order_month")
    customer_totals = times_copies(
        totals_by_customer(sales, product_copies, month), customer_copies, MEASURES
    )
    orders = sales.groupBy(month).agg(
        F.count_distinct("sls_ord_num").alias("order_count")
    )
    by_month = union_all(
        [customer_totals.withColumnRenamed("copies", "customer_count"), orders]
    ).groupBy("order_month")
    return by_month.agg(
        *(
            total(name).alias(name)
            for name in (*MEASURES, "order_count", "customer_count")
        )
    )


def totals_by_customer(
    sales: DataFrame, product_copies: DataFrame, *extra_keys: Column
) -> DataFrame:
    """Sum `MEASURES` by `customer_id` and `extra_keys`, counting each line once per product dimension row."""
    keys = [
        match_key("sls_prd_key").alias("product_number"),
        F.col("sls_cust_id").alias("customer_id"),
        *extra_keys,
    ]
    lines = preaggregate_for_lookup(
        sales,
        product_copies,
        keys,
        {name: F.col(FACT_COLUMNS[name]) for name in MEASURES},
    )
    grouped = times_copies(lines, product_copies, MEASURES).groupBy(
        lines.columns[1 : len(keys)]
    )
    return grouped.agg(*(F.sum(name).alias(name) for name in MEASURES))


def monthly_sales_by_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return line count, sales amount and quantity per order month and product category."""
    measures = {
        "line_count": F.lit(1),
        "sales_amount": F.col("sls_sales"),
        "quantity": F.col("sls_quantity"),
    }
    keys = ["sls_prd_key", month_start("sls_order_dt").alias("order_month")]
    subtotals = lookup_product_key(
        preaggregate_for_lookup(sales, products, keys, measures), products
    )
    return subtotals.groupBy("order_month", "category").agg(
        *(total(name).alias(name) for name in measures)
    )


def monthly_margin_by_category(
    costed_sales: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute gross margin per order month and category from the output of `fact_sales_historic_cost`.

    Lines with an unknown cost or amount are counted but not summed, so they do not dilute `margin_rate`.
    """
    margin = F.col("margin")
    amount = F.col("costed_amount")
    lines = lookup_product_key(
        costed_sales.withColumnRenamed("product_number", "sls_prd_key"), products
    )
    monthly_totals = lines.groupBy(
        month_start("order_date").alias("order_month"), "category"
    ).agg(
        total(F.when(margin.isNotNull(), F.col("sales_amount"))).alias("costed_amount"),
        total(margin).alias("margin"),
        F.count_if(margin < 0).alias("lines_below_cost"),
        F.count_if(margin.isNull()).alias("uncosted_lines"),
    )
    return monthly_totals.withColumn("margin_rate", F.when(amount > 0, margin / amount))


def daily_sales_trend(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return daily sales per category with trailing 28-calendar-day and year-to-date totals."""
    daily_totals = (
        lookup_product_key(sales, products)
        .groupBy("category", F.col("sls_order_dt").alias("order_date"))
        .agg(total("sls_sales").alias("sales_amount"))
    )
    trailing_window = (
        Window.partitionBy("category")
        .orderBy(F.unix_date("order_date"))
        .rangeBetween(-27, 0)
    )
    ytd_window = Window.partitionBy("category", F.year("order_date")).orderBy(
        "order_date"
    )
    return (
        drop_null_keys(daily_totals, ["order_date"])
        .withColumn("trailing_28_days", F.sum("sales_amount").over(trailing_window))
        .withColumn("year_to_date", F.sum("sales_amount").over(ytd_window))
    )


def sales_cube(enriched_sales: DataFrame) -> DataFrame:
    """Return line count, exact order count and amount for all eight grouping sets of year, country and category.

    `rolled_up` is a grouping ID bitmask (year = 4, country = 2, category = 1) that distinguishes rolled-up
    dimensions from nulls in the data.
    """
    dimensions = ["order_year", "country", "category"]
    lines = enriched_sales.withColumn("order_year", F.year("order_date"))
    measures = {"line_count": F.lit(1), "sales_amount": "sales_amount"}
    totals = cube_with_distinct(
        lines, dimensions, measures, distinct="order_number", count_name="order_count"
    )
    return totals.select(
        "rolled_up", *dimensions, "line_count", "order_count", "sales_amount"
    )


def sales_by_demographics(enriched_sales: DataFrame) -> DataFrame:
    """Lines, buyers and amount of known customers by age at purchase, gender and marital status."""
    lines = enriched_sales.withColumn("age", age_on("order_date", "birthdate"))
    totals = lines.groupBy(
        _get_age_band(F.col("age")).alias("age_band"), "gender", "marital_status"
    ).agg(
        F.count("*").alias("line_count"),
        F.count_distinct("customer_id").alias("customer_count"),
        total("sales_amount").alias("sales_amount"),
    )
    return totals.filter(F.col("customer_count") > 0)


def _get_age_band(age: Column) -> Column:
    return F.coalesce(
        *(F.when(age >= min_age, band) for band, min_age in AGE_BANDS.items()),
        F.lit(UNKNOWN)
    )
