"""Named queries for the reports. `folder` is a warehouse or a folder of Parquet feeds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.periods import AS_OF, FIRST_REPORT_DAY, LAST_REPORT_DAY
from starmill.plans.layers import open_layers
from starmill.plans.orders import fact_orders, fact_sales_historic_cost
from starmill.reports import customers, estimates, fulfilment, products, sales
from starmill.sources.warehouse import Warehouse


def report_sales_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales amount, quantity, order count and customer count per month."""
    layers = open_layers(spark, folder)
    return sales.report_sales_monthly(
        layers.sales, *layers.together("product_copies", "customer_copies")
    )


def monthly_sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return line count, sales amount and quantity per month and product category."""
    layers = open_layers(spark, folder)
    return sales.monthly_sales_by_category(
        layers.sales, layers.products_with("category")
    )


def monthly_margin_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return gross margin per month and category, using the cost in effect on each line's order date."""
    layers = open_layers(spark, folder)
    costed_sales = fact_sales_historic_cost(layers.sales, layers.costed_products)
    return sales.monthly_margin_by_category(
        costed_sales, layers.products_with("category")
    )


def daily_sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily sales per category with trailing 28-day and year-to-date totals."""
    layers = open_layers(spark, folder)
    return sales.daily_sales_trend(layers.sales, layers.products_with("category"))


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales totals for every grouping set of year, country and category."""
    return sales.sales_cube(
        open_layers(spark, folder).sales_with("country", "category")
    )


def sales_by_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Sales by the buyer's age at purchase, gender and marital status."""
    enriched_sales = open_layers(spark, folder).sales_with(
        "customer_id", "birthdate", "gender", "marital_status"
    )
    return sales.sales_by_demographics(enriched_sales)


def report_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's order count, revenue, and first and last purchase dates."""
    layers = open_layers(spark, folder)
    return customers.report_customers(
        layers.sales, *layers.together("product_copies", "dim_customers")
    )


def customer_rfm_scores(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Score customers from 1 to 5 on recency, frequency and monetary value (RFM)."""
    layers = open_layers(spark, folder)
    return customers.customer_rfm_scores(layers.sales, layers.customer_ids, as_of)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly customer retention for cohorts defined by first purchase month."""
    layers = open_layers(spark, folder)
    return customers.cohort_retention(layers.sales, layers.customer_ids)


def customer_lifecycle(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Count new, retained, returned and lapsed customers per month to explain the change in active customers."""
    layers = open_layers(spark, folder)
    return customers.customer_lifecycle(layers.sales, layers.customer_ids, as_of)


def report_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return each current product's order count, customer count, revenue and average selling price."""
    layers = open_layers(spark, folder)
    return products.report_products(
        layers.sales, *layers.together("dim_products", "customer_copies")
    )


def product_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each product's yearly revenue with the previous year's."""
    layers = open_layers(spark, folder)
    return products.product_year_over_year(layers.sales, layers.dim_products)


def top_products_per_market(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five products by revenue per country and category."""
    layers = open_layers(spark, folder)
    return products.top_products_per_market(
        layers.sales_with("product_key", "country"), layers.dim_products
    )


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify products as A, B or C by cumulative revenue share."""
    layers = open_layers(spark, folder)
    return products.product_abc_classes(layers.sales, layers.dim_products)


def product_cost_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date and size of each unit cost change, which the current product dimension does not retain."""
    return products.product_cost_changes(open_layers(spark, folder).costed_products)


def shipping_lead_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return order-to-shipment lead times in days per country and year."""
    layers = open_layers(spark, folder)
    return fulfilment.shipping_lead_times(
        layers.sales, layers.customers_with("country")
    )


def open_order_backlog(
    spark: SparkSession,
    folder: str,
    first_day: date = FIRST_REPORT_DAY,
    last_day: date = LAST_REPORT_DAY,
) -> DataFrame:
    """Return the daily count and revenue of lines that were ordered but not yet shipped."""
    return fulfilment.open_order_backlog(
        open_layers(spark, folder).sales, first_day, last_day
    )


def approx_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate distinct customer and order counts per day, month, year and overall."""
    return estimates.approx_active_customers(open_layers(spark, folder).sales)


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate order value percentiles per year."""
    return estimates.approx_order_value_quantiles(
        fact_orders(open_layers(spark, folder).sales)
    )


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find hot keys: customers and products with a disproportionate share of order lines."""
    return estimates.approx_hot_keys(open_layers(spark, folder).sales)


def write_customer_sample(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write a deterministic 10% sample of customers with all their order lines.

    Both tables are written to the warehouse at `target`, or to scratch space by default. Returns the line count
    and sales amount per sampled customer.
    """
    layers = open_layers(spark, folder)
    warehouse = Warehouse(spark, target) if target else Warehouse.temporary(spark)
    tables = dict(
        zip(
            ["sample.customers", "sample.sales"],
            estimates.sample_customers(layers.customers, layers.sales),
        )
    )
    warehouse.commit(warehouse.stage_all(tables))

    sales_by_customer = warehouse.read("sample.sales").groupBy(
        F.col("sls_cust_id").alias("customer_id")
    )
    totals = sales_by_customer.agg(
        F.count("*").alias("line_count"), F.sum("sls_sales").alias("sales_amount")
    )
    sampled_ids = warehouse.read("sample.customers").select(
        F.col("cst_id").alias("customer_id")
    )
    return sampled_ids.join(totals, "customer_id", "left").fillna(0)
