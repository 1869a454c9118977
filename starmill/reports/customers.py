"""Customer reports: sales totals, recency/frequency/monetary (RFM) scores, cohort retention and lifecycle."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.functions.aggregates import total
from starmill.functions.dates import month_start
from starmill.operators.groups import aggregate_small_groups
from starmill.operators.joins import lookup
from starmill.operators.quantiles import cumulate_counts, value_at_percentile
from starmill.reports.sales import MEASURES, totals_by_customer
from starmill.session import fits_in_one_task
from starmill.sources.scratch import materialize

_QUINTILES = (20, 40, 60, 80)


def report_customers(
    sales: DataFrame, product_copies: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return order count, fact amount and quantity, and first and last order dates per customer dimension row.

    Customers without sales are included. Cleaned order lines are aggregated by customer ID before the join.
    """
    orders = sales.groupBy(F.col("sls_cust_id").alias("customer_id")).agg(
        F.count_distinct("sls_ord_num").alias("order_count"),
        F.min("sls_order_dt").alias("first_order_date"),
        F.max("sls_order_dt").alias("last_order_date"),
    )
    amounts = totals_by_customer(sales, product_copies)
    joined = customers.join(orders, "customer_id", "left").join(
        amounts, "customer_id", "left"
    )
    attrs = ["customer_key", "customer_id", "first_name", "last_name", "country"]
    metrics = ["order_count", *MEASURES]
    return joined.fillna(0, metrics).select(
        *attrs, *metrics, "first_order_date", "last_order_date"
    )


def filter_known_customers(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Keep rows whose `customer_id` exists in the cleaned customers.

    Uses an inner join because Spark may push a semi join below the upstream aggregation, which would send all
    order lines for a hot customer key to one task. An inner join is not pushed down.
    """
    return lookup(
        df,
        customers.select(F.col("cst_id").alias("customer_id")).distinct(),
        "customer_id",
        "inner",
    )


def customer_rfm_values(
    sales: DataFrame, customers: DataFrame, as_of: date
) -> DataFrame:
    """Return days since last order, order count and revenue for each known customer with orders up to `as_of`."""
    rfm = aggregate_small_groups(
        sales.filter(F.col("sls_order_dt") <= F.lit(as_of)).withColumnRenamed(
            "sls_cust_id", "customer_id"
        ),
        ["customer_id"],
        F.datediff(F.lit(as_of), F.max("sls_order_dt")).alias("recency_days"),
        F.count_distinct("sls_ord_num").alias("frequency"),
        total("sls_sales").alias("monetary"),
    )
    # IDs compress so well that Spark would broadcast millions of them, competing with the aggregation for memory.
    return filter_known_customers(
        rfm,
        customers if fits_in_one_task(customers.count()) else customers.hint("merge"),
    )


def customer_rfm_scores(
    sales: DataFrame, customers: DataFrame, as_of: date
) -> DataFrame:
    """Return `customer_rfm_values` with quintile scores from 1 (worst) to 5 (best).

    Each score is 1 plus the number of exact quintile thresholds exceeded, with recency negated. Twelve
    thresholds determine all scores, which avoids a global ranking of customers.
    """
    rfm = materialize(customer_rfm_values(sales, customers, as_of))
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    stacked = rfm.unpivot(
        [], [metric.alias(name) for name, metric in metrics.items()], "score", "merit"
    )
    cumulative_counts = cumulate_counts(
        stacked.groupBy("score", "merit").count(), ["score"], "merit"
    )
    quintiles = F.array(
        *(value_at_percentile("merit", percentile) for percentile in _QUINTILES)
    )
    thresholds = dict(cumulative_counts.groupBy("score").agg(quintiles).collect())

    def compute_score(name: str) -> Column:
        return sum(
            (
                (metrics[name] > threshold).cast("int")
                for threshold in thresholds.get(name, [])
            ),
            F.lit(1),
        )

    return rfm.withColumns({name: compute_score(name) for name in metrics})


def cohort_retention(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute retention of known customers by first-purchase month and months since that purchase."""
    activity = (
        _active_months(sales, customers)
        .select(
            F.array_min("months").alias("cohort_month"),
            F.explode("months").alias("month"),
        )
        .groupBy(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(F.count("*").alias("active_customers"))
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    with_cohort_size = activity.withColumn(
        "cohort_size", F.first("active_customers").over(cohort_window)
    )
    return with_cohort_size.withColumn(
        "retention", F.col("active_customers") / F.col("cohort_size")
    )


def customer_lifecycle(
    sales: DataFrame, customers: DataFrame, as_of: date
) -> DataFrame:
    """Count known customers by lifecycle stage for each complete month before `as_of`.

    An active customer is new in their first month, retained if also active in the previous month, and returned
    otherwise. A customer who was active in the previous month but not in the current one has lapsed.
    """
    candidate_months = F.array_union(
        "months", F.transform("months", lambda month: F.add_months(month, 1))
    )
    customer_months = _active_months(sales, customers).withColumn(
        "order_month", F.explode(candidate_months)
    )
    month = F.col("order_month")
    is_active = F.array_contains("months", month)
    was_active = F.array_contains("months", F.add_months(month, -1))
    is_first_month = month == F.array_min("months")
    return (
        customer_months.filter(month < F.lit(as_of.replace(day=1)))
        .groupBy("order_month")
        .agg(
            F.count_if(is_first_month).alias("new_customers"),
            F.count_if(is_active & was_active).alias("retained_customers"),
            F.count_if(~is_first_month & ~was_active).alias("returned_customers"),
            F.count_if(~is_active).alias("lapsed_customers"),
        )
    )


def _active_months(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Collect each known customer's distinct order `months`. Array size is bounded by date range, not row count."""
    grouped = sales.groupBy(F.col("sls_cust_id").alias("customer_id"))
    return filter_known_customers(
        grouped.agg(F.collect_set(month_start("sls_order_dt")).alias("months")),
        customers,
    )
