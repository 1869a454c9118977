"""Fulfilment reports: shipping lead times and open order backlog."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmill.functions.aggregates import total
from starmill.operators.joins import preaggregate_for_lookup
from starmill.operators.quantiles import cumulate_counts, value_at_percentile
from starmill.operators.rows import union_all
from starmill.plans.gold import lookup_customer_key
from starmill.sources.scratch import materialize


def shipping_lead_times(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the mean, exact median and 95th percentile of days from order to shipment, per country and year."""
    group_cols = ["country", "order_year"]
    lead_time = F.datediff("sls_ship_dt", "sls_order_dt")
    preagg_keys = [
        "sls_cust_id",
        F.year("sls_order_dt").alias("order_year"),
        lead_time.alias("days"),
    ]
    measures = {
        "count": F.lit(1),
        "overdue": (F.col("sls_ship_dt") > F.col("sls_due_dt")).cast("int"),
    }
    subtotals = lookup_customer_key(
        preaggregate_for_lookup(sales, customers, preagg_keys, measures), customers
    )
    counts = materialize(
        subtotals.groupBy(*group_cols, "days").agg(
            *(total(name).alias(name) for name in measures)
        )
    )
    grouped = cumulate_counts(
        counts.filter(F.col("days") >= 0), group_cols, "days"
    ).groupBy(*group_cols)
    return grouped.agg(
        F.sum("count").alias("line_count"),
        (F.sum(F.col("days") * F.col("count")) / F.sum("count")).alias("mean_days"),
        value_at_percentile("days", 50).alias("median_days"),
        value_at_percentile("days", 95).alias("p95_days"),
        F.sum("overdue").alias("shipped_after_due"),
    )


def open_order_backlog(sales: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Return the count and amount of lines ordered but not yet shipped, for each day in the date range.

    Each line adds a positive delta on its order date and a negative delta on its ship date. The running sum
    then covers one row per day, which avoids exploding each line into a row for every day it is open.
    """
    intervals = (
        sales.groupBy("sls_order_dt", "sls_ship_dt")
        .agg(F.count("*").alias("lines"), total("sls_sales").alias("amount"))
        .filter(F.col("sls_ship_dt") > F.col("sls_order_dt"))
    )
    order_delta = [F.col("sls_order_dt"), F.col("lines"), F.col("amount")]
    ship_delta = [F.col("sls_ship_dt"), -F.col("lines"), -F.col("amount")]
    deltas = intervals.select(
        F.stack(F.lit(2), *order_delta, *ship_delta).alias("day", "lines", "amount")
    )
    report_dates = F.explode(F.sequence(F.lit(first_day), F.lit(last_day)))
    calendar = sales.sparkSession.range(1, numPartitions=1).select(
        report_dates.alias("day")
    )
    daily = (
        union_all([deltas.filter(F.col("day") <= F.lit(last_day)), calendar])
        .groupBy(F.greatest("day", F.lit(first_day)).alias("report_date"))
        .agg(total("lines").alias("lines"), total("amount").alias("amount"))
    )
    running_window = Window.orderBy("report_date")
    return daily.select(
        "report_date",
        F.sum("lines").over(running_window).alias("open_lines"),
        F.sum("amount").over(running_window).alias("open_amount"),
    )
