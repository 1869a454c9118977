"""Temporal table models: the date dimension, customer history and product cost history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmill.functions.text import match_key
from starmill.operators.rows import drop_null_keys, project_rename, union_all
from starmill.operators.versions import latest_per_key
from starmill.plans.silver import SALES_DATES, standardize_customers
from starmill.schemas import DELIVERED_AT, TIMESTAMP

# Customer attributes tracked for changes, mapped to their silver source columns.
TRACKED_COLUMNS = {
    "customer_number": "cst_key",
    "first_name": "cst_firstname",
    "last_name": "cst_lastname",
    "marital_status": "cst_marital_status",
    "gender": "cst_gndr",
}


def dim_dates(sales: DataFrame) -> DataFrame:
    """Build the date dimension for each full year with an order, ship or due date, so reports can show empty days."""
    years = sales.select(
        F.explode(F.array(*map(F.year, SALES_DATES))).alias("year")
    ).distinct()
    days = years.selectExpr(
        "year",
        "explode(sequence(make_date(year, 1, 1), make_date(year, 12, 31))) AS day",
    )
    return days.selectExpr(
        "year * 10000 + month(day) * 100 + day(day) AS date_key",
        "day AS calendar_date",
        "year",
        "quarter(day) AS quarter",
        "month(day) AS month",
        "extract(YEAROFWEEK FROM day) AS iso_year",
        "weekofyear(day) AS iso_week",
        "weekday(day) + 1 AS iso_weekday",
        "weekday(day) >= 5 AS is_weekend",
    )


def dim_customer_history(raw: DataFrame, *deliveries: DataFrame) -> DataFrame:
    """Build the SCD Type 2 customer dimension from the raw records and incremental deliveries.

    Unchanged records do not create a version. `valid_from` is null for undated records. `valid_to` is null for
    the current version, which matches the silver customer once the deliveries are merged. Only the latest
    delivered record per customer and day is kept, which limits each customer's window to one row per day.
    """
    records = union_all(
        [raw.withColumn(DELIVERED_AT, F.lit(None).cast(TIMESTAMP)), *deliveries]
    )
    daily = latest_per_key(
        drop_null_keys(records, ["cst_id"]),
        ["cst_id", "cst_create_date"],
        [DELIVERED_AT],
    )
    daily = standardize_customers(daily)
    history_window = Window.partitionBy("cst_id").orderBy("cst_create_date")
    tracked_values = F.struct(*TRACKED_COLUMNS.values())
    changes = daily.withColumn(
        "changed",
        ~tracked_values.eqNullSafe(F.lag(tracked_values).over(history_window)),
    ).filter("changed")
    return project_rename(
        changes,
        {
            "customer_id": "cst_id",
            "version": F.row_number().over(history_window),
            **TRACKED_COLUMNS,
            "valid_from": "cst_create_date",
            "valid_to": F.date_sub(F.lead("cst_create_date").over(history_window), 1),
        },
    )


def cost_history(products: DataFrame) -> DataFrame:
    """Return the silver product version with the effective cost for each product `number` and start date.

    Versions superseded on their start date are excluded. If a product number has several histories, ties on
    the start date are broken by highest ID, then highest cost.
    """
    has_valid_interval = F.isnull("prd_end_dt") | (
        F.col("prd_end_dt") >= F.col("prd_start_dt")
    )
    versions = (
        drop_null_keys(products, ["prd_key", "prd_start_dt"])
        .filter(has_valid_interval)
        .select(
            match_key("prd_key").alias("number"), "prd_start_dt", "prd_id", "prd_cost"
        )
    )
    return latest_per_key(versions, ["number", "prd_start_dt"], ["prd_id", "prd_cost"])
