"""Timing checks for sales before product launch and for missing feed deliveries."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmill.functions.text import match_key
from starmill.operators.joins import lookup
from starmill.operators.rows import count_by_source
from starmill.schemas import DELIVERED_AT
from starmill.sources.scratch import materialize

# Ignore smaller differences: a small feed's daily row count can vary severalfold by chance.
_MIN_ROW_DIFFERENCE = 20


def check_sales_before_launch(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return order lines that predate the product's first version and therefore have no historical cost.

    Products with a null start date in any version are skipped because their launch date is unknown.
    """
    launches = (
        products.groupBy(match_key("prd_key").alias("number"))
        .agg(
            F.min("prd_start_dt").alias("launch_date"),
            F.every(F.isnotnull("prd_start_dt")).alias("dated"),
        )
        .filter("dated")
    )
    is_before_launch = (match_key("sls_prd_key") == F.col("number")) & (
        F.col("sls_order_dt") < F.col("launch_date")
    )
    flagged = lookup(sales, materialize(launches), is_before_launch, "inner")
    return flagged.select(
        "sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_sales", "launch_date"
    )


def delivery_volumes(
    deliveries: Mapping[str, DataFrame], last_day: date, factor: int = 3
) -> DataFrame:
    """Count rows per feed and day, from the first delivery to the later of `last_day` and the last delivery.

    `finding` is 'missing' for a day without rows, 'light' or 'heavy' for a count more than `factor` times
    below or above the feed's median, and 'usual' otherwise. The median excludes days without rows, so long
    outages do not distort the baseline. Each window partition is bounded at one row per calendar day.
    """
    delivery_dates = {
        feed: df.select(F.to_date(DELIVERED_AT)) for feed, df in deliveries.items()
    }
    counts = materialize(count_by_source("delivery_day", delivery_dates))
    date_range = F.sequence(
        F.min("delivery_day"), F.greatest(F.max("delivery_day"), F.lit(last_day))
    )
    calendar = counts.select(F.explode(date_range).alias("delivery_day"))
    volumes = (
        calendar.join(counts, "delivery_day", "left")
        .unpivot("delivery_day", list(deliveries), "feed", "row_count")
        .fillna({"row_count": 0})
        .withColumn(
            "usual_rows",
            F.median(F.nullifzero("row_count")).over(Window.partitionBy("feed")),
        )
    )
    row_count = F.col("row_count")
    baseline = F.col("usual_rows")
    finding = F.when(row_count == 0, "missing").when(
        F.abs(row_count - baseline) < _MIN_ROW_DIFFERENCE, "usual"
    )
    finding = finding.when(row_count * factor < baseline, "light").when(
        row_count > baseline * factor, "heavy"
    )
    return volumes.select(
        "feed",
        "delivery_day",
        row_count,
        baseline,
        finding.otherwise("usual").alias("finding"),
    )
