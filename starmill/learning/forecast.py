"""Forecast monthly demand per category from last year's volume, year-over-year growth and monthly seasonality.

A few bulk orders make monthly unit totals noisy, so seasonality and growth are estimated from order line counts.
The result is converted to units using the category's long-run average units per line.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.functions.aggregates import total
from starmill.functions.dates import month_start
from starmill.operators.joins import preaggregate_for_lookup
from starmill.operators.quantiles import cumulate_counts, value_at_percentile
from starmill.operators.rows import drop_null_keys
from starmill.plans.gold import lookup_product_key
from starmill.sources.scratch import materialize

# Seasonality and units per line use the full history, with weights decaying by this factor per year.
_YEARLY_WEIGHT = 0.8

# Pseudocount added to both years' line counts to damp growth estimates from small samples.
_STEADY_LINES = 20

# A quantity at this multiple of the category's 99th percentile is assumed 50% likely to be a typo and gets half weight.
_DOUBTFUL_FACTOR = 20.0


def forecast_category_demand(
    sales: DataFrame, products: DataFrame, cutoff: date, months: int
) -> DataFrame:
    """Return `forecast_units` per category for up to twelve `months` from `cutoff`, the first day of a month.

    The forecast uses only order lines before the cutoff. `actual_units` holds the units sold, for evaluation.
    """
    if cutoff.day != 1 or not 1 <= months <= 12:
        raise ValueError("forecasts cover 1 to 12 months from the first day of a month")
    months_ahead = F.col("months_ahead")
    group_keys = [
        "sls_prd_key",
        month_start("sls_order_dt").alias("month"),
        "sls_quantity",
    ]
    preaggregated = preaggregate_for_lookup(
        sales.filter(F.col("sls_quantity") > 0),
        products,
        group_keys,
        {"lines": F.lit(1)},
    )
    grouped = lookup_product_key(preaggregated, products).groupBy(
        "category", "month", "sls_quantity"
    )
    counts = grouped.agg(F.sum("lines").alias("count"))
    counts = drop_null_keys(materialize(counts), ["category", "month"])
    counts = counts.withColumn(
        "months_ahead", F.months_between("month", F.lit(cutoff)).cast("int")
    )
    history = counts.filter(months_ahead < 0)

    horizon = (
        history.select("category")
        .distinct()
        .withColumn("months_ahead", F.explode(F.lit(list(range(months)))))
    )
    join_keys = ["category", "months_ahead"]
    actuals = counts.groupBy(*join_keys).agg(
        F.sum(F.col("sls_quantity") * F.col("count")).alias("actual_units")
    )
    forecast_vs_actual = horizon.join(
        _forecast_next_year(history), join_keys, "left"
    ).join(actuals, join_keys, "left")
    return forecast_vs_actual.fillna(0).select(
        "category",
        F.add_months(F.lit(cutoff), months_ahead).alias("forecast_month"),
        "forecast_units",
        "actual_units",
    )


def _forecast_next_year(history: DataFrame) -> DataFrame:
    """Forecast the next twelve months per category, omitting calendar months in which it has no sales history."""
    quantities = history.groupBy("category", "sls_quantity").agg(
        F.sum("count").alias("count")
    )
    cumulative = cumulate_counts(quantities, ["category"], "sls_quantity").groupBy(
        "category"
    )
    outlier_scales = cumulative.agg(
        (value_at_percentile("sls_quantity", 99) * _DOUBTFUL_FACTOR).alias("doubtful")
    )

    years_ago = F.floor((-1 - F.col("months_ahead")) / 12)
    decayed_count = F.col("count") * F.pow(F.lit(_YEARLY_WEIGHT), years_ago)
    robust_count = decayed_count / (
        1 + F.pow(F.col("sls_quantity") / F.col("doubtful"), 2)
    )
    weighted = {
        "usual": decayed_count,
        "credible": robust_count,
        "units": robust_count * F.col("sls_quantity"),
    }
    by_month = history.join(outlier_scales, "category").groupBy(
        "category", F.pmod("months_ahead", 12).alias("season")
    )
    # Decimal sums are order-independent, so the forecast does not depend on partitioning.
    monthly_totals = by_month.agg(
        *(
            F.sum(value.cast("decimal(28, 6)")).alias(name)
            for name, value in weighted.items()
        ),
        *(
            total(F.when(years_ago == age, F.col("count"))).alias(name)
            for age, name in enumerate(["last", "before"])
        ),
    )

    def yearly_total(value: Column | str) -> Column:
        return F.sum(value).over(Window.partitionBy("category")).cast("double")

    # Growth uses only months with prior-year sales, and is damped by their share of last year's lines.
    comparable_lines = yearly_total(
        F.when(F.col("before") > 0, F.col("last")).otherwise(0)
    )
    yoy_ratio = (comparable_lines + _STEADY_LINES) / (
        yearly_total("before") + _STEADY_LINES
    )
    growth = F.pow(yoy_ratio, F.try_divide(comparable_lines, yearly_total("last")))
    share_of_year = F.try_divide("usual", yearly_total("usual"))
    forecast = (
        yearly_total("last")
        * growth
        * share_of_year
        * F.try_divide(yearly_total("units"), yearly_total("credible"))
    )
    return monthly_totals.select(
        "category",
        F.col("season").alias("months_ahead"),
        forecast.alias("forecast_units"),
    )
