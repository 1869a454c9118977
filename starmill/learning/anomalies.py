"""Detect days on which a market's sales deviate significantly from its own baseline."""

from datetime import date, timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.functions.aggregates import total
from starmill.functions.constants import collection_literal
from starmill.operators.rows import drop_null_keys, union_all
from starmill.session import shuffle_partitions
from starmill.sources.scratch import materialize

MARKET_COLUMNS = ("country", "category")

# Monitored measures, each mapped to the minimum standard deviation assumed for a market with almost no sales.
# This floor models sampling noise, so it shrinks with the square root of the market's order lines per day.
MEASURES = {"line_count": 0.7, "sales_amount": 1.2}

_DAYS_PER_WEEK = 7
_NEIGHBOUR_DAYS = 2 * _DAYS_PER_WEEK

# A day below this fraction of the typical daily line count is an outage day and is excluded from the baseline.
_OUTAGE_RATIO = 0.1

# Trading starts on the earliest day from which the running average never falls below this fraction of a typical day.
_MIN_TRADING_RATIO = 0.02

# Converts the median absolute deviation (MAD) of a normal distribution to its standard deviation.
_MAD_SCALE_FACTOR = 1.4826


def detect_sales_anomalies(
    sales: DataFrame, as_of: date, threshold: float = 5.0
) -> DataFrame:
    """Return the days before `as_of` on which a `measure` has an absolute robust z-score of at least `threshold`.

    `scope` is 'market' for one country and category, or 'all' for all markets combined. Both line count and sales
    amount are monitored, since a broken feed affects the count and a mistyped price only the amount. `finding` is
    'spike', 'drop', 'silent' (no sales that day), or 'stray_date' (sales dated after `as_of` or before the first
    trading day, with a null `score`). Outages of any length are detected, including ongoing ones.
    """
    daily_sales = sales.groupBy(*MARKET_COLUMNS, "order_date").agg(
        F.count("*").alias("line_count"), total("sales_amount").alias("sales_amount")
    )
    markets = drop_null_keys(materialize(daily_sales), ["order_date"]).withColumn(
        "scope", F.lit("market")
    )
    overall = markets.groupBy("order_date").agg(
        *(total(name).alias(name) for name in MEASURES)
    )
    first_day = (
        _find_first_trading_day(overall.filter(F.col("order_date") < F.lit(as_of)))
        or as_of
    )

    series_keys = ["scope", *MARKET_COLUMNS, "measure"]
    day = F.col("order_date")
    last_day = F.lit(as_of - timedelta(days=1))
    observed = union_all([markets, overall.withColumn("scope", F.lit("all"))])
    observed = observed.unpivot(
        ["scope", *MARKET_COLUMNS, "order_date", "line_count"],
        list(MEASURES),
        "measure",
        "actual",
    )
    in_range = observed.filter(day.between(F.lit(first_day), last_day))
    date_spine = in_range.groupBy(series_keys).agg(
        F.explode(F.sequence(F.min(day), last_day)).alias("order_date")
    )
    # Scoring is CPU-heavy for the data size, so use more partitions than Spark would choose.
    gap_filled = union_all([in_range, date_spine]).repartition(
        shuffle_partitions(sales.sparkSession), *series_keys
    )
    daily = gap_filled.groupBy(*series_keys, day).agg(
        *(total(name).alias(name) for name in ("actual", "line_count"))
    )
    finding = (
        F.when(F.col("score") > 0, "spike")
        .when(F.col("actual") == 0, "silent")
        .otherwise("drop")
    )
    outliers = _add_robust_z_scores(
        _add_baseline(daily, series_keys), series_keys
    ).filter(F.abs("score") >= threshold)

    out_of_range = observed.filter(~day.between(first_day, as_of)).filter(
        "measure = 'line_count' AND scope = 'market'"
    )
    out_of_range = out_of_range.withColumns(
        {"expected": F.lit(0.0), "finding": F.lit("stray_date")}
    )
    findings = union_all([outliers.withColumn("finding", finding), out_of_range])
    return findings.select(
        "scope",
        *MARKET_COLUMNS,
        "order_date",
        "measure",
        "actual",
        "expected",
        "score",
        "finding"
    )


def _find_first_trading_day(daily_totals: DataFrame) -> date | None:
    """Return the first day of sustained trading, ignoring isolated mistyped dates. Collects at most one row per day."""
    days = sorted(daily_totals.select("order_date", "line_count").collect())
    if not days:
        return None
    counts = sorted(count for _, count in days)
    half_total = sum(counts) / 2
    weighted_median = next(
        count
        for count, running_total in zip(counts, accumulate(counts))
        if running_total >= half_total
    )
    prior_volumes = accumulate(
        (min(count / weighted_median, 1) for _, count in days), initial=0
    )
    return min(
        (volume - _MIN_TRADING_RATIO * day.toordinal(), day)
        for (day, _), volume in zip(days, prior_volumes)
    )[1]


def _add_baseline(daily: DataFrame, series_keys: list[str]) -> DataFrame:
    """Add the transformed `value`, baseline `level` and local outage probability `gap` to gap-filled daily series.

    Each value is the inverse hyperbolic sine of the day's ratio to a typical day. Like a log transform, this
    stabilizes the variance across high and low seasons, but it also handles zeros. The level is a rolling median
    over non-outage days, forward-filled through outages so that they cannot lower it. Every window partition
    holds at most one row per calendar day.
    """
    series_window = Window.partitionBy(*series_keys)
    is_outage = F.col("is_dark")
    ordered_window = series_window.orderBy("order_date")
    rolling = (
        Window.partitionBy(*series_keys, is_outage)
        .orderBy("order_date")
        .rowsBetween(-_NEIGHBOUR_DAYS, _NEIGHBOUR_DAYS)
    )

    def nonzero_abs_median(name: str) -> Column:
        return F.coalesce(
            F.median(F.nullifzero(F.abs(name))).over(series_window), F.lit(1.0)
        )

    def forward_fill(value: Column) -> Column:
        return F.last(F.when(~is_outage, value), ignorenulls=True).over(ordered_window)

    return (
        daily.withColumn("typical", nonzero_abs_median("actual"))
        .withColumn(
            "is_dark",
            F.col("line_count") < _OUTAGE_RATIO * nonzero_abs_median("line_count"),
        )
        .withColumn("value", F.asinh(F.col("actual") / F.col("typical")))
        .withColumn("before_gap", F.lead(is_outage).over(ordered_window))
        .withColumn("nearby", F.sort_array(F.collect_list("value").over(rolling)))
        .withColumn(
            "gap", (F.count_if("before_gap").over(rolling) + 1) / (F.size("nearby") + 2)
        )
        .withColumns(
            {
                "level": forward_fill(
                    F.get("nearby", (F.size("nearby") / 2).cast("int"))
                ),
                "gap": forward_fill(F.col("gap")),
                "last_lit": forward_fill(F.col("order_date")),
            }
        )
    )


def _add_robust_z_scores(daily: DataFrame, series_keys: list[str]) -> DataFrame:
    """Add `expected` and a robust z-`score`, based on the baseline level plus the median day-of-week effect.

    A single outage day is weak evidence in a low-volume market, so outage days are also scored by the probability
    of the whole consecutive run. A weekday that is mostly inactive even outside long outages is treated as closed.
    """
    series_window = Window.partitionBy(*series_keys)
    is_active = ~F.col("is_dark")
    weekday_window = Window.partitionBy(*series_keys, F.dayofweek("order_date"))
    baseline = F.col("level") + F.zeroifnull(
        F.median(F.when(is_active, F.col("value") - F.col("level"))).over(
            weekday_window
        )
    )
    is_closed_weekday = (
        F.avg(F.when(F.col("run") < _DAYS_PER_WEEK, is_active.cast("int"))).over(
            weekday_window
        )
        < 0.5
    )
    fitted = (
        daily.withColumn(
            "run",
            F.count_if("is_dark").over(Window.partitionBy(*series_keys, "last_lit")),
        )
        .withColumn(
            "norm", F.when(~is_active & is_closed_weekday, 0.0).otherwise(baseline)
        )
        .withColumn("residual", F.col("value") - F.col("norm"))
    )
    noise_floor = collection_literal(MEASURES, "map<string, double>")[F.col("measure")]
    robust_stddev = F.greatest(
        F.median(F.when(is_active, F.abs("residual"))).over(series_window)
        * _MAD_SCALE_FACTOR,
        noise_floor / F.sqrt(F.avg("line_count").over(series_window) + 1),
    )
    run_score = F.when(F.col("is_dark"), -F.sqrt(-F.col("run") * F.log("gap")))
    score = F.round(F.least(F.col("residual") / robust_stddev, run_score), 2)
    expected = F.round(F.sinh(F.greatest("norm", F.lit(0.0))) * F.col("typical"), 1)
    return fitted.withColumns({"expected": expected, "score": score})
