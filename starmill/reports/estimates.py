"""Approximate dashboard metrics from fixed-size sketches, and deterministic customer sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.text import match_key
from starmill.operators.joins import lookup
from starmill.operators.rows import drop_null_keys, union_all

# 2 ** 13 HyperLogLog registers give a standard error of about 1.2%.
_REGISTER_BITS = 13

PERCENTILES = (25, 50, 75, 90, 99)
_RANK_ACCURACY = 2000

# Tracking 4,000 keys limits count error to 0.05% of all rows. At most 134 keys can reach `HOT_KEY_FRACTION`.
HOT_KEY_FRACTION = 0.0075
_KEYS_TRACKED, _KEYS_REPORTED = 4000, 200
_SKETCH_MERGE_GROUPS = 1024

_HASH_BUCKETS = 1_000_000


def approx_active_customers(sales: DataFrame) -> DataFrame:
    """Estimate distinct customers and orders per day, month and year, and overall.

    Daily sketches are built once from the order lines, then merged for coarser grains.
    """
    daily_sketches = sales.groupBy(F.col("sls_order_dt").alias("day")).agg(
        F.hll_sketch_agg("sls_cust_id", _REGISTER_BITS).alias("customers"),
        F.hll_sketch_agg("sls_ord_num", _REGISTER_BITS).alias("orders"),
    )
    starts = {
        "day": F.col("day"),
        "month": F.trunc("day", "month"),
        "year": F.trunc("day", "year"),
        "all": F.lit(None),
    }
    periods = drop_null_keys(daily_sketches, ["day"]).unpivot(
        ["customers", "orders"],
        [start.alias(grain) for grain, start in starts.items()],
        "grain",
        "period_start",
    )
    overall = sales.sparkSession.range(1, numPartitions=1).select(
        F.lit("all").alias("grain")
    )
    grouped = union_all([periods, overall]).groupBy("grain", "period_start")
    return grouped.agg(
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("approx_customers"),
        F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("approx_orders"),
    )


def approx_order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate order value percentiles per year. Each is an actual order value, with at most 0.05% rank error."""
    probs = [percentile / 100 for percentile in PERCENTILES]
    yearly = orders.groupBy(F.year("order_date").alias("order_year")).agg(
        F.count("*").alias("order_count"),
        F.percentile_approx("sales_amount", probs, _RANK_ACCURACY).alias("values"),
    )
    by_percentile = F.explode(F.map_from_arrays(F.lit(list(PERCENTILES)), "values"))
    exploded = yearly.select("*", by_percentile.alias("percentile", "approx_value"))
    return exploded.select("order_year", "percentile", "order_count", "approx_value")


def approx_hot_keys(sales: DataFrame) -> DataFrame:
    """Estimate which customers and products account for at least `HOT_KEY_FRACTION` of rows, without shuffling by key.

    Each task sketches its own partition. The sketches are merged in two stages, so no task receives all of them.
    """
    keys = {
        "sls_cust_id": F.col("sls_cust_id"),
        "sls_prd_key": match_key("sls_prd_key"),
    }

    def sketch(operation: str, value: Column) -> Column:
        return F.call_function(f"approx_top_k_{operation}", value, F.lit(_KEYS_TRACKED))

    def estimate_top_k(name: str) -> Column:
        top_keys = F.call_function(
            "approx_top_k_estimate",
            sketch("combine", F.col(name)),
            F.lit(_KEYS_REPORTED),
        )
        return top_keys.cast(
            "array<struct<key_value: string, approx_lines: bigint>>"
        ).alias(name)

    grouped = sales.withColumn(
        "merger", F.spark_partition_id() % _SKETCH_MERGE_GROUPS
    ).groupBy("merger")
    merged = grouped.agg(
        F.count("*").alias("lines"),
        *(sketch("accumulate", key).alias(n) for n, key in keys.items()),
    )
    estimates = merged.groupBy(F.lit("all")).agg(
        F.sum("lines").alias("total_lines"), *map(estimate_top_k, keys)
    )
    return (
        estimates.unpivot("total_lines", list(keys), "column_name", "found")
        .select("column_name", F.inline("found"), "total_lines")
        .filter(
            F.isnotnull("key_value")
            & (F.col("approx_lines") >= F.col("total_lines") * HOT_KEY_FRACTION)
        )
    )


def sample_customers(
    customers: DataFrame, sales: DataFrame, fraction: float = 0.1, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Sample a fraction of the cleaned customers and return them with all their order lines.

    Sampling uses a hash of the customer ID, so it is independent of row order and of other customers. The same
    predicate filters the order lines before the join.
    """

    def sampled(id_col: str) -> Column:
        return (
            F.pmod(F.xxhash64(id_col, F.lit(seed)), _HASH_BUCKETS)
            < fraction * _HASH_BUCKETS
        )

    sample = customers.filter(sampled("cst_id"))
    return sample, lookup(
        sales.filter(sampled("sls_cust_id")),
        sample,
        F.col("sls_cust_id") == F.col("cst_id"),
        "semi",
    )
