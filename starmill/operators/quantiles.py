"""Exact quantiles of an integer column, computed from value counts instead of sorted rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BAND_BITS = 16


def cumulate_counts(
    counts: DataFrame, group_by: Sequence[str], value_col: str
) -> DataFrame:
    """Given a `count` per group and value, add the cumulative count `rows_through` and the total `rows_in_group`.

    Counts are summed within buckets of adjacent values, then across each group's buckets. A window therefore holds
    at most one bucket's values or one group's buckets, regardless of a skewed group's cardinality.
    """
    bucket_keys = [*group_by, "_band"]
    bucketed = counts.withColumn("_band", F.shiftright(value_col, _BAND_BITS))
    group_window = Window.partitionBy(*group_by)
    bucket_offsets = (
        bucketed.groupBy(*bucket_keys)
        .agg(F.sum("count").alias("count"))
        .select(
            *(F.col(name).alias(f"_of_{name}") for name in bucket_keys),
            (F.sum("count").over(group_window.orderBy("_band")) - F.col("count")).alias(
                "_in_lower_bands"
            ),
            F.sum("count").over(group_window).alias("rows_in_group"),
        )
    )
    running_counts = bucketed.withColumn(
        "_in_band",
        F.sum("count").over(Window.partitionBy(*bucket_keys).orderBy(value_col)),
    )
    joined = running_counts.join(
        bucket_offsets,
        [F.col(name).eqNullSafe(F.col(f"_of_{name}")) for name in bucket_keys],
    )
    cumulative_count = F.col("_in_lower_bands") + F.col("_in_band")
    return joined.select(
        *counts.columns, cumulative_count.alias("rows_through"), "rows_in_group"
    )


def value_at_percentile(value_col: str, percentile: int) -> Column:
    """Return an aggregate expression for the nearest-rank `percentile` (0-100) over `cumulate_counts` output."""
    return F.min(
        F.when(
            F.col("rows_through") * 100 >= F.col("rows_in_group") * percentile,
            F.col(value_col),
        )
    )
