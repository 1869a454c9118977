"""Global row numbers and running totals without a single-partition window.

Rows are range-partitioned, sorted and materialized, which keeps their positions stable across task retries.
Each partition's offset is then computed from the totals of the preceding partitions.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.functions.constants import collection_literal
from starmill.sources.scratch import materialize_with_metric

# `monotonically_increasing_id` stores the row offset within a partition in its lower 33 bits.
_ROW_OFFSET_MASK = 2**33 - 1


def assign_surrogate_keys(
    rows: DataFrame, order: Sequence[Column | str], name: str, first: int = 1
) -> DataFrame:
    """Prepend a column `name` of consecutive keys, assigned in `order` and starting at `first`."""
    partitioned, range_count = _range_partition_and_sort(rows, order)
    key = (
        _sum_preceding_ranges(partitioned, range_count, F.lit(1))
        + F.col("_place")
        + first
    )
    return partitioned.select(key.alias(name), *rows.columns)


def running_totals(
    rows: DataFrame, order: Sequence[Column | str], value_col: str
) -> DataFrame:
    """Add each row's `rank` in `order`, plus the inclusive `running_total` and `grand_total` of an integer column."""
    partitioned, range_count = _range_partition_and_sort(rows, order)
    row_offsets, value_offsets = _collect_range_offsets(
        partitioned, range_count, F.lit(1), F.col(value_col)
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return partitioned.select(
        *rows.columns,
        (_lookup_range_offset(row_offsets) + F.col("_place") + 1).alias("rank"),
        (
            _lookup_range_offset(value_offsets) + F.sum(value_col).over(running_window)
        ).alias("running_total"),
        F.lit(value_offsets[-1]).cast("long").alias("grand_total"),
    )


def _range_partition_and_sort(
    rows: DataFrame, order: Sequence[Column | str]
) -> tuple[DataFrame, int]:
    # Break ties by source partition ID so that many rows with equal sort keys can be split across ranges.
    ordered = rows.withColumn("_origin", F.spark_partition_id()).orderBy(
        *order, "_origin"
    )
    indexed = ordered.select(
        *rows.columns,
        F.spark_partition_id().alias("_range"),
        F.monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK).alias("_place"),
    )
    partitioned, max_range_id = materialize_with_metric(indexed, F.max("_range"))
    return partitioned, (max_range_id or 0) + 1


def _sum_preceding_ranges(
    partitioned: DataFrame, range_count: int, value: Column
) -> Column:
    return (
        _lookup_range_offset(_collect_range_offsets(partitioned, range_count, value)[0])
        if range_count > 1
        else F.lit(0)
    )


def _collect_range_offsets(
    partitioned: DataFrame, range_count: int, *values: Column
) -> list[list[int]]:
    """Return each value's exclusive prefix sums by range, followed by its total. Collects one row per range."""
    sums = {
        row[0]: row[1:]
        for row in partitioned.groupBy("_range").agg(*map(F.sum, values)).collect()
    }
    range_totals = [
        sums.get(range_id, [0] * len(values)) for range_id in range(range_count)
    ]
    return [
        list(accumulate((amount or 0 for amount in column), initial=0))
        for column in zip(*range_totals)
    ]


def _lookup_range_offset(offsets: list[int]) -> Column:
    return collection_literal(offsets, "array<bigint>")[F.col("_range")]
