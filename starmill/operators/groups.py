"""Aggregation on high-cardinality keys with bounded memory per task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.operators.joins import find_hot_keys
from starmill.operators.rows import union_all
from starmill.session import fits_in_one_task, estimate_partition_count

# A column whose sampled distinct count is within the threshold has at most about 500,000 distinct values overall.
_SAMPLE_FRACTION = 0.02
_LOW_CARDINALITY_THRESHOLD = 10_000


def aggregate_small_groups(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute `groupBy(*keys).agg(*aggregates)`. `df` is scanned several times, so it should be materialized.

    Map-side partial aggregation would hold most of a file split in memory for little benefit, so it is used only
    for hot keys. The remaining rows are repartitioned first, with the partition count based on the row count.
    """
    row_count = df.count()
    if fits_in_one_task(row_count):
        return df.groupBy(*keys).agg(*aggregates)
    num_partitions = estimate_partition_count(df.sparkSession, row_count)
    key_hash = F.xxhash64(*keys)
    is_hot_key = key_hash.isin(find_hot_keys(df, key_hash, num_partitions))
    subsets = df.filter(~is_hot_key).repartition(num_partitions, *keys), df.filter(
        is_hot_key
    )
    return union_all(subset.groupBy(*keys).agg(*aggregates) for subset in subsets)


def find_high_cardinality_columns(df: DataFrame) -> list[str]:
    """Return the columns estimated from a sample to have too many distinct values to count in one task."""
    distinct_counts = (
        df.sample(_SAMPLE_FRACTION, seed=0)
        .agg(*map(F.approx_count_distinct, df.columns))
        .first()
    )
    return [
        name
        for name, count in zip(df.columns, distinct_counts)
        if count > _LOW_CARDINALITY_THRESHOLD
    ]
