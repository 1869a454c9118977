"""Join a DataFrame to two large lookup tables while shuffling it only once.

Partitions form a 2D grid. Each table is hash-bucketed along one axis and replicated along the other, so a row is
co-located with its matches in both. Sequential joins would shuffle it again, widened by the first table's columns.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each task builds a hash table from one bucket (band) of each lookup table and streams the probe side.
ROWS_PER_BAND = 1_000_000


def choose_grid_shape(
    row_count: int, table_sizes: Sequence[int], tasks: int
) -> tuple[int, int] | None:
    """Return the bucket counts that minimize replication of two tables while giving at least `tasks` partitions.

    Return None if replication would add `row_count` rows or more, since two shuffles are then cheaper.
    """
    min_buckets = [max(1, math.ceil(size / ROWS_PER_BAND)) for size in table_sizes]

    def count_replicated_rows(shape: tuple[int, int]) -> int:
        return sum(
            size * (replicas - 1)
            for size, replicas in zip(table_sizes, reversed(shape))
        )

    shapes = [
        (num_buckets, max(min_buckets[1], math.ceil(tasks / num_buckets)))
        for num_buckets in range(min_buckets[0], min_buckets[0] + tasks)
    ]
    best_shape = min(shapes, key=count_replicated_rows)
    return best_shape if count_replicated_rows(best_shape) < row_count else None


def grid_join(
    df: DataFrame,
    lookup_tables: Mapping[str, DataFrame],
    shape: tuple[int, int],
    hot_keys: Mapping[str, list],
) -> DataFrame:
    """Left join `df` to two `lookup_tables`, each keyed by the name of its integer join column.

    Lookup rows for `hot_keys` are replicated to every bucket, so input rows with hot or null keys can be salted.
    """
    num_partitions = math.prod(shape)

    def hash_to_bucket(key: Column | str, num_buckets: int) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(num_buckets)).cast("int")

    def partition_by_cell(
        input_df: DataFrame, first_bucket: Column, second_bucket: Column
    ) -> DataFrame:
        bucketed_df = input_df.withColumn("_first", first_bucket).withColumn(
            "_second", second_bucket
        )
        cell_id = F.col("_first") * shape[1] + F.col("_second")
        return bucketed_df.select(
            *input_df.columns, cell_id.alias("_cell")
        ).repartitionById(num_partitions, "_cell")

    bucket_counts = dict(zip(lookup_tables, shape, strict=True))
    key_buckets = {
        key: hash_to_bucket(F.col(key).cast("long"), num_buckets)
        for key, num_buckets in bucket_counts.items()
    }
    all_buckets = {
        key: F.sequence(F.lit(0), F.lit(num_buckets - 1))
        for key, num_buckets in bucket_counts.items()
    }

    def assign_bucket(key: str) -> Column:
        salted_bucket = hash_to_bucket(
            F.struct(F.lit(key), *df.columns), bucket_counts[key]
        )
        return F.when(
            F.isnull(key) | F.col(key).isin(hot_keys[key]), salted_bucket
        ).otherwise(key_buckets[key])

    joined_df = partition_by_cell(df, *map(assign_bucket, lookup_tables))
    for key, lookup_df in lookup_tables.items():
        target_buckets = all_buckets | {
            key: F.when(F.col(key).isin(hot_keys[key]), all_buckets[key]).otherwise(
                F.array(key_buckets[key])
            )
        }
        replicated_df = partition_by_cell(
            lookup_df, *map(F.explode, target_buckets.values())
        )
        joined_df = joined_df.join(
            replicated_df.hint("shuffle_hash"), ["_cell", key], "left"
        )
    return joined_df.drop("_cell")
