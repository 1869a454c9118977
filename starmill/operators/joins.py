"""Skew-resistant joins.

Lookup tables grow with the data, so a table is broadcast only while its size is within
`spark.sql.autoBroadcastJoinThreshold`. Otherwise both sides are shuffled.
"""

import re
from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.operators.rows import count_by_source
from starmill.session import (
    get_conf_bytes,
    shuffle_partitions,
    estimate_partition_count,
)
from starmill.sources.files import FileSystem
from starmill.sources.scratch import materialize, materialize_with_metric

# Keys with at least this many rows are salted, most frequent first. Salting this many keys per shuffle partition
# leaves every remaining key with less than half the rows of an average partition.
HOT_KEY_ROWS = 5_000
_SALTED_KEYS_PER_PARTITION = 2
_SAMPLE_FRACTION = 0.02

_BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
_NO_PARTITION_LIMIT = 2**31 - 1
# Bloom filter size. With two million keys, the false positive rate is about one in nine.
_SIEVE_BITS = 2**24
# Limits for partially broadcasting a large table: the row cap, and the coverage needed to justify a second scan.
_MOST_COMMON_MATCHES = 20_000
_MIN_COVERAGE_FRACTION = 0.1


class RowSample(NamedTuple):
    """A precomputed sample that `find_hot_keys` uses without resampling."""

    rows: DataFrame


def lookup(
    rows: DataFrame, table: DataFrame, on: Column | str | Sequence, how: str = "left"
) -> DataFrame:
    """Join possibly skewed rows to a table, allowing adaptive query execution (AQE) to split hot keys across tasks."""
    return rows.join(hide_partitioning(table), on, how)


def filter_by_keys(
    rows: DataFrame, key: Column | str, keys: DataFrame, among: bool = True
) -> DataFrame:
    """Null-safe semi join on `key` (a Column or SQL) to the single-column `keys`; anti join if `among` is False."""
    key = F.expr(key) if isinstance(key, str) else key
    return lookup(
        rows,
        keys.toDF("_wanted"),
        key.eqNullSafe(F.col("_wanted")),
        "left_semi" if among else "left_anti",
    )


def flag_known_keys(
    rows: DataFrame, table: DataFrame, key: str, name: str, bounded: bool = False
) -> DataFrame:
    """Add a boolean column `name` indicating whether the integer `key` exists in `table`. Null keys never match.

    The table's keys are packed into a bitmap with one 64-bit word per row, so sequential keys can be broadcast long
    after the table itself has grown too large. Set `bounded` for a small key range to always broadcast the bitmap.
    """
    word_index = F.shiftright(key, 6)
    bit_index = F.col(key).bitwiseAND(63).cast("int")
    bitmask = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit_index))
    bitmap = materialize(
        table.groupBy(word_index.alias("_word")).agg(bitmask.alias("_bits"))
    )
    joined = lookup(
        rows, F.broadcast(bitmap) if bounded else bitmap, word_index == F.col("_word")
    )
    return joined.withColumn(name, F.getbit("_bits", bit_index).eqNullSafe(1)).drop(
        "_word", "_bits"
    )


def prefilter_matches(
    rows: DataFrame, table: DataFrame, row_key: Column, table_key: Column
) -> DataFrame:
    """Reduce `table` to the candidate matches for the materialized `rows`, without shuffling the table.

    Uses a fixed-size Bloom filter of the row keys. False positives are possible, so an exact join must follow.
    """
    if _will_be_broadcast(table):
        return table
    return materialize(
        flag_possible_matches(rows, table, row_key, table_key, "_asked")
        .filter("_asked")
        .drop("_asked")
    )


def flag_possible_matches(
    rows: DataFrame, table: DataFrame, row_key: Column, table_key: Column, name: str
) -> DataFrame:
    """Add a boolean column `name` to `table` marking rows that pass the Bloom filter of `prefilter_matches`."""

    def hash_bucket(key: Column) -> Column:
        return F.pmod(F.xxhash64(key.cast("string")), F.lit(_SIEVE_BITS)).alias("_slot")

    flagged = flag_known_keys(
        table.select("*", hash_bucket(table_key)),
        rows.select(hash_bucket(row_key)),
        "_slot",
        name,
        bounded=True,
    )
    return flagged.drop("_slot")


def get_frequent_key_matches(
    sample: RowSample, table: DataFrame, row_key: Column, table_key: Column
) -> DataFrame | None:
    """Return a broadcastable subset of a materialized table matching the most frequent keys in `sample`.

    Keys duplicated in the table are excluded to bound its size. Return None if coverage is too low or it does not fit.
    """
    # Target half the threshold, since the subset may compress less well than the full table.
    max_fraction = (
        get_conf_bytes(table.sparkSession, _BROADCAST_THRESHOLD_KEY)
        / 2
        / max(_estimate_size_bytes(table), 1)
    )
    max_rows = min(int(table.count() * max_fraction), _MOST_COMMON_MATCHES)
    if max_rows < 1:
        return None
    counts = count_by_source(
        "key", {"asked": sample.rows.select(row_key), "held": table.select(table_key)}
    )
    most_frequent = (
        counts.filter("asked > 1 AND held = 1")
        .orderBy(F.desc("asked"), "key")
        .limit(max_rows)
    )
    keys, covered_count = materialize_with_metric(most_frequent, F.sum("asked"))
    if (
        not covered_count
        or covered_count < _MIN_COVERAGE_FRACTION * sample.rows.count()
    ):
        return None
    subset = materialize(
        filter_by_keys(table, table_key, F.broadcast(keys.select("key"))).repartition(1)
    )
    return None if is_too_large_to_broadcast(subset) else subset


def lookup_skewed(
    rows: DataFrame,
    table: DataFrame,
    row_key: Column,
    table_key: Column,
    key_source: DataFrame | RowSample | None = None,
) -> DataFrame:
    """Left join to a table that may itself be skewed, returning all matches.

    Spark cannot split the right side of a left join, so the table's hot keys are salted and the matching
    left rows are replicated once per salt value.

    Spark splits the left side only at a compressed size that takes gigabytes to sort. Keys that are hot in
    `key_source` (`rows` or a cheaper source of its keys) are therefore salted on the left and replicated on the right.
    That case also avoids the sort by using a shuffle hash join with bounded build-side partitions.
    """
    right_hot_keys, left_hot_keys, tasks = [], [], None
    if key_source is not None and not is_too_large_to_broadcast(table):
        # Without the hint, the columns added below could push the table over the broadcast threshold.
        table = F.broadcast(table)
    elif not _will_be_broadcast(table):
        right_hot_keys = find_hot_keys(table.filter(table_key.isNotNull()), table_key)
        if isinstance(key_source, RowSample) or (
            key_source is not None and not key_source.isStreaming
        ):
            left_hot_keys = [
                key
                for key in find_hot_keys(key_source, row_key)
                if key not in right_hot_keys
            ]
            tasks = estimate_partition_count(table.sparkSession, table.count())
    # Project the join keys as columns, since a sort would re-evaluate an expression for every comparison.
    rows = rows.withColumn("_asked", row_key)
    table = table.withColumn("_known", table_key)
    left_key = F.col("_asked")
    right_key = F.col("_known")
    if not right_hot_keys and not left_hot_keys:
        return _partitioned_lookup(rows, table, {"_asked": "_known"}, tasks).drop(
            "_asked", "_known"
        )

    rows = _add_salt(rows, left_key, left_hot_keys, right_hot_keys, "_wanted")
    table = _add_salt(table, right_key, right_hot_keys, left_hot_keys, "_slice")
    joined = _partitioned_lookup(
        rows, table, {"_asked": "_known", "_wanted": "_slice"}, tasks
    )
    # Right-side hot keys always have a match, so drop replicas that only hit an empty salt bucket.
    result = joined.filter(
        F.isnotnull("_slice") | ~_isin_null_safe(left_key, right_hot_keys)
    )
    return result.drop("_asked", "_known", "_wanted", "_slice")


def lookup_skewed_by(
    rows: DataFrame, table: DataFrame, key: str, key_source: DataFrame
) -> DataFrame:
    """Apply `lookup_skewed` on a join key that has the same name on both sides."""
    return lookup_skewed(
        rows,
        table.withColumnRenamed(key, "_key"),
        F.col(key),
        F.col("_key"),
        key_source,
    ).drop("_key")


def preaggregate_for_lookup(
    rows: DataFrame,
    table: DataFrame,
    group_by: Sequence[Column | str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Return the `group_by` columns and `measures` for rows that will be joined to `table` and then summed.

    If the join will shuffle, pre-aggregate to reduce skew. If the table will be broadcast, aggregating
    would only add a shuffle, so the rows are projected without aggregation.
    """
    if _will_be_broadcast(table):
        return rows.select(
            *group_by, *(value.alias(name) for name, value in measures.items())
        )
    return rows.groupBy(*group_by).agg(
        *(F.sum(value).alias(name) for name, value in measures.items())
    )


def hide_partitioning(rows: DataFrame) -> DataFrame:
    """Hide the output partitioning from the planner without moving rows or merging partitions.

    AQE will not split a skewed join that shares its shuffle with an upstream or downstream aggregation.
    """
    return rows.coalesce(_NO_PARTITION_LIMIT)


def materialize_sample(rows: DataFrame) -> RowSample:
    """Materialize a sample in a single pass so it can be reused to detect skew on several join keys."""
    return RowSample(materialize(rows.sample(_SAMPLE_FRACTION, seed=0)))


def find_hot_keys(
    rows: DataFrame | RowSample, key: Column, tasks: int | None = None
) -> list:
    """Estimate the hot keys, including null, from a sample. They affect only partitioning, never results.

    `tasks` is the number of tasks that will process the rows and defaults to the shuffle partition count.
    """
    if isinstance(rows, RowSample):
        sample = rows.rows.select(key.alias("key"))
    else:
        sample = rows.select(key.alias("key")).sample(_SAMPLE_FRACTION, seed=0)
    counts = (
        sample.groupBy("key")
        .count()
        .filter(F.col("count") >= HOT_KEY_ROWS * _SAMPLE_FRACTION)
    )
    max_keys = _SALTED_KEYS_PER_PARTITION * (
        tasks or shuffle_partitions(sample.sparkSession)
    )
    return [row.key for row in counts.orderBy(F.desc("count")).take(max_keys)]


def is_too_large_to_broadcast(table: DataFrame) -> bool:
    """Return whether Spark's size estimate for the table's selected columns exceeds the broadcast threshold."""
    return _estimate_size_bytes(table) > get_conf_bytes(
        table.sparkSession, _BROADCAST_THRESHOLD_KEY
    )


def _estimate_size_bytes(table: DataFrame) -> float:
    plan = table.sparkSession.sql(
        "EXPLAIN COST SELECT * FROM {table}", table=table
    ).first()[0]
    size, unit = re.search(r"sizeInBytes=(\S+) ([KMGTPE]?)", plan).groups()
    return float(size) * 1024 ** ["", *"KMGTPE"].index(unit)


def _partitioned_lookup(
    rows: DataFrame, table: DataFrame, join_keys: Mapping[str, str], tasks: int | None
) -> DataFrame:
    """Left join on pairs of columns, using a shuffle hash join if `tasks` is given."""
    conditions = [
        F.col(left_key) == F.col(right_key) for left_key, right_key in join_keys.items()
    ]
    if tasks is None:
        return lookup(rows, table, conditions)
    if tasks <= shuffle_partitions(rows.sparkSession):
        return lookup(rows, table.hint("shuffle_hash"), conditions)
    build_side = table.repartition(tasks, *join_keys.values()).hint("shuffle_hash")
    return rows.repartition(tasks, *join_keys).join(build_side, conditions, "left")


def _add_salt(
    rows: DataFrame, key: Column, salted_keys: list, replicated_keys: list, name: str
) -> DataFrame:
    """Add a salt column: based on partition ID for `salted_keys`, one row per salt for `replicated_keys`, else 0."""
    num_salts = shuffle_partitions(rows.sparkSession)
    salt = (
        F.when(
            _isin_null_safe(key, salted_keys), F.spark_partition_id() % num_salts
        ).otherwise(0)
        if salted_keys
        else F.lit(0)
    )
    rows = rows.withColumn(name, salt)
    max_salt = F.when(key.isin(replicated_keys), num_salts - 1).otherwise(F.col(name))
    return (
        rows.withColumn(name, F.explode(F.sequence(name, max_salt)))
        if replicated_keys
        else rows
    )


def _isin_null_safe(key: Column, keys: list) -> Column:
    return F.when(key.isNull(), None in keys).otherwise(
        key.isin([value for value in keys if value is not None])
    )


def _will_be_broadcast(table: DataFrame) -> bool:
    """Return whether the table is file-backed and its total file size is within the broadcast threshold."""
    spark = table.sparkSession
    paths = [unquote(path) for path in table.inputFiles()]
    threshold = get_conf_bytes(spark, _BROADCAST_THRESHOLD_KEY)
    return bool(paths) and all(
        size <= threshold
        for size in accumulate(FileSystem(spark, path).size(path) for path in paths)
    )
