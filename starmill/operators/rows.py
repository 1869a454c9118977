"""Small row-level operators shared by the table models and data quality checks."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.session import shuffle_partitions


def project_rename(df: DataFrame, columns: Mapping[str, Column | str]) -> DataFrame:
    """Select the values of `columns` in order, aliasing each to its key."""
    return df.select(*columns.values()).toDF(*columns)


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows where any key is null. Unlike `dropna`, this filter is pushed down to the Parquet scan."""
    return df.filter(~any_null(keys))


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of `columns`, treating null as a value."""
    return df.select(*columns).distinct()


def duplicate_keys(
    df: DataFrame, keys: Sequence[str], flag_null: bool = False
) -> DataFrame:
    """Return duplicate keys with their `duplicate_count`. `flag_null` also includes null keys that occur once."""
    counts = df.groupBy(*keys).agg(F.count("*").alias("duplicate_count"))
    is_duplicate = F.col("duplicate_count") > 1
    return counts.filter(is_duplicate | any_null(keys) if flag_null else is_duplicate)


def sort_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sort ascending, nulls first."""
    return df.orderBy(*map(F.asc_nulls_first, columns))


def stack_columns(
    df: DataFrame,
    columns: Sequence[str],
    value_col: str,
    keep: Sequence[Column | str] = (),
) -> DataFrame:
    """Unpivot `columns` into `column_name` and a string `value_col`, with `keep` as the identifier columns."""
    return df.unpivot(
        list(keep),
        [F.col(name).cast("string").alias(name) for name in columns],
        "column_name",
        value_col,
    )


def count_by_source(key: str, sources: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per non-null `key`, with one count column named after each source.

    Each source is a single column of keys. Unioning them takes one shuffle instead of a chain of full outer joins.
    """
    tagged = union_all(
        keys.toDF(key).withColumn(name, F.lit(True)) for name, keys in sources.items()
    )
    return (
        drop_null_keys(tagged, [key])
        .groupBy(key)
        .agg(*(F.count(name).alias(name) for name in sources))
    )


def explode_range(
    df: DataFrame, start: Column, end: Column, name: str, run_length: int = 10_000
) -> DataFrame:
    """Explode each row into one row per integer from `start` to `end` inclusive, stored in the column `name`.

    Requires `start <= end`. Long ranges are split into chunks of `run_length` and distributed across tasks.
    """
    chunks = df.withColumn("_last", end).withColumn(
        "_run", F.explode(F.sequence(start, end, F.lit(run_length)))
    )
    repartitioned = chunks.repartition(shuffle_partitions(df.sparkSession))
    chunk_values = F.sequence(
        "_run", F.least("_last", F.col("_run") + (run_length - 1))
    )
    return repartitioned.select(*df.columns, F.explode(chunk_values).alias(name))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def any_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true if any of the columns is null."""
    return reduce(or_, map(F.isnull, columns))
