"""Operators for versioned records: latest record per key, validity intervals and as-of joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.operators.joins import lookup
from starmill.session import shuffle_partitions
from starmill.sources.scratch import materialize_with_metric

VERSIONS_PER_PERIOD = 64


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows per key in `order`, numbered from 1 in `rank_col`.

    Spark applies the limit within each task before the shuffle, so few rows are shuffled even for a hot key.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(F.col(rank_col) <= limit)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest `version_cols` values. Nulls rank last.

    Ties are broken by the remaining columns in ascending order, so the result does not depend on input order.
    """
    tiebreakers = [name for name in df.columns if name not in (*keys, *version_cols)]
    return top_per_key(
        df, keys, [*map(F.desc_nulls_last, version_cols), *tiebreakers], 1, "_rank"
    ).drop("_rank")


def latest_per_key_with_ties(
    df: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Return all rows with their key's greatest `version_col`. Ties go to a single task, so pre-aggregate them."""
    ranked = df.withColumn(
        "_rank", F.rank().over(Window.partitionBy(*keys).orderBy(F.desc(version_col)))
    )
    return ranked.filter(F.col("_rank") == 1).drop("_rank")


def close_validity_intervals(
    df: DataFrame, key: Column, start_col: str, tiebreakers: Sequence[str], end_col: str
) -> DataFrame:
    """Set `end_col` to the day before the key's next version starts, or null if that version is missing or undated.

    A single window per key would send all versions of a hot key to one task, so keys are salted first.
    A version superseded on the same day within its salt bucket is resolved regardless of the other buckets.
    Only the remaining rows, at most one per bucket and day, go through the window over the whole key.
    """
    order = [start_col, *tiebreakers]
    start_date = F.col(start_col).cast("date")
    salted = df.withColumns(
        {
            "_key": key,
            "_slice": F.spark_partition_id() % shuffle_partitions(df.sparkSession),
        }
    )

    salted_window = Window.partitionBy("_key", "_slice", start_date).orderBy(*order)
    flagged = salted.withColumn("_settled_in", F.lead("_slice").over(salted_window))

    key_window = Window.partitionBy("_key", "_settled_in").orderBy(*order)
    next_start_date = F.when(F.col("_settled_in").isNotNull(), start_date).otherwise(
        F.lead(start_date).over(key_window)
    )
    return flagged.withColumn(end_col, F.date_sub(next_start_date, 1)).drop(
        "_key", "_slice", "_settled_in"
    )


def current_versions(df: DataFrame, end_col: str) -> DataFrame:
    """Return the versions with a null end date."""
    return df.filter(F.col(end_col).isNull())


def as_of_join(
    df: DataFrame, versions: DataFrame, key: str, date_col: str, start_col: str
) -> DataFrame:
    """Left join each row to the version of its `key` with the latest `start_col` on or before its `date_col`.

    `versions` must have one row per key and start date, which limits a key's history to one version per day. For
    long histories, dates are binned into periods that become part of the join key. Each row is then compared with a
    bounded number of versions, however many its key has.
    """
    history_window = Window.partitionBy(key).orderBy(start_col)
    intervals, max_versions = materialize_with_metric(
        versions.withColumns(
            {
                "_until": F.lead(start_col).over(history_window),
                "_nth": F.row_number().over(history_window),
            }
        ),
        F.max("_nth"),
    )
    boundaries = []
    if (max_versions or 0) > VERSIONS_PER_PERIOD:
        candidate_dates = (
            intervals.filter(F.col("_nth") > VERSIONS_PER_PERIOD)
            .select(start_col)
            .distinct()
            .collect()
        )
        boundaries = sorted(row[start_col] for row in candidate_dates)[
            ::VERSIONS_PER_PERIOD
        ]

    join_condition = (
        (F.col(key) == F.col("_key"))
        & (F.col(start_col) <= F.col(date_col))
        & (F.col("_until").isNull() | (F.col(date_col) < F.col("_until")))
    )
    if boundaries:

        def period_index(column: str) -> Column:
            return F.size(
                F.filter(
                    F.lit(boundaries),
                    lambda boundary: F.col(column).isNull()
                    | (boundary <= F.col(column)),
                )
            )

        intervals = intervals.withColumn(
            "_period",
            F.explode(F.sequence(period_index(start_col), period_index("_until"))),
        )
        df = df.withColumn("_row_period", period_index(date_col))
        join_condition &= F.col("_row_period") == F.col("_period")
    joined = lookup(df, intervals.withColumnRenamed(key, "_key"), join_condition)
    return joined.drop("_key", "_until", "_nth", "_period", "_row_period")
