"""Cube aggregation with an exact distinct count, without replicating input rows for every grouping set."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.aggregates import total
from starmill.operators.groups import aggregate_small_groups
from starmill.operators.rows import drop_null_keys, project_rename, union_all
from starmill.sources.scratch import materialize


def cube_with_distinct(
    df: DataFrame,
    dimensions: Sequence[str],
    measures: Mapping[str, Column | str],
    distinct: str,
    count_name: str,
) -> DataFrame:
    """Sum `measures` and count the unique non-null values of `distinct` for every grouping set of `dimensions`.

    `rolled_up` is a bitmask of the omitted dimensions, with the last in the lowest bit, like Spark's `grouping_id`.

    Measures are pre-aggregated per cube cell, and distinct values are counted by the set of cells they occur in.
    Only these aggregates are replicated per grouping set, where a cell set counts once for each group it overlaps.
    """
    projected_df = materialize(
        project_rename(
            df, {name: name for name in (distinct, *dimensions)} | dict(measures)
        )
    )
    cell = F.struct(*dimensions)
    sum_exprs = [total(name).alias(name) for name in measures]
    cell_sums = (
        projected_df.groupBy(*dimensions)
        .agg(*sum_exprs)
        .select(F.array(cell).alias("_cells"), *measures)
    )
    cell_set = F.sort_array(F.collect_set(cell)).alias("_cells")
    cells_by_value = aggregate_small_groups(
        drop_null_keys(projected_df, [distinct]), [distinct], cell_set
    )
    distinct_counts = cells_by_value.groupBy("_cells").agg(
        F.count("*").alias(count_name)
    )

    def to_grouping_key(cell: Column) -> Column:
        grouped_flags = [
            F.getbit("rolled_up", F.lit(bit)) == 0
            for bit in reversed(range(len(dimensions)))
        ]
        return F.struct(
            *(
                F.when(is_grouped, cell[dim]).alias(dim)
                for is_grouped, dim in zip(grouped_flags, dimensions)
            )
        )

    grouping_sets = union_all([cell_sums, distinct_counts]).withColumn(
        "rolled_up", F.explode(F.lit(list(range(2 ** len(dimensions)))))
    )
    groups = grouping_sets.select(
        "rolled_up",
        F.inline(F.array_distinct(F.transform("_cells", to_grouping_key))),
        *measures,
        count_name
    )
    return groups.groupBy("rolled_up", *dimensions).agg(
        *sum_exprs, total(count_name).alias(count_name)
    )
