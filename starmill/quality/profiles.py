"""Data profiles that describe a table's values, with no pass/fail criteria."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from starmill import schemas
from starmill.functions import codes
from starmill.functions.aggregates import total
from starmill.functions.text import is_padded
from starmill.operators.groups import (
    aggregate_small_groups,
    find_high_cardinality_columns,
)
from starmill.operators.rows import distinct_values, sort_rows, stack_columns, union_all
from starmill.plans.layers import Layers

_CELL_COLUMNS = ("position", "text", "number")

# Categorical columns with standardized values after cleaning, mapped to their feeds.
CODED_COLUMNS = {
    "cst_marital_status": schemas.CUSTOMERS,
    "prd_line": schemas.PRODUCTS,
    "gen": schemas.DEMOGRAPHICS,
    "cntry": schemas.LOCATIONS,
    "maintenance": schemas.CATEGORIES,
}

# Decoding rules applied during cleaning, by feed and raw column.
DECODED_COLUMNS = {
    schemas.CUSTOMERS: {
        "cst_marital_status": codes.decode_marital_status,
        "cst_gndr": codes.decode_gender_code,
    },
    schemas.PRODUCTS: {"prd_line": codes.decode_product_line},
    schemas.DEMOGRAPHICS: {"gen": codes.normalize_gender},
    schemas.LOCATIONS: {"cntry": codes.normalize_country},
}


def list_values(layers: Layers, column: str) -> DataFrame:
    """Return the distinct cleaned values of a coded column in ascending order."""
    return sort_rows(
        distinct_values(layers.clean(CODED_COLUMNS[column]), [column]), [column]
    )


def profile_coded_values(layers: Layers) -> DataFrame:
    """Return cleaned value counts for every coded column, sorted by column and value."""
    values = union_all(
        stack_columns(layers.clean(feed), [name], "found_value")
        for name, feed in CODED_COLUMNS.items()
    )
    counts = values.groupBy("column_name", "found_value").agg(
        F.count("*").alias("row_count")
    )
    return sort_rows(counts, ["column_name", "found_value"])


def unmapped_codes(layers: Layers) -> DataFrame:
    """Return the raw values that cleaning maps to 'n/a', with their row counts."""
    unmapped = union_all(
        stack_columns(
            layers.raw(feed).filter(rule(name) == codes.UNKNOWN), [name], "raw_value"
        )
        for feed, rules in DECODED_COLUMNS.items()
        for name, rule in rules.items()
    )
    return unmapped.groupBy("column_name", "raw_value").agg(
        F.count("*").alias("row_count")
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null, distinct and top-value counts per column, plus max length and padded count for strings.

    All metrics are exact and derived from value counts. Low-cardinality columns are pre-aggregated together
    before the shuffle; each high-cardinality column is aggregated separately, in tasks of bounded size.
    """
    group_cols = ["table_name", "column_name", "is_text"]
    counts = union_all(
        _value_counts(df).withColumn("table_name", F.lit(name))
        for name, df in tables.items()
    )
    row_count, text = F.col("count"), F.col("text")
    is_null = text.isNull() & F.isnull("number")
    profile = counts.groupBy(*group_cols).agg(
        total(row_count).alias("row_count"),
        total(F.when(is_null, row_count)).alias("null_count"),
        F.count_if(~is_null).alias("distinct_count"),
        F.zeroifnull(F.max(F.when(~is_null, row_count))).alias("top_count"),
        F.when(F.col("is_text"), F.zeroifnull(F.max(F.length(text)))).alias(
            "max_length"
        ),
        F.when(F.col("is_text"), total(F.when(is_padded(text), row_count))).alias(
            "padded_count"
        ),
    )
    return profile.drop("is_text")


def _value_counts(df: DataFrame) -> DataFrame:
    """Return value counts per column, plus a zero-count placeholder so that every column appears."""
    fields = list(df.schema)
    high_cardinality_cols = find_high_cardinality_columns(df)
    counts, cells = [], []
    for position, field in enumerate(fields):
        cell = [F.lit(position), *_as_cell(field)]
        if field.name in high_cardinality_cols:
            by_value = aggregate_small_groups(
                df.select(field.name), [field.name], F.count("*").alias("_count")
            )
            counts.append(
                by_value.select(*cell, "_count").toDF(*_CELL_COLUMNS, "count")
            )
        else:
            cells += cell
    if cells:
        stacked = df.select(
            F.stack(F.lit(len(cells) // len(_CELL_COLUMNS)), *cells).alias(
                *_CELL_COLUMNS
            )
        )
        counts.append(stacked.groupBy(*_CELL_COLUMNS).count())
    positions = df.sparkSession.range(len(fields), numPartitions=1)
    placeholders = positions.select(
        F.col("id").cast("int").alias("position"), F.lit(0).alias("count")
    )
    return union_all([*counts, placeholders]).withColumns(
        {
            "column_name": F.lit(df.columns)[F.col("position")],
            "is_text": F.lit([field.dataType == schemas.TEXT for field in fields])[
                F.col("position")
            ],
        }
    )


def _as_cell(field: StructField) -> tuple[Column, Column]:
    """Encode a column as (text, number). Integers stay numeric because they are much cheaper to group than strings."""
    value, null = F.col(field.name), F.lit(None)
    text, number = (
        (null, value)
        if field.dataType in (schemas.INT, schemas.BIGINT)
        else (value, null)
    )
    return text.cast("string"), number.cast("long")
