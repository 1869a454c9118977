"""Conform DataFrames to a target schema."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from starmill.schemas import LOAD_TIME, MAX_TEXT_LENGTH, TEXT


def conform_schema(
    df: DataFrame, schema: StructType, max_length: int | None = None
) -> DataFrame:
    """Select, order and cast columns to match `schema`. Raise ValueError if a column is missing.

    If `max_length` is set, longer strings fail the job when evaluated. They are never truncated.
    """
    if missing := [name for name in schema.names if name not in df.columns]:
        raise ValueError(f"rows lack the declared columns {', '.join(missing)}")

    def conform_column(field: StructField) -> Column | str:
        needs_length_check = max_length is not None and field.dataType == TEXT
        if df.schema[field.name].dataType == field.dataType and not needs_length_check:
            return field.name
        value = F.col(field.name).cast(field.dataType)
        if needs_length_check:
            length_error = F.raise_error(
                f"{field.name} is longer than {max_length} characters"
            )
            value = F.when(F.length(value) > max_length, length_error).otherwise(value)
        return value.alias(field.name)

    return df.select(*map(conform_column, schema))


def flag_overlong_text(df: DataFrame, max_length: int = MAX_TEXT_LENGTH) -> DataFrame:
    """Add `bad_column` and `bad_length` for the first string column exceeding `max_length`, or null if none does."""
    lengths = {
        field.name: F.length(field.name)
        for field in df.schema
        if field.dataType == TEXT
    }
    bad_columns = [
        F.when(length > max_length, name) for name, length in lengths.items()
    ]
    bad_lengths = [F.when(length > max_length, length) for length in lengths.values()]
    return df.select(
        "*",
        F.coalesce(*bad_columns, F.lit(None).cast("string")).alias("bad_column"),
        F.coalesce(*bad_lengths, F.lit(None).cast("int")).alias("bad_length"),
    )


def stamp_load_time(df: DataFrame, load_time: datetime | None = None) -> DataFrame:
    """Add the load timestamp column, defaulting to the query start time in the session time zone."""
    return df.withColumn(
        LOAD_TIME,
        (
            F.lit(load_time.isoformat()).cast("timestamp_ntz")
            if load_time
            else F.localtimestamp()
        ),
    )
