"""Register schemas, tables and views in the Spark catalog for SQL access to the warehouse."""

import os.path
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def generate_schema_prefix() -> str:
    """Generate a unique schema name prefix for a trial run."""
    return f"trial_{uuid.uuid4().hex[:8]}_"


def create_schema(spark: SparkSession, name: str, folder: str) -> None:
    """Create a schema if it does not exist. Its managed tables are stored under `folder`."""
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {quote_sql_literal(folder)}"
    )


def register_external_table(
    spark: SparkSession, name: str, schema: StructType, folders: Sequence[str]
) -> None:
    """Register `<schema>.<table>` as an external table over the Parquet `folders`, replacing any previous location."""
    location = quote_sql_literal(_build_glob(folders))
    table_type = _get_table_type(spark, name)
    if table_type == "VIEW":
        spark.sql(f"DROP VIEW {name}")
    if table_type in (None, "VIEW"):
        spark.sql(
            f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet LOCATION {location}"
        )
    else:
        spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")


def create_persistent_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace the persistent view `<schema>.<view>`. Its query is resolved on every read."""
    if _get_table_type(spark, name) == "EXTERNAL":
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def create_session_view(df: DataFrame, name: str) -> None:
    """Create or replace a session-scoped temporary view of a DataFrame."""
    df.createOrReplaceTempView(name)


def quote_sql_literal(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _get_table_type(spark: SparkSession, name: str) -> str | None:
    return (
        spark.catalog.getTable(name).tableType
        if spark.catalog.tableExists(name)
        else None
    )


def _build_glob(folders: Sequence[str]) -> str:
    if len(folders) == 1:
        return folders[0]
    parent = os.path.commonprefix(folders).rpartition("/")[0]
    return f"{parent}/{{{','.join(folder[len(parent) + 1 :] for folder in folders)}}}"
