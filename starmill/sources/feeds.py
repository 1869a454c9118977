"""Read Parquet feeds from `<folder>/<table>.parquet`, which can be a file or a folder of files."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starmill import schemas
from starmill.sources.files import FileSystem


def get_feed_path(folder: str, table: str) -> str:
    """Return the path of a table in a feed folder."""
    return f"{folder}/{table}.parquet"


def read_feed(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """Read one of the six raw feeds."""
    return _read_feed_table(spark, folder, feed, schemas.RAW_SCHEMAS[feed])


def read_deliveries(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """Read the incremental deliveries of a CRM feed."""
    return _read_feed_table(
        spark, folder, schemas.DELIVERY_TABLES[feed], schemas.DELIVERY_SCHEMAS[feed]
    )


def find_deliveries(
    spark: SparkSession,
    folder: str,
    feeds: Collection[str] = tuple(schemas.DELIVERY_TABLES),
) -> dict[str, DataFrame]:
    """Return incremental deliveries keyed by CRM feed, skipping feeds with no delivery table in `folder`."""
    fs = FileSystem(spark, folder)
    available_feeds = [
        feed
        for feed in feeds
        if fs.exists(get_feed_path(folder, schemas.DELIVERY_TABLES[feed]))
    ]
    return {feed: read_deliveries(spark, folder, feed) for feed in available_feeds}


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archived lines of a CSV export."""
    return _read_feed_table(spark, folder, schemas.EXPORT_TABLE, schemas.EXPORT_SCHEMA)


def _read_feed_table(
    spark: SparkSession, folder: str, table: str, schema: StructType
) -> DataFrame:
    return spark.read.schema(schema).parquet(get_feed_path(folder, table))
