"""Load the bronze layer: ingest each feed's CSV files into a typed table and quarantine invalid lines."""

from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill import schemas, tables
from starmill.loads.steps import InputRejectedError, StagedResult, Step, run_steps
from starmill.operators.rows import union_all
from starmill.sources.csv_files import find_feed_path, read_validated_csv
from starmill.sources.feeds import get_feed_path, read_feed
from starmill.sources.files import FileSystem
from starmill.sources.warehouse import Version, Warehouse


@dataclass(frozen=True)
class Tolerance:
    """The input errors that a feed may have before its load fails."""

    bad_lines_per_file: int | None = 10
    missing_feeds: bool = False


DEFAULT_TOLERANCE = Tolerance()
PERMISSIVE_TOLERANCE = Tolerance(bad_lines_per_file=None, missing_feeds=True)


def load_bronze(
    warehouse: Warehouse,
    source: str,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
    feeds: Collection[str] = tuple(schemas.RAW_SCHEMAS),
    resume: bool = False,
) -> None:
    """Overwrite the bronze tables from the CSV files in the `source` folder, creating the layer if it is missing."""
    create_bronze_layer(warehouse)
    run_steps(
        warehouse,
        "load_bronze",
        bronze_steps(warehouse, source, tolerance, feeds),
        resume,
    )


def create_bronze_layer(warehouse: Warehouse) -> None:
    """Create the bronze and quarantine tables if they do not exist."""
    bronze_schemas = {
        tables.bronze(feed): schema for feed, schema in schemas.RAW_SCHEMAS.items()
    }
    warehouse.create_missing(
        bronze_schemas
        | {
            tables.quarantine(feed): schemas.REJECTED_LINES_SCHEMA
            for feed in schemas.RAW_SCHEMAS
        }
    )


def bronze_steps(
    warehouse: Warehouse,
    source: str,
    tolerance: Tolerance,
    feeds: Collection[str] = tuple(schemas.RAW_SCHEMAS),
) -> list[Step]:
    """Return one bronze load step per feed."""
    return [
        Step("bronze", feed, partial(_stage_feed, warehouse, source, feed, tolerance))
        for feed in feeds
    ]


def attach_feeds(warehouse: Warehouse, folder: str) -> None:
    """Register a folder of already typed Parquet feeds as the bronze layer without copying the data."""
    folder = FileSystem(warehouse.spark, folder).qualified(folder)
    warehouse.commit(
        {
            tables.bronze(feed): Version(schema, {get_feed_path(folder, feed): None})
            for feed, schema in schemas.RAW_SCHEMAS.items()
        }
    )


def copy_feeds(warehouse: Warehouse, folder: str) -> None:
    """Overwrite the bronze tables with warehouse-managed copies of the Parquet feeds in `folder`."""
    feed_dfs = {
        tables.bronze(feed): read_feed(warehouse.spark, folder, feed)
        for feed in schemas.RAW_SCHEMAS
    }
    warehouse.commit(warehouse.stage_all(feed_dfs))


def quarantine_bad_lines(warehouse: Warehouse, source: str) -> None:
    """Validate an export without loading it, writing the invalid lines of all six feeds to one table."""
    feed_dfs = [
        lines_df
        for feed in schemas.RAW_SCHEMAS
        if (lines_df := _read_validated_lines(warehouse, source, feed)) is not None
    ]
    lines_df = union_all(
        [warehouse.read(Version(schemas.REJECTED_LINES_SCHEMA)), *feed_dfs]
    )
    rejected_df = lines_df.filter(F.isnotnull("reason")).select(
        *schemas.REJECTED_LINES_SCHEMA.names
    )
    warehouse.full_refresh(tables.INSPECTED_LINES, rejected_df)


def _read_validated_lines(
    warehouse: Warehouse, source: str, feed: str
) -> DataFrame | None:
    path = find_feed_path(warehouse.spark, source, feed)
    if path is None:
        return None
    lines_df = read_validated_csv(
        warehouse.spark, path, schemas.RAW_SCHEMAS[feed], name_good_lines=False
    )
    return lines_df.withColumn("feed", F.lit(feed))


def _stage_feed(
    warehouse: Warehouse, source: str, feed: str, tolerance: Tolerance
) -> StagedResult:
    schema = schemas.RAW_SCHEMAS[feed]
    lines_df = _read_validated_lines(warehouse, source, feed)
    if lines_df is not None:
        valid, rejected = warehouse.stage_split(
            tables.bronze(feed),
            lines_df,
            F.isnotnull("reason"),
            schema,
            schemas.REJECTED_LINES_SCHEMA,
        )
    elif tolerance.missing_feeds:
        valid = Version(schema)
        rejected = Version(schemas.REJECTED_LINES_SCHEMA)
    else:
        raise InputRejectedError(
            f"{source} holds no file of {feed}",
            StagedResult(rows_read=0, rows_rejected=0),
        )

    quarantined = {tables.quarantine(feed): rejected}
    counts = {
        "rows_read": valid.row_count + rejected.row_count,
        "rows_rejected": rejected.row_count,
    }
    limit = tolerance.bad_lines_per_file
    if limit is not None and rejected.row_count > limit:
        file_name, count = (
            warehouse.read(rejected)
            .groupBy("file_name")
            .count()
            .orderBy(F.desc("count"), "file_name")
            .first()
        )
        if count > limit:
            raise InputRejectedError(
                f"{file_name} has {count} bad lines; {limit} are allowed",
                StagedResult(quarantined, **counts),
            )
    return StagedResult(
        {tables.bronze(feed): valid, **quarantined}, valid.row_count, **counts
    )
