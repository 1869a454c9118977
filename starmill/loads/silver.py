"""Load the silver layer: clean each bronze table, conform it to its schema and add a load timestamp."""

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmill import schemas, tables
from starmill.loads.bronze import attach_feeds
from starmill.loads.steps import InputRejectedError, StagedResult, Step, run_steps
from starmill.operators.conform import conform_schema, stamp_load_time
from starmill.plans.silver import (
    DEFAULT_RULES,
    CleaningRules,
    PriceRule,
    clean_feed,
    has_invalid_date,
)
from starmill.sources.warehouse import Warehouse

JOB = "load_silver"
_PRICE_RULE_MARKER = "price_rule"


def load_silver(
    warehouse: Warehouse,
    as_of: date,
    feeds: Collection[str] = tuple(schemas.CLEAN_SCHEMAS),
    rules: CleaningRules = DEFAULT_RULES,
    resume: bool = False,
) -> None:
    """Fully refresh the silver tables from the bronze layer, creating any that are missing."""
    create_silver_layer(warehouse)
    run_steps(warehouse, JOB, silver_steps(warehouse, as_of, feeds, rules), resume)


def create_temp_silver_layer(
    spark: SparkSession,
    folder: str,
    as_of: date,
    feeds: Collection[str] = tuple(schemas.CLEAN_SCHEMAS),
) -> Warehouse:
    """Create a temporary warehouse with the Parquet feeds in `folder` as bronze, and load `feeds` into silver."""
    warehouse = Warehouse.temporary(spark)
    attach_feeds(warehouse, folder)
    load_silver(warehouse, as_of, feeds)
    return warehouse


def create_silver_layer(warehouse: Warehouse) -> None:
    """Create any missing silver tables."""
    audit_columns = {schemas.LOAD_TIME: schemas.TIMESTAMP}
    warehouse.create_missing(
        {
            tables.silver(feed): schemas.table(*schema, **audit_columns)
            for feed, schema in schemas.CLEAN_SCHEMAS.items()
        }
    )


def silver_steps(
    warehouse: Warehouse,
    as_of: date,
    feeds: Collection[str] = tuple(schemas.CLEAN_SCHEMAS),
    rules: CleaningRules = DEFAULT_RULES,
) -> list[Step]:
    """Return one silver load step per feed."""

    def stage_feed(feed: str) -> StagedResult:
        bronze_table = tables.bronze(feed)
        if feed == schemas.SALES and rules.strict_dates:
            _validate_sales_dates(warehouse)
        silver_df = conform_to_silver_schema(
            feed, clean_feed(feed, warehouse.read(bronze_table), as_of, rules)
        )
        version = warehouse.stage(tables.silver(feed), silver_df)
        # A full load replaces every row, so drop the state that incremental merges maintained for the old rows.
        changes = {tables.silver(feed): version, tables.ledger(feed): None}
        markers = {}
        if feed in schemas.DELIVERY_TABLES:
            changes[tables.WAITING_LINES] = None
        if feed == schemas.SALES:
            changes[tables.MONTHLY_TOTALS], markers[_PRICE_RULE_MARKER] = (
                None,
                rules.price_rule,
            )
        return StagedResult(
            changes, version.row_count, warehouse.count(bronze_table), markers=markers
        )

    return [Step("silver", feed, partial(stage_feed, feed)) for feed in feeds]


def drop_invalid_date_lines(warehouse: Warehouse) -> None:
    """Delete bronze sales lines whose dates fail a strict load. They remain in that load's quarantine table."""
    bronze_table = tables.bronze(schemas.SALES)
    warehouse.full_refresh(
        bronze_table, warehouse.read(bronze_table).filter(~has_invalid_date())
    )


def get_loaded_price_rule(warehouse: Warehouse) -> PriceRule:
    """Return the price rule of the last full sales load, which incremental merges must also apply."""
    return warehouse.marker(_PRICE_RULE_MARKER) or "literal"


def conform_to_silver_schema(feed: str, cleaned_df: DataFrame) -> DataFrame:
    """Conform cleaned rows to the feed's silver schema and append the load timestamp."""
    return stamp_load_time(conform_schema(cleaned_df, schemas.CLEAN_SCHEMAS[feed]))


def _validate_sales_dates(warehouse: Warehouse) -> None:
    bronze_table = tables.bronze(schemas.SALES)
    quarantined = warehouse.stage(
        tables.IMPOSSIBLE_LINES, warehouse.read(bronze_table).filter(has_invalid_date())
    )
    if quarantined.row_count:
        evidence = StagedResult(
            {tables.IMPOSSIBLE_LINES: quarantined},
            0,
            warehouse.count(bronze_table),
            quarantined.row_count,
        )
        raise InputRejectedError(
            f"{quarantined.row_count} lines have impossible dates; see {tables.IMPOSSIBLE_LINES}",
            evidence,
        )
