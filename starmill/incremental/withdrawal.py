"""Roll back one day's bad deliveries from the silver tables, even if later deliveries have been merged."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill import schemas, tables
from starmill.incremental.customers import rebuild_customers
from starmill.incremental.ledger import Change
from starmill.incremental.products import rebuild_products
from starmill.incremental.sales import rebuild_orders
from starmill.operators.joins import filter_by_keys
from starmill.operators.rows import union_all
from starmill.plans.layers import read_merged_deliveries
from starmill.schemas import CUSTOMERS, DELIVERED_AT, PRODUCTS, SALES
from starmill.session import run_concurrently
from starmill.sources.scratch import materialize
from starmill.sources.warehouse import Warehouse

_REBUILD_FUNCTIONS = {
    CUSTOMERS: rebuild_customers,
    PRODUCTS: rebuild_products,
    SALES: rebuild_orders,
}
_RECORD_KEYS = {CUSTOMERS: "cst_id", PRODUCTS: "prd_id", SALES: "sls_ord_num"}


def roll_back_deliveries(warehouse: Warehouse, delivery_date: date) -> DataFrame:
    """Atomically restore the three silver CRM tables as if nothing had been delivered on `delivery_date`.

    Later merges ignore that date, so a replay cannot reapply it. Returns each `record_key` whose rows changed,
    with its row counts before and after, and whether it was 'removed' or 'reverted'.
    """
    on_date = F.to_date(DELIVERED_AT) == F.lit(delivery_date)

    def stage_rollback(feed: str) -> tuple[Change, DataFrame]:
        deliveries = read_merged_deliveries(warehouse, feed)
        change = _REBUILD_FUNCTIONS[feed](
            warehouse, deliveries.filter(on_date), deliveries.filter(~on_date)
        )
        return change, _find_changed_records(warehouse, feed, change)

    changes, reports = zip(
        *run_concurrently(
            warehouse.spark,
            [partial(stage_rollback, feed) for feed in _REBUILD_FUNCTIONS],
        )
    )
    rolled_back_dates = sorted(
        {
            *(warehouse.marker(tables.ROLLED_BACK_DELIVERIES) or []),
            delivery_date.isoformat(),
        }
    )
    staged = {
        name: version for change in changes for name, version in change.tables.items()
    }
    warehouse.commit(staged, {tables.ROLLED_BACK_DELIVERIES: rolled_back_dates})
    return union_all(reports)


def _find_changed_records(warehouse: Warehouse, feed: str, change: Change) -> DataFrame:
    """Return the changed records with their row counts before and after the rollback.

    Only rebuilt rows are compared. A record's other rows, such as those sharing its version ID, are only counted.
    """
    table = tables.silver(feed)
    record_key = _RECORD_KEYS[feed]
    before = warehouse.read(table)
    after = warehouse.read(change.tables[table])
    signed = union_all(
        df.withColumn("gain", F.lit(sign)) for df, sign in ((before, -1), (after, 1))
    )
    delta = F.sum("gain").alias("gain")
    row_deltas = (
        filter_by_keys(signed, change.key, change.keys)
        .groupBy(schemas.CLEAN_SCHEMAS[feed].names)
        .agg(delta)
    )
    changed = materialize(
        row_deltas.filter(F.col("gain") != 0).groupBy(record_key).agg(delta)
    )

    existing = filter_by_keys(
        before.select(record_key), record_key, changed.select(record_key)
    ).withColumn("held", F.lit(True))
    counts = (
        union_all([changed, existing])
        .groupBy(record_key)
        .agg(F.count("held").alias("rows_before"), delta)
    )
    rows_after = F.col("rows_before") + F.col("gain")
    return counts.select(
        F.lit(feed).alias("table_name"),
        F.col(record_key).cast("string").alias("record_key"),
        "rows_before",
        rows_after.alias("rows_after"),
        F.when(rows_after == 0, "removed").otherwise("reverted").alias("outcome"),
    )
