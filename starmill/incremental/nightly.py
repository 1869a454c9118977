"""Incremental job that runs between full loads to merge deliveries and update downstream tables."""

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame

from starmill import tables
from starmill.incremental.batch import apply_deliveries
from starmill.incremental.customers import assign_customer_keys
from starmill.incremental.dimensions import (
    DIMENSIONS,
    DimensionUpdate,
    compute_dimension_update,
    stage_revision,
)
from starmill.incremental.ledger import Change
from starmill.incremental.relink import find_unmatched_lines
from starmill.incremental.sales import ORDER, store_monthly_totals
from starmill.loads.gold import load_gold
from starmill.operators.joins import filter_by_keys
from starmill.operators.key_range import KeyRange
from starmill.operators.rows import union_all
from starmill.plans.gold import fact_sales
from starmill.plans.layers import (
    StoredLayers,
    get_silver_revisions,
    has_current_star,
    has_stored_star,
    is_current,
)
from starmill.schemas import CUSTOMERS, PRODUCTS, SALES
from starmill.session import run_concurrently
from starmill.sources.changes import stage_replacement
from starmill.sources.scratch import materialize
from starmill.sources.warehouse import Version, Warehouse


def nightly_update(
    warehouse: Warehouse, deliveries: Mapping[str, DataFrame], store_star: bool = False
) -> None:
    """Merge each feed's deliveries, then update the durable keys, pending lines and stored star schema.

    The star schema is stored if `store_star` is set or it already exists. Its surrogate keys are preserved, and only
    orders that were delivered or whose dimension references changed are rewritten. To recover from a failure, rerun
    the job with the same deliveries.
    """
    store_star = store_star or has_stored_star(warehouse)
    _rebuild_stale_tables(warehouse, store_star)
    if not deliveries:
        return
    layers = StoredLayers(warehouse)
    before = {feed: layers.clean(feed) for feed in DIMENSIONS if feed in deliveries}
    changes = apply_deliveries(warehouse, deliveries)
    if CUSTOMERS in deliveries:
        assign_customer_keys(warehouse, deliveries[CUSTOMERS])

    def compute_update(feed: str) -> DimensionUpdate:
        key, keys, _ = changes[feed]
        old_rows, new_rows = (
            materialize(filter_by_keys(df, key, keys))
            for df in (before[feed], layers.clean(feed))
        )
        return compute_dimension_update(
            DIMENSIONS[feed], keys, old_rows, new_rows, layers
        )

    updates = run_concurrently(
        warehouse.spark, [partial(compute_update, feed) for feed in before]
    )
    orders, lines = _get_affected_orders_and_lines(
        warehouse, changes.get(SALES), updates
    )
    pending = stage_replacement(
        warehouse,
        tables.WAITING_LINES,
        ORDER,
        find_unmatched_lines(warehouse, lines),
        orders,
    )
    star = _stage_star(warehouse, updates, orders, lines) if store_star else {}
    _commit_as_current(warehouse, {tables.WAITING_LINES: pending, **star})


def _rebuild_stale_tables(warehouse: Warehouse, store_star: bool) -> None:
    """Fully rebuild incrementally maintained tables that are missing or stale after a full load or a failure."""
    layers, jobs = StoredLayers(warehouse), []
    if tables.MONTHLY_TOTALS not in warehouse.tables:
        jobs.append(partial(store_monthly_totals, warehouse))
    if tables.ledger(CUSTOMERS) not in warehouse.tables:
        jobs.append(partial(assign_customer_keys, warehouse, layers.customers))
    if not is_current(warehouse, tables.WAITING_LINES):
        pending = {tables.WAITING_LINES: find_unmatched_lines(warehouse, layers.sales)}
        jobs.append(lambda: _commit_as_current(warehouse, warehouse.stage_all(pending)))
    if store_star and not has_current_star(warehouse):
        jobs.append(partial(load_gold, warehouse))
    run_concurrently(warehouse.spark, jobs)


def _get_affected_orders_and_lines(
    warehouse: Warehouse,
    sales_change: Change | None,
    updates: Collection[DimensionUpdate],
) -> tuple[DataFrame, DataFrame]:
    """Return orders that were delivered or whose customer or product row count changed, and all their silver lines.

    Lines for a new customer or product are in the pending table. The sales history is searched only if an existing
    customer or product gains or loses a dimension row.
    """
    sales = StoredLayers(warehouse).sales
    pending = warehouse.read(tables.WAITING_LINES)
    key_range = KeyRange(ORDER)
    affected = [sales_change.keys] if sales_change else []
    for update in updates:
        lines = sales if update.affects_linked_lines else pending
        affected.append(
            filter_by_keys(
                lines, update.dimension.line_key, update.recounted.dropna()
            ).select(ORDER)
        )
    orders = materialize(key_range.note(union_all(affected).distinct()))
    return orders, materialize(
        filter_by_keys(sales.filter(key_range.may_match()), ORDER, orders)
    )


def _stage_star(
    warehouse: Warehouse,
    updates: Collection[DimensionUpdate],
    orders: DataFrame,
    lines: DataFrame,
) -> dict[str, Version]:
    star = {
        dimension.table: warehouse.version_of(dimension.table)
        for dimension in DIMENSIONS.values()
    }
    staged = run_concurrently(
        warehouse.spark,
        [partial(stage_revision, warehouse, update) for update in updates],
    )
    star |= {
        update.dimension.table: version for update, version in zip(updates, staged)
    }
    fact = fact_sales(
        lines,
        *(
            warehouse.read(star[DIMENSIONS[feed].table])
            for feed in (PRODUCTS, CUSTOMERS)
        )
    )
    table = tables.gold("fact_sales")
    return star | {
        table: stage_replacement(warehouse, table, "order_number", fact, orders)
    }


def _commit_as_current(warehouse: Warehouse, staged: Mapping[str, Version]) -> None:
    warehouse.commit(
        staged,
        {
            tables.get_lineage_marker_name(table): get_silver_revisions(
                warehouse.tables
            )
            for table in staged
        },
    )
