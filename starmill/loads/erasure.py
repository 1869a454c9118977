"""Erase the personal data of long-inactive customers from every layer while retaining their order lines."""

from collections.abc import Mapping
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill import schemas, tables
from starmill.functions.identifiers import strip_key_prefix, strip_key_separator
from starmill.functions.text import match_key
from starmill.loads.gold import stage_star, star_sources
from starmill.operators.joins import lookup, filter_by_keys
from starmill.operators.rows import count_by_source
from starmill.plans.layers import StoredLayers, has_current_star, has_stored_star
from starmill.schemas import CUSTOMERS, DEMOGRAPHICS, LOCATIONS, SALES
from starmill.sources.scratch import materialize
from starmill.sources.warehouse import Version, Warehouse

# Per ERP feed: the function that normalises its raw id to a customer number, and its row count column in the receipt.
_ERP_FEEDS = {
    DEMOGRAPHICS: (strip_key_prefix, "demographic_rows"),
    LOCATIONS: (strip_key_separator, "location_rows"),
}


class _RemainingLayers(StoredLayers):
    """A view of the silver tables as they will be once the staged versions are committed."""

    def __init__(self, warehouse: Warehouse, staged: Mapping[str, Version]):
        super().__init__(warehouse)
        self._staged = staged

    def clean(self, feed: str) -> DataFrame:
        table = tables.silver(feed)
        return self.warehouse.read(self._staged.get(table, table)).drop(
            schemas.LOAD_TIME
        )


class _RemainingHistory(_RemainingLayers):
    """The retained dimension rows of an up-to-date star schema, with their existing keys, and pre-cutoff order lines."""

    def __init__(
        self,
        warehouse: Warehouse,
        staged: Mapping[str, Version],
        erased_ids: DataFrame,
        cutoff: date,
    ):
        super().__init__(warehouse, staged)
        self._erased_ids = erased_ids
        self._cutoff = cutoff

    @cached_property
    def sales(self) -> DataFrame:
        return materialize(
            self.clean(SALES).filter(F.col("sls_order_dt") < F.lit(self._cutoff))
        )

    @property
    def dim_customers(self) -> DataFrame:
        stored_df = self.warehouse.read(tables.gold("dim_customers"))
        return filter_by_keys(stored_df, "customer_id", self._erased_ids, among=False)

    @property
    def dim_products(self) -> DataFrame:
        return self.warehouse.read(tables.gold("dim_products"))


def erase_inactive_customers(warehouse: Warehouse, cutoff: date) -> list[str]:
    """Erase the customers whose record and order lines, if any, are all dated before `cutoff`, in one commit.

    Their ERP rows are also deleted, unless a retained customer has the same customer number. Any stored star schema is
    updated, data quality findings are dropped, and a receipt without PII is appended to `ledger.erased_customers`.

    Superseded files written by this run are deleted. Files from earlier runs are never touched: their folders are
    returned, and the erasure is complete only once they are deleted. No other job may be using the warehouse.
    """
    layers = StoredLayers(warehouse)
    inactive_df = materialize(
        _find_inactive_customers(layers.customers, layers.sales, cutoff)
    )
    erased_ids = inactive_df.select("customer_id")
    erased_numbers = materialize(
        _find_unshared_numbers(
            inactive_df,
            filter_by_keys(layers.customers, "cst_id", erased_ids, among=False),
        )
    )

    retained_dfs = {
        table: filter_by_keys(warehouse.read(table), key_col, erased_keys, among=False)
        for key_cols, erased_keys in (
            (_customer_id_columns(), erased_ids),
            (_customer_number_columns(), erased_numbers),
        )
        for table, key_col in key_cols.items()
        if table in warehouse.tables
    }
    staged = warehouse.stage_all(retained_dfs)
    markers = {}
    receipt = _build_erasure_receipt(warehouse, inactive_df, erased_numbers)
    staged[tables.ERASURE_RECEIPTS] = warehouse.stage_append(
        tables.ERASURE_RECEIPTS, receipt
    )
    if has_stored_star(warehouse):
        staged |= _stage_remaining_star(warehouse, staged, erased_ids, cutoff)
        markers = star_sources({**warehouse.tables, **staged})
    drop_prefixes = (
        tables.get_findings_table_name(""),
        tables.get_pending_table_name(""),
        tables.INSPECTED_LINES,
    )
    warehouse.commit(
        staged
        | {
            table: None for table in warehouse.tables if table.startswith(drop_prefixes)
        },
        markers,
    )
    warehouse.discard_own_unused()
    return warehouse.unused_folders()


def _stage_remaining_star(
    warehouse: Warehouse,
    staged: Mapping[str, Version],
    erased_ids: DataFrame,
    cutoff: date,
) -> dict[str, Version]:
    """Stage the star schema without the erased customers, rebuilding it in full if it is stale.

    Retained customers keep all their ERP rows, and erased customers only have order lines before the cutoff. An
    up-to-date star schema therefore keeps its surrogate keys, and its later and undated fact rows skip the key lookup.
    """
    if not has_current_star(warehouse):
        return stage_star(warehouse, _RemainingLayers(warehouse, staged))
    staged_star = stage_star(
        warehouse, _RemainingHistory(warehouse, staged, erased_ids, cutoff)
    )
    table = tables.gold("fact_sales")
    unaffected_df = warehouse.read(table).filter(
        F.isnull("order_date") | (F.col("order_date") >= F.lit(cutoff))
    )
    return staged_star | {
        table: staged_star[table].plus(warehouse.stage(table, unaffected_df))
    }


def _find_inactive_customers(
    customers: DataFrame, sales: DataFrame, cutoff: date
) -> DataFrame:
    activity_df = sales.groupBy(F.col("sls_cust_id").alias("cst_id")).agg(
        F.count("*").alias("lines_kept"),
        F.count_if(F.col("sls_order_dt") < F.lit(cutoff)).alias("old_lines"),
    )
    candidates_df = customers.filter(F.col("cst_create_date") < F.lit(cutoff)).join(
        activity_df, "cst_id", "left"
    )
    return candidates_df.filter(
        F.col("lines_kept").eqNullSafe(F.col("old_lines"))
    ).select(
        F.col("cst_id").alias("customer_id"),
        match_key("cst_key").alias("number"),
        "lines_kept",
    )


def _find_unshared_numbers(inactive_df: DataFrame, retained_df: DataFrame) -> DataFrame:
    """Return customer numbers used only by inactive customers. Counting avoids broadcasting all retained numbers."""
    numbers_by_status = {
        "inactive": inactive_df.select("number"),
        "staying": retained_df.select(match_key("cst_key")),
    }
    return (
        count_by_source("number", numbers_by_status)
        .filter(F.col("staying") == 0)
        .select("number")
    )


def _first_field() -> Column:
    return F.substring_index("line_text", ",", 1)


def _customer_id_columns() -> dict[str, Column]:
    """Map each table that may contain CRM records to its customer id expression."""
    delivery_table = schemas.DELIVERY_TABLES[CUSTOMERS]
    crm_tables = [
        layer(CUSTOMERS)
        for layer in (tables.bronze, tables.silver, tables.ledger, tables.unfit_rows)
    ]
    crm_tables += [
        tables.bronze(delivery_table),
        tables.unfit_rows(delivery_table),
        tables.LIVE_CUSTOMERS,
    ]
    return dict.fromkeys(crm_tables, F.col("cst_id")) | {
        tables.quarantine(CUSTOMERS): _first_field().try_cast("long"),
        tables.get_snapshot_table_name("dim_customers"): F.col("customer_id"),
    }


def _customer_number_columns() -> dict[str, Column]:
    """Map each table that may contain ERP records to its customer number expression."""
    number_cols = {}
    for feed, (normalize_id, _) in _ERP_FEEDS.items():
        number_cols[tables.bronze(feed)] = normalize_id(F.col("cid"))
        number_cols[tables.quarantine(feed)] = normalize_id(_first_field())
        number_cols[tables.silver(feed)] = F.col("cid")
    return {table: match_key(number_col) for table, number_col in number_cols.items()}


def _build_erasure_receipt(
    warehouse: Warehouse, inactive_df: DataFrame, erased_numbers: DataFrame
) -> DataFrame:
    """Count the deleted bronze rows and retained order lines for each erased customer."""
    key_cols = _customer_id_columns() | _customer_number_columns()

    def select_matching_keys(feed: str, erased_keys: DataFrame) -> DataFrame:
        table = tables.bronze(feed)
        return filter_by_keys(
            warehouse.read(table), key_cols[table], erased_keys
        ).select(key_cols[table])

    crm_counts = count_by_source(
        "customer_id",
        {
            "crm_rows": select_matching_keys(
                CUSTOMERS, inactive_df.select("customer_id")
            )
        },
    )
    erp_counts = count_by_source(
        "number",
        {
            name: select_matching_keys(feed, erased_numbers)
            for feed, (_, name) in _ERP_FEEDS.items()
        },
    )
    counts_df = lookup(
        inactive_df.join(crm_counts, "customer_id", "left"), erp_counts, "number"
    )
    return counts_df.select(
        "customer_id", "crm_rows", "demographic_rows", "location_rows", "lines_kept"
    ).fillna(0)
