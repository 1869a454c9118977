"""Handle late-arriving dimensions: store order lines missing a customer or product and retry after later merges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill import tables
from starmill.functions.text import match_key
from starmill.operators.joins import lookup, lookup_skewed
from starmill.operators.versions import current_versions
from starmill.plans.layers import StoredLayers
from starmill.sources.warehouse import Warehouse

LINE_COLUMNS = (
    "sls_ord_num",
    "sls_prd_key",
    "sls_cust_id",
    "sls_order_dt",
    "sls_sales",
)
LINK_COLUMNS = ("customer_link", "product_link")
MISSING = "missing"


def store_pending_lines(warehouse: Warehouse, sales: DataFrame) -> None:
    """Overwrite the pending table with the result of `find_unmatched_lines` for `sales`."""
    warehouse.full_refresh(tables.WAITING_LINES, find_unmatched_lines(warehouse, sales))


def find_unmatched_lines(warehouse: Warehouse, sales: DataFrame) -> DataFrame:
    """Return silver lines missing a matching customer or current product, marking each link 'known' or 'missing'."""
    unresolved = sales.select(
        *LINE_COLUMNS, *(F.lit(MISSING).alias(link) for link in LINK_COLUMNS)
    )
    return _resolve_links(warehouse, unresolved, "known").filter(_is_pending())


def retry_pending_lines(warehouse: Warehouse) -> DataFrame:
    """Retry the lookups for pending lines and return them all, marking newly resolved links 'late'.

    Only lines that still have a missing link remain pending. The sales table is not read.
    """
    table = tables.WAITING_LINES
    retried = _resolve_links(warehouse, warehouse.read(table), "late")
    resolved, pending = warehouse.stage_split(
        table, retried, _is_pending(), retried.schema, retried.schema
    )
    warehouse.commit({table: pending})
    return warehouse.read(resolved.plus(pending))


def _resolve_links(
    warehouse: Warehouse, lines: DataFrame, resolved_status: str
) -> DataFrame:
    """Set each missing link that now has a match in the silver tables to `resolved_status`."""
    layers = StoredLayers(warehouse)
    products = (
        current_versions(layers.products, "prd_end_dt")
        .select(match_key("prd_key").alias("number"))
        .distinct()
    )
    joined = lookup_skewed(
        lines,
        layers.customers.select("cst_id"),
        F.col("sls_cust_id"),
        F.col("cst_id"),
        lines,
    )
    joined = lookup(joined, products, match_key("sls_prd_key") == F.col("number"))
    links = [
        F.when((F.col(link) == MISSING) & F.isnotnull(join_key), resolved_status)
        .otherwise(F.col(link))
        .alias(link)
        for link, join_key in zip(LINK_COLUMNS, ["cst_id", "number"])
    ]
    return joined.select(*LINE_COLUMNS, *links)


def _is_pending() -> Column:
    return F.lit(MISSING).isin(*map(F.col, LINK_COLUMNS))
