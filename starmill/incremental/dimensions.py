"""Update the stored dimensions in place so that the fact table's foreign keys stay valid.

A customer or product keeps its surrogate keys as long as its dimension row count is unchanged, even if its
attributes change. Only a row count change assigns new keys and requires a new lookup for its order lines.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill import tables
from starmill.functions.text import match_key
from starmill.operators.joins import filter_by_keys
from starmill.operators.numbering import assign_surrogate_keys
from starmill.operators.rows import union_all
from starmill.plans import gold
from starmill.plans.layers import Layers
from starmill.schemas import CUSTOMERS, PRODUCTS
from starmill.sources.changes import stage_replacement
from starmill.sources.scratch import materialize, materialize_with_metric
from starmill.sources.warehouse import Version, Warehouse


class Dimension(NamedTuple):
    """A stored dimension. `business_key` and `line_key` are the SQL expressions that join it to order lines."""

    table: str
    key: str
    business_key: str
    line_key: str
    order: Sequence[str]
    describe: Callable[[DataFrame, Layers], DataFrame]


class DimensionUpdate(NamedTuple):
    """Replacement dimension `rows` for a set of business `keys`.

    `recounted` holds the keys whose row count changed. `affects_linked_lines` is true if any of them had rows before.
    """

    dimension: Dimension
    keys: DataFrame
    rows: DataFrame
    recounted: DataFrame
    affects_linked_lines: bool


def _enrich_customers(customers: DataFrame, layers: Layers) -> DataFrame:
    join_keys = customers.select(match_key("cst_key")).distinct()
    erp_dfs = (
        filter_by_keys(df, match_key("cid"), join_keys)
        for df in (layers.demographics, layers.locations)
    )
    return gold.described_customers(customers, *erp_dfs)


DIMENSIONS = {
    CUSTOMERS: Dimension(
        tables.gold("dim_customers"),
        key="customer_key",
        business_key="customer_id",
        line_key="sls_cust_id",
        order=gold.CUSTOMER_ORDER,
        describe=_enrich_customers,
    ),
    PRODUCTS: Dimension(
        tables.gold("dim_products"),
        key="product_key",
        business_key="upper(rtrim(product_number))",
        line_key="upper(rtrim(sls_prd_key))",
        order=gold.PRODUCT_ORDER,
        describe=lambda products, layers: gold.described_products(
            products, layers.categories
        ),
    ),
}


def compute_dimension_update(
    dimension: Dimension,
    keys: DataFrame,
    before: DataFrame,
    after: DataFrame,
    layers: Layers,
) -> DimensionUpdate:
    """Compute the dimension update for business keys whose silver rows changed from `before` to `after`."""
    new_rows = materialize(dimension.describe(after, layers))
    snapshots = {"before": dimension.describe(before, layers), "after": new_rows}
    key_expr = f"{dimension.business_key} AS key"
    tagged_keys = union_all(
        df.selectExpr(key_expr, f"1 AS {name}") for name, df in snapshots.items()
    )
    counts = tagged_keys.groupBy("key").agg(
        *(F.count(name).alias(name) for name in snapshots)
    )
    changed, num_existing = materialize_with_metric(
        counts.filter("before <> after"), F.count_if(F.col("before") > 0)
    )
    return DimensionUpdate(
        dimension, keys, new_rows, changed.select("key"), num_existing > 0
    )


def stage_revision(warehouse: Warehouse, revision: DimensionUpdate) -> Version:
    """Stage a dimension update, reusing surrogate keys where a business key's row count is unchanged.

    Those rows are matched to their existing surrogate keys by position after sorting by business key.
    """
    dimension = revision.dimension
    business_key = F.expr(revision.dimension.business_key)
    stored = warehouse.read(dimension.table)
    max_key = stored.agg(F.max(dimension.key)).first()[0] or 0

    def filter_stable_keys(df: DataFrame) -> DataFrame:
        return filter_by_keys(df, business_key, revision.recounted, among=False)

    old_rows = filter_stable_keys(filter_by_keys(stored, business_key, revision.keys))
    old_rows = assign_surrogate_keys(old_rows, [business_key, dimension.key], "place")
    rows_to_rekey = filter_by_keys(
        revision.rows, business_key, revision.recounted
    ).withColumn("is_new", F.lit(True))
    rows = union_all([filter_stable_keys(revision.rows), rows_to_rekey])
    new_rows = assign_surrogate_keys(
        rows, ["is_new", business_key, *dimension.order], "place"
    )
    keyed = new_rows.join(old_rows.select("place", dimension.key), "place", "left")
    keyed = keyed.withColumn(
        dimension.key, F.coalesce(dimension.key, F.col("place") + max_key)
    ).select(stored.columns)
    return stage_replacement(
        warehouse, dimension.table, dimension.business_key, keyed, revision.keys
    )
