"""Access to the bronze, silver and gold layers as DataFrames, read from a warehouse or computed from feeds."""

import threading
from collections.abc import Callable, Collection, Iterable, Mapping
from datetime import date
from functools import partial, wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill import schemas, tables
from starmill.functions.text import match_key
from starmill.operators.joins import lookup_skewed_by
from starmill.operators.rows import drop_null_keys, duplicate_keys, explode_range
from starmill.periods import AS_OF
from starmill.plans import gold, silver
from starmill.session import run_concurrently
from starmill.sources.feeds import find_deliveries, read_feed
from starmill.sources.scratch import materialize
from starmill.sources.warehouse import Version, Warehouse


def _locked_cached_property(compute: Callable) -> property:
    """Create a thread-safe cached property, so that concurrent callers do not run duplicate Spark jobs."""

    @wraps(compute)
    def getter(layers: "Layers"):
        with layers._locks.setdefault(compute, threading.Lock()):
            if compute not in layers._computed:
                layers._computed[compute] = compute(layers)
            return layers._computed[compute]

    return property(getter)


class Layers:
    """Silver tables and the star schema, computed lazily from raw tables.

    Checks, reports and models read their inputs through this class, so they work on both a feed folder and a
    loaded warehouse. `raw` is a callable that returns the raw table for a feed.
    """

    def __init__(
        self, spark: SparkSession, raw: Callable[[str], DataFrame], as_of: date = AS_OF
    ):
        self.spark = spark
        self.raw = raw
        self.as_of = as_of
        self._computed: dict[Callable, object] = {}
        self._locks: dict[Callable, threading.Lock] = {}

    def clean(self, feed: str) -> DataFrame:
        """Return the silver table for a feed."""
        return silver.clean_feed(feed, self.raw(feed), self.as_of)

    def deliveries(self, feed: str) -> list[DataFrame]:
        """Return any incremental deliveries for a CRM feed, found in a feed folder or merged into a warehouse."""
        return []

    @_locked_cached_property
    def customers(self) -> DataFrame:
        """The latest record for each CRM customer."""
        return self.clean(schemas.CUSTOMERS)

    @property
    def customer_ids(self) -> DataFrame:
        """The distinct `cst_id` values of the silver customers, computed without selecting the latest records."""
        return (
            drop_null_keys(self.raw(schemas.CUSTOMERS), ["cst_id"])
            .select("cst_id")
            .distinct()
        )

    @_locked_cached_property
    def products(self) -> DataFrame:
        """All silver product versions."""
        return self.clean(schemas.PRODUCTS)

    @property
    def costed_products(self) -> DataFrame:
        """Silver product versions with missing costs left null instead of defaulting to 0."""
        return silver.silver_products(self.raw(schemas.PRODUCTS), default_cost=None)

    @_locked_cached_property
    def sales(self) -> DataFrame:
        """All silver order lines."""
        return self.clean(schemas.SALES)

    @_locked_cached_property
    def demographics(self) -> DataFrame:
        """Customer birth dates and genders from the ERP."""
        return self.clean(schemas.DEMOGRAPHICS)

    @_locked_cached_property
    def locations(self) -> DataFrame:
        """Customer countries from the ERP."""
        return self.clean(schemas.LOCATIONS)

    @_locked_cached_property
    def categories(self) -> DataFrame:
        """Product categories from the ERP."""
        return self.clean(schemas.CATEGORIES)

    @_locked_cached_property
    def dim_customers(self) -> DataFrame:
        """The customer dimension with surrogate keys."""
        return gold.dim_customers(self.customers, self.demographics, self.locations)

    @_locked_cached_property
    def dim_products(self) -> DataFrame:
        """The dimension of current products with surrogate keys."""
        return gold.dim_products(self.products, self.categories)

    @_locked_cached_property
    def dimensions(self) -> list[DataFrame]:
        """The product and customer dimensions, built concurrently."""
        return self.together("dim_products", "dim_customers")

    @_locked_cached_property
    def fact_sales(self) -> DataFrame:
        """Order lines with the surrogate keys of both dimensions."""
        return gold.fact_sales(self.sales, *self.dimensions)

    @_locked_cached_property
    def flat_sales(self) -> DataFrame:
        """The fact table denormalized with all columns of both dimensions."""
        return gold.denormalize_sales(self.sales, *self.dimensions)

    @property
    def checked_sales(self) -> DataFrame:
        """Order lines with an `is_orphan` flag and `fact_rows`, the number of fact rows each one represents."""
        return gold.flag_orphan_sales(self.sales, *self.dimensions)

    def describe_sales(self, order_lines: DataFrame) -> DataFrame:
        """Denormalize a subset of `checked_sales` to the `flat_sales` schema, dropping the check columns."""
        return gold.denormalize_sales_subset(order_lines, *self.dimensions)

    @_locked_cached_property
    def product_copies(self) -> DataFrame:
        """Each normalized `product_number` that is duplicated in the dimension, with its row count in `copies`."""
        keys_df = self.described_products.select(
            match_key("product_number").alias("product_number")
        )
        return materialize(
            duplicate_keys(keys_df, keys_df.columns).withColumnRenamed(
                "duplicate_count", "copies"
            )
        )

    @_locked_cached_property
    def customer_copies(self) -> DataFrame:
        """Every `customer_id` with its dimension row count in `copies`."""
        return materialize(
            self.described_customers.groupBy("customer_id").agg(
                F.count("*").alias("copies")
            )
        )

    @property
    def described_products(self) -> DataFrame:
        """Product dimension rows, for callers that do not need surrogate keys."""
        return gold.described_products(self.products, self.categories)

    @property
    def described_customers(self) -> DataFrame:
        """Customer dimension rows, for callers that do not need surrogate keys."""
        return gold.described_customers(
            self.customers, self.demographics, self.locations
        )

    def together(self, *names: str) -> list[DataFrame]:
        """Build the named tables concurrently and return them."""
        return run_concurrently(
            self.spark, [partial(getattr, self, name) for name in names]
        )

    def products_with(self, *columns: str) -> DataFrame:
        """Select `product_number` and `columns` from the product dimension, assigning surrogate keys only if needed."""
        if "product_key" in columns:
            return self.dim_products.select(*_prepend_key("product_number", columns))
        return materialize(
            self.described_products.select(*_prepend_key("product_number", columns))
        )

    def customers_with(self, *columns: str) -> DataFrame:
        """Select `customer_id` and `columns` from the customer dimension, assigning surrogate keys only if needed."""
        if "customer_key" in columns:
            return self.dim_customers.select(*_prepend_key("customer_id", columns))
        return materialize(
            self.described_customers.select(*_prepend_key("customer_id", columns))
        )

    def sales_with(self, *columns: str) -> DataFrame:
        """Return fact rows with their dates, measures and at least the requested dimension keys and columns.

        A dimension with no requested columns affects the result only where duplicate keys cause join fan-out.
        Only those keys are joined, so they can still be broadcast when the full dimension is far too large.
        """
        product_columns = _intersect_columns(
            columns, ["product_key", *gold.PRODUCT_COLUMNS]
        )
        customer_columns = _intersect_columns(
            columns, ["customer_key", *gold.CUSTOMER_COLUMNS]
        )

        def build_products() -> DataFrame:
            return (
                self.products_with(*product_columns)
                if product_columns
                else _expand_duplicate_keys(self.product_copies)
            )

        def build_customers() -> DataFrame:
            return (
                self.customers_with(*customer_columns)
                if customer_columns
                else _expand_duplicate_keys(self.customer_copies)
            )

        flat_df = gold.flat_sales(
            self.sales, *run_concurrently(self.spark, [build_products, build_customers])
        )
        columns_by_join_key = {
            "product_number": product_columns,
            "customer_id": customer_columns,
        }
        return flat_df.drop(
            *(key for key, names in columns_by_join_key.items() if not names)
        )


class FeedLayers(Layers):
    """All layers computed from a folder of Parquet feeds."""

    def __init__(self, spark: SparkSession, folder: str, as_of: date = AS_OF):
        super().__init__(spark, partial(read_feed, spark, folder), as_of)
        self.folder = folder

    def deliveries(self, feed: str) -> list[DataFrame]:
        return list(find_deliveries(self.spark, self.folder, [feed]).values())


class StoredLayers(Layers):
    """Bronze and silver tables read from a warehouse, with the star schema computed from them."""

    def __init__(self, warehouse: Warehouse, as_of: date = AS_OF):
        super().__init__(
            warehouse.spark, lambda feed: warehouse.read(tables.bronze(feed)), as_of
        )
        self.warehouse = warehouse

    def clean(self, feed: str) -> DataFrame:
        return self.warehouse.read(tables.silver(feed)).drop(schemas.LOAD_TIME)

    def deliveries(self, feed: str) -> list[DataFrame]:
        return [read_merged_deliveries(self.warehouse, feed)]

    @property
    def customer_ids(self) -> DataFrame:
        return self.customers.select("cst_id")

    @property
    def costed_products(self) -> DataFrame:
        versions = silver.upsert_product_versions(
            self.raw(schemas.PRODUCTS), *self.deliveries(schemas.PRODUCTS)
        )
        return silver.silver_products(versions, default_cost=None)


class StoredStar(StoredLayers):
    """All three layers read from a warehouse."""

    def star_table(self, name: str) -> DataFrame:
        """Read a fact or dimension table from the gold layer."""
        return self.warehouse.read(tables.gold(name))

    @_locked_cached_property
    def dim_customers(self) -> DataFrame:
        return self.star_table("dim_customers")

    @_locked_cached_property
    def dim_products(self) -> DataFrame:
        return self.star_table("dim_products")

    @_locked_cached_property
    def fact_sales(self) -> DataFrame:
        return self.star_table("fact_sales")

    @_locked_cached_property
    def flat_sales(self) -> DataFrame:
        return gold.star_join(self.fact_sales, self.dim_customers, self.dim_products)

    @property
    def checked_sales(self) -> DataFrame:
        flagged_df = gold.flag_orphans(
            self.fact_sales, self.dim_customers, self.dim_products
        )
        return flagged_df.withColumn("fact_rows", F.lit(1))

    def describe_sales(self, order_lines: DataFrame) -> DataFrame:
        return gold.star_join(
            materialize(order_lines), self.dim_customers, self.dim_products
        )

    @property
    def described_products(self) -> DataFrame:
        return self.dim_products

    @property
    def described_customers(self) -> DataFrame:
        return self.dim_customers

    def products_with(self, *columns: str) -> DataFrame:
        return self.dim_products.select(*_prepend_key("product_number", columns))

    def customers_with(self, *columns: str) -> DataFrame:
        return self.dim_customers.select(*_prepend_key("customer_id", columns))

    def sales_with(self, *columns: str) -> DataFrame:
        sales_df = self.fact_sales
        fact_version = self.warehouse.tables.get(tables.gold("fact_sales"))
        # Filtering out superseded rows requires a join, which the probe for skewed keys can skip.
        probe_df = (
            self.warehouse.read(fact_version.as_written) if fact_version else sales_df
        )
        if dim_columns := _intersect_columns(columns, gold.PRODUCT_COLUMNS):
            sales_df = lookup_skewed_by(
                sales_df,
                self.products_with("product_key", *dim_columns),
                "product_key",
                probe_df,
            )
        if dim_columns := _intersect_columns(columns, gold.CUSTOMER_COLUMNS):
            sales_df = lookup_skewed_by(
                sales_df,
                self.customers_with("customer_key", *dim_columns),
                "customer_key",
                probe_df,
            )
        return sales_df


class PublishedStar(StoredStar):
    """The star schema read from views or tables published in a catalog schema."""

    def __init__(self, warehouse: Warehouse, schema: str, as_of: date = AS_OF):
        super().__init__(warehouse, as_of)
        self.schema = schema

    def star_table(self, name: str) -> DataFrame:
        """Read a fact or dimension table, materializing dimension views to avoid recomputing them on every query."""
        qualified_name = f"{self.schema}.{name}"
        df = self.spark.table(qualified_name)
        is_view = self.spark.catalog.getTable(qualified_name).tableType == "VIEW"
        return materialize(df) if is_view and name != "fact_sales" else df


def has_stored_star(warehouse: Warehouse) -> bool:
    """Return whether the warehouse stores its star schema as tables."""
    return tables.gold("fact_sales") in warehouse.tables


def has_current_star(warehouse: Warehouse) -> bool:
    """Return whether a stored star schema exists and no silver table has changed since it was built."""
    return all(
        is_current(warehouse, tables.gold(name)) for name in tables.STAR_SCHEMA_TABLES
    )


def is_current(warehouse: Warehouse, table: str) -> bool:
    """Return whether a table exists and was built from the current silver revisions."""
    return table in warehouse.tables and warehouse.marker(
        tables.get_lineage_marker_name(table)
    ) == get_silver_revisions(warehouse.tables)


def get_silver_revisions(table_versions: Mapping[str, Version]) -> dict[str, str]:
    """Return the revision of each silver table in `table_versions`, for use in a derived table's lineage marker."""
    return {
        name: version.revision
        for name, version in table_versions.items()
        if name in map(tables.silver, schemas.CLEAN_SCHEMAS)
    }


def read_merged_deliveries(warehouse: Warehouse, feed: str) -> DataFrame:
    """Read the delivered rows merged into a silver CRM table, including superseded rows but not rolled-back ones."""
    return warehouse.read_or_empty(
        tables.ledger(feed), schemas.DELIVERY_SCHEMAS[feed]
    ).filter(~was_withdrawn(warehouse))


def was_withdrawn(warehouse: Warehouse) -> Column:
    """Return a predicate matching rows whose nightly delivery was rolled back."""
    rolled_back_dates = map(
        date.fromisoformat, warehouse.marker(tables.ROLLED_BACK_DELIVERIES) or []
    )
    return F.to_date(schemas.DELIVERED_AT).isin(list(rolled_back_dates))


def open_layers(spark: SparkSession, folder: str, as_of: date = AS_OF) -> Layers:
    """Open the layers of the warehouse at `folder`, falling back to its Parquet feeds if there is no warehouse.

    A stale star schema is ignored, so that reports never mix it with newer silver tables.
    """
    warehouse = Warehouse(spark, folder)
    if has_current_star(warehouse):
        return StoredStar(warehouse, as_of)
    if warehouse.tables:
        return StoredLayers(warehouse, as_of)
    return FeedLayers(spark, folder, as_of)


def _intersect_columns(columns: Iterable[str], available: Collection[str]) -> list[str]:
    return [name for name in columns if name in available]


def _prepend_key(key: str, columns: Iterable[str]) -> list[str]:
    return list(dict.fromkeys([key, *columns]))


def _expand_duplicate_keys(key_counts: DataFrame) -> DataFrame:
    """Explode each duplicate key into `copies` rows, dropping keys that occur only once."""
    exploded_df = explode_range(
        key_counts.filter(F.col("copies") > 1), F.lit(1), F.col("copies"), "copy"
    )
    return materialize(exploded_df.drop("copies", "copy"))
