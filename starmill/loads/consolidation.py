"""Consolidate several businesses with independent natural keys into one materialized star schema."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill import schemas, tables
from starmill.loads.bronze import DEFAULT_TOLERANCE, Tolerance, load_bronze
from starmill.loads.gold import star_sources
from starmill.operators.numbering import assign_surrogate_keys
from starmill.operators.rows import union_all
from starmill.plans import gold
from starmill.plans.layers import Layers
from starmill.session import (
    tune_partition_sizes,
    run_concurrently,
    create_isolated_session,
)
from starmill.sources.feeds import read_feed
from starmill.sources.warehouse import Version, Warehouse


@dataclass(frozen=True)
class Source:
    """A folder of Parquet feeds or CSV exports. `categories_from` names another source whose categories it uses."""

    folder: str
    format: Literal["parquet", "csv"] = "parquet"
    categories_from: str | None = None


def consolidate(
    warehouse: Warehouse,
    sources: Mapping[str, Source],
    as_of: date,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
) -> None:
    """Overwrite the stored star schema with one built from all `sources`, tagging every row with its `source`.

    Each source is cleaned and joined separately, so ids never collide; surrogate keys are unique across sources. A CSV
    source's bronze tables, quarantine tables and load log go to a separate warehouse under `sources/<name>`.

    The job runs in an isolated session whose partition sizes are tuned to the row count of the dimension feeds.
    """
    tuned_warehouse = Warehouse(
        create_isolated_session(warehouse.spark), warehouse.location
    )
    raw_tables = {
        name: _load_raw_tables(tuned_warehouse, name, source, tolerance)
        for name, source in sources.items()
    }
    dimension_inputs = (
        df.select()
        for feeds in raw_tables.values()
        for feed, df in feeds.items()
        if feed != schemas.SALES
    )
    tune_partition_sizes(tuned_warehouse.spark, union_all(dimension_inputs).count())
    layers = {}
    for name, source in sources.items():
        feeds = raw_tables[name] | {
            schemas.CATEGORIES: raw_tables[source.categories_from or name][
                schemas.CATEGORIES
            ]
        }
        layers[name] = Layers(warehouse.spark, feeds.__getitem__, as_of)

    def stage_dimension(
        table: str,
        key_col: str,
        order_by: tuple[str, ...],
        rows: Mapping[str, DataFrame],
    ) -> Version:
        return warehouse.stage(
            tables.gold(table),
            assign_surrogate_keys(
                _union_with_source(rows), ["source", *order_by], key_col
            ),
        )

    customers_by_source = {
        name: source_layers.described_customers
        for name, source_layers in layers.items()
    }
    products_by_source = {
        name: source_layers.described_products for name, source_layers in layers.items()
    }
    customers, products = run_concurrently(
        warehouse.spark,
        [
            partial(
                stage_dimension,
                "dim_customers",
                "customer_key",
                gold.CUSTOMER_ORDER,
                customers_by_source,
            ),
            partial(
                stage_dimension,
                "dim_products",
                "product_key",
                gold.PRODUCT_ORDER,
                products_by_source,
            ),
        ],
    )

    def build_fact(name: str) -> DataFrame:
        dimensions = (
            tuned_warehouse.read(version).filter(F.col("source") == name).drop("source")
            for version in (products, customers)
        )
        return gold.fact_sales(layers[name].sales, *dimensions)

    fact = warehouse.stage(
        tables.gold("fact_sales"),
        _union_with_source({name: build_fact(name) for name in sources}),
    )
    warehouse.commit(
        dict(
            zip(
                map(tables.gold, tables.STAR_SCHEMA_TABLES), (customers, products, fact)
            )
        ),
        star_sources({}),
    )


def _load_raw_tables(
    warehouse: Warehouse, name: str, source: Source, tolerance: Tolerance
) -> dict[str, DataFrame]:
    feeds = [
        feed
        for feed in schemas.RAW_SCHEMAS
        if feed != schemas.CATEGORIES or source.categories_from in (None, name)
    ]
    if source.format == "parquet":
        return {feed: read_feed(warehouse.spark, source.folder, feed) for feed in feeds}
    landing = Warehouse(warehouse.spark, f"{warehouse.location}/sources/{name}")
    load_bronze(landing, source.folder, tolerance, feeds)
    return {feed: landing.read(tables.bronze(feed)) for feed in feeds}


def _union_with_source(rows: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(df.withColumn("source", F.lit(name)) for name, df in rows.items())
