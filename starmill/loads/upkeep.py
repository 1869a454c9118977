"""Warehouse initialization and table compaction."""

from starmill import schemas, tables
from starmill.loads.bronze import create_bronze_layer
from starmill.loads.silver import create_silver_layer
from starmill.sources.changes import stage_compacted
from starmill.sources.warehouse import Warehouse


def initialize_warehouse(warehouse: Warehouse, recreate: bool = False) -> None:
    """Create any missing bronze and silver tables. This is idempotent.

    `recreate` first drops the tables written by loads and merges, which is required after a schema change.
    Persistent customer keys, streaming tables and the load log are preserved.
    """
    if recreate:
        layers = (tables.bronze, tables.quarantine, tables.silver, tables.ledger)
        feed_tables = [layer(feed) for layer in layers for feed in schemas.RAW_SCHEMAS]
        derived_tables = [
            *map(tables.gold, tables.STAR_SCHEMA_TABLES),
            tables.MONTHLY_TOTALS,
            tables.WAITING_LINES,
            tables.UNNUMBERED_LINES,
        ]
        warehouse.commit(dict.fromkeys([*feed_tables, *derived_tables]))
    create_bronze_layer(warehouse)
    create_silver_layer(warehouse)


def compact_table(warehouse: Warehouse, table: str) -> None:
    """Rewrite a table into evenly sized files and drop superseded rows to speed up reads."""
    warehouse.commit(
        {table: stage_compacted(warehouse, table, warehouse.version_of(table))}
    )
