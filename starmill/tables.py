"""Warehouse table names."""

STAR_SCHEMA_TABLES = ("dim_customers", "dim_products", "fact_sales")

MONTHLY_TOTALS = "gold.report_monthly_totals"
CUSTOMER_KEYS = "gold.customer_keys"
INSPECTED_LINES = "quarantine.inspected_lines"
WAITING_LINES = "quarantine.waiting_lines"
UNNUMBERED_LINES = "quarantine.unnumbered_lines"
IMPOSSIBLE_LINES = "quarantine.impossible_lines"
ERASURE_RECEIPTS = "ledger.erased_customers"
LIVE_CUSTOMERS = "live.customers"

# Marker that lists the ISO dates of nightly deliveries that were rolled back.
ROLLED_BACK_DELIVERIES = "withdrawn_nights"


def bronze(feed: str) -> str:
    """Return the table name for a feed's raw data, typed but not cleaned."""
    return f"bronze.{feed}"


def silver(feed: str) -> str:
    """Return the table name for a feed's cleaned data."""
    return f"silver.{feed}"


def gold(name: str) -> str:
    """Return the qualified name of a star schema table."""
    return f"gold.{name}"


def get_pending_table_name(name: str) -> str:
    """Return the table name for a completed dimension whose fact table is not built yet."""
    return f"pending.{name}"


def get_snapshot_table_name(name: str) -> str:
    """Return the table name for a dimension snapshot taken on the fact stream's first run."""
    return f"live.{name}"


def get_lineage_marker_name(table: str) -> str:
    """Return the name of the marker that records which silver table revisions a table was built from."""
    return f"source of {table}"


def quarantine(feed: str) -> str:
    """Return the table name for a feed's rejected CSV lines."""
    return f"quarantine.{feed}"


def unfit_rows(name: str) -> str:
    """Return the table name for rows rejected for exceeding a string length limit."""
    return f"quarantine.{name}_unfit"


def ledger(feed: str) -> str:
    """Return the table name for all rows delivered for a silver table since its last full load."""
    return f"ledger.{feed}"


def get_findings_table_name(check_name: str) -> str:
    """Return the table name for the latest findings of a data quality check."""
    return f"quality.{check_name}"
