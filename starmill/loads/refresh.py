"""Refresh a whole warehouse from a folder of CSV exports."""

from datetime import date

from starmill.loads.bronze import DEFAULT_TOLERANCE, Tolerance, bronze_steps
from starmill.loads.gold import gold_steps
from starmill.loads.silver import silver_steps
from starmill.loads.steps import Step, run_steps
from starmill.loads.upkeep import initialize_warehouse
from starmill.plans.layers import (
    Layers,
    PublishedStar,
    StoredLayers,
    has_stored_star,
    open_layers,
)
from starmill.plans.silver import DEFAULT_RULES, CleaningRules
from starmill.plans.views import STORED_SCHEMA, VIEW_SCHEMA, publish_gold_views
from starmill.quality.suite import GOLD_CHECKS, SILVER_CHECKS, run_checks
from starmill.sources.warehouse import Warehouse

JOB = "refresh"


def refresh_warehouse(
    warehouse: Warehouse,
    source_dir: str,
    as_of: date,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
    rules: CleaningRules = DEFAULT_RULES,
    store_star: bool = False,
    resume: bool = False,
    catalog_prefix: str = "",
) -> Layers:
    """Load the bronze and silver layers, publish the gold views and run all data quality checks.

    The star schema is also materialized if `store_star` is set or it was materialized before. Checks query the
    published tables if they exist, otherwise the views. Violations are recorded but do not fail the refresh.
    `resume` continues an interrupted refresh without reloading completed tables.
    """
    store_star = store_star or has_stored_star(warehouse)
    run_steps(
        warehouse,
        JOB,
        prepare_refresh(warehouse, source_dir, as_of, tolerance, rules, store_star),
        resume,
    )
    publish_gold_views(warehouse, catalog_prefix)
    published_star = PublishedStar(
        warehouse,
        catalog_prefix + (STORED_SCHEMA if store_star else VIEW_SCHEMA),
        as_of,
    )
    run_checks(warehouse, published_star, [*GOLD_CHECKS, *SILVER_CHECKS])
    return open_layers(warehouse.spark, warehouse.location, as_of)


def prepare_refresh(
    warehouse: Warehouse,
    source_dir: str,
    as_of: date,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
    rules: CleaningRules = DEFAULT_RULES,
    store_star: bool = False,
) -> list[Step]:
    """Create any missing tables and return the refresh steps."""
    initialize_warehouse(warehouse)
    return [
        *bronze_steps(warehouse, source_dir, tolerance),
        *silver_steps(warehouse, as_of, rules=rules),
        *(gold_steps(warehouse, StoredLayers(warehouse, as_of)) if store_star else []),
    ]
