"""Named queries that run a load job on the feeds in `folder` and return its output.

Each query loads a temporary warehouse in scratch space, so it acts as a dry run with no persistent changes.
"""

from collections.abc import Collection, Mapping
from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill import schemas, tables
from starmill.functions.aggregates import total
from starmill.loads import bronze, erasure, refresh, silver
from starmill.loads.consolidation import Source, consolidate
from starmill.loads.drills import Interrupted, inject_interruption
from starmill.loads.guarded import load_valid_rows
from starmill.loads.steps import InputRejectedError, read_load_log, run_steps
from starmill.operators.conform import flag_overlong_text
from starmill.operators.rows import union_all
from starmill.periods import AS_OF, ERASURE_CUTOFF
from starmill.plans.gold import lookup_customer_key
from starmill.plans.layers import StoredLayers, StoredStar, open_layers
from starmill.plans.silver import CleaningRules
from starmill.quality.audits import count_star_links
from starmill.reports.sales import totals_by_customer
from starmill.sources.catalog import generate_schema_prefix
from starmill.sources.export import restore_export
from starmill.sources.feeds import read_deliveries, read_feed
from starmill.sources.warehouse import Warehouse

SALES_BY_COUNTRY_AND_LINE = """
    SELECT country, product_line, count(*) AS line_count, coalesce(sum(sales_amount), 0) AS sales_amount
    FROM {gold}.fact_sales
    LEFT JOIN {gold}.dim_customers USING (customer_key)
    LEFT JOIN {gold}.dim_products USING (product_key)
    GROUP BY country, product_line
"""
SALES_BY_SUBCATEGORY = """
    SELECT year(order_date) AS order_year, subcategory, maintenance, count(*) AS line_count,
        count(DISTINCT customer_id) AS customer_count, coalesce(sum(sales_amount), 0) AS sales_amount
    FROM fact_sales LEFT JOIN dim_customers USING (customer_key) LEFT JOIN dim_products USING (product_key)
    GROUP BY ALL
"""
SALES_BY_SOURCE_AND_MARKET = """
    SELECT fact.source, year(order_date) AS order_year, country, category, count(*) AS line_count,
        count(DISTINCT customer_id) AS customer_count, coalesce(sum(sales_amount), 0) AS sales_amount
    FROM fact_sales fact LEFT JOIN dim_customers USING (customer_key) LEFT JOIN dim_products USING (product_key)
    GROUP BY ALL
"""

# Maps the spellings reported by `unmapped_codes` to standard country names.
EXTRA_COUNTRY_MAPPINGS = {
    "UK": "United Kingdom",
    "DEUTSCHLAND": "Germany",
    "FR": "France",
    "NORWAY": "Norway",
    "PORTUGAL": "Portugal",
    "ÖSTERREICH": "Austria",
    "日本": "Japan",
}


def load_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Load the six bronze tables from the archived CSV export and return one log row per table, even on failure."""
    warehouse = Warehouse.temporary(spark)
    with suppress(InputRejectedError):
        bronze.load_bronze(warehouse, restore_export(spark, folder))
    return read_load_log(warehouse).select(
        "step", "table_name", "status", "rows_loaded", "rows_rejected"
    )


def load_bronze_restart(
    spark: SparkSession, folder: str, limits: Collection[int] = (5, 10)
) -> DataFrame:
    """Load the bronze tables with a strict limit on invalid lines, then resume with a higher limit."""
    warehouse = Warehouse.temporary(spark)
    source = restore_export(spark, folder)
    attempt_counts = []
    for attempt, limit in enumerate(limits, start=1):
        with suppress(InputRejectedError):
            bronze.load_bronze(warehouse, source, bronze.Tolerance(limit), resume=True)
        row_counts = _count_table_rows(
            warehouse, [tables.bronze(feed) for feed in schemas.RAW_SCHEMAS]
        )
        attempt_counts.append(row_counts.withColumn("attempt", F.lit(attempt)))
    log_df = read_load_log(warehouse).join(
        union_all(attempt_counts), ["attempt", "layer", "table_name"], "left"
    )
    return log_df.select(
        "attempt",
        "step",
        "table_name",
        "status",
        F.zeroifnull("row_count").alias("rows_in_table"),
    )


def bronze_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Load the CRM customer files and return the typed bronze table."""
    return _load_bronze_table(spark, folder, schemas.CUSTOMERS)


def bronze_products(spark: SparkSession, folder: str) -> DataFrame:
    """Load the CRM product files and return the typed bronze table."""
    return _load_bronze_table(spark, folder, schemas.PRODUCTS)


def bronze_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Load the CRM order line files and return the typed bronze table."""
    return _load_bronze_table(spark, folder, schemas.SALES)


def bronze_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Load the ERP location files and return the typed bronze table."""
    return _load_bronze_table(spark, folder, schemas.LOCATIONS)


def bronze_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Load the ERP demographic files and return the typed bronze table."""
    return _load_bronze_table(spark, folder, schemas.DEMOGRAPHICS)


def bronze_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Load the ERP category files and return the typed bronze table."""
    return _load_bronze_table(spark, folder, schemas.CATEGORIES)


def csv_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the CSV lines that fail schema validation, with their feed, file and rejection reason."""
    warehouse = Warehouse.temporary(spark)
    bronze.quarantine_bad_lines(warehouse, restore_export(spark, folder))
    return warehouse.read(tables.INSPECTED_LINES)


def load_silver(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Load all six silver tables and return one log row per table."""
    log_df = read_load_log(silver.create_temp_silver_layer(spark, folder, as_of))
    return log_df.select("step", "table_name", "status", "rows_read", "rows_loaded")


def silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The newest record of each customer, with trimmed names and readable marital status and gender."""
    return _load_silver_table(spark, folder, schemas.CUSTOMERS)


def silver_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return all product versions with split keys, default costs, decoded product lines and rebuilt validity dates."""
    return _load_silver_table(spark, folder, schemas.PRODUCTS)


def silver_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return all order lines with parsed dates and corrected amounts and prices."""
    return _load_silver_table(spark, folder, schemas.SALES)


def silver_demographics(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return ERP demographics keyed by CRM customer number, with standardised genders and no future birth dates."""
    return _load_silver_table(spark, folder, schemas.DEMOGRAPHICS, as_of)


def silver_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Return ERP locations keyed by CRM customer number, with standardised country names."""
    return _load_silver_table(spark, folder, schemas.LOCATIONS)


def silver_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The category list without stray carriage returns."""
    return _load_silver_table(spark, folder, schemas.CATEGORIES)


def conform_customer_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Return the incremental customer rows, each marked as accepted or as refused for exceeding a column length."""
    warehouse = Warehouse.temporary(spark)
    table_name = schemas.DELIVERY_TABLES[schemas.CUSTOMERS]
    delta_df = read_deliveries(spark, folder, schemas.CUSTOMERS)
    load_valid_rows(
        warehouse,
        tables.bronze(table_name),
        delta_df,
        schemas.RAW_SCHEMAS[schemas.CUSTOMERS],
    )
    accepted_df = warehouse.read(tables.bronze(table_name)).withColumn(
        "status", F.lit("accepted")
    )
    rejected_df = warehouse.read(tables.unfit_rows(table_name)).withColumn(
        "status", F.lit("refused")
    )
    return union_all([accepted_df, rejected_df])


def guarded_table_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run two all-or-nothing refreshes of bronze customers: with an unfiltered snapshot, then with its valid rows."""
    warehouse = Warehouse.temporary(spark)
    table = tables.bronze(schemas.CUSTOMERS)
    schema = schemas.RAW_SCHEMAS[schemas.CUSTOMERS]
    existing_df = read_feed(spark, folder, schemas.CUSTOMERS)
    snapshot_df = union_all(
        [existing_df, read_deliveries(spark, folder, schemas.CUSTOMERS)]
    )

    def filter_valid_rows(df: DataFrame) -> DataFrame:
        return (
            flag_overlong_text(df).filter(F.isnull("bad_column")).select(*schema.names)
        )

    warehouse.full_refresh(table, filter_valid_rows(existing_df))
    attempt_counts = []
    for attempt, input_df in enumerate(
        [snapshot_df, filter_valid_rows(snapshot_df)], start=1
    ):
        job = f"snapshot {attempt}"
        with suppress(InputRejectedError):
            load_valid_rows(
                warehouse, table, input_df, schema, all_or_none=True, job=job
            )
        count_df = warehouse.read(table).agg(F.count("*").alias("rows_in_table"))
        attempt_counts.append(
            count_df.withColumns({"job": F.lit(job), "attempt": F.lit(attempt)})
        )
    return (
        read_load_log(warehouse)
        .select(
            "job",
            F.col("rows_read").alias("rows_offered"),
            F.col("rows_rejected").alias("unfit_rows"),
            "status",
        )
        .join(union_all(attempt_counts), "job")
        .select("attempt", "rows_offered", "unfit_rows", "status", "rows_in_table")
    )


def remap_countries(
    spark: SparkSession,
    folder: str,
    countries: Mapping[str, str] = EXTRA_COUNTRY_MAPPINGS,
) -> DataFrame:
    """Return customer counts and sales per country before and after reloading locations with extra country mappings."""
    warehouse = silver.create_temp_silver_layer(spark, folder, AS_OF)

    def compute_metrics(suffix: str) -> list[DataFrame]:
        layers = StoredLayers(warehouse)
        customers = layers.customers_with("country")
        customer_totals = totals_by_customer(layers.sales, layers.product_copies)
        sales_df = lookup_customer_key(
            customer_totals.withColumnRenamed("customer_id", "sls_cust_id"), customers
        )
        return [
            customers.groupBy("country").agg(
                F.count_distinct("customer_id").alias(f"customers_{suffix}")
            ),
            sales_df.select("country", F.col("sales_amount").alias(f"sales_{suffix}")),
        ]

    metrics_before = compute_metrics("before")
    silver.load_silver(
        warehouse, AS_OF, [schemas.LOCATIONS], CleaningRules(countries=countries)
    )
    metric_cols = ["customers_before", "customers_after", "sales_before", "sales_after"]
    return (
        union_all([*metrics_before, *compute_metrics("after")])
        .groupBy("country")
        .agg(*(total(name).alias(name) for name in metric_cols))
    )


def halt_on_impossible_dates(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Load the silver layer twice with strict date validation: from all bronze lines, then without the invalid ones."""
    warehouse = Warehouse.temporary(spark)
    attempt_logs = []
    bronze.attach_feeds(warehouse, folder)
    for attempt in (1, 2):
        try:
            silver.load_silver(warehouse, as_of, rules=CleaningRules(strict_dates=True))
        except InputRejectedError:
            silver.drop_invalid_date_lines(warehouse)
        log_df = read_load_log(warehouse).filter(
            F.col("batch_id") == warehouse.marker(silver.JOB)["batch_id"]
        )
        row_counts = _count_table_rows(
            warehouse, [tables.silver(feed) for feed in schemas.CLEAN_SCHEMAS]
        )
        attempt_logs.append(
            log_df.join(row_counts, ["layer", "table_name"], "left").withColumn(
                "attempt", F.lit(attempt)
            )
        )
    count_cols = [
        F.zeroifnull("rows_rejected").alias("impossible_lines"),
        F.zeroifnull("row_count").alias("rows_in_table"),
    ]
    return union_all(attempt_logs).select(
        "attempt", "step", "table_name", "status", *count_cols
    )


def warehouse_full_refresh(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Run the archived CSV export through all layers and checks, and return the denormalised sales table."""
    warehouse = Warehouse.temporary(spark)
    source = restore_export(spark, folder)
    layers = refresh.refresh_warehouse(
        warehouse,
        source,
        as_of,
        bronze.PERMISSIVE_TOLERANCE,
        catalog_prefix=generate_schema_prefix(),
    )
    return layers.flat_sales


def warehouse_refresh_restart(
    spark: SparkSession, folder: str, as_of: date = AS_OF, stop_in: int = 9
) -> DataFrame:
    """Test recovery: interrupt a refresh during step `stop_in`, resume it, and report which run loaded each table."""
    initial_warehouse = Warehouse.temporary(spark)
    source = restore_export(spark, folder)
    steps = refresh.prepare_refresh(
        initial_warehouse, source, as_of, bronze.PERMISSIVE_TOLERANCE, store_star=True
    )
    steps[stop_in - 1] = inject_interruption(steps[stop_in - 1])
    with suppress(Interrupted):
        run_steps(initial_warehouse, refresh.JOB, steps)

    resumed_warehouse = Warehouse(spark, initial_warehouse.location)
    refresh.refresh_warehouse(
        resumed_warehouse,
        source,
        as_of,
        bronze.PERMISSIVE_TOLERANCE,
        store_star=True,
        resume=True,
        catalog_prefix=generate_schema_prefix(),
    )
    log_df = (
        read_load_log(resumed_warehouse)
        .filter(F.col("status") == "loaded")
        .withColumnRenamed("attempt", "written_in_run")
    )
    log_with_counts = log_df.join(
        _count_table_rows(resumed_warehouse, [step.table for step in steps]),
        ["layer", "table_name"],
        "left",
    )
    return log_with_counts.select(
        "step",
        "layer",
        "table_name",
        "written_in_run",
        F.zeroifnull("row_count").alias("row_count"),
    )


def load_audit(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Load the archived export to bronze and silver, and return the log of rows read, loaded and rejected, and errors."""
    warehouse = Warehouse.temporary(spark)
    steps = refresh.prepare_refresh(
        warehouse, restore_export(spark, folder), as_of, bronze.PERMISSIVE_TOLERANCE
    )
    run_steps(warehouse, refresh.JOB, steps)
    log_df = read_load_log(warehouse)
    return log_df.select(
        "step",
        "layer",
        "table_name",
        "status",
        "rows_read",
        "rows_loaded",
        "rows_rejected",
        "error",
    )


def _load_bronze_table(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    bronze.load_bronze(
        warehouse,
        restore_export(spark, folder, [feed]),
        bronze.PERMISSIVE_TOLERANCE,
        [feed],
    )
    return warehouse.read(tables.bronze(feed))


def _load_silver_table(
    spark: SparkSession, folder: str, feed: str, as_of: date = AS_OF
) -> DataFrame:
    warehouse = silver.create_temp_silver_layer(spark, folder, as_of, [feed])
    return warehouse.read(tables.silver(feed)).drop(schemas.LOAD_TIME)


def _count_table_rows(warehouse: Warehouse, names: Collection[str]) -> DataFrame:
    """Return the `row_count` of each non-empty table in `names`, computed from its current data files."""
    labelled_dfs = []
    for name in names:
        layer, table_name = name.split(".")
        labelled_dfs.append(
            warehouse.read(name).select(
                F.lit(layer).alias("layer"), F.lit(table_name).alias("table_name")
            )
        )
    return (
        union_all(labelled_dfs)
        .groupBy("layer", "table_name")
        .agg(F.count("*").alias("row_count"))
    )
