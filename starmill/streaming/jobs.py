"""Streaming jobs. Each starts a query that resumes from its checkpoint in the warehouse.

No job uses a watermark, so late data is never dropped and results do not depend on arrival order or batch size.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmill import schemas, tables
from starmill.functions.aggregates import has_conflicting_values, total
from starmill.incremental.totals import MEASURES, correct_totals
from starmill.operators.joins import lookup
from starmill.operators.key_range import KeyRange
from starmill.operators.rows import any_null, drop_null_keys
from starmill.operators.versions import latest_per_key_with_ties
from starmill.plans.gold import fact_sales
from starmill.plans.silver import SALES_DATES, silver_sales, standardize_customers
from starmill.quality.checks import has_bad_arithmetic, has_misordered_dates
from starmill.schemas import BIGINT, CUSTOMERS, DATE, DELIVERED_AT, SALES, TEXT
from starmill.sources.changes import stage_replacement
from starmill.sources.csv_files import parse_and_validate_lines, filter_data_lines
from starmill.sources.warehouse import Version, Warehouse
from starmill.streaming.inbox import LandingZone
from starmill.streaming.sinks import append_to_table, commit_each_batch

FILE_LINES = "live.sales_lines"
REJECTED_FILE_LINES = "quarantine.live_sales_lines"
DISTINCT_LINES = "live.distinct_sales_lines"
LATEST_CUSTOMERS = tables.LIVE_CUSTOMERS
FACT_LOG = "live.fact_sales"
DAILY_TOTALS = "live.daily_sales"
ORDER_DAYS = "ledger.order_days"
QUALITY_COUNTS = "live.delivery_quality"

LATE_AFTER_DAYS = 7
_DAILY_STATE_PARTITIONS = 2


def stream_sales_files(warehouse: Warehouse, inbox: LandingZone) -> StreamingQuery:
    """Append the cleaned lines of each incoming sales CSV file and quarantine invalid lines."""
    schema = schemas.table(*schemas.CLEAN_SCHEMAS[SALES], file_name=TEXT)
    warehouse.create_missing(
        {FILE_LINES: schema, REJECTED_FILE_LINES: schemas.REJECTED_LINES_SCHEMA}
    )

    def stage_batch(batch_df: DataFrame) -> dict[str, Version]:
        parsed_df = parse_and_validate_lines(
            filter_data_lines(batch_df, inbox.files_per_batch),
            schemas.RAW_SCHEMAS[SALES],
        )
        sales_df = silver_sales(parsed_df).withColumn("feed", F.lit(SALES))
        accepted, rejected = warehouse.stage_split(
            FILE_LINES,
            sales_df,
            F.isnotnull("reason"),
            schema,
            schemas.REJECTED_LINES_SCHEMA,
        )
        versions = warehouse.tables
        return {
            FILE_LINES: versions[FILE_LINES].plus(accepted),
            REJECTED_FILE_LINES: versions[REJECTED_FILE_LINES].plus(rejected),
        }

    return commit_each_batch(
        warehouse, FILE_LINES, inbox.lines(warehouse.spark), inbox, stage_batch
    )


def stream_dedup_sales(warehouse: Warehouse, inbox: LandingZone) -> StreamingQuery:
    """Deduplicate raw order lines across deliveries, appending only the first occurrence of each.

    `dropDuplicates` would send all duplicates of a line to one task, whereas an aggregation combines them before
    the shuffle. The state tracks each line's first and last batch timestamps; the line is new if they are equal.

    Duplicates can arrive arbitrarily late, so state is never evicted. Use the RocksDB state store, as
    `starmill.session.build_session` does.
    """
    schema = schemas.RAW_SCHEMAS[SALES]
    sales_df = inbox.deliveries(warehouse.spark, SALES).withColumn(
        "batch_start", F.current_timestamp()
    )
    flagged_df = sales_df.groupBy(*schema.names).agg(
        has_conflicting_values("batch_start").alias("seen_before")
    )
    new_lines_df = flagged_df.filter(~F.col("seen_before")).select(*schema.names)
    warehouse.create_missing({DISTINCT_LINES: schema})

    def stage_batch(batch_df: DataFrame) -> dict[str, Version]:
        return {DISTINCT_LINES: warehouse.stage_append(DISTINCT_LINES, batch_df)}

    return commit_each_batch(
        warehouse,
        DISTINCT_LINES,
        new_lines_df,
        inbox,
        stage_batch,
        output_mode="update",
    )


def stream_fact_sales(warehouse: Warehouse, inbox: LandingZone) -> StreamingQuery:
    """Clean delivered order lines, look up their surrogate keys, and append them to the fact log.

    The first run takes zero-copy snapshots of the gold dimensions as `live.dim_products` and `live.dim_customers`.
    The log's surrogate keys always reference these snapshots, even if the star schema tables change later.
    """
    snapshot_sources = {
        tables.get_snapshot_table_name(name): tables.gold(name)
        for name in ("dim_products", "dim_customers")
    }
    if not snapshot_sources.keys() <= warehouse.tables.keys():
        warehouse.commit(
            {
                snapshot: warehouse.version_of(source)
                for snapshot, source in snapshot_sources.items()
            }
        )
    sales_df = silver_sales(inbox.deliveries(warehouse.spark, SALES))
    fact_df = fact_sales(
        sales_df, *map(warehouse.read, snapshot_sources), keep=[DELIVERED_AT]
    )
    return append_to_table(warehouse, FACT_LOG, fact_df, inbox)


def stream_latest_customers(warehouse: Warehouse, inbox: LandingZone) -> StreamingQuery:
    """Maintain the latest cleaned record and the number of records received for each customer ID.

    The state holds one raw record per customer. Each micro-batch upserts only the customers it contains.
    """
    customers_df = drop_null_keys(
        inbox.deliveries(warehouse.spark, CUSTOMERS), ["cst_id"]
    )
    sort_key = F.struct(
        F.isnull("cst_create_date").alias("undated"),
        (-F.unix_date("cst_create_date")).alias("age"),
        (F.lit("1970-01-01").cast(schemas.TIMESTAMP) - F.col(DELIVERED_AT)).alias(
            "delivery_age"
        ),
        F.struct(*customers_df.columns).alias("record"),
    )
    state_df = customers_df.groupBy("cst_id").agg(
        F.min(sort_key).alias("newest"), F.count("*").alias("records_seen")
    )
    latest_df = standardize_customers(
        state_df.select("newest.record.*", "records_seen")
    )
    warehouse.create_missing({LATEST_CUSTOMERS: latest_df.schema})

    def stage_batch(batch_df: DataFrame) -> dict[str, Version]:
        return {
            LATEST_CUSTOMERS: stage_replacement(
                warehouse, LATEST_CUSTOMERS, "cst_id", batch_df
            )
        }

    return commit_each_batch(
        warehouse, LATEST_CUSTOMERS, latest_df, inbox, stage_batch, output_mode="update"
    )


def stream_daily_sales(warehouse: Warehouse, inbox: LandingZone) -> StreamingQuery:
    """Maintain totals per order date, counting only the latest delivery of each order.

    Streaming aggregations cannot retract rows, so a ledger stores subtotals by order, delivery and order date.
    Each micro-batch adjusts the totals by the delta for the orders it contains.
    """
    order_key = "sls_ord_num"
    sales_df = silver_sales(
        drop_null_keys(inbox.deliveries(warehouse.spark, SALES), [order_key])
    )
    warehouse.create_missing(
        {
            DAILY_TOTALS: schemas.table(
                order_date=DATE, **dict.fromkeys(MEASURES, BIGINT)
            )
        }
    )

    def aggregate_latest(ledger_df: DataFrame) -> DataFrame:
        grouped = latest_per_key_with_ties(
            ledger_df, [order_key], DELIVERED_AT
        ).groupBy(order_key, "order_date")
        return grouped.agg(
            F.sum("lines").alias("line_count"),
            F.lit(1).alias("order_count"),
            F.sum("amount").alias("sales_amount"),
        )

    def stage_batch(batch_df: DataFrame) -> dict[str, Version]:
        grouped = batch_df.groupBy(
            order_key, DELIVERED_AT, F.col("sls_order_dt").alias("order_date")
        )
        subtotals_df = grouped.agg(
            F.count("*").alias("lines"), total("sls_sales").alias("amount")
        )
        key_range = KeyRange(order_key)
        staged = warehouse.stage(ORDER_DAYS, key_range.note(subtotals_df))
        ledger = warehouse.tables.get(ORDER_DAYS, Version(staged.schema))
        before_df = lookup(
            warehouse.read(ledger).filter(key_range.may_match()),
            warehouse.read(staged),
            order_key,
            "left_semi",
        )
        after_df = before_df.unionByName(warehouse.read(staged))
        totals_df = correct_totals(
            warehouse.read(DAILY_TOTALS),
            "order_date",
            aggregate_latest(after_df),
            aggregate_latest(before_df),
        )
        nonempty_days_df = totals_df.filter(F.col("line_count") > 0).drop("touched")
        return {
            ORDER_DAYS: ledger.plus(staged),
            DAILY_TOTALS: warehouse.stage(DAILY_TOTALS, nonempty_days_df),
        }

    return commit_each_batch(warehouse, DAILY_TOTALS, sales_df, inbox, stage_batch)


def stream_quality_monitor(warehouse: Warehouse, inbox: LandingZone) -> StreamingQuery:
    """Count invalid and late-arriving order lines per delivery day."""
    # Partial aggregation sends only one row per task and day to the state store, so few partitions are needed.
    inbox = replace(inbox, state_partitions=_DAILY_STATE_PARTITIONS)
    sales_df = silver_sales(inbox.deliveries(warehouse.spark, SALES)).withColumn(
        "delivery_day", F.to_date(DELIVERED_AT)
    )
    counts_df = sales_df.groupBy("delivery_day").agg(
        F.count("*").alias("line_count"),
        F.count_if(any_null(SALES_DATES)).alias("missing_dates"),
        F.count_if(has_misordered_dates()).alias("misordered_dates"),
        F.count_if(has_bad_arithmetic()).alias("bad_arithmetic"),
        F.count_if(F.datediff("delivery_day", "sls_order_dt") > LATE_AFTER_DAYS).alias(
            "late_lines"
        ),
    )
    warehouse.create_missing({QUALITY_COUNTS: counts_df.schema})

    def stage_batch(batch_df: DataFrame) -> dict[str, Version]:
        return {QUALITY_COUNTS: warehouse.stage(QUALITY_COUNTS, batch_df)}

    return commit_each_batch(
        warehouse, QUALITY_COUNTS, counts_df, inbox, stage_batch, output_mode="complete"
    )
