"""Named queries that replay the archive in `folder` through a streaming job and return its final table.

Each query uses a new temporary warehouse and restarts its job from the checkpoint between batches.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill import tables
from starmill.plans.layers import open_layers
from starmill.schemas import CUSTOMERS, SALES
from starmill.sources.feeds import read_deliveries, read_export
from starmill.sources.warehouse import Warehouse
from starmill.streaming import jobs
from starmill.streaming.replay import StreamingJob, replay_csv_files, replay_deliveries


def stream_sales_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned lines of the exported sales files, ingesting each file exactly once on arrival."""
    warehouse = Warehouse.temporary(spark)
    replay_csv_files(
        warehouse,
        jobs.stream_sales_files,
        read_export(spark, folder).filter(F.col("feed") == SALES),
    )
    return warehouse.read(jobs.FILE_LINES)


def stream_dedup_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return order lines deduplicated across all deliveries."""
    return _run_replay(spark, folder, SALES, jobs.stream_dedup_sales).read(
        jobs.DISTINCT_LINES
    )


def stream_latest_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest cleaned record for each customer in the deliveries, regardless of arrival order."""
    return _run_replay(spark, folder, CUSTOMERS, jobs.stream_latest_customers).read(
        jobs.LATEST_CUSTOMERS
    )


def stream_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return a log of all delivered order lines, cleaned and with surrogate keys from preloaded dimensions."""
    warehouse = Warehouse.temporary(spark)
    products_df, customers_df = open_layers(spark, folder).dimensions
    dimensions = {
        tables.gold("dim_products"): products_df,
        tables.gold("dim_customers"): customers_df,
    }
    warehouse.commit(warehouse.stage_all(dimensions))
    replay_deliveries(
        warehouse, jobs.stream_fact_sales, read_deliveries(spark, folder, SALES)
    )
    return warehouse.read(jobs.FACT_LOG)


def stream_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily sales totals, counting only the latest delivery of each order."""
    return _run_replay(spark, folder, SALES, jobs.stream_daily_sales).read(
        jobs.DAILY_TOTALS
    )


def stream_quality_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts of invalid and late-arriving order lines per delivery day."""
    return _run_replay(spark, folder, SALES, jobs.stream_quality_monitor).read(
        jobs.QUALITY_COUNTS
    )


def _run_replay(
    spark: SparkSession, folder: str, feed: str, job: StreamingJob
) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    replay_deliveries(warehouse, job, read_deliveries(spark, folder, feed))
    return warehouse
