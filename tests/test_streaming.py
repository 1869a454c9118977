"""Tests that streaming output is independent of micro-batch boundaries and written exactly once despite crashes."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from starmill import tables
from starmill.loads.upkeep import compact_table
from starmill.schemas import CUSTOMERS, SALES
from starmill.session import shuffle_partitions
from starmill.sources.export import write_csv_files
from starmill.sources.feeds import read_deliveries, read_export
from starmill.sources.warehouse import Warehouse
from starmill.streaming import jobs
from starmill.streaming.inbox import LandingZone
from tests.support import assert_matches_statement, to_multiset, run_statement

TABLES = {
    "stream_sales_files": jobs.FILE_LINES,
    "stream_dedup_sales": jobs.DISTINCT_LINES,
    "stream_fact_sales": jobs.FACT_LOG,
    "stream_latest_customers": jobs.LATEST_CUSTOMERS,
    "stream_daily_sales": jobs.DAILY_TOTALS,
    "stream_quality_monitor": jobs.QUALITY_COUNTS,
}


class CrashingWarehouse(Warehouse):
    """Warehouse that simulates a crash just before or just after committing the second micro-batch."""

    def __init__(self, warehouse: Warehouse, commits_first: bool):
        super().__init__(warehouse.spark, warehouse.location)
        self.commits_first = commits_first

    def commit(self, tables, markers=None, log_entry=None):
        is_second_batch = 1 in (markers or {}).values()
        if self.commits_first or not is_second_batch:
            super().commit(tables, markers, log_entry)
        if is_second_batch:
            raise RuntimeError("power cut")


def populate_landing_zone(
    spark, feeds_path: str, folder: Path, job_name: str
) -> LandingZone:
    """Create a landing zone with several micro-batches, splitting even one delivered order's lines across them."""
    if job_name == "stream_sales_files":
        write_csv_files(
            read_export(spark, feeds_path).filter(F.col("feed") == SALES), str(folder)
        )
        return LandingZone(str(folder), files_per_batch=3)
    deliveries_df = read_deliveries(
        spark, feeds_path, CUSTOMERS if job_name == "stream_latest_customers" else SALES
    )
    deliveries_df.repartition(3).write.parquet(str(folder))
    return LandingZone(str(folder), files_per_batch=1)


@pytest.mark.parametrize("commits_first", [False, True])
@pytest.mark.parametrize(
    "name", [name for name in TABLES if name != "stream_fact_sales"]
)
def test_crash_at_commit_preserves_exactly_once_output(
    spark, awkward, warehouse, tmp_path, name, commits_first
):
    job = getattr(jobs, name)
    landing_zone = populate_landing_zone(spark, awkward, tmp_path / "inbox", name)
    with pytest.raises(StreamingQueryException, match="power cut"):
        job(
            CrashingWarehouse(warehouse, commits_first), landing_zone
        ).awaitTermination()
    resumed_warehouse = Warehouse(spark, warehouse.location)
    job(resumed_warehouse, landing_zone).awaitTermination()
    assert_matches_statement(resumed_warehouse.read(TABLES[name]), name, awkward)
    if name == "stream_sales_files":
        rejects = [
            row for row in run_statement("csv_rejects", awkward) if row.feed == SALES
        ]
        assert (
            to_multiset(resumed_warehouse.read(jobs.REJECTED_FILE_LINES))
            == to_multiset(rejects)
            != to_multiset([])
        )


def test_stream_applies_state_partitions_without_changing_session_config(
    spark, awkward, warehouse, tmp_path
):
    original_partitions = shuffle_partitions(spark)
    landing_zone = populate_landing_zone(
        spark, awkward, tmp_path / "inbox", "stream_dedup_sales"
    )
    query = jobs.stream_dedup_sales(
        warehouse, LandingZone(landing_zone.folder, state_partitions=3)
    )
    query.awaitTermination()
    assert (
        query.lastProgress.stateOperators[0].numShufflePartitions,
        shuffle_partitions(spark),
    ) == (3, original_partitions)


def test_polling_stream_ingests_files_that_arrive_while_running(warehouse, tmp_path):
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    query = jobs.stream_sales_files(
        warehouse, LandingZone(str(landing_dir), poll_every="50 milliseconds")
    )
    try:
        for name in ("monday.csv", "tuesday.csv"):
            (tmp_path / name).write_bytes(b"header\r\nSO1,P-1,1,20240105,0,0,,2,25\r\n")
            (tmp_path / name).rename(landing_dir / name)
            query.processAllAvailable()
    finally:
        query.stop()
    loaded_df = warehouse.read(jobs.FILE_LINES).select("file_name", "sls_sales")
    assert sorted(loaded_df.collect()) == [("monday.csv", 50), ("tuesday.csv", 50)]


def test_sink_table_can_be_compacted_between_micro_batches(spark, warehouse, tmp_path):
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()

    def write_and_ingest(*file_names: str) -> None:
        for name in file_names:
            (landing_dir / name).write_text("header\nSO1,P-1,1,20240105,0,0,,2,25\n")
        jobs.stream_sales_files(
            warehouse, LandingZone(str(landing_dir), files_per_batch=1)
        ).awaitTermination()

    write_and_ingest("a.csv", "b.csv")
    compact_table(Warehouse(spark, warehouse.location), jobs.FILE_LINES)
    write_and_ingest("c.csv")
    assert len(warehouse.tables[jobs.FILE_LINES].folders) == 2
    assert sorted(
        row.file_name for row in warehouse.read(jobs.FILE_LINES).collect()
    ) == ["a.csv", "b.csv", "c.csv"]
