"""Tests for the output and failure handling of the load jobs, using synthetic exports."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starmill import schemas, tables
from starmill.cli import main
from starmill.loads.bronze import Tolerance, load_bronze
from starmill.loads.drills import Interrupted, inject_interruption
from starmill.loads.erasure import erase_inactive_customers
from starmill.loads.refresh import JOB, prepare_refresh, refresh_warehouse
from starmill.loads.silver import load_silver
from starmill.loads.steps import InputRejectedError, read_load_log, run_steps
from starmill.loads.upkeep import initialize_warehouse
from starmill.periods import AS_OF
from starmill.plans.layers import StoredLayers, StoredStar, open_layers
from starmill.schemas import CUSTOMERS, LOCATIONS, PRODUCTS, SALES
from starmill.sources.warehouse import Version, Warehouse
from starmill.tables import STAR_SCHEMA_TABLES
from tests.support import to_multiset

EXPORT_FILES = {
    "cust_info.csv": [
        "2,KD00000002, Ana ,Berg,m,,2024-01-01",
        "2,KD00000002,Old,Berg,S,F,2020-01-01",
    ],
    "prd_info.csv": [
        "1,SH-TN-P-1,Tent,10,M ,2021-01-01,",
        "2,SH-TN-P-1,Tent,12,M ,2023-01-01,2020-01-01",
    ],
    "sales_details.csv": [
        "SO1,P-1,2,20240105,20240107,20240119,,2,25",
        "SO2,P-9,2,0,20240107,20240119,5,1,5",
    ],
    "LOC_A101.csv": ["KD-00000002,DE"],
    "CUST_AZ12.csv": ["QZXKD00000002,1980-05-01,F"],
    "PX_CAT_G1V2.csv": ["SH_TN,Shelter,Tents,Yes"],
}


def write_export(folder: Path, **extra_lines: list[str]) -> str:
    folder.mkdir(exist_ok=True)
    for name, lines in EXPORT_FILES.items():
        (folder / name).write_bytes(
            "\r\n".join(
                ["header", *lines, *extra_lines.get(Path(name).stem, [])]
            ).encode()
        )
    return str(folder)


def get_step_statuses(warehouse: Warehouse, job: str) -> list[str]:
    progress = warehouse.marker(job)
    log_df = read_load_log(warehouse).filter(F.col("batch_id") == progress["batch_id"])
    return [
        row.status
        for row in log_df.filter(F.col("attempt") == progress["attempt"])
        .orderBy("step")
        .collect()
    ]


@pytest.fixture
def source(tmp_path) -> str:
    return write_export(tmp_path / "source")


@pytest.fixture
def loaded(warehouse, source) -> Warehouse:
    load_bronze(warehouse, source)
    load_silver(warehouse, AS_OF)
    return warehouse


def test_exceeding_bad_line_limit_keeps_existing_rows_and_skips_remaining_tables(
    warehouse, source, tmp_path
):
    load_bronze(warehouse, source)
    extra_lines = {
        "cust_info": ["3,,,,,,"],
        "sales_details": ["bad"] * 3 + [",,,,,,,,"],
        "LOC_A101": ["KD-3,US"],
    }
    with pytest.raises(InputRejectedError, match="sales_details.csv has 3 bad lines"):
        load_bronze(
            warehouse,
            write_export(tmp_path / "next", **extra_lines),
            Tolerance(bad_lines_per_file=2),
        )

    assert get_step_statuses(warehouse, "load_bronze") == [
        "loaded",
        "loaded",
        "failed",
        "skipped",
        "skipped",
        "skipped",
    ]
    assert [
        warehouse.read(tables.bronze(feed)).count()
        for feed in (CUSTOMERS, SALES, LOCATIONS)
    ] == [3, 2, 1]
    rejected_row = (SALES, "sales_details.csv", "bad", "field_count")
    assert to_multiset(warehouse.read(tables.quarantine(SALES))) == to_multiset(
        [rejected_row] * 3
    )
    assert (
        "3 bad lines"
        in read_load_log(warehouse).filter(F.col("status") == "failed").first().error
    )


def test_resumed_load_leaves_completed_tables_unchanged(
    spark, warehouse, source, tmp_path
):
    incomplete_source = tmp_path / "incomplete"
    incomplete_source.mkdir()
    (incomplete_source / "cust_info.csv").write_text("header\n9,,,,,,\n")
    with pytest.raises(InputRejectedError, match="no file of crm_prd_info"):
        load_bronze(warehouse, str(incomplete_source))

    resumed_warehouse = Warehouse(spark, warehouse.location)
    load_bronze(resumed_warehouse, source, resume=True)
    assert get_step_statuses(resumed_warehouse, "load_bronze") == [
        "kept",
        *["loaded"] * 5,
    ]
    assert (
        resumed_warehouse.tables[tables.bronze(CUSTOMERS)]
        == warehouse.tables[tables.bronze(CUSTOMERS)]
    )


def test_unreadable_bronze_table_fails_silver_load_and_keeps_existing_rows(
    loaded, source
):
    loaded.commit(
        {
            tables.bronze(PRODUCTS): Version(
                schemas.RAW_SCHEMAS[PRODUCTS], {source: None}
            )
        }
    )
    old_versions = dict(loaded.tables)
    with pytest.raises(Exception, match="(?i)parquet"):
        load_silver(loaded, AS_OF)
    assert get_step_statuses(loaded, "load_silver") == [
        "loaded",
        "failed",
        *["skipped"] * 4,
    ]
    assert [
        name for name in old_versions if loaded.tables[name] != old_versions[name]
    ] == [tables.silver(CUSTOMERS)]


@pytest.mark.parametrize("stop_in", [1, 9])
def test_interrupted_refresh_exposes_no_partial_writes_and_resumes(
    spark, warehouse, source, tmp_path, stop_in
):
    run_steps(warehouse, JOB, prepare_refresh(warehouse, source, AS_OF))
    source = write_export(
        tmp_path / "next",
        sales_details=["SO3,P-1,2,20240105,20240107,20240119,25,1,25"],
    )
    steps = prepare_refresh(warehouse, source, AS_OF, store_star=True)
    steps[stop_in - 1] = inject_interruption(steps[stop_in - 1])
    with pytest.raises(Interrupted):
        run_steps(warehouse, JOB, steps)

    resumed_warehouse = Warehouse(spark, warehouse.location)
    assert resumed_warehouse.read(tables.silver(SALES)).count() == 2
    run_steps(
        resumed_warehouse,
        JOB,
        prepare_refresh(resumed_warehouse, source, AS_OF, store_star=True),
        resume=True,
    )
    assert get_step_statuses(resumed_warehouse, JOB) == ["kept"] * (stop_in - 1) + [
        "loaded"
    ] * (16 - stop_in)
    assert open_layers(spark, warehouse.location).fact_sales.count() == 3


def test_initialize_warehouse_keeps_rows_unless_tables_are_recreated(loaded):
    def get_row_counts() -> list[int]:
        return [
            loaded.read(layer(SALES)).count()
            for layer in (tables.bronze, tables.silver)
        ]

    initialize_warehouse(loaded)
    assert get_row_counts() == [2, 2]
    initialize_warehouse(loaded, recreate=True)
    assert get_row_counts() == [0, 0]


def test_cli_forwards_strict_dates_and_country_mappings(spark, warehouse, tmp_path):
    extra_lines = {
        "sales_details": ["SO3,P-1,2,20240105,20240230,0,5,1,5"],
        "LOC_A101": ["KD-3, österreich"],
    }
    load_bronze(warehouse, write_export(tmp_path / "source", **extra_lines))
    assert (
        main(["load-silver", warehouse.location, "--country", "Österreich=Austria"])
        == 0
    )
    assert main(["load-silver", warehouse.location, "--strict-dates"]) == 1
    warehouse.reload()
    assert to_multiset(warehouse.read(tables.IMPOSSIBLE_LINES)) == to_multiset(
        [("SO3", "P-1", 2, 20240105, 20240230, 0, 5, 1, 5)]
    )
    assert to_multiset(StoredLayers(warehouse).locations) == to_multiset(
        [("KD00000002", "Germany"), ("KD3", "Austria")]
    )


def test_erasure_purges_customer_from_all_files_but_keeps_order_lines(
    spark, warehouse, tmp_path, prefix
):
    source = write_export(
        tmp_path / "source",
        cust_info=[
            "7,KD00000007,Quentin,Gone,S,M,2019-01-01",
            "7,Quentin",
            "8,KD00000002,Quentin,,,,2019-01-01",
        ],
        sales_details=["SO7,P-9,7,20200105,20200107,20200119,5,1,5"],
        LOC_A101=["KD-00000007,US"],
        CUST_AZ12=["KD00000007,1955-05-05,M", "NASKD00000007,1955-05-05,M"],
    )
    refresh_warehouse(warehouse, source, AS_OF, store_star=True, catalog_prefix=prefix)
    assert erase_inactive_customers(warehouse, date(2022, 1, 1)) == []

    assert to_multiset(warehouse.read(tables.ERASURE_RECEIPTS)) == to_multiset(
        [(7, 1, 2, 1, 1), (8, 1, 0, 0, 0)]
    )
    file_contents = repr(
        [
            pq.ParquetFile(path).read().to_pylist()
            for path in (tmp_path / "warehouse").rglob("part-*")
        ]
    )
    assert "Berg" in file_contents and not [
        pii for pii in ("Quentin", "00000007", "date(1955") if pii in file_contents
    ]
    fact_df = spark.sql(
        f"SELECT order_number, customer_key IS NULL FROM {prefix}star.fact_sales"
    )
    assert to_multiset(fact_df) == to_multiset(
        [("SO1", False), ("SO2", False), ("SO7", True)]
    )
    assert isinstance(open_layers(spark, warehouse.location), StoredStar)
