"""End-to-end CLI tests, from loading exports to querying results."""

import pytest

from starmill.cli import main
from starmill.periods import AS_OF
from starmill.queries import named_queries
from starmill.schemas import SALES
from starmill.sources.export import restore_export
from starmill.streaming.jobs import FILE_LINES
from tests.support import assert_matches_statement, get_data_folder

AS_OF_ARGS = ("--as-of", AS_OF.isoformat())


@pytest.fixture
def result_of(spark, tmp_path_factory):
    def run_cli(*args: str):
        output = str(tmp_path_factory.mktemp("result") / "rows")
        assert main([*args, "--output", output]) == 0
        return spark.read.parquet(output)

    return run_cli


def test_exports_are_refreshed_streamed_and_queried(
    spark, tmp_path, prefix, result_of, capsys
):
    feeds = get_data_folder("sf0.001")
    location = str(tmp_path)
    source = restore_export(spark, feeds)
    assert (
        main(
            [
                "refresh",
                location,
                source,
                *AS_OF_ARGS,
                "--store-star",
                "--prefix",
                prefix,
            ]
        )
        == 0
    )
    assert "fact_orphans" in capsys.readouterr().out
    assert_matches_statement(
        result_of("query", location, "sales_flat_table"),
        "warehouse_full_refresh",
        feeds,
    )

    fact_count = result_of(
        "sql",
        location,
        f"SELECT count(*) AS n FROM {prefix}gold.fact_sales",
        "--prefix",
        prefix,
    )
    assert (
        fact_count.first().n
        == result_of("log", location)
        .filter("table_name = 'fact_sales'")
        .first()
        .rows_loaded
    )

    assert main(["stream", location, "sales-files", f"{source}/feed={SALES}"]) == 0
    assert_matches_statement(
        result_of("show", location, FILE_LINES), "stream_sales_files", feeds
    )


def test_new_warehouse_lists_empty_tables(spark, tmp_path, capsys):
    for command in (
        ["init", str(tmp_path)],
        ["compact", str(tmp_path), f"silver.{SALES}"],
        ["tables", str(tmp_path)],
    ):
        assert main(command) == 0
    row_counts = dict(line.split() for line in capsys.readouterr().out.splitlines())
    assert row_counts[f"bronze.{SALES}"] == row_counts[f"silver.{SALES}"] == "0"


def test_query_receives_supported_options(result_of):
    period_args = (
        "--first-day",
        "2024-02-01",
        "--last-day",
        "2024-02-29",
        "--cutoff",
        "2024-01-01",
    )
    assert (
        result_of(
            "query", get_data_folder("sf0.001"), "open_order_backlog", *period_args
        ).count()
        == 29
    )


def test_invalid_input_is_reported_without_traceback(spark, tmp_path, capsys):
    assert (
        main(["load-bronze", str(tmp_path / "warehouse"), str(tmp_path / "nowhere")])
        == 1
    )
    assert "holds no file of crm_cust_info" in capsys.readouterr().err
    assert main(["show", str(tmp_path / "warehouse"), "gold.fact_sales"]) == 1
    assert "has no table gold.fact_sales" in capsys.readouterr().err


def test_all_named_queries_are_listed(capsys):
    assert main(["queries"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        named_queries()
    )
