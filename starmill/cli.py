"""Command-line interface to load, merge, stream, check and query a warehouse."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill import schemas
from starmill.incremental.nightly import nightly_update
from starmill.incremental.withdrawal import roll_back_deliveries
from starmill.loads.bronze import (
    DEFAULT_TOLERANCE,
    Tolerance,
    attach_feeds,
    load_bronze,
)
from starmill.loads.consolidation import Source, consolidate
from starmill.loads.erasure import erase_inactive_customers
from starmill.loads.gold import load_gold
from starmill.loads.refresh import refresh_warehouse
from starmill.loads.silver import load_silver
from starmill.loads.steps import InputRejectedError, read_load_log
from starmill.loads.upkeep import compact_table, initialize_warehouse
from starmill.plans.layers import open_layers
from starmill.plans.silver import CleaningRules
from starmill.plans.views import VIEW_SCHEMA, publish_gold_views, query_stored_star
from starmill.quality.published import audit_published_gold
from starmill.quality.suite import GOLD_CHECKS, SILVER_CHECKS, SUMMARY_TABLE, run_checks
from starmill.queries import named_queries
from starmill.session import build_session
from starmill.sources.feeds import find_deliveries
from starmill.sources.warehouse import TableNotFoundError, Warehouse
from starmill.streaming import jobs
from starmill.streaming.inbox import LandingZone

STREAMS = {
    "sales-files": jobs.stream_sales_files,
    "dedup-sales": jobs.stream_dedup_sales,
    "latest-customers": jobs.stream_latest_customers,
    "fact-sales": jobs.stream_fact_sales,
    "daily-sales": jobs.stream_daily_sales,
    "quality-monitor": jobs.stream_quality_monitor,
}

_KEY_VALUE_OPTIONS = {
    "type": lambda text: text.partition("=")[::2],
    "action": "append",
    "default": [],
}
_ARGUMENTS = {
    "warehouse": {
        "help": "the warehouse's location, on any file system that Spark can reach"
    },
    "source": {"help": "the folder of CSV exports"},
    "feeds": {"help": "a folder of Parquet feeds"},
    "folder": {"help": "a warehouse or a folder of Parquet feeds"},
    "inbox": {"help": "the folder in which files land"},
    "stream": {"choices": STREAMS},
    "name": {
        "choices": named_queries(),
        "metavar": "name",
        "help": "one of the names that `queries` lists",
    },
    "table": {"help": "such as silver.crm_cust_info or quality.fact_orphans"},
    "statement": {
        "help": "SQL that names gold views, or star, silver or bronze tables"
    },
    "day": {"type": date.fromisoformat, "help": "such as 2025-02-19"},
    "--as-of": {
        "type": date.fromisoformat,
        "default": date.today(),
        "help": "the day that counts as today",
    },
    "--bad-lines": {
        "type": int,
        "default": DEFAULT_TOLERANCE.bad_lines_per_file,
        "help": "bad lines allowed per file",
    },
    "--price-rule": {
        "choices": ["literal", "derive"],
        "default": "literal",
        "help": "how bad prices are repaired",
    },
    "--country": {
        **_KEY_VALUE_OPTIONS,
        "metavar": "SPELLING=NAME",
        "help": "a further spelling of a country",
    },
    "--strict-dates": {
        "action": "store_true",
        "help": "fail on a sales date such as 20240230",
    },
    "--feeds": {
        **_KEY_VALUE_OPTIONS,
        "metavar": "NAME=FOLDER",
        "help": "a source of Parquet feeds",
    },
    "--export": {
        **_KEY_VALUE_OPTIONS,
        "metavar": "NAME=FOLDER",
        "help": "a source of CSV exports",
    },
    "--categories-from": {"help": "the source whose category list all sources use"},
    "--stored": {
        "action": "store_true",
        "help": "ask the stored star, whose tables have no schema in their names",
    },
    "--night": {
        "type": date.fromisoformat,
        "help": "the night whose deliveries are taken back",
    },
    "--store-star": {
        "action": "store_true",
        "help": "store the star as tables as well",
    },
    "--resume": {
        "action": "store_true",
        "help": "finish the last run instead of starting over",
    },
    "--prefix": {"default": "", "help": "put before the names of the catalog schemas"},
    "--poll-every": {
        "help": "keep running and look for files this often, such as '5 minutes'"
    },
    "--files-per-batch": {
        "type": int,
        "default": LandingZone.files_per_batch,
        "help": "the most files taken at once",
    },
    "--state-partitions": {
        "type": int,
        "help": "how many ways a new stream splits its state",
    },
    "--recreate": {
        "action": "store_true",
        "help": "empty the raw and clean tables and drop the stored star",
    },
    "--cutoff": {
        "type": date.fromisoformat,
        "help": "models learn from the lines before this day",
    },
    "--first-day": {
        "type": date.fromisoformat,
        "help": "the start of a report's period",
    },
    "--last-day": {"type": date.fromisoformat, "help": "the end of a report's period"},
    "--target": {"help": "the warehouse in which a sample is stored"},
    "--output": {
        "help": "write the result to this new Parquet folder instead of printing its first rows"
    },
}
_QUERY_OPTIONS = ("as_of", "cutoff", "first_day", "last_day", "night", "target")
_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return exit code 1 if the input is rejected or a check fails."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starmill").setLevel(logging.INFO)
    try:
        return options.run(options) or 0
    except (InputRejectedError, TableNotFoundError) as error:
        print(f"refused: {error}", file=sys.stderr)
        return 1


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], int | None], *arguments: str
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])

    load_args = ("--as-of", "--price-rule", "--country", "--strict-dates", "--resume")
    add_command("init", _init, "warehouse", "--recreate")
    add_command(
        "refresh",
        _refresh,
        "warehouse",
        "source",
        *load_args,
        "--bad-lines",
        "--store-star",
        "--prefix",
    )
    add_command(
        "load-bronze", _load_bronze, "warehouse", "source", "--bad-lines", "--resume"
    )
    add_command("attach", _attach, "warehouse", "feeds")
    add_command("load-silver", _load_silver, "warehouse", *load_args)
    add_command("load-gold", _load_gold, "warehouse", "--resume")
    source_args = ("--feeds", "--export", "--categories-from")
    add_command(
        "consolidate", _consolidate, "warehouse", *source_args, "--as-of", "--bad-lines"
    )
    add_command("check", _check, "warehouse", "--as-of")
    add_command("audit", _audit, "warehouse", "--prefix")
    add_command("merge", _merge, "warehouse", "feeds", "--store-star")
    add_command("withdraw", _roll_back, "warehouse", "day", "--output")
    add_command("erase", _erase, "warehouse", "day")
    stream_args = ("--poll-every", "--files-per-batch", "--state-partitions")
    add_command("stream", _stream, "warehouse", "stream", "inbox", *stream_args)
    add_command(
        "sql", _sql, "warehouse", "statement", "--stored", "--prefix", "--output"
    )
    add_command("show", _show_table, "warehouse", "table", "--output")
    add_command("log", _show_load_log, "warehouse", "--output")
    add_command("tables", _tables, "warehouse")
    add_command("compact", _compact, "warehouse", "table")
    add_command("unused", _list_unused_folders, "warehouse")
    add_command("queries", _list_queries)
    add_command(
        "query",
        _run_query,
        "folder",
        "name",
        *(f"--{name.replace('_', '-')}" for name in _QUERY_OPTIONS),
        "--output",
    )
    return parser


def _init(options: argparse.Namespace) -> None:
    """Create any missing bronze and silver tables."""
    initialize_warehouse(_open(options), options.recreate)


def _refresh(options: argparse.Namespace) -> None:
    """Refresh all layers from CSV exports and run the quality checks."""
    warehouse = _open(options)
    refresh_warehouse(
        warehouse,
        options.source,
        options.as_of,
        Tolerance(options.bad_lines),
        rules=_build_cleaning_rules(options),
        store_star=options.store_star,
        resume=options.resume,
        catalog_prefix=options.prefix,
    )
    _write_or_show(warehouse.read(SUMMARY_TABLE))


def _load_bronze(options: argparse.Namespace) -> None:
    """Overwrite the bronze tables from CSV exports."""
    load_bronze(
        _open(options),
        options.source,
        Tolerance(options.bad_lines),
        resume=options.resume,
    )


def _attach(options: argparse.Namespace) -> None:
    """Register Parquet feeds as the bronze tables without copying them."""
    attach_feeds(_open(options), options.feeds)


def _load_silver(options: argparse.Namespace) -> None:
    """Rebuild the silver tables from the bronze tables."""
    load_silver(
        _open(options),
        options.as_of,
        rules=_build_cleaning_rules(options),
        resume=options.resume,
    )


def _load_gold(options: argparse.Namespace) -> None:
    """Rebuild the stored star schema from the silver tables."""
    load_gold(_open(options), resume=options.resume)


def _consolidate(options: argparse.Namespace) -> None:
    """Rebuild the stored star schema from multiple named sources."""
    paths = {"parquet": options.feeds, "csv": options.export}
    sources = {
        name: Source(path, fmt, options.categories_from)
        for fmt in paths
        for name, path in paths[fmt]
    }
    if not sources:
        raise InputRejectedError("name at least one source with --feeds or --export")
    consolidate(_open(options), sources, options.as_of, Tolerance(options.bad_lines))


def _check(options: argparse.Namespace) -> int:
    """Run all quality checks and store their results."""
    warehouse = _open(options)
    layers = open_layers(warehouse.spark, warehouse.location, options.as_of)
    return _report_checks(
        run_checks(warehouse, layers, [*SILVER_CHECKS, *GOLD_CHECKS]), "status = 'fail'"
    )


def _audit(options: argparse.Namespace) -> int:
    """Validate the gold views and tables by their published names, and check the tables for staleness."""
    warehouse = _open(options)
    if not warehouse.spark.catalog.databaseExists(options.prefix + VIEW_SCHEMA):
        publish_gold_views(warehouse, options.prefix)
    return _report_checks(
        audit_published_gold(warehouse, options.prefix), "status = 'fail' OR stale"
    )


def _merge(options: argparse.Namespace) -> None:
    """Merge incremental deliveries from a feed folder and update downstream tables."""
    warehouse = _open(options)
    deliveries = find_deliveries(warehouse.spark, options.feeds)
    if not deliveries:
        raise InputRejectedError(
            f"{options.feeds} holds none of {', '.join(schemas.DELIVERY_TABLES.values())}"
        )
    nightly_update(warehouse, deliveries, options.store_star)


def _roll_back(options: argparse.Namespace) -> None:
    """Roll back one day's deliveries from the silver tables and list the changed records."""
    _write_or_show(roll_back_deliveries(_open(options), options.day), options.output)


def _erase(options: argparse.Namespace) -> None:
    """Erase customers last active before a given date, and list the old folders that must still be deleted."""
    for folder in erase_inactive_customers(_open(options), options.day):
        print(folder)


def _stream(options: argparse.Namespace) -> None:
    """Run a streaming job on new files in a landing zone."""
    landing_zone = LandingZone(
        options.inbox,
        options.files_per_batch,
        options.poll_every,
        options.state_partitions,
    )
    STREAMS[options.stream](_open(options), landing_zone).awaitTermination()


def _sql(options: argparse.Namespace) -> None:
    """Run an SQL statement on the published views and tables, or on the stored star schema only."""
    warehouse = _open(options)
    if options.stored:
        result = query_stored_star(
            warehouse.spark, warehouse.location, options.statement
        )
    else:
        publish_gold_views(warehouse, options.prefix)
        result = warehouse.spark.sql(options.statement)
    _write_or_show(result, options.output)


def _show_table(options: argparse.Namespace) -> None:
    """Show a stored table."""
    _write_or_show(_open(options).read(options.table), options.output)


def _show_load_log(options: argparse.Namespace) -> None:
    """Show the load log, newest first."""
    _write_or_show(
        read_load_log(_open(options)).orderBy(F.desc("finished_at")), options.output
    )


def _tables(options: argparse.Namespace) -> None:
    """List the stored tables and their data folder counts."""
    for name, version in sorted(_open(options).tables.items()):
        print(f"{name:40} {len(version.folders)}")


def _compact(options: argparse.Namespace) -> None:
    """Compact the small files that streams and merges have added to a table."""
    compact_table(_open(options), options.table)


def _list_unused_folders(options: argparse.Namespace) -> None:
    """List the folders no longer referenced by any table."""
    for folder in _open(options).unused_folders():
        print(folder)


def _list_queries(_: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in named_queries().items():
        print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")


def _run_query(options: argparse.Namespace) -> None:
    """Run a named query, passing only the options it accepts."""
    query = named_queries()[options.name]
    accepted_options = [
        name for name in _QUERY_OPTIONS if name in inspect.signature(query).parameters
    ]
    kwargs = {
        name: value for name in accepted_options if (value := getattr(options, name))
    }
    _write_or_show(query(build_session(), options.folder, **kwargs), options.output)


def _open(options: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), options.warehouse)


def _build_cleaning_rules(options: argparse.Namespace) -> CleaningRules:
    return CleaningRules(
        options.price_rule, dict(options.country), options.strict_dates
    )


def _report_checks(summary: DataFrame, failure_condition: str) -> int:
    _write_or_show(summary)
    return 0 if summary.filter(failure_condition).isEmpty() else 1


def _write_or_show(result: DataFrame, output_path: str | None = None) -> None:
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)
