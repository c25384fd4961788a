"""The command line: `python -m tillhouse --help`."""

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.catalog import all_queries
from tillhouse.plans.cross_store import run_sql
from tillhouse.plans.gold import KPIS
from tillhouse.plans.refresh import LAYERS, refresh
from tillhouse.plans.run import Run
from tillhouse.session import build_session
from tillhouse.sources.landing import LandingFolder
from tillhouse.storage.jdbc import JdbcStore
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.landing import load_arrivals
from tillhouse.streaming.sinks import Sink

_MAX_DISPLAY_ROWS = 50


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a table could not be built, so that a scheduler can retry."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    return options.command(options) or 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="Turn delivered files into audited tables."
    )
    commands = parser.add_subparsers(required=True)
    parsers = {}
    for command in (_refresh, _watch, _sql, _publish, _query, _list):
        parsers[command] = commands.add_parser(
            command.__name__.lstrip("_"), help=command.__doc__
        )
        parsers[command].set_defaults(command=command)

    def argument(users: Sequence, name: str, **details) -> None:
        for command in users:
            parsers[command].add_argument(name, **details)

    argument(
        [_refresh, _watch], "landing", help="the folder with one subfolder per delivery"
    )
    argument(
        [_refresh, _watch, _sql, _publish],
        "warehouse",
        help="the warehouse's root folder",
    )
    argument(
        [_refresh, _watch],
        "--flat",
        action="store_true",
        help="the files lie directly in the landing folder",
    )
    argument(
        [_refresh, _watch],
        "--skip-uploads",
        action="store_true",
        help="pass over names that start with _ or .",
    )
    argument(
        [_refresh],
        "--through",
        choices=LAYERS,
        default="gold",
        help="the last layer to build",
    )
    argument(
        [_refresh],
        "--resume",
        action="store_true",
        help="keep what the previous run finished",
    )
    argument(
        [_refresh],
        "--documents",
        action="store_true",
        help="give CSV and workbook records a raw_data too",
    )
    argument(
        [_refresh, _sql],
        "--second-store",
        help="semi-structured tables lie in this folder, or in 'database'",
    )
    argument(
        [_watch],
        "--interval",
        help="keep running, with a batch this often, such as '5 minutes'",
    )
    argument([_sql], "statement", help="SQL on tables named layer.name")
    argument(
        [_query],
        "name",
        choices=all_queries(),
        metavar="name",
        help="one of those that 'list' shows",
    )
    argument([_query], "data_dir", help="the folder of raw tables")
    argument(
        [_sql, _query],
        "--output",
        help="write the result as Parquet to this new folder",
    )
    return parser


def _refresh(options: argparse.Namespace) -> int:
    """Rebuild the bronze, silver and gold tables from all landing files."""
    run = _create_run(options)
    report = refresh(
        run,
        _get_landing_folder(options),
        options.through,
        options.resume,
        options.documents,
    )
    this_run = report.audit.filter(report.audit["run_id"] == run.run_id)
    this_run.select("layer", "table_name", "rows_in", "rows_out", "bad_rows").show(
        len(run.outcomes), truncate=False
    )
    report.previews.show(truncate=False)
    return int(bool(run.problems))


def _watch(options: argparse.Namespace) -> None:
    """Append the landing files that are new to the bronze tables."""
    sink = Sink(Warehouse(build_session(), options.warehouse), options.interval)
    load_arrivals(sink, _get_landing_folder(options)).awaitTermination()


def _sql(options: argparse.Namespace) -> None:
    """Query the tables of a warehouse and of its second store."""
    _write_or_show(run_sql(_create_run(options), options.statement), options.output)


def _publish(options: argparse.Namespace) -> None:
    """Copy the KPI tables to the database that spark.tillhouse.jdbc.url names."""
    warehouse = Warehouse(build_session(), options.warehouse)
    database = JdbcStore.from_settings(warehouse.spark)
    for kpi in KPIS:
        database.replace(kpi.table, warehouse.read(kpi.table))


def _query(options: argparse.Namespace) -> None:
    """Run a ready-made query on a data folder."""
    _write_or_show(
        all_queries()[options.name](build_session(), options.data_dir), options.output
    )


def _list(options: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, query in all_queries().items():
        print(f"{name:30}{query.__doc__}")


def _create_run(options: argparse.Namespace) -> Run:
    spark = build_session()
    if options.second_store == "database":
        second_store = JdbcStore.from_settings(spark)
    else:
        second_store = options.second_store and Warehouse(
            spark, options.second_store, "second"
        )
    return Run(Warehouse(spark, options.warehouse), second_store)


def _get_landing_folder(options: argparse.Namespace) -> LandingFolder:
    return LandingFolder(
        options.landing,
        depth=0 if options.flat else 1,
        skip_uploads=options.skip_uploads,
    )


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=60)


if __name__ == "__main__":
    sys.exit(main())
