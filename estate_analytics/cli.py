"""List, run or query reports and jobs, import or stream data, or list obsolete outputs."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import os
import re
from collections.abc import Sequence
from contextlib import suppress
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from estate_analytics import catalog
from estate_analytics.entities import (
    DEMAND_STORE,
    DOCUMENT_STORE,
    ENTITIES,
    LANDED_FILES,
)
from estate_analytics.plans.single_file_loads import import_checked_csv
from estate_analytics.session import build_session
from estate_analytics.sinks.views import register_views
from estate_analytics.sinks.warehouse import Warehouse
from estate_analytics.sources.database import Database
from estate_analytics.sources.files import LandingFolder
from estate_analytics.sources.gateway import Gateway, PagedGateway, PageFetcher
from estate_analytics.sources.gateway_source import Collection
from estate_analytics.sources.single_files import SingleFile
from estate_analytics.sources.tables import (
    Location,
    Source,
    read_table,
    override_tables,
)
from estate_analytics.streaming.gateway import follow_collections

_GATEWAY_TABLES = [entity.name for entity in (*DEMAND_STORE, *DOCUMENT_STORE)]

LOCATION_HELP = """A LOCATION is one of:
  PATH          a folder that holds <table>.parquet
  output:PATH   the output folder of an earlier job
  landing:PATH  files under PATH/<channel>/<entity>/, served as landed_files
  single:PATH   one huge CSV file or JSON array, for the table that --table names
  whole:ADDRESS a gateway address without pages, for the table that --table names;
                ESTATE_GATEWAY_CREDENTIALS_FILE may name a file that holds user:password
  rest:ADDRESS  a gateway that is read to its end; {table} and {page} in it are filled in
  pages:PATH    a CSV list of gateway pages with the header file_id,entity,address;
                gateway credentials come from ESTATE_GATEWAY_USER and ESTATE_GATEWAY_PASSWORD
  jdbc:...      a database; credentials come from ESTATE_DB_USER and ESTATE_DB_PASSWORD
"""


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the subcommand."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _print_jobs()
        return
    if args.command == "run" and (usage_error := _get_usage_error(args)):
        parser.error(usage_error)

    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session()
    if args.command == "obsolete":
        for folder in Warehouse.at(spark, args.output).obsolete_folders():
            print(folder)
        return
    if args.command == "follow":
        urls = {name: args.address.replace("{table}", name) for name in args.tables}
        options = {"interval": args.interval, "credentials_file": args.credentials_file}
        ingested_df = follow_collections(spark, urls, args.output, **options)
        ingested_df.groupBy("entity").count().show()
        return

    overrides = {
        name: _resolve_location(spark, location, name) for name, location in args.table
    }
    source = override_tables(_resolve_location(spark, args.source), overrides)
    if args.command == "run":
        result_df = _run_job(spark, source, args.job, args.output, dict(args.option))
    elif args.command == "import":
        import_checked_csv(spark, dict(args.files), source, args.output)
        result_df = Warehouse.at(spark, args.output).table("import_report").read()
    else:
        result_df = _run_query(spark, source, args.output, args.statement)
    result_df.show(args.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--source", required=True, metavar="LOCATION", help="where the tables are"
    )
    common_parser.add_argument(
        "--table",
        action="append",
        default=[],
        type=_table,
        metavar="NAME=LOCATION",
        help="take one table from elsewhere",
    )
    common_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to print"
    )
    parser_kwargs = {
        "parents": [common_parser],
        "epilog": LOCATION_HELP,
        "formatter_class": argparse.RawDescriptionHelpFormatter,
    }

    parser = argparse.ArgumentParser(prog="estate_analytics", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the reports and jobs")
    run_parser = subparsers.add_parser(
        "run", help="run a report or job", **parser_kwargs
    )
    run_parser.add_argument("job")
    run_parser.add_argument(
        "--output", metavar="PATH", help="the folder to write tables to"
    )
    run_parser.add_argument(
        "--option",
        action="append",
        default=[],
        type=_option,
        metavar="NAME=VALUE",
        help="a parameter of the job, such as days=7 or today=2025-07-01",
    )
    sql_parser = subparsers.add_parser(
        "sql", help="query tables and reports by name", **parser_kwargs
    )
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--output", metavar="PATH", help="also query the tables that jobs wrote here"
    )
    import_parser = subparsers.add_parser(
        "import", help="check and load huge CSV files", **parser_kwargs
    )
    import_parser.add_argument("files", nargs="+", type=_table, metavar="NAME=PATH")
    import_parser.add_argument(
        "--output", required=True, metavar="PATH", help="where to write the tables"
    )
    follow_parser = subparsers.add_parser(
        "follow", help="append the new pages of gateway collections"
    )
    follow_parser.add_argument("address", help="{table} and {page} in it are filled in")
    follow_parser.add_argument(
        "tables", nargs="+", choices=_GATEWAY_TABLES, metavar="TABLE"
    )
    follow_parser.add_argument(
        "--output", required=True, metavar="PATH", help="where to keep the records"
    )
    follow_parser.add_argument(
        "--interval", help='keep running, and look this often, such as "1 minute"'
    )
    follow_parser.add_argument(
        "--credentials-file", metavar="PATH", help="holds user:password"
    )
    obsolete_parser = subparsers.add_parser(
        "obsolete", help="list the folders that no table needs any more"
    )
    obsolete_parser.add_argument("output", metavar="PATH")
    return parser


def _table(text: str) -> tuple[str, str]:
    name, _, location = text.partition("=")
    if name not in ENTITIES or not location:
        raise argparse.ArgumentTypeError(
            f"expected NAME=LOCATION for one of {', '.join(ENTITIES)}"
        )
    return name, location


def _option(text: str) -> tuple[str, object]:
    """Parse ``NAME=VALUE``, trying the value as JSON, then as an ISO date, then as a string."""
    name, _, value = text.partition("=")
    for convert in (json.loads, date.fromisoformat):
        with suppress(ValueError):
            return name, convert(value)
    return name, value


def _get_usage_error(args: argparse.Namespace) -> str | None:
    job = catalog.get_all_jobs().get(args.job)
    if job is None:
        return f"there is no job named {args.job}; see the list command"
    signature = inspect.getfullargspec(job)
    valid_options = signature.kwonlyargs
    if not signature.varkw and any(
        name not in valid_options for name, _ in args.option
    ):
        return f"the options of {args.job} are: {', '.join(valid_options) or 'none'}"
    return None


def _print_jobs() -> None:
    for module in catalog.MODULES:
        print(f"\n{module.__name__}")
        for name, job in catalog.get_module_jobs(module).items():
            print(f"  {name}: {job.__doc__.splitlines()[0]}")


def _resolve_location(
    spark: SparkSession, text: str, table: str = LANDED_FILES.name
) -> Location:
    scheme, _, path = text.partition(":")
    match scheme:
        case "output":
            return Warehouse.at(spark, path)
        case "landing":
            return LandingFolder(path)
        case "single":
            return SingleFile(path)
        case "whole":
            return Collection(
                path, False, os.environ.get("ESTATE_GATEWAY_CREDENTIALS_FILE")
            )
        case "rest":
            table_names = _GATEWAY_TABLES if table == LANDED_FILES.name else [table]
            urls = {name: path.replace("{table}", name) for name in table_names}
            return PagedGateway(
                urls, PageFetcher(**_read_credentials("ESTATE_GATEWAY"))
            )
        case "pages":
            pages_df = spark.read.csv(
                path, "file_id long, entity string, address string", header=True
            )
            return Gateway(pages_df, PageFetcher(**_read_credentials("ESTATE_GATEWAY")))
        case "jdbc":
            return Database(text, _read_credentials("ESTATE_DB"))
    return text


def _read_credentials(prefix: str) -> dict[str, str]:
    env_vars = {"user": f"{prefix}_USER", "password": f"{prefix}_PASSWORD"}
    return {
        key: os.environ[name] for key, name in env_vars.items() if name in os.environ
    }


def _run_job(
    spark: SparkSession,
    source: Source,
    name: str,
    output: str | None,
    options: dict[str, object],
) -> DataFrame:
    job = catalog.get_all_jobs()[name]
    if "output" in inspect.signature(job).parameters:
        return job(spark, source, output, **options)
    report_df = job(spark, source, **options)
    return Warehouse.at(spark, output).replace(name, report_df) if output else report_df


def _run_query(
    spark: SparkSession, source: Source, output: str | None, statement: str
) -> DataFrame:
    """Run SQL, registering only the views it mentions so other stores need not be reachable."""
    identifiers = set(re.findall(r"\w+", statement.lower()))
    readers = catalog.get_all_reports()
    for entity in ENTITIES.values():
        readers[entity.name] = readers[entity.view_name] = partial(
            read_table, entity=entity
        )
    if output:
        warehouse = Warehouse.at(spark, output)
        output_tables = identifiers.intersection(warehouse.table_names())
        register_views(
            {name: catalog.read_output(warehouse, name) for name in output_tables}
        )
        identifiers -= output_tables
    register_views(
        {name: readers[name](spark, source) for name in identifiers & readers.keys()}
    )
    return spark.sql(statement)
