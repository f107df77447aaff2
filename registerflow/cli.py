"""Harvest, load, search and analyse registers of published decisions."""

import inspect
import logging
from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, to_json

from registerflow import sql_functions
from registerflow.jobs.fetch import refresh_live
from registerflow.jobs.load import load_folder
from registerflow.jobs.maintain import list_own_removable_files
from registerflow.jobs.publish import (
    DASHBOARD_FILE,
    JSON_OPTIONS,
    format_search_responses,
    publish_dashboard,
)
from registerflow.jobs.refresh import WeeklyRefresh
from registerflow.operators.pdf_tables import grid_table_rows, ruled_table_rows
from registerflow.operators.retention import RETENTION_HOURS
from registerflow.operators.search import build_responses
from registerflow.operators.statistics import count_decisions, get_freshness
from registerflow.plans.catalog import discover_queries
from registerflow.session import build_session
from registerflow.sources.registers import publisher_registers, read_served_listings
from registerflow.sources.warehouse import Warehouse
from registerflow.sources.web import Fetcher
from registerflow.streaming.folders import load_landed_files

EXTRACTORS = {"ruled": ruled_table_rows, "grid": grid_table_rows}


def main(argv: list[str] | None = None) -> int:
    """Run one command and return its exit code."""
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("registerflow").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    return options.command(options) or 0


def list_queries(_: Namespace) -> None:
    """List the named queries."""
    for name, query in discover_queries().items():
        print(f"{name:30} {inspect.getdoc(query)}")


def run_query(options: Namespace) -> None:
    """Run a named query on a folder of input tables."""
    query = discover_queries()[options.query]
    if options.warehouse and "warehouse_dir" not in inspect.signature(query).parameters:
        raise SystemExit(
            f"{options.query} reads only input tables, and has no use for --warehouse."
        )
    result_df = query(
        build_session(),
        options.data,
        **({"warehouse_dir": options.warehouse} if options.warehouse else {}),
    )
    _write_or_show(result_df, options.output)


def refresh(options: Namespace) -> int:
    """Fetch and load new lists from publishers whose weekly refresh is still due. Exit with 1 if any of them fails."""
    spark = build_session()
    job = WeeklyRefresh(Warehouse(spark, options.warehouse), EXTRACTORS[options.tables])
    runs_df = refresh_live(
        job,
        spark.createDataFrame([(url,) for url in options.urls], "url STRING"),
        Fetcher(),
    )
    runs_df.show(truncate=False)
    failed_urls_df = runs_df.select("url").subtract(
        runs_df.filter("outcome != 'error'").select("url")
    )
    return 0 if failed_urls_df.isEmpty() else 1


def load(options: Namespace) -> None:
    """Rebuild the register from a folder of PDFs."""
    register_df = load_folder(
        Warehouse(build_session(), options.warehouse),
        options.folder,
        EXTRACTORS[options.tables],
    )
    count_decisions(register_df).orderBy("records", ascending=False).show(truncate=60)


def watch(options: Namespace) -> None:
    """Incrementally load PDFs that have landed in the root folder's subfolders since the last run."""
    warehouse = Warehouse(build_session(), options.warehouse)
    files_df = load_landed_files(warehouse, options.root, EXTRACTORS[options.tables])
    files_df.groupBy("status").agg(
        count("*").alias("files"), F.sum("records").alias("records")
    ).show()


def run_sql(options: Namespace) -> None:
    """Run a SQL query against the `register` view, with the library's SQL functions available."""
    spark = build_session()
    sql_functions.install_functions(
        spark, _read_register(Warehouse(spark, options.warehouse), options.publisher)
    )
    _write_or_show(spark.sql(options.statement), options.output)


def expire(options: Namespace) -> None:
    """List data files not referenced by any retained version in the warehouse's `removable_files` table."""
    files_df = list_own_removable_files(
        Warehouse(build_session(), options.warehouse), options.hours
    )
    files_df.groupBy("reason").agg(
        count("*").alias("files"), F.sum("size_bytes").alias("size_bytes")
    ).show()


def dashboard(options: Namespace) -> None:
    """Write the dashboard's JSON document."""
    warehouse = Warehouse(build_session(), options.warehouse)
    register_df = _read_register(warehouse, options.publisher)
    publish_dashboard(warehouse, register_df)
    print(
        warehouse.path(DASHBOARD_FILE),
        get_freshness(register_df).first().last_update_time,
    )


def search(options: Namespace) -> None:
    """Look up application numbers, and print one JSON response for each."""
    spark = build_session()
    requests_df = spark.createDataFrame(
        list(enumerate(options.numbers, 1)), "request_id BIGINT, app_number STRING"
    )
    responses_df = build_responses(
        requests_df,
        _read_register(Warehouse(spark, options.warehouse), options.publisher),
    )
    for (line,) in (
        format_search_responses(responses_df)
        .orderBy("request_id")
        .select(to_json(struct("*"), JSON_OPTIONS))
        .collect()
    ):
        print(line)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=60)


def _read_register(warehouse: Warehouse, publisher_url: str | None) -> DataFrame:
    if publisher_url and (registers := publisher_registers(warehouse)).exists():
        return registers.read().filter(col("url") == publisher_url)
    if (
        not publisher_url
        and (listings_df := read_served_listings(warehouse)) is not None
    ):
        return listings_df
    raise SystemExit(f"There is no such register in {warehouse.root}.")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="registerflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    commands = {}
    for name, command in [
        ("list", list_queries),
        ("run", run_query),
        ("refresh", refresh),
        ("load", load),
        ("watch", watch),
        ("dashboard", dashboard),
        ("search", search),
        ("sql", run_sql),
        ("expire", expire),
    ]:
        commands[name] = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        commands[name].set_defaults(command=command)

    commands["run"].add_argument("query", choices=discover_queries(), metavar="QUERY")
    commands["run"].add_argument(
        "--data", required=True, help="the folder of input tables"
    )
    commands["run"].add_argument(
        "--warehouse",
        help="where jobs keep their tables (default: a new scratch folder)",
    )
    commands["refresh"].add_argument(
        "urls", nargs="+", metavar="URL", help="a publisher's listing page"
    )
    commands["load"].add_argument("folder", help="the folder of PDFs")
    commands["search"].add_argument("numbers", nargs="+", metavar="NUMBER")
    commands["watch"].add_argument(
        "root", help="the folder that holds the download folders"
    )
    commands["sql"].add_argument(
        "statement", help="a query, such as 'SELECT * FROM lookup(20481357)'"
    )
    commands["expire"].add_argument(
        "--hours", type=int, default=RETENTION_HOURS, help="how long versions are kept"
    )
    for name in ("run", "sql"):
        commands[name].add_argument(
            "--output",
            help="a new folder for the result as Parquet (default: show 20 rows)",
        )
    for name in ("refresh", "load", "watch", "dashboard", "search", "sql", "expire"):
        commands[name].add_argument(
            "--warehouse", required=True, help="the folder that holds the register"
        )
    for name in ("refresh", "load", "watch"):
        commands[name].add_argument(
            "--tables", choices=EXTRACTORS, default="ruled", help="how tables are drawn"
        )
    for name in ("dashboard", "search", "sql"):
        commands[name].add_argument(
            "--publisher",
            metavar="URL",
            help="use only what refresh has loaded from URL",
        )
    return parser
