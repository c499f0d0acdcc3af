"""Command-line interface: ``python -m citygrain <command>``."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from citygrain import build, ingest
from citygrain.errors import DuplicateKeyError, SourceError
from citygrain.jobs import (
    blocks,
    districts,
    feeds,
    geography,
    gold,
    market,
    quality,
    silver,
)
from citygrain.operators.profiling import count_table_rows
from citygrain.plans.silver import DELIVERED_SALES
from citygrain.refresh import refresh
from citygrain.requests import REQUESTS, RequestHandler
from citygrain.serving import ServingTables, compare_releases
from citygrain.session import get_session, configure_shuffle_partitions
from citygrain.settings import PARIS, City
from citygrain.sources.catalog import ORPHAN_RETENTION_S
from citygrain.sources.landing import LandingLog
from citygrain.sources.manifests import GRACE_PERIOD_S
from citygrain.sources.raw import BATCH_TABLES, RawTables
from citygrain.sources.responses import stream_responses
from citygrain.sources.warehouse import DOCUMENTS, GOLD, SERVING, SILVER, Warehouse
from citygrain.streaming import history

STAGES = (SILVER, GOLD, DOCUMENTS, SERVING)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: function
        for module in (
            silver,
            gold,
            market,
            districts,
            blocks,
            geography,
            quality,
            feeds,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, then print or save its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "jobs":
        for name, job in discover_jobs().items():
            print(f"{name:32} {inspect.getdoc(job).splitlines()[0]}")
        return
    if args.command == "run":
        try:
            inspect.signature(discover_jobs()[args.job]).bind(
                spark, args.data, **_job_options(args)
            )
        except TypeError as error:
            parser.error(f"{args.job}: {error}")
    spark = spark or get_session()
    directories = (
        getattr(args, name) for name in ("data", "output", "downloads") if name in args
    )
    configure_shuffle_partitions(spark, next(directories))
    try:
        result_df = args.action(spark, args)
    except (SourceError, DuplicateKeyError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.rows, truncate=60 if len(result_df.columns) > 1 else False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "citygrain", description="Housing and urban analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs that 'run' accepts")

    def add_command(
        name: str, action: Callable[..., DataFrame]
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(name, help=action.__doc__)
        command_parser.add_argument(
            "--rows", type=int, default=30, help="rows of the result to print"
        )
        command_parser.add_argument(
            "--save", help="write the whole result to this new folder instead"
        )
        command_parser.set_defaults(action=action)
        return command_parser

    ingest_parser = add_command("ingest", _ingest)
    ingest_parser.add_argument(
        "--downloads", required=True, help="folder with a subfolder per source"
    )
    ingest_parser.add_argument("--data", required=True, help="folder of raw tables")
    ingest_parser.add_argument(
        "--tables", nargs="+", choices=BATCH_TABLES, default=BATCH_TABLES
    )

    refresh_parser = add_command("refresh", _refresh)
    refresh_parser.add_argument(
        "--downloads", help="folder with a subfolder per refreshed source"
    )
    refresh_parser.add_argument("--data", required=True, help="folder of raw tables")
    refresh_parser.add_argument("--output", required=True, help="warehouse root")
    refresh_parser.add_argument(
        "--city", nargs=3, metavar=("NAME", "DEPARTMENT", "DISTRICT_PREFIX")
    )

    load_file_parser = add_command("load-file", _load_file)
    load_file_parser.add_argument(
        "source", choices=[*ingest.LAYOUTS, *ingest.MAP_LAYERS]
    )
    load_file_parser.add_argument(
        "file", help="one CSV file or FeatureCollection, of any size"
    )
    load_file_parser.add_argument("--output", required=True, help="warehouse root")

    audit_parser = add_command("audit", _audit)
    audit_parser.add_argument(
        "--downloads", required=True, help="folder with a subfolder per register"
    )

    for load_parser in (ingest_parser, refresh_parser):
        load_parser.add_argument(
            "--tolerance",
            type=float,
            metavar="SHARE",
            help="refuse a register damaged beyond this",
        )

    for source_parser in (
        ingest_parser,
        refresh_parser,
        load_file_parser,
        audit_parser,
    ):
        source_parser.add_argument(
            "--columns", help="Parquet table of the publishers' headers"
        )

    releases_parser = add_command("releases", _releases)
    releases_parser.add_argument("--output", required=True, help="warehouse root")
    releases_parser.add_argument(
        "--restore", type=int, metavar="N", help="make this release current"
    )
    releases_parser.add_argument(
        "--keep", type=int, metavar="N", help="withdraw all but the newest N"
    )
    releases_parser.add_argument(
        "--compare", type=int, nargs=2, metavar=("BEFORE", "AFTER")
    )

    retired_parser = add_command("retired", _retired)
    retired_parser.add_argument("--data", required=True, help="folder of raw tables")
    retired_parser.add_argument("--output", required=True, help="warehouse root")
    retired_parser.add_argument(
        "--grace", type=float, default=GRACE_PERIOD_S, help="seconds left to readers"
    )
    retired_parser.add_argument(
        "--idle",
        type=float,
        default=ORPHAN_RETENTION_S,
        help="seconds left to unfinished writers",
    )

    build_parser = add_command("build", _build)
    build_parser.add_argument("--data", required=True, help="folder of raw tables")
    build_parser.add_argument("--output", required=True, help="warehouse root")
    build_parser.add_argument("--stages", nargs="+", choices=STAGES, default=STAGES)
    build_parser.add_argument(
        "--city", nargs=3, metavar=("NAME", "DEPARTMENT", "DISTRICT_PREFIX")
    )
    build_parser.add_argument(
        "--sales",
        choices=("sales", DELIVERED_SALES),
        default="sales",
        help="silver sales to use",
    )
    build_parser.add_argument(
        "--jdbc-url", help="also copy the serving tables to this database"
    )

    run_parser = add_command("run", _run)
    run_parser.add_argument("job", choices=discover_jobs(), metavar="job")
    run_parser.add_argument("--data", required=True, help="folder of raw tables")
    run_parser.add_argument(
        "--output", help="warehouse root, for a job that stores something"
    )

    sql_parser = add_command("sql", _sql)
    sql_parser.add_argument("statement")
    sql_parser.add_argument("--output", required=True, help="warehouse root")

    request_parser = add_command("request", _request)
    request_parser.add_argument("name", choices=REQUESTS)
    request_parser.add_argument("--output", required=True, help="warehouse root")

    for query_parser in (sql_parser, request_parser):
        query_parser.add_argument(
            "--release", type=int, help="a kept release, if not the current"
        )

    for parameterized_parser in (run_parser, sql_parser, request_parser):
        parameterized_parser.add_argument(
            "--set",
            type=_named_value,
            action="append",
            default=[],
            metavar="NAME=VALUE",
        )

    collect_parser = add_command("collect", _collect)
    source_group = collect_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--landing", help="folder whose deliveries are logged")
    source_group.add_argument(
        "--responses", help="folder with a subfolder per feed, listed each time"
    )
    collect_parser.add_argument("--output", required=True, help="warehouse root")
    collect_parser.add_argument(
        "--follow", action="store_true", help="keep running until interrupted"
    )

    add_command("compact", _compact).add_argument(
        "--output", required=True, help="warehouse root"
    )
    add_command("exports", _exports).add_argument(
        "--output", required=True, help="warehouse root"
    )
    return parser


def _named_value(text: str) -> tuple[str, Any]:
    """Parse ``NAME=VALUE``, decoding the value as JSON and falling back to a string.

    For example, ``district=11`` gives a number and ``pair=[6,19]`` a list.
    """
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """load source files into new or existing raw tables"""
    raw = RawTables(spark, args.data)
    return ingest.ingest(
        args.downloads, raw, args.tables, _load_layouts(spark, args), args.tolerance
    )


def _audit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """report the data that ingestion would drop from each downloaded register file"""
    findings_df = ingest.audit_downloads(
        spark, args.downloads, _load_layouts(spark, args)
    )
    return findings_df.orderBy("table_name", "path", "finding", "header")


def _load_layouts(
    spark: SparkSession, args: argparse.Namespace
) -> dict[str, ingest.Layout]:
    return (
        ingest.layouts_from(spark.read.parquet(args.columns))
        if args.columns
        else ingest.LAYOUTS
    )


def _load_file(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """load one large file, numbering its records in file order"""
    layout = _load_layouts(spark, args).get(args.source)
    return ingest.load_file(
        Warehouse(spark, args.output), args.source, args.file, layout
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """load new downloads, rebuild downstream datasets, and publish a release"""
    raw = RawTables(spark, args.data)
    warehouse = Warehouse(spark, args.output)
    city = City(*args.city) if args.city else PARIS
    layouts = _load_layouts(spark, args)
    result = refresh(
        raw, warehouse, args.downloads, layouts, city, tolerance=args.tolerance
    )
    rows = [(result.release, dataset) for dataset in result.rebuilt or [None]]
    return spark.createDataFrame(rows, "release int, rebuilt string")


def _releases(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """list, compare, restore or withdraw releases of the serving tables"""
    warehouse = Warehouse(spark, args.output)
    releases = warehouse.releases
    if args.restore is not None:
        releases.restore(args.restore)
    if args.keep is not None:
        releases.keep_newest(args.keep)
    if args.compare:
        return compare_releases(warehouse, *args.compare)
    rows = [(number, number == releases.current()) for number in releases.numbers()]
    return spark.createDataFrame(rows, "release int, is_current boolean")


def _exports(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """list the folder that holds the current files of each CSV, GeoJSON and JSON export"""
    paths = Warehouse(spark, args.output).exports().values()
    return spark.createDataFrame(list(zip(paths)), "path string")


def _retired(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """list superseded and orphaned files and folders that are no longer in use"""
    raw = RawTables(spark, args.data)
    warehouse = Warehouse(spark, args.output)
    logs = [
        raw.loads.log,
        *(collector.store(warehouse).manifests for collector in history.COLLECTORS),
    ]
    paths = warehouse.sweep(args.grace) + [
        path for log in logs for path in log.sweep(args.grace)
    ]
    paths += warehouse.abandoned(args.idle) + raw.loads.abandoned(args.idle)
    return spark.createDataFrame(list(zip(paths)), "path string")


def _build(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """run the batch build, or some of its stages"""
    raw = RawTables(spark, args.data)
    warehouse = Warehouse(spark, args.output)
    city = City(*args.city) if args.city else PARIS

    def publish_serving_tables() -> dict[str, DataFrame]:
        published = build.build_serving(warehouse, args.sales)
        if args.jdbc_url:
            published.copy_to_database(args.jdbc_url)
        return published.tables

    stages = {
        SILVER: partial(build.build_silver, raw, warehouse, city),
        GOLD: partial(build.build_gold, warehouse, args.sales),
        DOCUMENTS: partial(build.build_documents, raw, warehouse, sales=args.sales),
        SERVING: publish_serving_tables,
    }
    output_tables = {
        f"{stage}/{name}": df
        for stage in STAGES
        if stage in args.stages
        for name, df in stages[stage]().items()
    }
    return count_table_rows(output_tables, "dataset").orderBy("dataset")


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """run one job on the raw tables"""
    return discover_jobs()[args.job](spark, args.data, **_job_options(args))


def _job_options(args: argparse.Namespace) -> dict[str, Any]:
    return dict(args.set) | ({"output_root": args.output} if args.output else {})


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """query the published serving tables"""
    tables = ServingTables.open(Warehouse(spark, args.output), args.release)
    return tables.sql(args.statement, **dict(args.set))


def _request(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """run a named request against the published serving tables"""
    return RequestHandler(Warehouse(spark, args.output), args.release).answer(
        args.name, **dict(args.set)
    )


def _collect(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """add landed response files to the feed histories"""
    warehouse = Warehouse(spark, args.output)
    if args.landing:
        responses_df = LandingLog(spark, args.landing).stream()
    else:
        responses_df = stream_responses(spark, args.responses)
    history.collect(responses_df, warehouse, follow=args.follow)
    return history.count_stored_rows(warehouse)


def _compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """compact small files in the closed daily partitions of the feed histories"""
    warehouse = Warehouse(spark, args.output)
    history.compact(warehouse)
    return history.stored_days(warehouse)
