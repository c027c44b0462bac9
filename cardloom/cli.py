"""The command line: the jobs that a scheduler starts, and any query by name."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if

from cardloom.layouts.served import KEY_FIELDS, TEXT_FIELDS, ServedCatalog
from cardloom.operators.routes import DEFAULT_PAGE_SIZE, next_cursor
from cardloom.plans.search.suggestions import MAX_SUGGESTIONS
from cardloom.plans.warehouse.cleansing import run_cleanse_job
from cardloom.plans.warehouse.loading import get_history_table, load_days
from cardloom.plans.warehouse.migration import migrate_warehouse
from cardloom.plans.warehouse.refresh import refresh_catalog
from cardloom.queries import find_queries
from cardloom.schema import DEFAULT_ID_CAP
from cardloom.session import build_session
from cardloom.sinks.catalog import scan_table
from cardloom.sinks.database import Database, jdbc_transfer
from cardloom.sinks.files import FORMATS
from cardloom.sinks.views import interface_create
from cardloom.sources.archives import scan_archives
from cardloom.sources.raw_zone import scan_raw_files
from cardloom.workspace import Scratch


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    cards_df = refresh_catalog(
        scan_archives(spark, args.archives),
        args.run_date,
        args.raw_root,
        args.warehouse_root,
        args.warehouse_table,
        Database.from_session(spark),
        args.serving_table,
        args.cap,
        args.keep_history,
        fmt=args.format,
        changes_only=args.changes_only,
    )
    stored_count, served_count = cards_df.agg(count("*"), count_if("served")).first()
    print(
        f"{args.run_date}: {stored_count} cards in the warehouse, {served_count} served"
    )


def _run_cleanse(spark: SparkSession, args: argparse.Namespace) -> None:
    cards_df = run_cleanse_job(
        spark,
        args.year,
        args.month,
        args.day,
        args.source_dir,
        args.target_dir,
        args.format,
    )
    print(f"{cards_df.count()} cards cleansed")


def _run_backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    scan_day = partial(scan_raw_files, spark, args.raw_root)
    history_table = get_history_table(spark, args.history_root)
    loaded_days = load_days(
        scan_day, history_table, args.first, args.last, reload=args.reload
    )
    print(f"{len(loaded_days)} days loaded")


def _run_migrate(spark: SparkSession, args: argparse.Namespace) -> None:
    row_counts = migrate_warehouse(
        spark, args.source_root, args.warehouse_root, args.warehouse_table
    )
    print(f"{sum(row_counts.values())} cards of {len(row_counts)} days migrated")


def _declare(spark: SparkSession, args: argparse.Namespace) -> None:
    print(*interface_create(spark, args.warehouse_table, args.cap), sep="\n")


def _run_transfer(spark: SparkSession, args: argparse.Namespace) -> None:
    database = Database.from_session(spark)
    load_result = jdbc_transfer(
        spark, args.sql, database, args.serving_table, args.load
    )
    print(f"{load_result.rows} cards transferred")


def _run_index(spark: SparkSession, args: argparse.Namespace) -> None:
    catalog = ServedCatalog.build(
        scan_table(spark, args.warehouse_table), args.index_root
    )
    print(f"{catalog.card_list.cards.count()} cards indexed")


def _run_find(spark: SparkSession, args: argparse.Namespace) -> None:
    _write_or_show(
        ServedCatalog(spark, args.index_root).find(args.field, args.term), args.output
    )


def _run_suggest(spark: SparkSession, args: argparse.Namespace) -> None:
    suggestions_df = ServedCatalog(spark, args.index_root).suggest(
        args.field, args.typed, args.count
    )
    print(json.dumps([row.asDict() for row in suggestions_df.collect()]))


def _run_page(spark: SparkSession, args: argparse.Namespace) -> None:
    card_list = ServedCatalog(spark, args.index_root).card_list
    page = card_list.page_after(args.cursor, args.page_size).collect()
    next_page_cursor = next_cursor(page, args.cursor)
    print(
        json.dumps({"cards": [row.asDict() for row in page], "next": next_page_cursor})
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    _write_or_show(find_queries()[args.name](spark, args.data_dir), args.output)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cardloom", description=__doc__)
    parser.add_argument(
        "--catalog",
        choices=("hive", "in-memory"),
        default="hive",
        help="where tables are declared; only a Hive metastore keeps them for the next run",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    refresh = subparsers.add_parser(
        "refresh", help="take a day's archives to the serving table"
    )
    refresh.add_argument("--run-date", type=date.fromisoformat, required=True)
    refresh.add_argument(
        "--archives", required=True, help="path pattern of the downloads"
    )
    refresh.add_argument("--raw-root", required=True)
    refresh.add_argument("--warehouse-root", required=True)
    refresh.add_argument("--warehouse-table", default="cards")
    refresh.add_argument("--serving-table", default="served_cards")
    refresh.add_argument(
        "--cap", type=int, default=DEFAULT_ID_CAP, help="greatest id to serve"
    )
    refresh.add_argument("--no-cap", dest="cap", action="store_const", const=None)
    refresh.add_argument(
        "--keep-history", action="store_true", help="keep earlier partitions"
    )
    refresh.add_argument(
        "--format", choices=FORMATS, default="parquet", help="of the warehouse"
    )
    refresh.add_argument(
        "--changes-only", action="store_true", help="send only rows that differ"
    )
    refresh.set_defaults(run=_run_refresh)

    cleanse = subparsers.add_parser("cleanse", help="cleanse one day of the raw zone")
    for date_part in ("year", "month", "day"):
        cleanse.add_argument(f"--{date_part}", type=int, required=True)
    cleanse.add_argument("--source-dir", required=True)
    cleanse.add_argument("--target-dir", required=True)
    cleanse.add_argument("--format", choices=FORMATS, default="csv")
    cleanse.set_defaults(run=_run_cleanse)

    backfill = subparsers.add_parser(
        "backfill", help="load a range of days into the history table"
    )
    backfill.add_argument("--first", type=date.fromisoformat, required=True)
    backfill.add_argument("--last", type=date.fromisoformat, required=True)
    backfill.add_argument("--raw-root", required=True)
    backfill.add_argument("--history-root", required=True)
    backfill.add_argument(
        "--reload", action="store_true", help="also replace finished days"
    )
    backfill.set_defaults(run=_run_backfill)

    migrate = subparsers.add_parser(
        "migrate", help="put all earlier runs' text under one typed name"
    )
    migrate.add_argument(
        "--source-root", required=True, help="dated folders of #-separated files"
    )
    migrate.add_argument("--warehouse-root", required=True)
    migrate.add_argument("--warehouse-table", default="cards")
    migrate.set_defaults(run=_run_migrate)

    declare = subparsers.add_parser(
        "declare", help="declare the views and functions for plain SQL"
    )
    declare.add_argument("--warehouse-table", default="cards")
    declare.add_argument(
        "--cap", type=int, default=DEFAULT_ID_CAP, help="greatest id to serve"
    )
    declare.add_argument("--no-cap", dest="cap", action="store_const", const=None)
    declare.set_defaults(run=_declare)

    transfer = subparsers.add_parser(
        "transfer", help="add an SQL query's cards to the serving table"
    )
    transfer.add_argument("sql")
    transfer.add_argument("--serving-table", default="served_cards")
    transfer.add_argument(
        "--load", help="a name under which the rows are added once at most"
    )
    transfer.set_defaults(run=_run_transfer)

    index = subparsers.add_parser(
        "index", help="store the warehouse table for find and page"
    )
    index.add_argument("--warehouse-table", default="cards")
    index.set_defaults(run=_run_index)

    find = subparsers.add_parser(
        "find", help="look up a key, or search names or artists"
    )
    find.add_argument("field", choices=KEY_FIELDS + TEXT_FIELDS)
    find.add_argument("term")
    find.add_argument(
        "--output", help="a new folder for the result as Parquet; else it is shown"
    )
    find.set_defaults(run=_run_find)

    suggest = subparsers.add_parser(
        "suggest", help="print the names or artists for a typed text"
    )
    suggest.add_argument("field", choices=TEXT_FIELDS)
    suggest.add_argument("typed")
    suggest.add_argument("--count", type=int, default=MAX_SUGGESTIONS)
    suggest.set_defaults(run=_run_suggest)

    page = subparsers.add_parser(
        "page", help="print a page of the card list and the next cursor"
    )
    page.add_argument("--cursor")
    page.add_argument("--page-size", type=int, default=DEFAULT_PAGE_SIZE)
    page.set_defaults(run=_run_page)
    for subparser in (index, find, suggest, page):
        subparser.add_argument("--index-root", required=True)

    query = subparsers.add_parser(
        "query", help="run a query on a folder of input tables"
    )
    query.add_argument("name", choices=sorted(find_queries()), metavar="name")
    query.add_argument("--data-dir", required=True)
    query.add_argument(
        "--output", help="a new folder for the result as Parquet; else it is shown"
    )
    query.set_defaults(run=_run_query)

    subparsers.add_parser("list", help="name and describe the queries")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in sorted(find_queries().items()):
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    spark_conf = {"spark.sql.catalogImplementation": args.catalog}
    with Scratch():
        args.run(
            SparkSession.getActiveSession() or build_session(settings=spark_conf), args
        )
