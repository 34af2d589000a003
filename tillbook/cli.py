"""Command-line interface: ``python -m tillbook list``, ``describe``, ``run`` and ``sql``."""

import argparse
import inspect
import json
import logging
import re
from collections.abc import Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame

from tillbook.plans.catalog import PLANS, REPORTS, describe_plan
from tillbook.plans.concurrency import run_together
from tillbook.session import build_session
from tillbook.sources.files import FORMATS, publish_table
from tillbook.sources.filesystem import Folder
from tillbook.sources.schema import TABLES
from tillbook.sources.tables import verify_schema
from tillbook.sources.views import as_view, register_tables


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, which defaults to ``sys.argv[1:]``."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, plan in PLANS.items():
            print(f"{name:32}{inspect.getdoc(plan).splitlines()[0]}")
        return
    if args.command == "describe":
        print(describe_plan(args.plan))
        return

    is_job = args.command == "run" and args.plan not in REPORTS
    if is_job and not dict(args.settings).get("target"):
        parser.error(f"{args.plan} stores its results, so it needs --set target=FOLDER")

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    spark = build_session(args.master)
    run_together(spark, lambda table: verify_schema(spark, args.data, table), TABLES)
    if args.command == "run":
        result_df = PLANS[args.plan](spark, args.data, **dict(args.settings))
    else:
        register_tables(spark, args.data)
        for name in REPORTS.keys() & re.findall(r"\w+", args.statement.lower()):
            report_df = REPORTS[name](spark, args.data)
            # Some reports register their own view. Drop it to avoid a recursive view definition.
            spark.catalog.dropTempView(name)
            as_view(name, report_df)
        result_df = spark.sql(args.statement)
    _output_result(result_df, args)


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--data", required=True, help="the folder of input tables"
    )
    common_parser.add_argument(
        "--output", help="a new folder for the result; else it is shown"
    )
    common_parser.add_argument(
        "--format", choices=FORMATS, default="parquet", help="of the output"
    )
    common_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )
    common_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )

    parser = argparse.ArgumentParser(prog="tillbook")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list all reports and jobs")
    describe_parser = subparsers.add_parser(
        "describe", help="explain a report or job, and its parameters"
    )
    describe_parser.add_argument("plan", choices=PLANS, metavar="NAME")
    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run a report or job"
    )
    run_parser.add_argument("plan", choices=PLANS, metavar="NAME")
    run_parser.add_argument(
        "--set",
        dest="settings",
        action="append",
        default=[],
        type=_parse_parameter,
        metavar="KEY=VALUE",
        help="a parameter, such as n=10, as_of=2025-06-01 or target=/warehouse/reports",
    )
    sql_parser = subparsers.add_parser(
        "sql", parents=[common_parser], help="query tables and reports by name"
    )
    sql_parser.add_argument("statement")
    return parser


def _parse_parameter(text: str) -> tuple[str, Any]:
    """Parse ``KEY=VALUE``, reading the value as ``today``, an ISO date, JSON or else a string."""
    key, value = text.split("=", 1)
    if value == "today":
        return key, date.today()
    if re.fullmatch(r"\d{4}-\d\d-\d\d", value):
        return key, date.fromisoformat(value)
    try:
        return key, json.loads(value)
    except json.JSONDecodeError:
        return key, value


def _output_result(result_df: DataFrame, args: argparse.Namespace) -> None:
    if args.output is None:
        result_df.show(args.rows, truncate=False)
        return
    parent, separator, name = args.output.rstrip("/").rpartition("/")
    publish_table(
        result_df,
        Folder(result_df.sparkSession, parent if separator else "."),
        name,
        args.format,
    )
