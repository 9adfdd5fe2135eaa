"""Command-line interface for plans and streaming jobs. Each plan is a subcommand with its parameters as options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from functools import partial
from types import UnionType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from wattshed.plans.catalog import discover_plans
from wattshed.portfolio import Portfolio
from wattshed.session import build_session
from wattshed.slicers import Slicers
from wattshed.sources.csv_files import write_csv
from wattshed.sources.schemas import SCHEMAS
from wattshed.sources.warehouse import Warehouse
from wattshed.streaming.alerts import SpikeAlerts, TicketPriorLoad
from wattshed.streaming.incremental import IncrementalCuration
from wattshed.streaming.readings import QualityMonitor, ReadingIngest
from wattshed.streaming.totals import DailyCityCarbon, DemandChargeTracker

STREAM_JOBS = {
    job.name: job
    for job in (
        ReadingIngest,
        QualityMonitor,
        DailyCityCarbon,
        DemandChargeTracker,
        SpikeAlerts,
        TicketPriorLoad,
    )
}
OPTION_TYPES = {int: int, float: float, str: str, date: date.fromisoformat}


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("wattshed").setLevel(logging.INFO)
    spark_conf = dict(setting.split("=", 1) for setting in options.conf)
    result_df = options.run(
        SparkSession.getActiveSession() or build_session(options.master, spark_conf),
        options,
    )
    if options.save_parquet:
        result_df.write.parquet(options.save_parquet)
    elif options.save_csv:
        write_csv(result_df, options.save_csv)
    else:
        result_df.show(options.show, truncate=40)


def build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "data_dir", help="a folder of raw tables, or a warehouse that a load has filled"
    )
    common_parser.add_argument(
        "--master", help="the Spark master, if not left to spark-submit"
    )
    common_parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    output_group = common_parser.add_mutually_exclusive_group()
    output_group.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="print this many result rows",
    )
    output_group.add_argument(
        "--save-parquet", metavar="PATH", help="write the result to a new folder"
    )
    output_group.add_argument(
        "--save-csv", metavar="PATH", help="write the result to a new folder"
    )

    parser = argparse.ArgumentParser(
        prog="wattshed", description="Energy, cost and carbon analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[..., DataFrame], doc_source: Any
    ) -> argparse.ArgumentParser:
        doc = inspect.getdoc(doc_source)
        subparser = subparsers.add_parser(
            name, parents=[common_parser], help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(run=handler)
        return subparser

    for name, plan in discover_plans().items():
        _add_options(add_command(name, partial(_run_plan, plan), plan), plan)

    stream_parser = add_command("stream", _run_stream, _run_stream)
    stream_parser.add_argument("--job", required=True, choices=STREAM_JOBS)
    stream_parser.add_argument(
        "--feed-dir",
        required=True,
        help="the folder in whose subfolders the files land",
    )
    stream_parser.add_argument("--output-dir", required=True)
    stream_parser.add_argument(
        "--every", help='keep running at this interval, such as "5 minutes"'
    )

    batch_parser = add_command("apply_batch", _apply_batch, _apply_batch)
    batch_parser.add_argument(
        "--deliveries", required=True, help="the Parquet files of this batch"
    )
    batch_parser.add_argument("--batch-no", required=True, type=int)
    batch_parser.add_argument("--output-dir", required=True)
    return parser


def _add_options(parser: argparse.ArgumentParser, target: Callable[..., Any]) -> None:
    """Add a CLI option for each parameter with a supported type. Omitted options use the parameter's default."""
    hints = get_type_hints(target)
    for name, parameter in inspect.signature(target).parameters.items():
        if name in ("spark", "data_dir"):
            continue
        origin = get_origin(hints[name])
        flag = "--" + name.replace("_", "-")
        value_type = (
            get_args(hints[name])[0] if origin in (UnionType, Sequence) else hints[name]
        )
        if value_type is Slicers:
            _add_options(parser, Slicers)
        elif value_type is bool:
            parser.add_argument(flag, action="store_true", default=argparse.SUPPRESS)
        elif value_type in OPTION_TYPES:
            required = parameter.default is parameter.empty
            parser.add_argument(
                flag,
                type=OPTION_TYPES[value_type],
                nargs="*" if origin is Sequence else None,
                required=required,
                default=argparse.SUPPRESS,
                help=(
                    None
                    if required or not parameter.default
                    else f"default: {parameter.default}"
                ),
            )


def _run_plan(
    plan: Callable[..., DataFrame], spark: SparkSession, options: argparse.Namespace
) -> DataFrame:
    option_values = vars(options)
    parameters = inspect.signature(plan).parameters
    plan_kwargs = {
        name: option_values[name] for name in parameters if name in option_values
    }
    slicer_kwargs = {
        field.name: option_values[field.name]
        for field in fields(Slicers)
        if field.name in option_values
    }
    if slicer_kwargs and "slicers" in parameters:
        plan_kwargs["slicers"] = Slicers(**slicer_kwargs)
    return plan(spark, **plan_kwargs)


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a streaming job over the files that have landed since its last run."""
    portfolio = Portfolio(spark, options.data_dir)
    warehouse = Warehouse(spark, options.output_dir)
    job = STREAM_JOBS[options.job](portfolio, warehouse, options.feed_dir)
    job.start(options.every).awaitTermination()
    return job.result()


def _apply_batch(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Merge one numbered batch of deliveries into the curated readings of a warehouse."""
    curation = IncrementalCuration(
        Portfolio(spark, options.data_dir), Warehouse(spark, options.output_dir)
    )
    curation.apply(
        spark.read.schema(SCHEMAS["fact_energy"]).parquet(options.deliveries),
        options.batch_no,
    )
    return curation.readings()
