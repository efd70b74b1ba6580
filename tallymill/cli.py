"""The command line: the sales job, single plans, table comparison, word counts and streams."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

import yaml
from pyspark.sql import DataFrame, SparkSession

from tallymill import schemas
from tallymill.analytics.words import Words, top_words
from tallymill.errors import InputError, SettingsError
from tallymill.operators.compare import Tolerance, summarize_comparison, compare_rows
from tallymill.plans.catalog import get_all_plans, get_plan_description
from tallymill.sales.job import run_sales_job
from tallymill.sales.settings import SalesSettings
from tallymill.session import build_session
from tallymill.sinks.tables import save_parquet
from tallymill.sources.text_files import read_lines
from tallymill.streaming.ingest import OrderIngest
from tallymill.streaming.report import DailyReportStream
from tallymill.streaming.returns import RefundMatchStream
from tallymill.streaming.runner import (
    StreamOptions,
    read_text_stream,
    read_parquet_stream,
    read_upload_stream,
)
from tallymill.streaming.totals import (
    EarliestRecordStream,
    HourlySalesStream,
    RefundTotalsStream,
    WordCountStream,
)

EXIT_TABLES_DIFFER = 1
EXIT_BAD_INPUT = 2

# Maps each streaming job name to its class and the CLI options for its input paths.
STREAM_JOBS = {
    "order-ingest": (OrderIngest, ["uploads"]),
    "first-copies": (EarliestRecordStream, ["records"]),
    "hourly-sales": (HourlySalesStream, ["records"]),
    "refund-totals": (RefundTotalsStream, ["refunds"]),
    "refund-match": (RefundMatchStream, ["records", "refunds"]),
    "daily-report": (DailyReportStream, ["records", "refunds", "customers"]),
    "word-counts": (WordCountStream, ["lines"]),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    if options.command == "plans":
        for name, plan in get_all_plans().items():
            print(f"{name:32}{get_plan_description(plan)}")
        return 0

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallymill").setLevel(logging.INFO)
    try:
        return options.run(build_session(options.master), options) or 0
    except InputError as error:
        print(f"error: {error}", file=sys.stderr)
        return EXIT_BAD_INPUT


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallymill", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set one"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    assignment_kwargs = {
        "action": "append",
        "default": [],
        "type": _parse_assignment,
        "metavar": "NAME=VALUE",
    }

    sales = subparsers.add_parser(
        "sales", help="run the sales job on a folder of input files"
    )
    sales.add_argument("--settings", help="YAML file of settings")
    sales.add_argument("--set", help="override one setting", **assignment_kwargs)
    sales.set_defaults(run=_run_sales)

    subparsers.add_parser("plans", help="list the plans")

    plan = subparsers.add_parser(
        "plan", help="run one plan on a folder of Parquet tables"
    )
    plan.add_argument("name", choices=get_all_plans(), metavar="name")
    plan.add_argument("data_dir")
    plan.add_argument("--set", help="pass an argument to the plan", **assignment_kwargs)
    plan.add_argument(
        "--save", metavar="FOLDER", help="new folder for the result, as Parquet"
    )
    plan.set_defaults(run=_run_plan)

    compare = subparsers.add_parser("compare", help="compare two Parquet tables by key")
    compare.add_argument("left")
    compare.add_argument("right")
    compare.add_argument("--key", action="append", required=True)
    compare.add_argument("--relative", type=float, default=Tolerance.relative)
    compare.add_argument("--absolute", type=float, default=Tolerance.absolute)
    compare.add_argument(
        "--save", metavar="FOLDER", help="new folder for the differences"
    )
    compare.set_defaults(run=_run_compare)

    words = subparsers.add_parser(
        "words", help="list the commonest words of a text file or folder"
    )
    words.add_argument("path")
    words.add_argument("--kind", type=Words, choices=list(Words), default=Words.ASCII)
    words.add_argument("--top", type=int, default=20)
    words.set_defaults(run=_run_words)

    stream = subparsers.add_parser("stream", help="start or resume a stream job")
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "folder", help="where the job keeps its outputs and its checkpoint"
    )
    stream.add_argument("--uploads", help="landing folder of JSON order files")
    stream.add_argument("--records", help="landing folder of order records as Parquet")
    stream.add_argument("--refunds", help="landing folder of refunds as Parquet")
    stream.add_argument("--lines", help="landing folder of text files")
    stream.add_argument("--customers", help="the customer table as Parquet")
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--interval", help="such as '1 minute'; by default, catch up and stop"
    )
    stream.add_argument(
        "--save", metavar="FOLDER", help="new folder for the result, as Parquet"
    )
    stream.set_defaults(run=_run_stream)
    return parser


def _parse_assignment(text: str) -> tuple[str, object]:
    """Split `name=value`, parsing the value as YAML so that numbers, dates and lists are typed."""
    name, value = text.split("=", 1)
    try:
        return name, yaml.safe_load(value) if any(map(str.isalnum, value)) else value
    except yaml.YAMLError:
        return name, value


def _run_sales(spark: SparkSession, options: argparse.Namespace) -> None:
    run_sales_job(
        spark, SalesSettings.load(options.settings, **dict(options.set))
    ).show()


def _run_plan(spark: SparkSession, options: argparse.Namespace) -> None:
    plan = get_all_plans()[options.name]
    plan_kwargs = dict(options.set)
    try:
        inspect.signature(plan).bind(spark, options.data_dir, **plan_kwargs)
    except TypeError as error:
        raise SettingsError(f"{options.name} {error}") from None
    _save_if_requested(
        plan(spark, options.data_dir, **plan_kwargs), options.save
    ).show()


def _run_compare(spark: SparkSession, options: argparse.Namespace) -> int:
    left = spark.read.parquet(options.left)
    right = spark.read.parquet(options.right)
    tolerance = Tolerance(options.relative, options.absolute)
    differences = _save_if_requested(
        compare_rows(left, right, options.key, tolerance), options.save
    )
    summary = summarize_comparison(left, right, differences)
    print(summary)
    return 0 if summary.passed else EXIT_TABLES_DIFFER


def _run_words(spark: SparkSession, options: argparse.Namespace) -> None:
    word_counts = top_words(read_lines(spark, options.path), options.kind, options.top)
    word_counts.show(options.top, truncate=False)


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    max_files = options.files_per_batch
    readers = {
        "uploads": lambda path: read_upload_stream(spark, path, max_files),
        "records": lambda path: read_parquet_stream(
            spark, path, schemas.ORDER_RECORD, max_files
        ),
        "refunds": lambda path: read_parquet_stream(
            spark, path, schemas.REFUND, max_files
        ),
        "lines": lambda path: read_text_stream(spark, path, max_files),
        "customers": spark.read.parquet,
    }
    job_class, required_inputs = STREAM_JOBS[options.job]
    if missing := [
        f"--{name}" for name in required_inputs if not getattr(options, name)
    ]:
        raise SettingsError(f"{options.job} needs {' and '.join(missing)}")
    inputs = [readers[name](getattr(options, name)) for name in required_inputs]
    job = job_class(spark, options.folder)
    job.start(*inputs, StreamOptions(options.interval)).awaitTermination()
    _save_if_requested(job.read(), options.save).show()


def _save_if_requested(df: DataFrame, output_dir: str | None) -> DataFrame:
    return save_parquet(df, output_dir, "errorifexists") if output_dir else df
