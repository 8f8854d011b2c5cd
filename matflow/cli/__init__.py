"""The `matflow` CLI, which exposes all of the library's jobs and queries for scheduled and interactive use."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from matflow.cli import jobs, questions
from matflow.errors import MatflowError
from matflow.session import build_session, cleanup_scratch


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="matflow", description="Lot traceability on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master, like 'local[8]'; spark-submit sets its own"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    jobs.add_commands(subparsers)
    questions.add_commands(subparsers)
    return parser


def run(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run the parsed command in an existing Spark session and return the exit code."""
    try:
        options.command(spark, options)
    except MatflowError as error:
        print(f"matflow: {error}", file=sys.stderr)
        return 1
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("matflow").setLevel(logging.INFO)
    spark = build_session(master=options.master)
    try:
        return run(spark, options)
    finally:
        cleanup_scratch(spark)
        spark.stop()
