"""Shared CLI options and helpers that build objects from their values."""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from matflow.sources import plant
from matflow.sources.readers import JdbcSource, Source, TableFolderSource
from matflow.spec import DEFAULT_FAMILY, FamilySpec

DEFAULT_JDBC_PREFIX = "MATFLOW_JDBC"

# Tables that can be read over JDBC, mapped to the partition column used for parallel reads.
_JDBC_PARTITION_COLUMNS = {
    plant.MOVEMENTS: "id",
    plant.MOVEMENT_UPDATES: "id",
    plant.NOTIFICATIONS: "date_notif",
    plant.PRODUCT_HEADERS: "material",
    plant.BOM_LAYERS: "material",
    plant.MATERIAL_MASTER: "material",
}

Command = Callable[[SparkSession, argparse.Namespace], None]
OptionAdder = Callable[[argparse.ArgumentParser], None]


def add_command(
    subparsers, name: str, command: Command, *option_adders: OptionAdder
) -> argparse.ArgumentParser:
    """Register a subcommand, using its docstring as the help text."""
    parser = subparsers.add_parser(
        name, help=command.__doc__, description=command.__doc__
    )
    parser.set_defaults(command=command)
    for add_options in option_adders:
        add_options(parser)
    return parser


def data(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--data",
        metavar="FOLDER",
        help="folder of snapshots, or of <table>.parquet files",
    )
    parser.add_argument(
        "--cleaned",
        metavar="FOLDER",
        help="take the typed movements that 'prepare clean' stored",
    )
    parser.add_argument(
        "--jdbc",
        action="append",
        default=[],
        type=_parse_jdbc_table,
        metavar="NAME=TABLE[@PREFIX]",
        help="read one input from a database table, logging in with the environment variables PREFIX_URL, "
        f"PREFIX_USER and PREFIX_PASSWORD (default prefix: {DEFAULT_JDBC_PREFIX})",
    )
    parser.add_argument(
        "--connections",
        type=int,
        default=16,
        help="parallel connections per database table",
    )


def target(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--target",
        required=True,
        metavar="FOLDER",
        help="folder to publish the tables in",
    )


def family(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--family",
        type=_load_family_spec,
        default=DEFAULT_FAMILY,
        metavar="FILE",
        help="JSON of FamilySpec fields",
    )


def rows(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--rows", type=int, default=100, help="most rows to print")


def _parse_jdbc_table(text: str) -> tuple[str, str, str]:
    name, _, rest = text.partition("=")
    table, _, prefix = rest.partition("@")
    if name not in _JDBC_PARTITION_COLUMNS or not table:
        raise argparse.ArgumentTypeError(
            f"expected NAME=TABLE, with NAME among {', '.join(_JDBC_PARTITION_COLUMNS)}"
        )
    return name, table, prefix or DEFAULT_JDBC_PREFIX


def _load_family_spec(path: str) -> FamilySpec:
    try:
        fields = json.loads(Path(path).read_text(encoding="utf-8"))
        return FamilySpec(
            **{
                key: tuple(value) if isinstance(value, list) else value
                for key, value in fields.items()
            }
        )
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from None


def open_plant_tables(
    spark: SparkSession, options: argparse.Namespace
) -> plant.PlantTables:
    sources: dict[str, Source] = {
        name: JdbcSource.from_environment(
            prefix,
            table,
            split_by=_JDBC_PARTITION_COLUMNS[name],
            connections=options.connections,
        )
        for name, table, prefix in options.jdbc
    }
    if options.cleaned:
        sources[plant.CLEAN_MOVEMENTS] = TableFolderSource(
            options.cleaned, plant.CLEAN_MOVEMENTS
        )
    return plant.PlantTables(spark, options.data, sources)


def show(title: str, df: DataFrame, max_rows: int) -> None:
    print(title)
    df.show(max_rows, truncate=60)
