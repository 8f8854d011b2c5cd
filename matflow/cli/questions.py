"""CLI commands that run ad hoc queries and print the results."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matflow.cli.options import add_command, data, family, open_plant_tables, rows, show
from matflow.operators import explorer, lookups, products
from matflow.operators.lineage import trace_full_history
from matflow.operators.status import get_latest_order_product
from matflow.plans import reports
from matflow.queries import all_queries
from matflow.session import materialize
from matflow.sources.table_folder import TableFolder
from matflow.spec import ISSUE_TYPES

_VIEWS = [
    "movements",
    "notifications",
    "headers",
    "layers",
    "raw_movements",
    "raw_notifications",
]


def add_commands(subparsers) -> None:
    parser = add_command(subparsers, "explore", explore, data, _add_ranking_options)
    parser.add_argument(
        "--group-by", choices=explorer.GROUP_KEYS, default="description"
    )
    parser.add_argument(
        "--types", nargs="*", default=ISSUE_TYPES, help="movement types"
    )
    parser.add_argument(
        "--search", default="", help="regular expression to find in the description"
    )

    parser = add_command(
        subparsers, "explore-family", explore_family, data, family, _add_ranking_options
    )
    parser.add_argument("--group-by", choices=explorer.FAMILY_GROUP_KEYS, default="lot")
    parser.add_argument(
        "--warehouses", nargs="*", default=explorer.DEFAULT_FAMILY_WAREHOUSES
    )
    parser.add_argument("--descriptions", nargs="*")

    add_command(subparsers, "order", order, data, family, rows).add_argument("order_id")
    add_command(subparsers, "lot", lot, data, family, rows).add_argument("lot")

    parser = add_command(subparsers, "compositions", compositions, rows)
    parser.add_argument("folder", help="a saved product report")
    parser.add_argument("labels", nargs="*", help="like Y3x2+MODMEDx1")

    parser = add_command(subparsers, "sql", sql, data, rows, _add_optional_target)
    parser.add_argument("statement")
    parser.add_argument("--views", nargs="+", choices=_VIEWS, default=_VIEWS[:1])

    parser = add_command(subparsers, "query", query, rows, _add_optional_target)
    parser.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    parser.add_argument("--data", required=True, metavar="FOLDER")

    add_command(subparsers, "tables", tables).add_argument("folder")


def _add_ranking_options(parser: ArgumentParser) -> None:
    parser.add_argument("--years", nargs=2, type=int, metavar=("FIRST", "LAST"))
    parser.add_argument("--metric", choices=explorer.METRICS, default="quantity")
    parser.add_argument("--top", type=int, default=explorer.DEFAULT_TOP)


def _add_optional_target(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--target", metavar="FOLDER", help="also publish the whole result here"
    )


def _output_result(name: str, result_df: DataFrame, options: Namespace) -> None:
    if options.target:
        result_df = TableFolder(result_df.sparkSession, options.target).publish(
            name, result_df
        )
    show(name, result_df, options.rows)


def _show_ranking(
    filtered_df: DataFrame, options: Namespace, *hidden_columns: str
) -> None:
    counts = explorer.count_matches(
        filtered_df, [options.group_by], options.top
    ).first()
    ranked_df = explorer.rank_groups(
        filtered_df, options.group_by, options.metric, options.top
    ).drop(*hidden_columns)
    print(
        f"{counts.n_rows} movements match; {counts.n_shown} of {counts.n_groups} groups are shown."
    )
    show(f"Largest {options.metric} per {options.group_by}", ranked_df, options.top)


def explore(spark: SparkSession, options: Namespace) -> None:
    """Filter the movements, group them by one key and rank the groups."""
    movements = open_plant_tables(spark, options).movements
    _show_ranking(
        explorer.filter_movements(
            movements, options.types, options.years, options.search
        ),
        options,
    )


def explore_family(spark: SparkSession, options: Namespace) -> None:
    """Group and rank the movements of all lots whose description ever matched the family."""
    history_df = trace_full_history(
        open_plant_tables(spark, options).movements, options.family
    )
    filtered_df = explorer.filter_family(
        history_df, options.descriptions, options.warehouses, options.years
    )
    _show_ranking(filtered_df, options, "n_lots")


def order(spark: SparkSession, options: Namespace) -> None:
    """Show an order's status and all materials and lots in its movements."""
    plant = open_plant_tables(spark, options)
    order_movements = materialize(
        lookups.find_order_movements(plant.movements, options.order_id), "order"
    )
    if order_movements.isEmpty():
        print(f"No movement names the order '{options.order_id}'.")
        return
    show(
        "Status",
        lookups.get_order_status(order_movements, plant.notifications),
        options.rows,
    )
    show(
        "Materials",
        lookups.get_order_detail(order_movements, options.family).orderBy(
            F.desc("quantity")
        ),
        options.rows,
    )


def lot(spark: SparkSession, options: Namespace) -> None:
    """Show a lot's identity in the origin warehouse, its consumption and the orders that consumed it."""
    plant = open_plant_tables(spark, options)
    lot_movements = materialize(
        lookups.find_lot_movements(plant.movements, options.lot), "lot"
    )
    if lot_movements.isEmpty():
        print(f"No movement names the lot '{options.lot}'.")
        return
    impact_df = lookups.get_recall_impact(
        lot_movements, get_latest_order_product(plant.notifications)
    )
    show(
        "Origin",
        lookups.get_lot_origin(lot_movements, spec=options.family).orderBy("rank"),
        options.rows,
    )
    show("Consumption", lookups.get_lot_consumption(lot_movements), options.rows)
    show(
        "Newest issues",
        lookups.get_recent_lot_issues(lot_movements).orderBy("rank"),
        options.rows,
    )
    show("Orders", impact_df.orderBy("order_id"), options.rows)


def compositions(spark: SparkSession, options: Namespace) -> None:
    """Search a saved report for products by layer composition, or show label frequencies if no labels are given."""
    report = TableFolder(spark, options.folder)
    if options.labels:
        show(
            "Products",
            reports.search_compositions(report, options.labels),
            options.rows,
        )
    else:
        frequency_df = products.composition_frequency(
            report.read(reports.PRODUCT_COMPOSITIONS)
        )
        show(
            "Compositions",
            frequency_df.orderBy(F.desc("n_rows"), "composition"),
            options.rows,
        )


def sql(spark: SparkSession, options: Namespace) -> None:
    """Run a Spark SQL statement against the cleaned tables."""
    open_plant_tables(spark, options).register_views(*options.views)
    _output_result("answer", spark.sql(options.statement), options)


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query with its default settings."""
    _output_result(
        options.name, all_queries()[options.name](spark, options.data), options
    )


def tables(spark: SparkSession, options: Namespace) -> None:
    """List a folder's current and superseded table locations. Compact 'unsettled' tables before external use."""
    folder = TableFolder(spark, options.folder)
    for name in folder.names():
        for location in folder.locations(name):
            print(
                "unsettled" if folder.n_merges(name) else "current",
                name,
                location,
                sep="\t",
            )
    for location in folder.superseded():
        print("superseded", "-", location, sep="\t")
