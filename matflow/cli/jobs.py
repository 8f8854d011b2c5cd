"""CLI commands that publish tables."""

from __future__ import annotations

import datetime
import json
from argparse import Namespace

from pyspark.sql import SparkSession

from matflow import schemas
from matflow.cli.options import (
    add_command,
    data,
    family,
    open_plant_tables,
    rows,
    show,
    target,
)
from matflow.errors import SettingsError
from matflow.models import (
    composition,
    family_quantity,
    forecast,
    misbooked_lots,
    prepack_days,
    recipe_families,
)
from matflow.operators.recipes import build_order_recipes
from matflow.operators.status import get_latest_order_product
from matflow.plans import extract, incremental, preparation, refresh, reports
from matflow.session import materialize
from matflow.sources.csv_export import export_tables
from matflow.sources.plant import MOVEMENTS, NOTIFICATIONS
from matflow.sources.table_folder import TableFolder
from matflow.streaming import lots, movements, orders
from matflow.streaming.arrivals import read_file_stream

_REPORTS = {
    "lots": reports.lot_report,
    "orders": reports.order_report,
    "products": reports.product_report,
}


def add_commands(subparsers) -> None:
    parser = add_command(
        subparsers, "extract-movements", extract_movements, data, target
    )
    parser.add_argument(
        "--run-id", help="copy in portions; the same id resumes a stopped run"
    )
    parser.add_argument("--portions", type=int, default=extract.DEFAULT_CHUNKS)
    parser.add_argument(
        "--max-portions", type=int, help="stop after this many portions"
    )

    add_command(
        subparsers, "extract-notifications", extract_notifications, data, target
    )
    add_command(
        subparsers, "extract-catalogue", extract_catalogue, data, target, family
    )

    parser = add_command(subparsers, "prepare", prepare, data, target, family)
    parser.add_argument(
        "job", choices=["clean", "validate", "dedupe", "sketches", "pivot"]
    )

    parser = add_command(subparsers, "report", report, data, target, family, rows)
    parser.add_argument("kind", choices=_REPORTS)

    add_command(subparsers, "usage-report", usage_report, data, target, rows)

    parser = add_command(subparsers, "refresh", run_refresh, data, target, family)
    parser.add_argument(
        "--run-id", required=True, help="a new id starts afresh; the same id resumes"
    )
    parser.add_argument("--stop-after", choices=refresh.JOBS, default=refresh.JOBS[-1])

    parser = add_command(subparsers, "export-csv", export_csv, target)
    parser.add_argument(
        "folder", help="a saved report, or any other folder of published tables"
    )
    parser.add_argument("--table", action="append", help="default: all tables")

    parser = add_command(subparsers, "load-keyed", load_keyed, data, target, family)
    parser.add_argument(
        "--lot-summary",
        action="store_true",
        help="keep the lot summary beside the table",
    )

    add_command(subparsers, "merge", merge, data, target, family)

    parser = add_command(subparsers, "stream", stream, target, family)
    parser.add_argument(
        "job", choices=["clean", "merge", "daily", "trace", "spells", "orders"]
    )
    parser.add_argument(
        "--movements",
        required=True,
        metavar="FOLDER",
        help="where movement files arrive",
    )
    parser.add_argument(
        "--notifications", metavar="FOLDER", help="where notification files arrive"
    )
    parser.add_argument(
        "--interval",
        help="like '1 minute'; default: work off the present files and stop",
    )
    parser.add_argument("--files-per-batch", type=int)

    add_command(subparsers, "compact", compact, target).add_argument("table")

    parser = add_command(subparsers, "learn", learn, data, target, family)
    models = [
        "composition",
        "family-quantity",
        "prepack-days",
        "forecast",
        "misbooked-lots",
        "recipe-families",
    ]
    parser.add_argument("model", choices=models)
    parser.add_argument(
        "--cutoff",
        type=datetime.date.fromisoformat,
        help="learn from the time before this day",
    )


def extract_movements(spark: SparkSession, options: Namespace) -> None:
    """Extract the movements table to a snapshot with a manifest."""
    source = open_plant_tables(spark, options).source(MOVEMENTS)
    folder = TableFolder(spark, options.target)
    if options.run_id:
        manifest = extract.extract_movements_in_chunks(
            source, folder, options.run_id, options.portions, options.max_portions
        )
    else:
        manifest = extract.extract_movements(source, folder)
    print(
        json.dumps(manifest, indent=1)
        if manifest
        else "Portions remain; run again with the same id."
    )


def extract_notifications(spark: SparkSession, options: Namespace) -> None:
    """Extract the pre-packing notifications to a snapshot with a manifest."""
    source = open_plant_tables(spark, options).source(NOTIFICATIONS)
    print(
        json.dumps(
            extract.extract_notifications(source, TableFolder(spark, options.target)),
            indent=1,
        )
    )


def extract_catalogue(spark: SparkSession, options: Namespace) -> None:
    """Extract product headers and BOM layers to two snapshots, restricted to the family's products."""
    extract.extract_family_catalogue(
        open_plant_tables(spark, options),
        TableFolder(spark, options.target),
        options.family,
    )


def prepare(spark: SparkSession, options: Namespace) -> None:
    """Write typed, validated or deduplicated movements, monthly sketches or the family pivot."""
    plant = open_plant_tables(spark, options)
    folder = TableFolder(spark, options.target)
    match options.job:
        case "clean":
            preparation.store_clean_movements(plant.raw_movements, folder)
        case "validate":
            print(
                json.dumps(
                    preparation.validate_movements(plant.raw_movements, folder),
                    indent=1,
                )
            )
        case "dedupe":
            preparation.store_document_lines(plant.raw_movements, folder)
        case "sketches":
            preparation.store_usage_sketches(plant.movements, folder)
        case "pivot":
            preparation.store_monthly_pivot(
                plant.movements, folder, spec=options.family
            )


def report(spark: SparkSession, options: Namespace) -> None:
    """Write the lot, order or product report and print its summary metrics."""
    result = _REPORTS[options.kind](
        open_plant_tables(spark, options),
        TableFolder(spark, options.target),
        options.family,
    )
    result.figures.show(vertical=True)
    show("Highlights", result.highlights, options.rows)


def usage_report(spark: SparkSession, options: Namespace) -> None:
    """Write consumed versus planned sheet area per order and print the orders with the highest overuse."""
    usage_df = reports.usage_report(
        open_plant_tables(spark, options), TableFolder(spark, options.target)
    )
    show(
        "Greatest overuse",
        usage_df.orderBy("usage_ratio", ascending=False),
        options.rows,
    )


def run_refresh(spark: SparkSession, options: Namespace) -> None:
    """Run both extracts and all three reports, skipping jobs already completed for this run id."""
    job = refresh.Refresh(
        open_plant_tables(spark, options),
        options.target,
        options.run_id,
        options.family,
    )
    print("Jobs run:", ", ".join(job.run(options.stop_after)) or "none")
    if options.stop_after == refresh.JOBS[-1]:
        job.row_counts().show(truncate=False)


def export_csv(spark: SparkSession, options: Namespace) -> None:
    """Export saved tables as CSV files for use in spreadsheets."""
    exported = export_tables(
        TableFolder(spark, options.folder),
        TableFolder(spark, options.target),
        options.table,
    )
    print(json.dumps(exported, indent=1, ensure_ascii=False))


def load_keyed(spark: SparkSession, options: Namespace) -> None:
    """Load the movements into a table keyed by id, for use by 'merge' and 'stream merge'."""
    snapshot_df = open_plant_tables(spark, options).raw_movements
    with TableFolder(spark, options.target).update() as transaction:
        if options.lot_summary or incremental.LOT_SUMMARY in transaction.names():
            incremental.load_lot_summary(transaction, snapshot_df, options.family)
        else:
            incremental.load_movements(transaction, snapshot_df)


def merge(spark: SparkSession, options: Namespace) -> None:
    """Merge the movement_updates input into the keyed table and update its lot summary, if present."""
    # Materialize the batch: the merge reads it several times, and a live database table could change between reads.
    updates_df = materialize(open_plant_tables(spark, options).raw_updates, "delivery")
    with TableFolder(spark, options.target).update() as transaction:
        incremental.merge_update_batch(transaction, updates_df, options.family)


def stream(spark: SparkSession, options: Namespace) -> None:
    """Incrementally update a table from a file stream. Restarting with the same target resumes the stream."""
    raw_movements = read_file_stream(
        spark, options.movements, schemas.MOVEMENTS, options.files_per_batch
    )
    stream_args = (TableFolder(spark, options.target), options.interval)
    match options.job:
        case "clean":
            query = movements.append_clean_movements(
                raw_movements, options.target, options.interval
            )
        case "merge":
            query = movements.merge_update_stream(
                raw_movements, *stream_args, options.family
            )
        case "daily":
            query = movements.maintain_daily_consumption(raw_movements, *stream_args)
        case "trace":
            query = lots.maintain_family_trace(
                raw_movements, *stream_args, options.family
            )
        case "spells":
            query = lots.maintain_usage_intervals(raw_movements, *stream_args)
        case _:
            if not options.notifications:
                raise SettingsError("The order board needs --notifications.")
            notifications = read_file_stream(
                spark,
                options.notifications,
                schemas.NOTIFICATIONS,
                options.files_per_batch,
            )
            query = orders.maintain_order_board(
                raw_movements, notifications, *stream_args
            )
    query.awaitTermination()


def compact(spark: SparkSession, options: Namespace) -> None:
    """Compact a table by rewriting it with all merges applied. Stop any stream writing to it first."""
    with TableFolder(spark, options.target).update() as transaction:
        transaction.compact(options.table)


def learn(spark: SparkSession, options: Namespace) -> None:
    """Train a model and publish its predictions and holdout metrics."""
    plant = open_plant_tables(spark, options)
    folder = TableFolder(spark, options.target)
    spec = options.family
    cutoff_args = [options.cutoff] if options.cutoff else []

    def get_model_inputs() -> tuple:
        return (
            plant.movements,
            get_latest_order_product(plant.notifications),
            plant.layers,
        )

    match options.model:
        case "composition":
            composition.predict_composition(
                *get_model_inputs(), folder, *cutoff_args, spec=spec
            )
        case "family-quantity":
            family_quantity.predict_family_quantity(
                *get_model_inputs(), folder, *cutoff_args, spec=spec
            )
        case "prepack-days":
            prepack_days.predict_prepack_days(
                plant.movements, plant.notifications, folder, *cutoff_args
            )
        case "forecast":
            forecast.forecast_consumption(plant.movements, folder, *cutoff_args)
        case "misbooked-lots":
            misbooked_lots.score_lots(*get_model_inputs(), folder, spec)
        case "recipe-families":
            recipe_families.cluster_recipes(
                build_order_recipes(plant.movements, spec), folder
            )
    print(json.dumps({"tables": folder.names(), **folder.notes()}, indent=1))
