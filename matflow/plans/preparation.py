"""Jobs that derive cleaned or query-optimized tables from the movement snapshot."""

from __future__ import annotations

import logging
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matflow.functions.aggregates import decimals_to_doubles
from matflow.operators import cleaning, overview, quality, sketches, versions
from matflow.session import estimate_num_partitions
from matflow.sources.plant import CLEAN_MOVEMENTS
from matflow.sources.table_folder import TableFolder
from matflow.spec import DEFAULT_FAMILY, FamilySpec

log = logging.getLogger(__name__)

DOCUMENT_LINES = "document_lines"
ACCEPTED = "accepted"
QUARANTINE = "quarantine"
USAGE_SKETCHES = "usage_sketches"
MONTHLY_GRID = "monthly_grid"
MONTHLY_PIVOT = "monthly_pivot"

_PIVOT_BLOCK_PATTERN = re.compile(rf"{MONTHLY_PIVOT}_\d+")


def store_clean_movements(raw_df: DataFrame, target: TableFolder) -> DataFrame:
    """Publish the typed movements, so that downstream analyses skip parsing and can use predicate pushdown.

    Each file covers a date range and is sorted by year and order, so a filter on either skips most files and
    pages. Each range partition has a bounded row count, which bounds the memory needed to sort it.
    """
    # The raw dates already sort chronologically, so sampling the range boundaries needs no parsing.
    partitioned = raw_df.repartitionByRange(
        estimate_num_partitions(raw_df.sparkSession, raw_df.count()),
        "registrado_el",
        "id",
    )
    return target.publish(
        CLEAN_MOVEMENTS,
        cleaning.clean_movements(partitioned).sortWithinPartitions("year", "order_id"),
    )


def store_document_lines(raw_df: DataFrame, target: TableFolder) -> DataFrame:
    """Publish one row per material-document line, so that duplicate loads are not double-counted."""
    return target.publish(DOCUMENT_LINES, versions.dedupe_document_lines(raw_df))


def store_usage_sketches(movements: DataFrame, target: TableFolder) -> DataFrame:
    """Publish the monthly sketches used to estimate distinct order and lot counts for any period."""
    return target.publish(
        USAGE_SKETCHES, sketches.build_monthly_usage_sketches(movements)
    )


def store_monthly_pivot(
    movements: DataFrame,
    target: TableFolder,
    months: int = 24,
    spec: FamilySpec = DEFAULT_FAMILY,
) -> DataFrame:
    """Publish the family's monthly quantities in long and wide format, and return the long table.

    Columns that do not fit in `monthly_pivot` overflow into `monthly_pivot_2` and so on.
    """
    with target.update() as txn:
        grid = txn.replace(
            MONTHLY_GRID,
            decimals_to_doubles(overview.monthly_grid(movements, months, spec)),
        )
        for stale_table in filter(_PIVOT_BLOCK_PATTERN.fullmatch, txn.names()):
            txn.drop(stale_table)
        for block_number, block in enumerate(
            overview.pivot_monthly_grid(grid), start=1
        ):
            txn.replace(
                (
                    MONTHLY_PIVOT
                    if block_number == 1
                    else f"{MONTHLY_PIVOT}_{block_number}"
                ),
                block,
            )
    return grid


def validate_movements(raw_df: DataFrame, target: TableFolder) -> dict[str, int]:
    """Split the movements into the `accepted` and `quarantine` tables, and return the failure count per check."""
    checked = quality.check_movements(raw_df)
    destination_table = F.when(F.col("reasons") == "", ACCEPTED).otherwise(QUARANTINE)
    with target.update() as txn:
        txn.split(
            checked,
            destination_table,
            {ACCEPTED: raw_df.schema, QUARANTINE: checked.schema},
        )
        failure_counts = (
            quality.count_failures_per_check(txn.read(QUARANTINE)).first().asDict()
        )
        txn.note("failures", failure_counts)
    log.info("Rows failing each check: %s", failure_counts)
    return failure_counts
