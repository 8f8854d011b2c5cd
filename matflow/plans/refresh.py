"""Resumable full refresh pipeline, from the source tables to all three reports."""

from __future__ import annotations

import logging
from functools import reduce
from itertools import dropwhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matflow.errors import SettingsError
from matflow.plans import extract, reports
from matflow.sources.plant import (
    BOM_LAYERS,
    MOVEMENTS,
    NOTIFICATIONS,
    PRODUCT_HEADERS,
    PlantTables,
)
from matflow.sources.table_folder import TableFolder
from matflow.spec import DEFAULT_FAMILY, FamilySpec

log = logging.getLogger(__name__)

SNAPSHOTS = "snapshots"

_EXTRACT_JOBS = {
    "extract_movements": (MOVEMENTS, extract.extract_movements),
    "extract_prepack_notifications": (NOTIFICATIONS, extract.extract_notifications),
}
_REPORT_JOBS = {
    "lot_report": reports.lot_report,
    "order_report": reports.order_report,
    "bom_report": reports.product_report,
}
JOBS = (*_EXTRACT_JOBS, *_REPORT_JOBS)

# The (subfolder, table) of each refresh output, keyed by the name of the query that returns the same rows.
JOB_OUTPUTS = {
    "extract_movements": (SNAPSHOTS, MOVEMENTS),
    "extract_prepack_notifications": (SNAPSHOTS, NOTIFICATIONS),
    "trace_origin": ("lot_report", reports.FAMILY_MOVEMENTS),
    "lot_summary": ("lot_report", reports.LOT_SUMMARY),
    "lot_orders": ("lot_report", reports.LOT_ORDERS),
    "companion_materials": ("lot_report", reports.COMPANIONS),
    "order_materials": ("order_report", reports.ORDER_MATERIALS),
    "order_summary": ("order_report", reports.ORDER_SUMMARY),
    "recipe_frequency": ("order_report", reports.RECIPE_FREQUENCY),
    "order_products": ("bom_report", reports.ORDER_PRODUCTS),
    "product_bom": ("bom_report", reports.PRODUCT_BOM),
    "order_bom": ("bom_report", reports.ORDER_BOM),
    "product_compositions": ("bom_report", reports.PRODUCT_COMPOSITIONS),
    "order_compositions": ("bom_report", reports.ORDER_COMPOSITIONS),
}


class Refresh:
    """A refresh of the `target` folder from the tables in `sources`, identified by `run_id`.

    Each job publishes its tables in a single commit tagged with the run id. That commit is the only
    checkpoint, so a partially written table is never treated as finished. Use a new id, such as the date,
    for each refresh, and reuse the id to resume one.
    """

    def __init__(
        self,
        sources: PlantTables,
        target: str,
        run_id: str,
        spec: FamilySpec = DEFAULT_FAMILY,
    ):
        self.sources = sources
        self.target = str(target).rstrip("/")
        self.run_id = run_id
        self.spec = spec

    def folder(self, name: str) -> TableFolder:
        return TableFolder(self.sources.spark, f"{self.target}/{name}")

    def is_finished(self, job: str) -> bool:
        if job in _EXTRACT_JOBS:
            metadata = (
                extract.get_manifest(self.folder(SNAPSHOTS), _EXTRACT_JOBS[job][0])
                or {}
            )
        else:
            metadata = self.folder(job).notes()
        return metadata.get("run_id") == self.run_id

    def run(self, stop_after: str = JOBS[-1]) -> list[str]:
        """Run `JOBS` from the first unfinished job through `stop_after`, and return the names of those run."""
        if stop_after not in JOBS:
            raise SettingsError(f"Choose among {', '.join(JOBS)}; got {stop_after}.")
        pending_jobs = list(
            dropwhile(self.is_finished, JOBS[: JOBS.index(stop_after) + 1])
        )
        for job in pending_jobs:
            log.info("Refresh %s: starting %s.", self.run_id, job)
            if job in _EXTRACT_JOBS:
                table, extract_fn = _EXTRACT_JOBS[job]
                extract_fn(
                    self.sources.source(table), self.folder(SNAPSHOTS), self.run_id
                )
            else:
                _REPORT_JOBS[job](
                    self._snapshots(), self.folder(job), self.spec, self.run_id
                )
        return pending_jobs

    def _snapshots(self) -> PlantTables:
        """Return the extracted movements and notifications, with product tables read directly from their sources."""
        product_sources = {
            table: self.sources.source(table) for table in (PRODUCT_HEADERS, BOM_LAYERS)
        }
        return PlantTables(
            self.sources.spark, self.folder(SNAPSHOTS).path, product_sources
        )

    def row_counts(self) -> DataFrame:
        """Read back every table in `JOB_OUTPUTS` and return `table_name, n_rows`."""
        counts = [
            self.folder(subfolder)
            .read(table)
            .agg(F.lit(name).alias("table_name"), F.count("*").alias("n_rows"))
            for name, (subfolder, table) in JOB_OUTPUTS.items()
        ]
        return reduce(DataFrame.union, counts)
