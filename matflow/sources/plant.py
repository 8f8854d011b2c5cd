"""Load the plant's tables by name and prepare them for the operators."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from matflow import schemas
from matflow.errors import MissingTableError, SettingsError
from matflow.operators import cleaning
from matflow.sources.readers import FileSource, Source, TableFolderSource
from matflow.sources.table_folder import TableFolder, empty_table

log = logging.getLogger(__name__)

MOVEMENTS = "material_movements"
MOVEMENT_UPDATES = "movement_updates"
NOTIFICATIONS = "stage_notifications"
PRODUCT_HEADERS = "product_headers"
BOM_LAYERS = "bom_layers"
MATERIAL_MASTER = "material_master"
LOOKUP_REQUESTS = "lookup_requests"
CLEAN_MOVEMENTS = "clean_movements"

SCHEMAS = {
    MOVEMENTS: schemas.MOVEMENTS,
    MOVEMENT_UPDATES: schemas.MOVEMENTS,
    NOTIFICATIONS: schemas.NOTIFICATIONS,
    PRODUCT_HEADERS: schemas.PRODUCT_HEADERS,
    BOM_LAYERS: schemas.BOM_ITEMS,
    MATERIAL_MASTER: schemas.MATERIAL_MASTER,
    LOOKUP_REQUESTS: schemas.LOOKUP_REQUESTS,
}


class PlantTables:
    """Lazily loads each table, validates its columns and cleans it.

    A table is read from `sources` if it is listed there, then from the snapshot or keyed table
    published in `folder`, falling back to the file or folder `<folder>/<table>.parquet`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None,
        sources: Mapping[str, Source] | None = None,
    ):
        self.spark = spark
        self.folder = folder and str(folder).rstrip("/")
        self._sources = dict(sources or {})

    @cached_property
    def _snapshots(self) -> list[str]:
        return TableFolder(self.spark, self.folder).names()

    def source(self, table: str) -> Source:
        if table in self._sources:
            return self._sources[table]
        if not self.folder:
            raise SettingsError(
                f"No source is set for {table}: name a data folder or a database table."
            )
        if table in self._snapshots:
            return TableFolderSource(self.folder, table)
        return FileSource(f"{self.folder}/{table}.parquet")

    def read(self, table: str) -> DataFrame:
        """Read the raw table with exactly the columns of its declared schema."""
        return self.source(table).read(self.spark, SCHEMAS[table])

    @cached_property
    def raw_movements(self) -> DataFrame:
        return self.read(MOVEMENTS)

    @cached_property
    def raw_updates(self) -> DataFrame:
        """Raw new and corrected movements received after the snapshot."""
        return self.read(MOVEMENT_UPDATES)

    @cached_property
    def raw_notifications(self) -> DataFrame:
        """Raw notifications for all stages. The table is optional: if it is missing, every order is pending."""
        try:
            return self.read(NOTIFICATIONS)
        except MissingTableError as error:
            log.warning("%s Until then, every order counts as pending.", error)
            return empty_table(self.spark, schemas.NOTIFICATIONS)

    @cached_property
    def movements(self) -> DataFrame:
        """The cleaned movements. Add a materialized copy to `sources` as `CLEAN_MOVEMENTS` to skip parsing."""
        if CLEAN_MOVEMENTS in self._sources:
            return self._sources[CLEAN_MOVEMENTS].load(self.spark)
        return cleaning.clean_movements(self.raw_movements)

    @cached_property
    def notifications(self) -> DataFrame:
        """The cleaned pre-packing notifications."""
        return cleaning.clean_notifications(self.raw_notifications)

    @cached_property
    def headers(self) -> DataFrame:
        return cleaning.clean_headers(self.read(PRODUCT_HEADERS))

    @cached_property
    def layers(self) -> DataFrame:
        return cleaning.clean_layers(self.read(BOM_LAYERS))

    @cached_property
    def requests(self) -> DataFrame:
        """The lookup requests entered in the explorer's order and lot search fields."""
        return self.read(LOOKUP_REQUESTS)

    def register_views(self, *tables: str) -> None:
        """Register tables as temp views under their attribute names, such as `movements` or `layers`."""
        for table in tables:
            getattr(self, table).createOrReplaceTempView(table)
