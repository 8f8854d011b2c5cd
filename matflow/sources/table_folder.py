"""A folder of named Parquet tables with atomic multi-table commits.

Spark's overwrite mode deletes the old table before the new one is complete, so a failed job loses
both. Here every write goes to a new subfolder, and a small commit record then lists the subfolders
that make up each table. Readers use the latest commit and never see a partially written table::

    reports/lots/_commits/0000000002.json
    reports/lots/lotes/v1-3fa81c02/part-....parquet
    reports/lots/lotes/v2-9be07d44/part-....parquet

Nothing is deleted: `superseded` lists what a retention job may remove. Concurrent writers are not supported.
"""

from __future__ import annotations

import re
import unicodedata
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matflow.errors import ConflictError, MissingTableError
from matflow.sources.filesystem import ClusterPath
from matflow.sources.layout import TableLayout

_COMMITS_DIR = "_commits"
_VERSION_FOLDER_PATTERN = re.compile(r"v(\d+)-[0-9a-f]{8}")

# A table's uncompacted changes are stored under its name plus this suffix.
_CHANGES_SUFFIX = ".changes"

# Tiered compaction combines this many similarly sized subfolders, so each row is rewritten O(log n) times.
_FOLDERS_PER_TIER = 8


@dataclass
class _Commit:
    version: int = 0
    tables: dict[str, dict] = field(default_factory=dict)
    attachments: dict[str, str] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


class FolderSnapshot:
    """The tables of a folder as of one commit."""

    def __init__(self, spark: SparkSession, path: str, commit: _Commit):
        self.spark = spark
        self.path = path
        self._state = commit

    def _commit(self) -> _Commit:
        return self._state

    def pinned(self) -> FolderSnapshot:
        """Return a snapshot of the current version, for consistent multi-table reads during concurrent writes."""
        return FolderSnapshot(self.spark, self.path, self._commit())

    def _table(self, name: str) -> dict:
        tables = self._commit().tables
        if name not in tables:
            raise MissingTableError(
                f"{self.path} has no table '{name}'. Run the job that writes it first."
            )
        return tables[name]

    def names(self) -> list[str]:
        return [
            name for name in self._commit().tables if not name.endswith(_CHANGES_SUFFIX)
        ]

    def notes(self) -> dict:
        """Return the metadata committed with the tables, such as manifests and stream progress."""
        return self._commit().notes

    def attachment(self, name: str) -> str:
        return f"{self.path}/{self._commit().attachments[name]}"

    def locations(self, name: str) -> list[str]:
        """Return the table's data folders. Other tools can read them directly if `n_merges` is 0."""
        changes = self._commit().tables.get(name + _CHANGES_SUFFIX, {"folders": []})
        return [
            f"{self.path}/{folder}"
            for folder in self._table(name)["folders"] + changes["folders"]
        ]

    def n_merges(self, name: str) -> int:
        """Return the number of change batches merged into the table since its last full rewrite."""
        return self._commit().tables.get(name + _CHANGES_SUFFIX, {"appends": 0})[
            "appends"
        ]

    def read(self, name: str, near: DataFrame | None = None) -> DataFrame:
        """Read the table with all changes merged in.

        If `near` is given, scan only the key ranges of a sorted table that can contain its keys.
        """
        snapshot = self.pinned()
        layout = snapshot._layout(name)
        dfs = [
            snapshot._scan(table)
            for table in (name, name + _CHANGES_SUFFIX)
            if table in snapshot._state.tables
        ]
        if near is not None:
            range_filter = layout.near(near)
            dfs = [df.where(range_filter) for df in dfs]
        return layout.merge(*dfs) if len(dfs) > 1 else dfs[0]

    def _layout(self, name: str) -> TableLayout:
        return TableLayout(**self._table(name).get("layout", {}))

    def _scan(self, name: str, newest: int = 0) -> DataFrame:
        table = self._table(name)
        schema = StructType.fromJson(table["schema"])
        if not table["folders"]:
            return empty_table(self.spark, schema)
        reader = (
            self.spark.read.schema(schema)
            .format(table["format"])
            .options(**table["options"])
        )
        return reader.load(
            [f"{self.path}/{folder}" for folder in table["folders"][-newest:]]
        )


class TableFolder(FolderSnapshot):
    """The published tables in a folder. Every read uses the latest commit."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, str(path).rstrip("/"), _Commit())
        self._records = ClusterPath(spark, f"{self.path}/{_COMMITS_DIR}")

    def _record(self, version: int) -> ClusterPath:
        return self._records / f"{version:010d}.json"

    def _commit(self) -> _Commit:
        if self._state.version == 0 or self._record(self._state.version + 1).exists():
            commit_files = [
                name for name in self._records.children() if name.endswith(".json")
            ]
            if commit_files:
                self._state = _Commit(**(self._records / commit_files[-1]).read_json())
        return self._state

    @contextmanager
    def update(self) -> Iterator[Transaction]:
        """Open a transaction and commit it atomically if the block exits without an error."""
        base = self._commit()
        commit = _Commit(
            base.version + 1,
            dict(base.tables),
            dict(base.attachments),
            dict(base.notes),
        )
        yield Transaction(self.spark, self.path, commit)
        self._record(commit.version).create_json(asdict(commit))
        self._state = commit

    def publish(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a single table in its own transaction, and return it read back from storage."""
        with self.update() as txn:
            return txn.replace(name, rows)

    def superseded(self) -> list[str]:
        """List subfolders from earlier versions and failed writes that the latest commit does not reference."""
        commit = self._commit()
        folders = [
            folder for table in commit.tables.values() for folder in table["folders"]
        ]
        in_use = {
            folder.split("/")[1] for folder in [*folders, *commit.attachments.values()]
        }
        root = ClusterPath(self.spark, self.path)
        unused = []
        for name in root.children():
            for child in (root / name).children():
                version_match = _VERSION_FOLDER_PATTERN.fullmatch(child)
                if (
                    version_match
                    and int(version_match[1]) <= commit.version
                    and child not in in_use
                ):
                    unused.append(f"{self.path}/{name}/{child}")
        return unused


class Transaction(FolderSnapshot):
    """Uncommitted changes to a `TableFolder`. Reads within a transaction see its own writes."""

    def note(self, key: str, value: object) -> None:
        self._state.notes[key] = value

    def new_subfolder(self, name: str) -> str:
        """Return a unique path for new table files, relative to the root folder."""
        # Strip accents, because a JVM in the POSIX locale cannot use them in local file names.
        ascii_name = (
            unicodedata.normalize("NFKD", name).encode("ascii", "ignore").decode()
            or "table"
        )
        return f"{ascii_name}/v{self._state.version}-{uuid.uuid4().hex[:8]}"

    def adopt(
        self,
        name: str,
        subfolders: list[str],
        schema: StructType,
        layout: TableLayout | None = None,
        file_format: str = "parquet",
        read_options: dict[str, str] | None = None,
    ) -> DataFrame:
        """Register existing files as the table's full contents, and return it read back from storage."""
        self._state.tables.pop(name + _CHANGES_SUFFIX, None)
        self._state.tables[name] = {
            "folders": subfolders,
            "schema": schema.jsonValue(),
            "layout": asdict(layout or TableLayout()),
            "appends": 0,
            "format": file_format,
            "options": read_options or {},
        }
        return self.read(name)

    def replace(
        self, name: str, rows: DataFrame, layout: TableLayout | None = None
    ) -> DataFrame:
        """Overwrite the table with `rows`, and return it read back from storage."""
        subfolder = self.write_files(name, layout.arrange(rows) if layout else rows)
        return self.adopt(name, [subfolder], rows.schema, layout)

    def split(
        self, rows: DataFrame, destination: Column, schemas: dict[str, StructType]
    ) -> None:
        """Overwrite several tables in one pass over `rows`, routing each row to the table named by `destination`."""
        subfolder = self.new_subfolder("_and_".join(schemas))
        target = ClusterPath(self.spark, f"{self.path}/{subfolder}")
        rows.withColumn("table", destination).write.partitionBy("table").parquet(
            str(target), compression="snappy"
        )
        for name, schema in schemas.items():
            partition_dirs = [
                child for child in target.children() if child == f"table={name}"
            ]
            self.adopt(
                name, [f"{subfolder}/{child}" for child in partition_dirs], schema
            )

    def attach(self, name: str) -> str:
        """Return a new folder for a non-table artifact, such as a model, to be committed with the transaction."""
        self._state.attachments[name] = self.new_subfolder(name)
        return self.attachment(name)

    def append(
        self,
        name: str,
        rows: DataFrame,
        prune: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Append `rows` to the table, creating it if it does not exist.

        The newest subfolders are compacted periodically to keep their number small in long-running
        streams. During compaction, `prune` may remove rows that are no longer needed.
        """
        if name not in self._state.tables:
            self.adopt(name, [], rows.schema)
        self._put_last(name, rows, replacing=0)
        table = self._table(name)
        appends = table["appends"] = table.get("appends", 0) + 1

        n_to_compact = 1
        while appends % _FOLDERS_PER_TIER == 0:
            n_to_compact = n_to_compact + _FOLDERS_PER_TIER - 1
            appends = appends // _FOLDERS_PER_TIER
        if n_to_compact > 1:
            combined_df = self._scan(name, newest=n_to_compact)
            self._put_last(
                name,
                prune(combined_df) if prune else combined_df,
                replacing=n_to_compact,
            )

    def _put_last(self, name: str, rows: DataFrame, replacing: int) -> None:
        table = self._table(name)
        conformed_df = rows.to(StructType.fromJson(table["schema"]).toNullable())
        retained_folders = table["folders"][: len(table["folders"]) - replacing]
        new_folder = self.write_files(name, self._layout(name).arrange(conformed_df))
        self._state.tables[name] = {**table, "folders": [*retained_folders, new_folder]}

    def merge(self, name: str, changes: DataFrame) -> None:
        """Merge `changes` into the table. Only the changes are written; the layout's merge rule is applied on read."""
        layout = self._layout(name)
        if not layout.merge_rule:
            raise ConflictError(
                f"The table '{name}' in {self.path} is a plain copy and takes no changes."
            )
        if not self.n_merges(name):
            self.adopt(
                name + _CHANGES_SUFFIX,
                [],
                changes.schema,
                TableLayout(layout.sorted_by),
            )
        self.append(name + _CHANGES_SUFFIX, changes)

    def compact(self, name: str) -> None:
        """Rewrite the full table with all merged changes applied."""
        self.replace(name, self.read(name), self._layout(name))

    def drop(self, name: str) -> None:
        self._state.tables.pop(name, None)
        self._state.tables.pop(name + _CHANGES_SUFFIX, None)

    def write_files(self, name: str, rows: DataFrame) -> str:
        """Write `rows` to a new subfolder and return its relative path, without registering it with the table."""
        subfolder = self.new_subfolder(name)
        rows.write.parquet(f"{self.path}/{subfolder}", compression="snappy")
        return subfolder


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with `schema` that the optimizer knows is empty, so joins with it are optimized away."""
    columns = [
        F.lit(None).cast(column.dataType).alias(column.name) for column in schema
    ]
    return spark.range(0).select(columns).limit(0)
