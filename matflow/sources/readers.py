"""Source table readers for files, JDBC databases and previously stored snapshots."""

from __future__ import annotations

import os
import re
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime
from itertools import islice, pairwise
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType, TimestampNTZType

from matflow.errors import MissingTableError, SettingsError
from matflow.operators.joins import semi_join
from matflow.schemas import conform_to_schema
from matflow.session import new_scratch_path
from matflow.sources.table_folder import TableFolder, empty_table

# The maximum IN list size that all common databases accept.
_KEYS_PER_STATEMENT = 1_000


class KeyRange(NamedTuple):
    """An inclusive range of integer or timestamp keys."""

    lowest: int | datetime
    highest: int | datetime


class Source(ABC):
    """Base class for external table sources."""

    @abstractmethod
    def load(self, spark: SparkSession) -> DataFrame:
        """Load the table unmodified. Raises `MissingTableError` if it is known not to exist."""

    @abstractmethod
    def describe(self) -> str:
        """Return the table's location without credentials, safe for manifests and messages."""

    def read(
        self, spark: SparkSession, schema: StructType, focus: KeyRange | None = None
    ) -> DataFrame:
        """Read all rows, conformed to `schema`. A missing column raises an error.

        `focus` is a hint for sources that partition reads by key: the key range the caller will filter on.
        """
        return conform_to_schema(self.load(spark), schema, self.describe())

    def read_keys(
        self, spark: SparkSession, schema: StructType, keys: DataFrame
    ) -> DataFrame:
        """Read the rows matching `keys`, a single-column DataFrame with any number of integer keys."""
        return semi_join(self.read(spark, schema), keys, keys.columns)

    def count(self, spark: SparkSession) -> int:
        return self.load(spark).count()

    def key_cuts(
        self, spark: SparkSession, column: str, span: KeyRange, parts: int
    ) -> list:
        """Return distinct, ascending split points that divide the rows in `span` into roughly equal partitions."""
        return _compute_split_points(self.load(spark), column, span, parts)

    def key_range(self, spark: SparkSession, column: str) -> KeyRange | None:
        """Return the min and max of an integer or timestamp column, or None if it has no non-null values."""
        return _to_key_range(self.load(spark).agg(F.min(column), F.max(column)))


@dataclass(frozen=True)
class FileSource(Source):
    """A file, or a folder of files, in any format that Spark reads."""

    path: str
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def load(self, spark: SparkSession) -> DataFrame:
        try:
            return (
                spark.read.format(self.file_format)
                .options(**self.options)
                .load(str(self.path))
            )
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                raise MissingTableError(
                    f"{self.describe()} does not exist. Extract it first."
                ) from None
            raise

    def describe(self) -> str:
        return re.sub(r"(?<=//)[^/:@]*:[^@]*@", "", str(self.path))


@dataclass(frozen=True)
class TableFolderSource(Source):
    """A table that a job published in a `TableFolder`."""

    folder: str
    table: str

    def load(self, spark: SparkSession) -> DataFrame:
        return TableFolder(spark, self.folder).read(self.table)

    def describe(self) -> str:
        return FileSource(f"{self.folder}/{self.table}").describe()


@dataclass(frozen=True)
class JdbcSource(Source):
    """A database table read over JDBC.

    The read is range-partitioned across `connections` parallel connections on `split_by`, which defaults to
    the first 64-bit integer or timestamp column in the schema. Null keys go to the first partition. Partition
    bounds are quantiles, so that column is fetched beforehand. Projections, filters and counts are pushed
    down to the database.
    """

    url: str = field(repr=False)
    table: str
    user: str | None = field(default=None, repr=False)
    password: str | None = field(default=None, repr=False)
    split_by: str | None = None
    connections: int = 16
    fetch_size: int = 100_000
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        if not self.url or not self.table:
            raise SettingsError(
                "A database source needs both a JDBC URL and a table name."
            )

    @classmethod
    def from_environment(cls, prefix: str, table: str, **settings) -> JdbcSource:
        """Create a source from the environment variables `<prefix>_URL`, `<prefix>_USER` and `<prefix>_PASSWORD`."""
        env_vars = [f"{prefix}_{suffix}" for suffix in ("URL", "USER", "PASSWORD")]
        missing = [name for name in env_vars if not os.environ.get(name)]
        if missing:
            raise SettingsError(
                f"To read {table}, set the environment variables {', '.join(missing)}."
            )
        url, user, password = (os.environ[name] for name in env_vars)
        return cls(url, table, user, password, **settings)

    def _properties(self) -> dict[str, str]:
        credentials = {"user": self.user, "password": self.password}
        auth_properties = {
            name: value for name, value in credentials.items() if value is not None
        }
        return {
            "fetchsize": str(self.fetch_size),
            "preferTimestampNTZ": "true",
            **auth_properties,
            **self.options,
        }

    def _ask(self, spark: SparkSession, select_list: str) -> DataFrame:
        subquery = f"(SELECT {select_list} FROM {self.table}) answer"
        return spark.read.jdbc(self.url, subquery, properties=self._properties())

    def load(self, spark: SparkSession) -> DataFrame:
        return spark.read.jdbc(self.url, self.table, properties=self._properties())

    def read(
        self, spark: SparkSession, schema: StructType, focus: KeyRange | None = None
    ) -> DataFrame:
        unpartitioned_df = super().read(spark, schema)
        candidate_keys = [
            column.name
            for column in schema
            if isinstance(column.dataType, (LongType, TimestampNTZType))
        ]
        key = self.split_by or next(iter(candidate_keys), None)
        span = key and self.connections > 1 and (focus or self.key_range(spark, key))
        if not span:
            return unpartitioned_df
        predicates = _build_range_predicates(
            key, self.key_cuts(spark, key, span, self.connections)
        )
        return conform_to_schema(
            self._load_shares(spark, predicates), schema, self.describe()
        )

    def _load_shares(self, spark: SparkSession, conditions: list[str]) -> DataFrame:
        return spark.read.jdbc(
            self.url, self.table, predicates=conditions, properties=self._properties()
        )

    def read_keys(
        self, spark: SparkSession, schema: StructType, keys: DataFrame
    ) -> DataFrame:
        """Fetch only the matching rows by pushing down batched IN lists, one per connection at a time."""
        schema = super().read(spark, schema).schema
        (column,), staging_path = keys.columns, new_scratch_path(spark, "fetched")
        fetched_df = empty_table(spark, schema)
        key_literals = (
            str(int(row[0]))
            for row in keys.dropna().distinct().orderBy(column).toLocalIterator()
        )
        in_lists = iter(
            lambda: ", ".join(islice(key_literals, _KEYS_PER_STATEMENT)), ""
        )
        while batch := list(islice(in_lists, self.connections)):
            batch_df = self._load_shares(
                spark, [f"{column} IN ({in_list})" for in_list in batch]
            )
            conform_to_schema(batch_df, schema, self.describe()).write.mode(
                "append"
            ).parquet(staging_path)
            fetched_df = spark.read.schema(schema).parquet(staging_path)
        return fetched_df

    def key_cuts(
        self, spark: SparkSession, column: str, span: KeyRange, parts: int
    ) -> list:
        width = span.highest - span.lowest
        uniform_splits = sorted(
            {
                span.lowest + width * i // self.connections
                for i in range(1, self.connections)
            }
        )
        return _compute_split_points(
            self._load_shares(spark, _build_range_predicates(column, uniform_splits)),
            column,
            span,
            parts,
        )

    def count(self, spark: SparkSession) -> int:
        # COUNT(*) is a 32-bit integer in some databases.
        return int(
            self._ask(spark, "SUM(CAST(1 AS DECIMAL(19))) AS n_rows").collect()[0][0]
            or 0
        )

    def key_range(self, spark: SparkSession, column: str) -> KeyRange | None:
        return _to_key_range(
            self._ask(spark, f"MIN({column}) AS lowest, MAX({column}) AS highest")
        )

    def describe(self) -> str:
        # URLs can contain credentials before an '@' or in their properties, so keep only known-safe parts.
        scheme = ":".join(self.url.split(":")[:2])
        address = re.search(
            r"(?://|@)([\w.-]+(?::\d+)?(?:/[\w.-]*)?)$",
            re.split(r"[;?]|:\w+=", self.url)[0],
        )
        database = re.search(r";database(?:Name)?=\w+", self.url, re.IGNORECASE)
        return f"{scheme}://{address[1] if address else ''}{database[0] if database else ''} {self.table}"


def _to_key_value(value: object) -> int | datetime:
    return value if isinstance(value, date) else int(value)


def _to_key_range(min_max_df: DataFrame) -> KeyRange | None:
    bounds = min_max_df.collect()[0]
    return None if bounds[0] is None else KeyRange(*map(_to_key_value, bounds))


def _compute_split_points(
    rows: DataFrame, column: str, span: KeyRange, parts: int
) -> list:
    if parts < 2:
        return []
    key_type = rows.select(column).schema[0].dataType
    in_range_df = rows.where(
        F.col(column).between(*(F.lit(str(bound)).cast(key_type) for bound in span))
    )
    quantiles = in_range_df.agg(
        F.percentile_approx(column, [i / parts for i in range(1, parts)])
    ).first()[0]
    return sorted(set(map(_to_key_value, quantiles or [])))


def _build_range_predicates(column: str, split_points: Sequence) -> list[str]:
    """Build one SQL predicate per range partition. Every row matches exactly one, even if its key is null."""
    if not split_points:
        return ["1 = 1"]
    bounds = [
        f"{{ts '{point:%Y-%m-%d %H:%M:%S}'}}" if isinstance(point, date) else str(point)
        for point in split_points
    ]
    inner_predicates = [
        f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(bounds)
    ]
    return [
        f"{column} < {bounds[0]} OR {column} IS NULL",
        *inner_predicates,
        f"{column} >= {bounds[-1]}",
    ]
