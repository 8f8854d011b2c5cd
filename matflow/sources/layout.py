"""Merge-on-read table layouts, so that update cost scales with the change set rather than the table size.

Corrections can affect any point in history, so even a small batch would rewrite most of a table's files.
Changes are therefore append-only, and readers apply them with the table's merge rule. Files are sorted by
a key, so that jobs needing only a few keys can skip data using Parquet's min/max statistics.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matflow.operators import lots, overview, status, versions
from matflow.operators.joins import lookup_join

REVISION = "revision"

# Lookup keys are pushed down to the scan as this many ranges. More keys widen the ranges; no key is missed.
_NUM_KEY_RANGES = 32


def _merge_latest_revision(
    stored: DataFrame, changes: DataFrame, key: str, required: str
) -> DataFrame:
    """Keep the rows of each key's highest `REVISION`. A row with null `required` is only a revision marker."""
    max_revisions = changes.groupBy(key).agg(F.max(REVISION).alias(REVISION))
    latest_df = lookup_join(
        changes.dropna(subset=required), max_revisions, [key, REVISION], "inner"
    ).drop(REVISION)
    return lookup_join(stored, max_revisions.select(key), key, "left_anti").unionByName(
        latest_df
    )


_MERGE_RULES = {
    "latest_load": versions.upsert_by_id,
    "latest_revision": _merge_latest_revision,
    "daily_totals": lambda stored, changes: overview.merge_daily_totals(
        stored.unionByName(changes)
    ),
    "order_board": lambda stored, changes: status.merge_partial_order_rows(
        stored.unionByName(changes)
    ),
    "usage_spells": lambda stored, changes, **settings: lots.merge_usage_intervals(
        stored.unionByName(changes), **settings
    ),
}


@dataclass(frozen=True)
class TableLayout:
    """A table's sort key and the merge rule used to apply changes to it."""

    sorted_by: str | None = None
    merge_rule: str | None = None
    rule_settings: dict = field(default_factory=dict)

    def arrange(self, df: DataFrame) -> DataFrame:
        """Prepare `df` for writing evenly sized files: sort by the sort key if set, otherwise rebalance."""
        return df.orderBy(self.sorted_by) if self.sorted_by else df.hint("rebalance")

    def merge(self, stored: DataFrame, changes: DataFrame) -> DataFrame:
        return _MERGE_RULES[self.merge_rule](stored, changes, **self.rule_settings)

    def near(self, keys: DataFrame) -> Column:
        """Build a range predicate for pushdown that covers every sort key value in `keys`, including null."""
        key = F.col(self.sorted_by)
        partitioned_keys = (
            keys.select(key).distinct().repartitionByRange(_NUM_KEY_RANGES, key)
        )
        bounds = (
            partitioned_keys.groupBy(F.spark_partition_id(), key.isNull())
            .agg(F.min(key), F.max(key))
            .collect()
        )
        predicates = [
            key.isNull() if is_null else key.between(low, high)
            for _, is_null, low, high in bounds
        ]
        return reduce(lambda acc, predicate: acc | predicate, predicates, F.lit(False))
