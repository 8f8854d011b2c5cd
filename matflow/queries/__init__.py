"""Predefined queries: every analysis and job with its default settings, exposed as `query(spark, data_dir)`.

`data_dir` is a folder that `PlantTables` can open. Quantities and amounts are returned as doubles.
Queries that write tables use a new scratch folder; to keep the output, call the job in `matflow.plans`,
`matflow.streaming` or `matflow.models` with your own target folder.

The `.sql` files next to the queries are independent reference implementations; see `load_reference_sql`.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from matflow.session import new_scratch_path
from matflow.sources.table_folder import TableFolder


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries, keyed by name. A query is any public function defined in a subpackage."""
    packages = [
        info.name
        for info in pkgutil.iter_modules(__path__, f"{__name__}.")
        if info.ispkg
    ]
    return {
        name: query
        for package in packages
        for name, query in inspect.getmembers(
            importlib.import_module(package), inspect.isfunction
        )
        if query.__module__ == package and not name.startswith("_")
    }


def create_scratch_table_folder(spark: SparkSession, label: str) -> TableFolder:
    """Create an empty `TableFolder` in the cluster's shared scratch space."""
    return TableFolder(spark, new_scratch_path(spark, label))
