"""Lot traceability and consumption analytics for ERP material movements, on PySpark."""

from matflow.session import build_session
from matflow.sources.plant import PlantTables
from matflow.sources.table_folder import TableFolder
from matflow.spec import FamilySpec

__all__ = ["FamilySpec", "PlantTables", "TableFolder", "build_session"]
