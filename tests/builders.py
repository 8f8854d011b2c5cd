"""Builders for small raw test tables. All values are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matflow import schemas
from matflow.functions.aggregates import decimals_to_doubles
from matflow.operators.cleaning import clean_movements

_DEFAULT_ISSUE = {
    "id": 1,
    "mandt": "1",
    "registrado_el": "20240101",
    "material": "M",
    "texto_mate": "GLASS",
    "almacen": "PP04",
    "lote": "L",
    "orden": "1",
    "clase_mov": "261",
    "cantidad": "1-",
    "unidad": "M2",
    "importe": "10-",
    "moneda": "COP",
}


def movement(**overrides) -> dict:
    """Build a default goods issue to production, overriding the given source columns."""
    return {**_DEFAULT_ISSUE, **overrides}


def origin_receipt(lot: str | None, **overrides) -> dict:
    """Build an origin warehouse receipt that qualifies `lot` as a family lot."""
    return movement(
        **{
            "lote": lot,
            "texto_mate": "PU Y3",
            "almacen": "IM02",
            "clase_mov": "101",
            **overrides,
        }
    )


def notification(
    order: str | None, product: str | None, notified_at=None, **overrides
) -> dict:
    return {
        "orden": order,
        "zfer": product,
        "date_notif": notified_at,
        "clv_model": "PREEMPQ",
        **overrides,
    }


def layer(
    product: int,
    position: int | None,
    layer_type: str | None,
    thickness=None,
    layer_class=None,
    **overrides,
):
    base_fields = {
        "material": product,
        "posicion": position,
        "tipo": layer_type,
        "espesor": thickness,
    }
    return {**base_fields, "clase": layer_class, "tipo_posicion": "K", **overrides}


def order_id(number: int) -> str:
    return f"{number:012d}"


def _to_arrow_table(rows: Iterable[dict | tuple], schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def table(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: StructType | str
) -> DataFrame:
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, struct_type), struct_type)


def raw_movements_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return table(spark, rows, schemas.MOVEMENTS)


def cleaned(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return clean_movements(raw_movements_df(spark, rows))


def write_file(
    path: Path, rows: Iterable[dict | tuple], schema: StructType = schemas.MOVEMENTS
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)
    return str(path)


def values(df: DataFrame, *columns: str) -> list:
    """Collect `columns` as sorted tuples, casting decimals to doubles. Return scalars if one column is given."""
    rows = [
        tuple(row) for row in decimals_to_doubles(df.select(*columns or "*")).collect()
    ]
    sorted_rows = sorted(
        rows, key=lambda row: [(value is None, value) for value in row]
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows
