"""Schemas of the ERP tables, using the source column names. All columns are nullable."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from matflow.errors import SchemaError

_TEXT = StringType()


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


MOVEMENTS = _table(
    id=LongType(),
    mandt=_TEXT,
    doc_material=_TEXT,
    posicion=_TEXT,
    registrado_el=_TEXT,
    hora=_TEXT,
    fecha_conta=_TEXT,
    operacion=_TEXT,
    material=_TEXT,
    texto_mate=_TEXT,
    almacen=_TEXT,
    lote=_TEXT,
    orden=_TEXT,
    clase_mov=_TEXT,
    usuario=_TEXT,
    cantidad=_TEXT,
    unidad=_TEXT,
    importe=_TEXT,
    moneda=_TEXT,
    centro=_TEXT,
    processdate=TimestampNTZType(),
)

NOTIFICATIONS = _table(
    orden=_TEXT,
    clv_model=_TEXT,
    txt_material=_TEXT,
    date_notif=TimestampNTZType(),
    anulado=_TEXT,
    zfer=_TEXT,
)

PRODUCT_HEADERS = _table(material=LongType(), zfor=_TEXT, texto_breve_material=_TEXT)

BOM_ITEMS = _table(
    material=LongType(),
    posicion=IntegerType(),
    tipo=_TEXT,
    espesor=DoubleType(),
    clave_formula=_TEXT,
    cantidad=DoubleType(),
    clase=_TEXT,
    tipo_posicion=_TEXT,
)

MATERIAL_MASTER = _table(
    material=LongType(),
    texto_breve_material=_TEXT,
    tipo_material=_TEXT,
    unidad=_TEXT,
    tipo=_TEXT,
    clase=_TEXT,
    espesor=DoubleType(),
)

LOOKUP_REQUESTS = _table(request_id=LongType(), kind=_TEXT, search_text=_TEXT)


def require_columns(df: DataFrame, schema: StructType, source_name: str) -> None:
    """Raise `SchemaError` if any column in `schema` is missing from `df`, ignoring the case of its column names."""
    actual_columns = {name.lower() for name in df.columns}
    missing_columns = [name for name in schema.names if name not in actual_columns]
    if missing_columns:
        raise SchemaError(
            f"{source_name} lacks the required columns: {', '.join(missing_columns)}"
        )


def conform_to_schema(df: DataFrame, schema: StructType, source_name: str) -> DataFrame:
    """Select only the columns in `schema`, with their declared names and types.

    Passing a schema to the reader is not enough: Spark would fill a missing column with nulls, and
    every downstream report would be silently empty.
    """
    if df.schema == schema:
        return df
    require_columns(df, schema, source_name)
    return df.select(
        [F.col(field.name).cast(field.dataType).alias(field.name) for field in schema]
    )
