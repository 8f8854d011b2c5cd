"""Convert raw ERP tables into the cleaned, typed tables used by all analyses."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matflow.functions.parsing import (
    parse_compact_date,
    pad_key,
    normalize_product_key,
    parse_signed_number,
)
from matflow.spec import LAYER_ITEM_CATEGORY, ORDER_ID_WIDTH, PREPACK_STAGE

# Source columns that only need renaming, mapped to their names in the cleaned schema.
_COLUMN_RENAMES = {
    "id": "movement_id",
    "texto_mate": "description",
    "almacen": "warehouse",
    "lote": "lot",
    "clase_mov": "movement_type",
    "unidad": "unit",
}

CLEANED_COLUMNS = (
    "movement_id",
    "material",
    "description",
    "warehouse",
    "lot",
    "order_id",
    "movement_type",
    "unit",
    "quantity",
    "amount",
    "entry_date",
    "year",
    "month",
)


def normalize_order_key(text: Column) -> Column:
    """Pad an order number to its canonical form. Blank text becomes the pseudo-order; nulls are preserved."""
    return pad_key(text, ORDER_ID_WIDTH)


@cache
def parsed_movement_columns() -> dict[str, Column]:
    """Return the expressions that parse a raw movement. Cached because building them takes about 1,000 JVM calls."""
    return {
        "order_id": normalize_order_key(F.col("orden")),
        "quantity": parse_signed_number(F.col("cantidad")),
        "amount": parse_signed_number(F.col("importe")),
        "entry_date": parse_compact_date(F.col("registrado_el")),
    }


def clean_movements(raw: DataFrame) -> DataFrame:
    """Return `CLEANED_COLUMNS` followed by the other source columns unchanged. Supports streaming DataFrames.

    No rows are dropped or merged; unparseable numbers and dates become null.
    """
    typed = raw.withColumnsRenamed(_COLUMN_RENAMES).withColumns(
        parsed_movement_columns()
    )
    with_date_parts = typed.withColumns(
        {"year": F.year("entry_date"), "month": F.trunc("entry_date", "month")}
    )
    passthrough_cols = [name for name in typed.columns if name not in CLEANED_COLUMNS]
    return with_date_parts.select(*CLEANED_COLUMNS, *passthrough_cols)


def stage_notifications(raw: DataFrame, stage: str = PREPACK_STAGE) -> DataFrame:
    """Filter notifications to one stage and normalize their order IDs, keeping the source schema."""
    return raw.where(F.col("clv_model") == stage).withColumn(
        "orden", normalize_order_key(F.col("orden"))
    )


def clean_notifications(raw: DataFrame, stage: str = PREPACK_STAGE) -> DataFrame:
    """Return `order_id, product, notified_at` for the stage's notifications that have a non-null order ID.

    Cancelled notifications are kept because the order still reached the stage.
    """
    return stage_notifications(raw.where(F.col("orden").isNotNull()), stage).select(
        F.col("orden").alias("order_id"),
        normalize_product_key(F.col("zfer")).alias("product"),
        F.col("date_notif").alias("notified_at"),
    )


def clean_headers(raw: DataFrame) -> DataFrame:
    """Return the distinct `product, product_text, formula_id` rows. A product can have several headers."""
    return (
        raw.where(F.col("material").isNotNull())
        .select(
            F.col("material").cast("string").alias("product"),
            F.col("texto_breve_material").alias("product_text"),
            F.col("zfor").alias("formula_id"),
        )
        .distinct()
    )


def clean_layers(raw: DataFrame) -> DataFrame:
    """Return the distinct layers of each product, excluding accessories and text items."""
    return (
        raw.where(
            (F.col("tipo_posicion") == LAYER_ITEM_CATEGORY)
            & F.col("material").isNotNull()
        )
        .select(
            F.col("material").cast("string").alias("product"),
            F.col("posicion").alias("position"),
            F.col("tipo").alias("layer_type"),
            F.col("clase").alias("layer_class"),
            F.col("espesor").alias("thickness"),
            F.col("clave_formula").alias("formula_key"),
            F.col("cantidad").alias("quantity"),
        )
        .distinct()
    )
