"""Derive each product's layer stack from its bill of materials."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matflow.functions.aggregates import LIST_SEPARATOR, concat_distinct, sorted_set
from matflow.functions.text import format_plain_decimal
from matflow.spec import DEFAULT_FAMILY, FamilySpec

# Labels for layers that are neither family nor carrier, and for missing layer attributes.
OTHER_KIND = "OTRO"
OTHER_KINDS = "OTROS"
UNKNOWN = "?"


def summarize_bom(layers: DataFrame) -> DataFrame:
    """Return one row per product with its layer types, classes, thicknesses and formulas."""
    thicknesses = F.transform(sorted_set("thickness"), format_plain_decimal)
    return layers.groupBy("product").agg(
        F.count("position").alias("n_layers"),
        concat_distinct("layer_type").alias("layer_types"),
        concat_distinct("layer_class").alias("layer_classes"),
        F.array_join(F.array_distinct(thicknesses), LIST_SEPARATOR).alias(
            "thicknesses"
        ),
        concat_distinct("formula_key").alias("formula_keys"),
    )


def classify_layer(spec: FamilySpec = DEFAULT_FAMILY) -> Column:
    """Label a layer as family, carrier or other, based on its class."""
    return (
        F.when(spec.is_family_layer(), spec.name)
        .when(spec.is_carrier_layer(), spec.carrier_name)
        .otherwise(OTHER_KIND)
    )


def get_layers_between_sheets(
    layers: DataFrame, spec: FamilySpec = DEFAULT_FAMILY
) -> DataFrame:
    """Return the layers strictly between a product's first polycarbonate sheet and the last glass sheet before it.

    Adds `start_position`, `end_position` and `kind`. A physical stack has at most a few hundred distinct
    layers, so a single shuffle by product serves both bounds and any downstream aggregation.
    """
    position = F.col("position")
    layer_type = F.col("layer_type")
    product_window = Window.partitionBy("product")
    end_candidate = F.when(layer_type == spec.end_layer_type, position)
    start_candidate = F.when(
        (layer_type == spec.start_layer_type) & (position < F.col("end_position")),
        position,
    )
    detail_cols = [name for name in layers.columns if name != "product"]
    return (
        layers.withColumn("end_position", F.min(end_candidate).over(product_window))
        .withColumn("start_position", F.max(start_candidate).over(product_window))
        .where(
            (position > F.col("start_position")) & (position < F.col("end_position"))
        )
        .select(
            "product",
            "start_position",
            "end_position",
            *detail_cols,
            classify_layer(spec).alias("kind"),
        )
    )


def layer_composition(
    layers: DataFrame, spec: FamilySpec = DEFAULT_FAMILY
) -> DataFrame:
    """Label each product by its `layers_between`, like 'Y3x2+MODMEDx1', and list those layers in order."""
    kind = F.col("kind")
    counts = {
        spec.name: F.count_if(kind == spec.name),
        spec.carrier_name: F.count_if(kind == spec.carrier_name),
        OTHER_KINDS: F.count_if(kind == OTHER_KIND),
    }
    label_parts = [
        F.when(count > 0, F.concat(F.lit(f"{name}x"), count))
        for name, count in counts.items()
    ]
    sorted_layers = F.sort_array(F.collect_list(F.struct("position", "text")))
    return (
        get_layers_between_sheets(layers, spec)
        .withColumn("text", _format_layer())
        .groupBy("product", "start_position", "end_position")
        .agg(
            F.count("*").alias("n_between"),
            counts[spec.name].alias("n_family"),
            counts[spec.carrier_name].alias("n_carrier"),
            counts[OTHER_KINDS].alias("n_other"),
            F.concat_ws("+", *label_parts).alias("composition"),
            F.array_join(sorted_layers["text"], LIST_SEPARATOR).alias("layers"),
            concat_distinct("layer_class").alias("classes"),
        )
    )


def _format_layer() -> Column:
    """Format a layer as a string like 'P40:PU/0.63(Y3)'."""
    layer_type = F.coalesce("layer_type", F.lit(UNKNOWN))
    thickness = F.coalesce(format_plain_decimal(F.col("thickness")), F.lit(UNKNOWN))
    return F.format_string("P%d:%s/%s(%s)", "position", layer_type, thickness, "kind")


def count_planned_family_layers(
    layers: DataFrame, spec: FamilySpec = DEFAULT_FAMILY
) -> DataFrame:
    """Count the family layers anywhere in each product's stack, as `planned_layers`."""
    return layers.groupBy("product").agg(
        F.count_if(spec.is_family_layer()).alias("planned_layers")
    )
