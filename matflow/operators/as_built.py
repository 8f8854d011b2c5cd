"""Build each order's as-built record, which maps consumed lots to the layers of its product.

The ERP links an issue to an order, but not to a layer. Issues are matched to layers on sheet kind and
thickness, which are listed in the bill of materials and parsed from the material description.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matflow.functions.aggregates import sum_abs
from matflow.functions.text import is_not_blank, matches
from matflow.operators.joins import many_to_many_join, lookup_join
from matflow.operators.lineage import get_origin_lots, with_seed_flag
from matflow.operators.ranking import with_running_total
from matflow.session import materialize
from matflow.spec import DEFAULT_FAMILY, REVERSAL_TYPES, FamilySpec, has_real_order

# Maps each layer type in the bill of materials to a regex that matches its material descriptions.
SHEET_PATTERNS = {
    "SL": "vidrio",
    "PC": "policarbonato",
    "PVB": "pvb",
    "PU": r"\bpu\b|poliuretano",
}
_THICKNESS_PATTERN = r"(?i)([0-9]++(?:\.[0-9]+)?)\s*mm\b"

_SHEET_KEY = ["kind", "thickness"]


def get_sheet_patterns(spec: FamilySpec = DEFAULT_FAMILY) -> dict[str, str]:
    """Return the regex for each sheet kind, most specific first."""
    return {
        spec.name: spec.pattern,
        spec.carrier_name: spec.carrier_pattern,
        **SHEET_PATTERNS,
    }


def parse_sheet_kind(spec: FamilySpec = DEFAULT_FAMILY) -> Column:
    """Parse the sheet kind from a movement's description; null if no pattern matches."""
    description = F.col("description")
    return F.coalesce(
        *[
            F.when(matches(description, pattern), kind)
            for kind, pattern in get_sheet_patterns(spec).items()
        ]
    )


def build_as_built_layers(
    movements: DataFrame,
    latest_notifications: DataFrame,
    layers: DataFrame,
    spec: FamilySpec = DEFAULT_FAMILY,
) -> DataFrame:
    """Return one row per pre-packed order, layer and assigned lot, with the assigned `quantity`.

    Layers with the same sheet kind and thickness are assumed to be filled from the lowest position up, in
    the order their lots were issued. `match` indicates the confidence of each assignment:

    - 'ONLY_LOT': exactly one of the order's lots matches the layer.
    - 'BY_SEQUENCE': several lots match, and the issue sequence determined the assignment.
    - 'NO_LOT': none of the order's consumed lots matches the layer; `lot` is null.
    - 'NO_LAYER': the order consumed a sheet that is not in its bill of materials; `position` is null.
    - 'UNKNOWN_SHEET': the lot's description lacks a sheet kind or thickness (e.g. tape); `position` is null.
    """
    slots = _assign_layer_slots(layers, spec)
    orders = lookup_join(
        latest_notifications.where(has_real_order()),
        slots.select("product").distinct(),
        "product",
        "left_semi",
    )
    orders = materialize(orders.select("order_id", "product"), "orders")
    planned_slots = many_to_many_join(orders, slots.drop("n_slots"), "product")
    consumed = materialize(
        _aggregate_consumed_sheets(movements, orders, slots, spec), "sheets"
    )
    is_unknown = F.col("kind").isNull() | F.col("thickness").isNull()
    assignments = _assign_lots_to_slots(consumed.where(~is_unknown), slots)
    unmatched_lots = assignments.where(F.col("slot").isNull()).unionByName(
        consumed.where(is_unknown), allowMissingColumns=True
    )

    join_keys = ["order_id", "product", *_SHEET_KEY, "slot"]
    slots_with_lots = lookup_join(planned_slots, assignments, join_keys)
    match_type = (
        F.when(F.col("lot").isNull(), "NO_LOT")
        .when(is_unknown, "UNKNOWN_SHEET")
        .when(F.col("slot").isNull(), "NO_LAYER")
        .when(F.col("is_only_lot"), "ONLY_LOT")
        .otherwise("BY_SEQUENCE")
    )
    return slots_with_lots.unionByName(unmatched_lots, allowMissingColumns=True).select(
        "order_id",
        "product",
        "position",
        *_SHEET_KEY,
        "lot",
        "material",
        "quantity",
        match_type.alias("match"),
    )


def _assign_layer_slots(layers: DataFrame, spec: FamilySpec) -> DataFrame:
    """Number the layers of each product, sheet kind and thickness as `slot` 0 to `n_slots` - 1.

    Layers without a position are dropped. A missing thickness is imputed with the mode of the layer class.
    """
    thickness_modes = layers.groupBy("layer_class").agg(
        F.mode("thickness", deterministic=True).alias("usual")
    )
    thickness = F.coalesce("thickness", "usual").alias("thickness")
    kind = F.when(spec.is_family_layer(), spec.name).when(
        spec.is_carrier_layer(), spec.carrier_name
    )
    positioned_layers = lookup_join(
        layers.where(F.col("position").isNotNull()), thickness_modes, "layer_class"
    ).select(
        "product",
        kind.otherwise(F.col("layer_type")).alias("kind"),
        thickness,
        "position",
    )
    numbered_layers = with_running_total(
        positioned_layers, ["product", *_SHEET_KEY], ["position"], F.lit(1)
    )
    return numbered_layers.select(
        *positioned_layers.columns,
        (F.col("running") - 1).alias("slot"),
        F.col("total").alias("n_slots"),
    )


def _aggregate_consumed_sheets(
    movements: DataFrame, orders: DataFrame, slots: DataFrame, spec: FamilySpec
) -> DataFrame:
    """Return the net quantity per order, sheet and lot. Attributes missing from the description are null.

    A family lot booked under another name is classified as family if the product has a matching family layer.
    """
    is_reversal = F.col("movement_type").isin(*REVERSAL_TYPES)
    thickness = F.regexp_extract("description", _THICKNESS_PATTERN, 1).try_cast(
        "double"
    )
    lot_movements = movements.where(
        (spec.is_issue() | is_reversal) & is_not_blank(F.col("lot"))
    )
    sheets = lot_movements.withColumn("thickness", thickness)
    family_layers = slots.where(
        (F.col("kind") == spec.name) & (F.col("slot") == 0)
    ).select("product", "thickness", F.col("kind").alias("family_kind"))
    sheets = lookup_join(
        lookup_join(sheets, orders, "order_id", "inner"),
        family_layers,
        ["product", "thickness"],
    )
    kind = F.coalesce(
        F.when(F.col("is_seeded"), F.col("family_kind")), parse_sheet_kind(spec)
    )
    classified = with_seed_flag(sheets, get_origin_lots(movements, spec)).withColumn(
        "kind", kind
    )
    return (
        classified.groupBy("order_id", "product", *_SHEET_KEY, "lot")
        .agg(
            F.min("material").alias("material"),
            F.min("entry_date").alias("first_date"),
            F.min("movement_id").alias("first_id"),
            (
                sum_abs("quantity", ~is_reversal) - sum_abs("quantity", is_reversal)
            ).alias("quantity"),
        )
        .where(F.col("quantity") > 0)
    )


def _assign_lots_to_slots(consumed: DataFrame, slots: DataFrame) -> DataFrame:
    """Assign each lot the slots (at least one) covered by its range of the sheet's cumulative quantity."""
    cumulative = with_running_total(
        consumed,
        ["order_id", *_SHEET_KEY],
        ["first_date", "first_id", "lot"],
        F.col("quantity"),
    )
    slot_counts = slots.where(F.col("slot") == 0).select(
        "product", *_SHEET_KEY, "n_slots"
    )
    quantity = F.col("quantity")
    running_total = F.col("running")
    n_slots = F.col("n_slots")

    def to_slot_boundary(cumulative_quantity: Column) -> Column:
        return F.round(
            cumulative_quantity.cast("double") / F.col("total") * n_slots
        ).cast("long")

    first_slot = F.least(to_slot_boundary(running_total - quantity), n_slots - 1)
    covered_slots = F.sequence(
        first_slot, F.greatest(first_slot, to_slot_boundary(running_total) - 1)
    )
    return (
        lookup_join(cumulative, slot_counts, ["product", *_SHEET_KEY])
        .withColumn("covered", covered_slots)
        .select(
            "order_id",
            "product",
            *_SHEET_KEY,
            "lot",
            "material",
            (quantity.cast("double") / F.greatest(F.size("covered"), F.lit(1))).alias(
                "quantity"
            ),
            (quantity == F.col("total")).alias("is_only_lot"),
            F.explode_outer("covered").alias("slot"),
        )
    )
