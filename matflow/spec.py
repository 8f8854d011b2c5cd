"""The plant's business codes, and the definition of a traced material family."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from matflow.functions.text import is_not_blank, matches

# ERP movement types: issues to an order or a cost centre, their reversals, receipts and lot-to-lot transfers.
ISSUE_TYPES = ("261", "201")
REVERSAL_TYPES = ("262", "202")
RECEIPT_TYPE = "101"
LOT_TRANSFER_TYPE = "309"

# ERP unit in which sheets are planned: square metres.
AREA_UNIT = "M2"

# ERP codes for the pre-packing stage and for bill-of-materials items that are layers.
PREPACK_STAGE = "PREEMPQ"
LAYER_ITEM_CATEGORY = "K"

# Order ids have twelve characters. Movements booked without an order share the all-zero pseudo-order.
ORDER_ID_WIDTH = 12
PSEUDO_ORDER = "000000000000"

# Order status labels shown in the plant's reports.
PREPACKED = "PREEMPAQUE"
PENDING = "PENDIENTE"


@dataclass(frozen=True)
class FamilySpec:
    """Rules for identifying a material family in movements and bills of materials.

    The carrier is the material under whose name the family's lots are often booked. Patterns are Java
    regular expressions, matched case-insensitively anywhere in a description. The defaults describe the
    Y3 interlayer film.

    A single family row with a null or blank lot pulls every other row with the same lot value into the
    family; set `ignore_blank_lots` to prevent this.
    """

    pattern: str = "y3"
    carrier_pattern: str = "modmed"
    origin_warehouses: tuple[str, ...] = ("IM02",)
    production_warehouses: tuple[str, ...] = ("IM01", "PP04")
    issue_types: tuple[str, ...] = ISSUE_TYPES
    ignore_blank_lots: bool = False
    direct_label: str = "DIRECTO"
    inherited_label: str = "MODMED_LOTE_Y3"

    name: str = "Y3"
    carrier_name: str = "MODMED"
    class_prefix: str = "Z_Y3_"
    carrier_class_prefix: str = "Z_PUMED_"
    start_layer_type: str = "SL"
    end_layer_type: str = "PC"

    def names_family(self) -> Column:
        return matches(F.col("description"), self.pattern)

    def names_carrier(self) -> Column:
        return matches(F.col("description"), self.carrier_pattern)

    def may_seed(self) -> Column:
        return is_not_blank(F.col("lot")) if self.ignore_blank_lots else F.lit(True)

    def seeds_lot(self) -> Column:
        """Match rows whose description marks their entire lot as family material."""
        return self.names_family() & self.may_seed()

    def in_origin(self) -> Column:
        return F.col("warehouse").isin(*self.origin_warehouses)

    def is_issue(self) -> Column:
        return is_issue(self.issue_types)

    def is_consumption(self) -> Column:
        """Match goods issues from a production warehouse."""
        return self.is_issue() & F.col("warehouse").isin(*self.production_warehouses)

    def is_family_layer(self) -> Column:
        return F.col("layer_class").startswith(self.class_prefix)

    def is_carrier_layer(self) -> Column:
        return F.col("layer_class").startswith(self.carrier_class_prefix)


DEFAULT_FAMILY = FamilySpec()


def is_issue(issue_types: tuple[str, ...] = ISSUE_TYPES) -> Column:
    """Match goods issues from any warehouse to an order or a cost centre."""
    return F.col("movement_type").isin(*issue_types)


def has_real_order() -> Column:
    """Match rows that reference a production order: the order id is neither null nor the pseudo-order."""
    return F.col("order_id") != PSEUDO_ORDER
