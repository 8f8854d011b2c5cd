"""Identify the movements of a material family, even when booked under another material's name.

A lot keeps its number when its material is rebooked, so the lot identifies what was actually used. The plant
uses three rules, which differ in the rows that can seed a lot and the rows that can inherit from it:

====================  ==============================  ===========================================
rule                  a lot is seeded by              rows returned
====================  ==============================  ===========================================
`trace_origin`        family text in the origin       consumption with family text or a seeded lot
`trace_consumption`   consumption with family text    that, and carrier consumption of seeded lots
`trace_full_history`  family text anywhere            every row of a seeded lot
====================  ==============================  ===========================================

Lots are matched exactly. Null and blank lots are treated as ordinary values, so they can be seeded too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matflow.functions.aggregates import sum_abs, measure_columns
from matflow.functions.text import is_not_blank, matches
from matflow.operators.joins import lookup_join
from matflow.operators.ranking import top_n_per_group
from matflow.spec import DEFAULT_FAMILY, FamilySpec

# Display columns for a traced movement.
TRACE_COLUMNS = (
    "movement_id",
    "entry_date",
    "material",
    "description",
    "warehouse",
    "lot",
    "order_id",
    "movement_type",
    "quantity",
    "amount",
)


def seeded_lots(movements: DataFrame, seed_condition: Column) -> DataFrame:
    """Return the distinct lots of the rows that satisfy `seed_condition`."""
    return movements.where(seed_condition).select("lot").distinct()


def get_origin_lots(
    movements: DataFrame, spec: FamilySpec = DEFAULT_FAMILY
) -> DataFrame:
    """Return the lots whose description in the origin warehouse matches the family."""
    return seeded_lots(movements, spec.in_origin() & spec.seeds_lot())


def with_seed_flag(df: DataFrame, seeds: DataFrame) -> DataFrame:
    """Add `is_seeded`: whether the row's lot is among the distinct lots in `seeds`."""
    joined = lookup_join(
        df, seeds.withColumn("is_seeded", F.lit(True)), "lot", match_null=True
    )
    return joined.withColumn("is_seeded", F.col("is_seeded").isNotNull())


def trace_lots(
    movements: DataFrame,
    seeds: DataFrame,
    in_scope: Column,
    is_direct: Column,
    heir: Column,
) -> DataFrame:
    """Return the `in_scope` rows that satisfy `is_direct`, or satisfy `heir` and have a lot in the distinct `seeds`.

    Adds `is_direct` and `is_inherited`, which can both be true. The predicates must not be null in scope.
    """
    candidates = movements.where(in_scope & (is_direct | heir))
    return (
        with_seed_flag(candidates, seeds)
        .withColumns(
            {"is_direct": is_direct, "is_inherited": F.col("is_seeded") & heir}
        )
        .where(F.col("is_inherited") | F.col("is_direct"))
        .drop("is_seeded")
    )


def lineage_label(is_direct: Column, spec: FamilySpec = DEFAULT_FAMILY) -> Column:
    return F.when(is_direct, spec.direct_label).otherwise(spec.inherited_label)


def trace_origin(
    movements: DataFrame,
    spec: FamilySpec = DEFAULT_FAMILY,
    seeds: DataFrame | None = None,
) -> DataFrame:
    """Return the family's consumption under any name, using the origin warehouse as the source of truth for lots.

    Adds `is_direct`, `is_inherited` and the `lineage` label. Pass `seeds` to reuse a `get_origin_lots` result.
    """
    seeds = get_origin_lots(movements, spec) if seeds is None else seeds
    family = trace_lots(
        movements, seeds, spec.is_consumption(), spec.names_family(), heir=F.lit(True)
    )
    return family.withColumn("lineage", lineage_label(F.col("is_direct"), spec))


def trace_consumption(
    movements: DataFrame, spec: FamilySpec = DEFAULT_FAMILY
) -> DataFrame:
    """Return consumption booked as the family, plus carrier consumption from the same lots."""
    seeds = seeded_lots(movements, spec.is_consumption() & spec.seeds_lot())
    return trace_lots(
        movements,
        seeds,
        spec.is_consumption(),
        spec.names_family(),
        spec.names_carrier(),
    )


def trace_full_history(
    movements: DataFrame, spec: FamilySpec = DEFAULT_FAMILY
) -> DataFrame:
    """Return the full history of every lot that was ever described as the family. Adds `is_direct`."""
    history = lookup_join(
        movements,
        seeded_lots(movements, spec.seeds_lot()),
        "lot",
        "left_semi",
        match_null=True,
    )
    return history.withColumn("is_direct", spec.names_family())


def compare_trace_rules(
    movements: DataFrame, spec: FamilySpec = DEFAULT_FAMILY
) -> DataFrame:
    """Aggregate the rows of `trace_full_history` by material and by which of the two narrower rules match them.

    The seeds of all three rules share one lookup table, so the movements are joined only once.
    """
    seeds = (
        movements.where(spec.seeds_lot())
        .groupBy("lot")
        .agg(
            F.bool_or(spec.in_origin()).alias("seeded_in_origin"),
            F.bool_or(spec.is_consumption()).alias("seeded_by_use"),
        )
    )

    def matches_rule(is_inherited: Column) -> Column:
        return F.coalesce(
            spec.is_consumption() & (is_inherited | spec.names_family()), F.lit(False)
        )

    return (
        lookup_join(movements, seeds, "lot", "inner", match_null=True)
        .groupBy(
            "material",
            matches_rule(F.col("seeded_in_origin")).alias("in_origin"),
            matches_rule(F.col("seeded_by_use") & spec.names_carrier()).alias(
                "in_consumption"
            ),
        )
        .agg(*measure_columns("n_rows", "n_orders", "n_lots", "quantity"))
    )


def trace_families(
    movements: DataFrame, patterns: Sequence[str], spec: FamilySpec = DEFAULT_FAMILY
) -> DataFrame:
    """Aggregate consumption per family and month, split into direct and hidden (booked under another name).

    Each pattern defines a family, traced by the origin rule with the warehouses and movement types of `spec`.
    Each seeded lot holds an array of its families, so the movements are joined once for any number of patterns.
    """
    matched_families = F.array_compact(
        F.array(
            [
                F.when(matches(F.col("description"), pattern), pattern)
                for pattern in dict.fromkeys(patterns)
            ]
        )
    ).cast("array<string>")
    seeds = (
        movements.where(spec.in_origin() & spec.may_seed())
        .select("lot", F.explode(matched_families).alias("family"))
        .groupBy("lot")
        .agg(F.collect_set("family").alias("seeded"))
    )
    consumption = movements.where(spec.is_consumption() & F.col("month").isNotNull())
    is_direct = F.col("is_direct")
    return (
        lookup_join(consumption, seeds, "lot", match_null=True)
        .withColumn("named", matched_families)
        .withColumn(
            "family", F.explode(F.array_union("named", F.coalesce("seeded", "named")))
        )
        .withColumn("is_direct", F.array_contains("named", F.col("family")))
        .groupBy("family", "month")
        .agg(
            F.count_if(is_direct).alias("n_direct"),
            F.count_if(~is_direct).alias("n_hidden"),
            sum_abs("quantity", is_direct).alias("direct_quantity"),
            sum_abs("quantity", ~is_direct).alias("hidden_quantity"),
            *measure_columns("n_orders", "n_lots"),
        )
    )


def build_rebooking_matrix(
    movements: DataFrame, spec: FamilySpec = DEFAULT_FAMILY
) -> DataFrame:
    """Aggregate consumption booked under a code other than the lot's origin material, per pair of codes.

    A lot's origin material is its most frequent one in the origin warehouse; ties go to the smallest code.
    """
    valid_movements = movements.where(
        F.col("material").isNotNull() & is_not_blank(F.col("lot"))
    )
    material_counts = (
        valid_movements.where(spec.in_origin())
        .groupBy("lot", F.col("material").alias("origin_material"))
        .count()
    )
    origins = top_n_per_group(
        material_counts, ["lot"], [F.desc("count"), F.asc("origin_material")], 1
    )
    return (
        lookup_join(
            valid_movements.where(spec.is_consumption()),
            origins.select("lot", "origin_material"),
            "lot",
            "inner",
        )
        .where(F.col("material") != F.col("origin_material"))
        .groupBy("origin_material", F.col("material").alias("booked_material"))
        .agg(*measure_columns("n_rows", "n_lots", "n_orders", "quantity", "amount"))
    )
