"""Test that the models return the expected rows and outperform their baselines on held-out data."""

import math
from collections import Counter
from datetime import date, datetime
from statistics import mean, median, mode

import pytest
from pyspark.sql import functions as F

from matflow import PlantTables, TableFolder, schemas
from matflow.models import (
    composition,
    family_quantity,
    forecast,
    misbooked_lots,
    prepack_days,
    recipe_families,
)
from matflow.models.fitting import DEFAULT_CUTOFF, load_model
from matflow.operators.cleaning import clean_layers, clean_notifications
from matflow.operators.recipes import build_order_recipes
from matflow.operators.status import get_latest_order_product
from tests.builders import cleaned, layer, movement, notification, table, values
from tests.comparison import assert_same_rows, select


@pytest.fixture(scope="module")
def plant(spark, medium_dir) -> PlantTables:
    return PlantTables(spark, medium_dir)


def get_model_inputs(plant: PlantTables) -> tuple:
    return plant.movements, get_latest_order_product(plant.notifications), plant.layers


def relative_absolute_error(
    pairs: list[tuple[float | None, float]], baseline: float
) -> float:
    assert all(math.isfinite(predicted) and predicted >= 0 for _, predicted in pairs)
    labeled = [(actual, predicted) for actual, predicted in pairs if actual is not None]
    return sum(abs(actual - predicted) for actual, predicted in labeled) / sum(
        abs(actual - baseline) for actual, _ in labeled
    )


def test_prepack_days(plant, medium_dir, folder):
    query = """
        SELECT order_id, start_date, if(packed_date >= start_date, packed_date - start_date, NULL), packed_date
        FROM order_milestones
    """
    orders = select(medium_dir, query, "order_milestones")
    result = prepack_days.predict_prepack_days(
        plant.movements, plant.notifications, folder
    )
    expected = sorted(order[:3] for order in orders if order[1] >= DEFAULT_CUTOFF)
    assert values(result.rows, "order_id", "start_date", "actual_days") == expected
    baseline = median(
        days
        for _, _, days, packed_date in orders
        if days is not None and packed_date < DEFAULT_CUTOFF
    )
    error_ratio = relative_absolute_error(
        values(result.rows, "actual_days", "predicted_days"), baseline
    )
    assert (
        error_ratio
        == pytest.approx(result.evaluation.model / result.evaluation.baseline)
        and error_ratio < 0.7
    )
    assert load_model(TableFolder(plant.spark, folder.path)).stages


def test_family_quantity(plant, medium_dir, folder):
    query = """
        SELECT order_id, product, family_quantity, order_date
        FROM family_orders SEMI JOIN distinct_layers USING (product)
        WHERE order_id <> '000000000000' AND order_date IS NOT NULL
    """
    orders = select(medium_dir, query, "family_orders", "distinct_layers")
    predictions_df = family_quantity.predict_family_quantity(
        *get_model_inputs(plant), folder
    ).rows
    expected = [order[:3] for order in orders if order[3] >= DEFAULT_CUTOFF]
    assert_same_rows(
        values(predictions_df, "order_id", "product", "family_quantity"), expected
    )
    baseline = median(order[2] for order in orders if order[3] < DEFAULT_CUTOFF)
    assert (
        relative_absolute_error(
            values(predictions_df, "family_quantity", "expected_quantity"), baseline
        )
        < 0.5
    )


def test_composition_beats_majority_class_without_label_leakage(
    plant, medium_dir, folder
):
    query = """
        SELECT order_id, composition, coalesce(composition IS NOT NULL AND order_date < '2025-01-01', false)
        FROM family_orders LEFT JOIN layer_composition USING (product)
        WHERE order_id <> '000000000000'
    """
    orders = select(medium_dir, query, "family_orders", "layer_composition")
    train_labels = {order: label for order, label, is_training in orders if is_training}
    movements_df, latest_product_df, layers_df = get_model_inputs(plant)
    rows = values(
        composition.predict_composition(
            movements_df, latest_product_df, layers_df, folder
        ).rows
    )
    assert [row[:2] for row in rows] == sorted(
        order[:2] for order in orders if not order[2]
    )
    assert {predicted for _, _, predicted in rows} <= set(train_labels.values())
    accuracy_gains = [
        (actual == predicted) - (actual == mode(train_labels.values()))
        for _, actual, predicted in rows
        if actual
    ]
    assert mean(accuracy_gains) > 0.3

    train_only_result = composition.predict_composition(
        movements_df,
        latest_product_df.where(F.col("order_id").isin(*train_labels)),
        layers_df,
        folder,
    )
    assert values(train_only_result.rows, "order_id", "predicted_composition") == [
        (row[0], row[2]) for row in rows
    ]


def test_forecast(plant, medium_dir, folder):
    query = """
        SELECT material, month, coalesce(sum(abs(quantity)), 0)::DOUBLE FROM typed_movements
        WHERE is_issue AND material IS NOT NULL AND month IS NOT NULL GROUP BY ALL
    """
    usage = {
        (material, month): total
        for material, month, total in select(medium_dir, query, "typed_movements")
    }
    active_month_counts = Counter(
        material for material, month in usage if month.year < 2026
    )
    expected = [
        (
            material,
            month,
            usage.get((material, month), 0.0),
            usage.get((material, month.replace(year=2025)), 0.0),
        )
        for material, n_months in active_month_counts.items()
        if n_months >= 24
        for month in (date(2026, month_number, 1) for month_number in range(1, 7))
    ]
    result = forecast.forecast_consumption(plant.movements, folder)
    assert_same_rows(values(result.rows.drop("forecast_quantity")), expected)
    assert result.evaluation.model < 0.75 * result.evaluation.baseline

    train_only_result = forecast.forecast_consumption(
        plant.movements.where("year < 2026"), folder
    )
    assert_same_rows(
        values(train_only_result.rows.drop("actual_quantity")),
        values(result.rows.drop("actual_quantity")),
    )


def test_seasonal_trend_fit_is_robust_to_outliers():
    def true_workload(month: int) -> float:
        return (200 + month) * (1.2 if month % 12 in (5, 6) else 1.0)

    model = forecast.SeasonalTrend.fit(
        {month: true_workload(month) for month in range(-60, 0)}
        | {-7: 1e6, -20_000: 1.0}
    )
    assert [model.at(month) for month in range(12)] == pytest.approx(
        [true_workload(month) for month in range(12)], rel=0.02
    )


@pytest.mark.parametrize("n_recipes", [1, 2, 3])
def test_clustering_handles_fewer_recipes_than_clusters(spark, folder, n_recipes):
    order_descriptions = [
        (str(n), text)
        for n in range(1, 7)
        for text in (f"y3 {n % n_recipes}", *"abcdefgh")
    ]
    movements_df = cleaned(
        spark,
        [movement(orden=order, texto_mate=text) for order, text in order_descriptions],
    )
    clusters_df = recipe_families.cluster_recipes(
        build_order_recipes(movements_df), folder
    )
    assert (
        sorted(Counter(values(clusters_df, "family_id")).values())
        == [6 // n_recipes] * n_recipes
    )


def test_family_lots_score_high_when_origin_rows_are_held_out(
    plant, medium_dir, folder
):
    query = "SELECT lot, bool_or(is_direct) FROM typed_movements WHERE warehouse = 'IM02' AND lot > '' GROUP BY lot"
    holdout_labels = dict(sorted(select(medium_dir, query, "typed_movements"))[::3])
    movements_df, latest_product_df, layers_df = get_model_inputs(plant)
    is_holdout = F.col("lot").isin(*holdout_labels) & (F.col("warehouse") == "IM02")
    result = misbooked_lots.score_lots(
        movements_df.where(~is_holdout.eqNullSafe(True)),
        latest_product_df,
        layers_df,
        folder,
    )
    labeled_scores = [
        (holdout_labels[lot], score)
        for lot, score in values(result.rows, "lot", "score")
        if lot in holdout_labels
    ]
    positive_scores, negative_scores = (
        [score for label, score in labeled_scores if label is target]
        for target in (True, False)
    )
    assert (
        mean(
            positive > negative
            for positive in positive_scores
            for negative in negative_scores
        )
        > 0.9
    )
    assert result.evaluation.model < result.evaluation.baseline


def test_models_handle_single_training_order(example, folder):
    cutoff = date(2024, 1, 8)
    composition_df = composition.predict_composition(
        *get_model_inputs(example), folder, cutoff
    ).rows
    assert values(composition_df, "predicted_composition") == ["Y3x2+MODMEDx1"] * 3
    days_df = prepack_days.predict_prepack_days(
        example.movements, example.notifications, folder, cutoff
    ).rows
    assert values(days_df, "predicted_days") == pytest.approx([1] * 4)
    assert (
        family_quantity.predict_family_quantity(
            *get_model_inputs(example), folder, cutoff
        ).rows.count()
        == 2
    )


def test_recipes_differing_only_in_rarest_description_get_separate_clusters(
    spark, folder
):
    common_descriptions = [f"common {i}" for i in range(4_100)]
    orders = [
        (str(n), f"recipe {n % 8}", [*common_descriptions, f"rare {n % 8}"])
        for n in range(1, 25)
    ]
    recipes_df = table(
        spark, orders, "order_id string, recipe string, members array<string>"
    )
    assert set(
        values(recipe_families.cluster_recipes(recipes_df, folder), "family_id")
    ) == set(range(8))


def test_rarest_material_feature_can_determine_prediction(spark, folder):
    movement_rows, notification_rows = [], []
    for order_number in range(1, 63):
        year = 2024 if order_number <= 60 else 2025
        has_rare_material = order_number % 2
        material_codes = [f"common {code}" for code in range(300)] + [
            "rare"
        ] * has_rare_material
        issue_fields = {
            "orden": str(order_number),
            "texto_mate": "y3",
            "registrado_el": f"{year}0101",
        }
        movement_rows += [
            movement(material=code, **issue_fields)
            for code in [*material_codes, material_codes[0]][:301]
        ]
        notification_rows.append(
            notification(
                str(order_number),
                str(7 + has_rare_material),
                datetime(year, 1, 2 + 20 * has_rare_material),
            )
        )
    bom_rows = [
        layer(product, *layer_spec)
        for product in (7, 8)
        for layer_spec in ((1, "SL"), (2, "PU"), (9, "PC"))
    ]
    layers_df = clean_layers(
        table(spark, [*bom_rows, layer(8, 3, "PU")], schemas.BOM_ITEMS)
    )
    movements_df = cleaned(spark, movement_rows)
    notifications_df = clean_notifications(
        table(spark, notification_rows, schemas.NOTIFICATIONS)
    )

    composition_df = composition.predict_composition(
        movements_df, get_latest_order_product(notifications_df), layers_df, folder
    ).rows
    assert [
        predicted
        for _, predicted in values(composition_df, "order_id", "predicted_composition")
    ] == ["OTROSx2", "OTROSx1"]
    days_df = prepack_days.predict_prepack_days(
        movements_df, notifications_df, folder
    ).rows
    assert values(days_df, "predicted_days") == pytest.approx([1, 21], rel=0.05)
