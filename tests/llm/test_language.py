import dataclasses
from itertools import combinations

import pytest

from matflow.llm import corpus, language, queries
from tests.llm.texts import (
    SYLLABLES,
    collect_by_id,
    documents,
    frame,
    generate_text,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 80, lang), lang) for n, lang in enumerate([*SYLLABLES] * 8)
    ]
    rows += [
        (50, None, "north"),
        (51, "12 34", "digits"),
        (52, generate_text(52, 80), None),
        (None, "no id", "south"),
    ]
    return language.fit_language_model(
        with_conflicting_columns(frame(spark, rows, SCHEMA), "label", "draw", "size")
    )


def test_held_out_accuracy(spark, medium_dir):
    ground_truth_df = spark.read.parquet(f"{medium_dir}/documents.parquet")
    held_out = (
        queries.document_languages(spark, medium_dir)
        .where("held_out")
        .join(ground_truth_df, "doc_id")
        .collect()
    )
    assert len(held_out) > 200
    assert sum(row.lang_pred == row.lang for row in held_out) >= 0.99 * len(held_out)
    assert sum(row.ambiguous for row in held_out) <= 0.02 * len(held_out)


@pytest.mark.parametrize("n_languages", [2, 3, 4, 9, 40])
def test_codewords_meet_minimum_hamming_distance(n_languages):
    codebook = language.codewords(n_languages)
    assert min((a != b).sum() for a, b in combinations(codebook, 2)) >= max(
        4, codebook.shape[1] / 2
    )


def test_corrects_single_classifier_error(spark, model):
    weights = model.weights.copy()
    weights[:, 0] *= -1
    df = documents(spark, enumerate(generate_text(99, 50, lang) for lang in SYLLABLES))
    result = collect_by_id(
        language.identify_languages(df, dataclasses.replace(model, weights=weights))
    )
    assert [result[n].lang_pred for n in range(3)] == list(SYLLABLES)


def test_handles_edge_case_rows(spark, model):
    mostly_south_text = (
        f"{generate_text(1, 100_000, 'north')} {generate_text(2, 300_000, 'south')}"
    )
    mixed_text = f"{generate_text(3, 100, 'north')} {generate_text(4, 100, 'south')}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ́ ² ?!"),
        (4, mostly_south_text),
        (5, mixed_text),
        (6, "漢字 ひらがな"),
    ]
    rows += [
        (7, generate_text(7, 30, "east").upper()),
        (None, generate_text(7, 30, "east")),
    ]
    result = collect_by_id(
        language.identify_languages(
            with_conflicting_columns(documents(spark, rows), "score", "lang_pred"),
            model,
        )
    )

    assert model.languages == ("east", "north", "south")
    assert all(
        (result[n].lang_pred, result[n].score, result[n].rejected) == ("und", 0, True)
        for n in (1, 2, 3)
    )
    assert (result[4].lang_pred, result[4].rejected) == ("south", False)
    assert all(result[n].ambiguous and result[n].lang_pred in SYLLABLES for n in (5, 6))
    assert (
        result[7].lang_pred == result[None].lang_pred == "east"
        and 0.9 < result[7].score == result[None].score <= 1
    )


@pytest.mark.parametrize(
    "rows, expected", [([], ("und", 0)), ([(1, "some words", "only")], ("only", 1))]
)
def test_fits_model_with_zero_or_one_language(spark, rows, expected):
    model = language.fit_language_model(frame(spark, rows, SCHEMA))
    row = language.identify_languages(
        documents(spark, [(1, "other words")]), model
    ).first()
    assert (row.lang_pred, row.score, row.rejected) == (*expected, False)
    assert language.identify_languages(documents(spark, []), model).collect() == []


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    rows = [
        (n, f"text {n % 150:05d}", "rare" if n < 3 else "common") for n in range(600)
    ]
    df = frame(spark, rows, "doc_id long, text string, label string")
    sample = corpus.collect_training_sample(df, df, max_texts=100, max_bytes=400)
    assert sorted(sample["label"].to_pylist()) == ["common"] * 20 + ["rare"] * 3
    assert sample == corpus.collect_training_sample(
        df.repartition(5), df, max_texts=40, max_bytes=10**6
    )


def test_save_and_load_preserves_predictions(spark, model, tmp_path):
    df = documents(
        spark, enumerate([None, *(generate_text(99, 50, lang) for lang in SYLLABLES)])
    )
    for name, fitted_model in {
        "full": model,
        "empty": language.fit_language_model(frame(spark, [], SCHEMA)),
    }.items():
        fitted_model.save(spark, f"{tmp_path}/{name}.npz")
        loaded_model = language.LanguageModel.load(spark, f"{tmp_path}/{name}.npz")
        assert collect_by_id(
            language.identify_languages(df, loaded_model)
        ) == collect_by_id(language.identify_languages(df, fitted_model))
