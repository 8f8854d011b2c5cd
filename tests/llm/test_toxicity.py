import math
import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from matflow.errors import ConflictError, SettingsError
from matflow.llm import language, queries, string_kernel, toxicity
from matflow.llm.string_kernel import KernelMachine, SubsequenceKernel
from matflow.llm.words import split_words
from tests.llm.texts import (
    collect_by_id,
    documents,
    frame,
    generate_text,
    with_conflicting_columns,
)

# Synthetic insults.
INSULTS = ["blorpface", "zumbgrub", "fizzwump"]
LABELS_SCHEMA = "doc_id long, toxic int"


def make_text_with_word(seed, n_words, word):
    words = generate_text(seed, n_words).split()
    words.insert(random.Random(seed).randrange(n_words), word)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            n,
            (
                make_text_with_word(n, 40, INSULTS[n % 3])
                if n < 45
                else generate_text(n, 40)
            ),
        )
        for n in range(200)
    ]
    rows += [(200, None), (201, "..."), (202, INSULTS[0])]
    labels = [(n, int(n < 45)) for n in range(200)] + [
        (200, 1),
        (201, 1),
        (202, None),
        (999, 1),
        (None, 0),
        (0, 1),
    ]
    labels_df = with_conflicting_columns(
        frame(spark, labels, LABELS_SCHEMA), "text", "label"
    )
    return toxicity.fit_toxicity_model(documents(spark, rows), labels_df)


def test_kernel_matches_brute_force_subsequence_sum():
    kernel = SubsequenceKernel(lengths=(2, 4), max_gap=2, decay=0.6)

    def compute_features(word):
        word, weights, sum_of_squares = f" {word} ", Counter(), 0
        for length in kernel.lengths:
            for indices in combinations(range(len(word)), length):
                if all(
                    right - left <= kernel.max_gap + 1
                    for left, right in pairwise(indices)
                ):
                    weight = kernel.decay ** (indices[-1] - indices[0] + 1 - length)
                    weights["".join(word[index] for index in indices)] += weight
                    sum_of_squares += weight**2
        return {
            subsequence: weight / math.sqrt(sum_of_squares)
            for subsequence, weight in weights.items()
        }

    words = ["cat", "cart", "banana", "é", "bandana", "ж😀ж"]
    vectors = list(map(compute_features, words))
    expected = np.array(
        [[sum(x[key] * y.get(key, 0) for key in x) for y in vectors] for x in vectors]
    )
    assert kernel.matrix(pa.array(words), pa.array(words)) == pytest.approx(
        expected, abs=1e-5
    )
    coefficients = np.arange(6.0) - 2
    machine = KernelMachine(kernel, pa.array(words), coefficients, -1.0)
    assert machine.margins(pa.array(words)) == pytest.approx(
        expected @ coefficients - 1, abs=1e-4
    )


def test_detects_obfuscated_insults_without_false_positives(spark, model):
    obfuscated = [
        "ZUMBGRUB!",
        "b.l.o.r.p.f.a.c.e",
        "z u m b g r u b",
        "blorxpface",
        "zumbgruub",
        "fi2zzwump",
    ]
    rows = [
        (n, make_text_with_word(n + 500, 40, word)) for n, word in enumerate(obfuscated)
    ]
    rows += [(n, generate_text(n + 500, 40)) for n in range(10, 60)]
    result = collect_by_id(toxicity.score_toxicity(documents(spark, rows), model))
    assert sorted(doc_id for doc_id, row in result.items() if row.predicted) == list(
        range(len(obfuscated))
    )
    assert result[2].worst_word == "zumbgrub"


def test_detects_insults_split_across_words(model):
    # Synthetic insults, deliberately split by spaces.
    splits = ["zum bgr ub", "fi zz wu mp", "blor pfa ce", "bl or pf ac e", "zumb grub"]
    predictions = model.judge(
        pa.array(
            [make_text_with_word(n + 500, 40, split) for n, split in enumerate(splits)]
        )
    )
    assert predictions["worst_word"].to_pylist() == [
        split.replace(" ", "") for split in splits
    ]


def test_learns_toxic_phrase_of_benign_words():
    # A synthetic insult whose individual words are equally common in the non-toxic texts.
    def make_text(n):
        return (
            make_text_with_word(n, 40, "damp biscuit")
            if n % 4 == 0
            else f"biscuit {make_text_with_word(n, 40, 'damp')}"
        )

    model = toxicity._fit_model(
        pa.array(map(make_text, range(200))),
        np.arange(200) % 4 == 0,
        768,
        SubsequenceKernel(),
    )
    predictions = model.judge(pa.array(map(make_text, range(200, 240))))
    assert (
        predictions["worst_word"].to_pylist() == ["dampbiscuit", None, None, None] * 10
    )


@pytest.mark.parametrize(
    "kernel",
    [SubsequenceKernel(), SubsequenceKernel(lengths=(1, 3), max_gap=2, decay=0.6)],
)
def test_window_margins_match_concatenated_words(monkeypatch, kernel):
    monkeypatch.setattr(string_kernel, "_WORDS_AT_ONCE", 25)
    texts = [generate_text(1, 70), "", "a b c", generate_text(2, 40, "east")]
    landmarks = pa.array(
        f"{generate_text(3, 30)} {generate_text(4, 30, 'east')}".split()
    )
    machine = KernelMachine(kernel, landmarks, np.linspace(-1, 2, 60), -1.0)
    expected = []
    for tokens in map(str.split, texts):
        for start in range(len(tokens)):
            spans = [
                "".join(tokens[start:stop])
                for stop in range(start + 1, len(tokens) + 1)
            ]
            expected.append(
                machine.margins(
                    pa.array([span for span in spans if len(span) <= 32])
                ).max()
            )
    words = split_words(pa.array(texts))
    windows = machine.windows(words, machine.margins(words.distinct)[words.codes], 32)
    assert windows.margins == pytest.approx(expected, abs=1e-4)


def test_projection_only_looks_up_subsequences_within_word_bounds():
    class LookupCountingArray(np.ndarray):
        def take(self, indices, **kwargs):
            lookup_counts.append(len(indices))
            return np.asarray(self).take(indices, **kwargs)

    kernel = SubsequenceKernel()
    words = pa.array(["a", *generate_text(1, 50).split()])
    lookup_counts = []
    direction = np.random.default_rng(0).random(
        1 << string_kernel.HASH_BITS, np.float32
    )
    word_indices, hashes, weights = kernel.features(words)
    expected = np.bincount(word_indices, direction[hashes] * weights)
    assert kernel.project(words, direction.view(LookupCountingArray)) == pytest.approx(
        expected, rel=1e-5
    )
    assert sum(lookup_counts) == len(hashes)


def test_handles_edge_case_rows(spark, model):
    long_text = generate_text(0, 400_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?!"),
        (4, long_text),
        (5, f"{long_text} {INSULTS[0]}"),
        (None, "a b"),
    ]
    rows += [(6, long_text.replace(" ", ""))]
    result = collect_by_id(
        toxicity.score_toxicity(
            with_conflicting_columns(documents(spark, rows), "score", "predicted"),
            model,
        )
    )
    assert [result[n].score for n in (1, 2, 3)] == [0, 0, 0]
    assert [result[n].predicted for n in (1, 2, 3, 4, 5, 6, None)] == [
        0,
        0,
        0,
        0,
        1,
        0,
        0,
    ]
    assert toxicity.score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1)]])
def test_predicts_non_toxic_when_training_data_lacks_a_class(spark, labels):
    docs_df = documents(spark, [(1, "some words"), (1, "some words")])
    model = toxicity.fit_toxicity_model(docs_df, frame(spark, labels, LABELS_SCHEMA))
    assert [
        row.predicted for row in toxicity.score_toxicity(docs_df, model).collect()
    ] == [0, 0]


def test_held_out_accuracy(spark, medium_dir):
    labels_df = spark.read.parquet(f"{medium_dir}/labels.parquet")
    held_out = (
        queries.toxicity_scores(spark, medium_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    confusion_matrix = Counter((row.toxic, row.predicted) for row in held_out)
    assert all(0 <= row.score <= 1 for row in held_out)
    assert confusion_matrix[1, 1] >= 2 * (
        confusion_matrix[1, 0] + confusion_matrix[0, 1]
    )


def test_saved_model_round_trips_and_cannot_be_overwritten(spark, model, tmp_path):
    path = f"{tmp_path}/model.npz"
    docs_df = documents(spark, enumerate([None, generate_text(1, 40), *INSULTS]))
    model.save(spark, path)
    loaded = toxicity.ToxicityModel.load(spark, path)
    assert collect_by_id(toxicity.score_toxicity(docs_df, loaded)) == collect_by_id(
        toxicity.score_toxicity(docs_df, model)
    )
    with pytest.raises(ConflictError):
        model.save(spark, path)
    with pytest.raises(SettingsError):
        language.LanguageModel.load(spark, path)
