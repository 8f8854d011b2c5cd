import math
import random
from collections import Counter

import numpy as np
import pytest

from matflow.llm import fertility, queries
from matflow.llm.tokens import Vocabulary
from tests.llm.texts import (
    assert_matches_sql,
    collect_by_id,
    frame,
    generate_text,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def vocabularies():
    return [Vocabulary.load(name) for name in queries.FERTILITY_VOCABULARIES]


def test_sample_data_matches_reference_counts_and_quality_labels(spark, medium_dir):
    result_df = queries.document_quality(spark, medium_dir)
    assert_matches_sql(
        result_df,
        "word_counts",
        documents=spark.read.parquet(f"{medium_dir}/documents.parquet"),
    )
    labeled_df = result_df.where("NOT base_failed").join(
        spark.read.parquet(f"{medium_dir}/labels.parquet"), "doc_id"
    )
    confusion_matrix = Counter(
        map(tuple, labeled_df.select("quality", "kept").collect())
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] >= 4 * confusion_matrix[0, True]


def test_bands_are_computed_per_language_and_script(spark, vocabularies):
    rng = random.Random(0)
    # Synthetic defects: random letters, out-of-vocabulary runes, a repeated separator and a wrong language label.
    noise = " ".join("".join(rng.choices("qxzjkvw1907", k=9)) for _ in range(200))
    runes = " ".join(
        "".join(chr(0x16A0 + rng.randrange(70)) for _ in range(5)) for _ in range(200)
    )
    rows = [(n, generate_text(n, 200), "north") for n in range(12)] + [
        (n, generate_text(n, 200, "east"), None) for n in range(20, 26)
    ]
    rows += [
        (30, noise, "north"),
        (31, runes, "north"),
        (32, generate_text(32, 200).replace(" ", " | "), "north"),
    ]
    result = collect_by_id(
        fertility.evaluate_quality(frame(spark, rows, SCHEMA), vocabularies)
    )

    assert [doc_id for doc_id, row in sorted(result.items()) if not row.kept] == [
        30,
        31,
        32,
    ]
    assert "chars_per_token" in result[30].outside
    assert "byte_fallback_share" in result[31].outside
    assert "token_entropy" in result[32].outside
    assert result[20].band_group == "CYRILLIC"


def test_handles_edge_case_rows(spark, vocabularies):
    rows = [
        (1, None, None),
        (2, "", "north"),
        (3, " \t\r\n\x0b\x0c\n \n \n", None),
        (4, "a b c a b c d\n<é 😀> #\na b c a b c d\n a b c a b c d", "north"),
        (5, "x x x x", "north"),
        (6, "x x x", "north"),
        (7, generate_text(7, 400_000), "north"),
        (None, "no id", "north"),
    ]
    df = with_conflicting_columns(
        frame(spark, rows + rows[4:5], SCHEMA),
        "n_words",
        "kept",
        "script",
        "language",
        "band_group",
    )
    result = fertility.evaluate_quality(df, vocabularies).collect()
    assert Counter(tuple(row[:8]) for row in result if row.doc_id != 7) == {
        (1, 0, 0, 0, 0, 0, True, False): 1,
        (2, 0, 0, 0, 0, 0, True, False): 1,
        (3, 0, 0, 0, 0, 0, True, False): 1,
        (4, 23, 27, 3, 1, 21, True, False): 1,
        (5, 4, 4, 0, 0, 4, True, False): 2,
        (6, 3, 3, 0, 0, 0, True, False): 1,
        (None, 2, 4, 0, 0, 0, True, False): 1,
    }
    assert [row.n_words for row in result if row.doc_id == 7] == [400_000]
    assert (
        fertility.evaluate_quality(frame(spark, [], SCHEMA), vocabularies).count() == 0
    )


def test_entropy_is_averaged_over_equal_sized_windows():
    def normalized_entropy(window):
        probabilities = [n / len(window) for n in Counter(window).values()]
        return -sum(p * math.log2(p) for p in probabilities) / math.log2(len(window))

    ids = np.random.default_rng(0).integers(0, 40, 262, dtype=np.uint16)
    entropies = fertility._window_entropy(ids, np.array([0, 0, 1, 11, 262]))
    assert entropies == pytest.approx(
        [
            0,
            0,
            normalized_entropy(ids[1:11]),
            (normalized_entropy(ids[11:136]) + normalized_entropy(ids[136:])) / 2,
        ]
    )
