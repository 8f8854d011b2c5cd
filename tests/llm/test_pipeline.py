from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from matflow.session import materialize
from tests.llm.texts import frame, generate_text, with_conflicting_columns

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_handles_edge_case_rows(spark, encode):
    footer = generate_text(900, 12)
    original = generate_text(901, 300)
    texts = {n: generate_text(n, 60, "south" if n % 2 else "north") for n in range(160)}
    texts |= {
        200: None,
        202: "",
        204: "12 34",
        206: generate_text(206, 20_000),
        208: original,
        210: f"{original} and more",
    }
    texts |= {
        212: footer,
        214: f"{generate_text(214, 60)}\n{footer}",
        216: f"{footer}\n{generate_text(216, 60)}",
    }
    rows = [
        (n, text, "south" if n % 2 else "north", "hot" if n < 144 else None, 0)
        for n, text in texts.items()
    ]
    rows += [
        rows[150],
        (None, generate_text(902, 60), "north", "hot", None),
        (218, generate_text(218, 60), None, None, None),
    ]
    docs_df = with_conflicting_columns(
        frame(spark, rows, SCHEMA),
        "row",
        "score",
        "rejected",
        "n_dropped",
        "position",
        "length",
    )
    input_dtypes, outputs = docs_df.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, ""), name)
        outputs.append(docs_df.collect())
    identified, trimmed, deduplicated, mixed = (
        {row.doc_id: row for row in output} for output in outputs[:4]
    )

    assert (
        set(texts) - set(identified) == {200, 202, 204}
        and identified[218].lang == "north"
    )
    assert set(identified) - set(trimmed) == {212}
    assert (trimmed[214].text, trimmed[214].n_chars) == (
        generate_text(214, 60),
        len(generate_text(214, 60)),
    )
    assert trimmed[216].text == texts[216]
    assert set(trimmed) - set(deduplicated) == {210, None} and len(outputs[2]) == len(
        deduplicated
    )
    assert Counter(row.source for row in outputs[3]) == {"hot": 64, None: 21}
    assert {(row.score, row.position) for row in outputs[3]} == {("clash", "clash")}
    packed = {doc_id: [] for doc_id in mixed}
    for piece in sorted(outputs[4]):
        packed[piece.doc_id] += np.frombuffer(piece.token_ids, "<u4").tolist()
    assert packed == {doc_id: [*encode(row.text), 1] for doc_id, row in mixed.items()}


def test_failed_run_resumes_after_last_completed_stage(
    spark, folder, tmp_path, monkeypatch
):
    def halve(spark, docs_df, sf_dir):
        return docs_df.where("doc_id % 2 = 0").selectExpr("doc_id div 2 AS doc_id")

    def fail(spark, docs_df, sf_dir):
        raise TimeoutError

    spark.range(16).toDF("doc_id").write.parquet(str(tmp_path / "documents.parquet"))
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", halve), ("second", fail), ("third", halve)],
    )
    with pytest.raises(TimeoutError):
        corpus_pipeline.publish(spark, str(tmp_path), folder, "monday")
    corpus_pipeline.STAGES[1] = ("second", halve)
    assert corpus_pipeline.publish(spark, str(tmp_path), folder, "monday") == [
        "second",
        "third",
    ]
    assert sorted(folder.read("third").collect()) == [(0,), (1,)]
    assert corpus_pipeline.publish(spark, str(tmp_path), folder, "monday") == []
    assert corpus_pipeline.publish(spark, str(tmp_path), folder, "tuesday") == [
        "first",
        "second",
        "third",
    ]


def test_empty_input_produces_empty_output(spark, tmp_path):
    frame(spark, [], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
