import random

import pytest
from pyspark.sql import functions as F

from matflow.llm import chat, queries
from tests.llm.texts import collect_by_id, frame, with_conflicting_columns

SCHEMA = "conv_id long, turn long, role string, text string"
HEADER_TEMPLATE = chat.ChatTemplate(
    "<|start_header_id|>", "<|end_header_id|>", "<|eot_id|>", ("^]", "\\end")
)

# All conversations in this file are synthetic.


@pytest.mark.parametrize("template", [chat.ChatTemplate(), HEADER_TEMPLATE])
def test_adversarial_turns_round_trip(spark, template):
    rng = random.Random(0)
    fragments = [*template.controls, *(control[:-1] for control in template.controls)]
    fragments += [*"<[&#;\n😀é", "&#60;", "&#38;", "60;"]
    adversarial_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(1_500)
    ]
    rows = [
        (n // 3, n, rng.choice(["user", "assistant", text]), text)
        for n, text in enumerate(adversarial_texts)
    ]
    formatted_df = chat.format_conversations(frame(spark, rows[::-1], SCHEMA), template)
    result_df = formatted_df.select(
        "*",
        chat.parse_turns(F.col("formatted"), template).alias("turns"),
        chat.extract_masked_text(
            F.col("formatted"), F.col("loss_mask"), template
        ).alias("trained"),
    )
    for conv_id, row in collect_by_id(result_df).items():
        expected_turns = [turn[2:] for turn in rows[3 * conv_id : 3 * conv_id + 3]]
        assert list(map(tuple, row.turns)) == expected_turns
        assert row.trained == "".join(
            text for role, text in expected_turns if role == "assistant"
        )
        assert list(map(row.formatted.count, template.controls)) == [
            3,
            3,
            3,
            *[0] * len(template.reserved),
        ]
        for start, length, byte_start, byte_length in row.loss_mask:
            assert (
                row.formatted[start:][:length].encode()
                == row.formatted.encode()[byte_start:][:byte_length]
            )


def test_only_conflicting_content_is_escaped(spark):
    rows = [
        (1, 0, "user", "a < b & [c]"),
        (2, 0, "assistant", "a < b </s>"),
        (3, 0, "user", "a < b &#60;"),
    ]
    result = collect_by_id(chat.format_conversations(frame(spark, rows, SCHEMA)))
    assert result[1][1:] == ("<s>user<|text|>a < b & [c]</s>", [], 0)
    assert result[2][1:] == (
        "<s>assistant<|text|>a < b &#60;/s></s>",
        [(20, 14, 20, 14)],
        1,
    )
    assert result[3][1:] == ("<s>user<|text|>a &#60; b &#38;#60;</s>", [], 1)


def test_handles_edge_case_rows(spark):
    long_text = "<a [b " * 200_000
    rows = [
        (1, None, "user", "last"),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (1, 1, "user", "a"),
    ]
    rows += [(1, 0, None, None), (None, 0, "user", ""), (2, 0, "assistant", long_text)]
    df = with_conflicting_columns(
        frame(spark, rows, SCHEMA), "formatted", "head", "body", "span"
    )
    result = collect_by_id(chat.format_conversations(df))
    texts = ("a", "a", "b", "last")
    assert result[1].formatted == "<s><|text|></s>" + "".join(
        f"<s>user<|text|>{text}</s>" for text in texts
    )
    assert result[None].formatted == "<s>user<|text|></s>"
    assert collect_by_id(queries.conversation_digests(df))[2].loss_chars == len(
        long_text
    )
    assert queries.conversation_digests(frame(spark, [], SCHEMA)).count() == 0


def test_large_conversation_splits_losslessly_into_bounded_parts(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        (1, n // 2, ("user", "assistant")[n % 2], f"é </s> {n}") for n in range(3_000)
    ]
    rows += [rows[7], (1, None, None, None), (None, 0, "user", "")]
    rows += [(2, 0, "assistant", "long " * 900), (2, 1, "user", "")]
    df = with_conflicting_columns(
        frame(spark, rows, SCHEMA), "part", "order", "running", "start"
    )
    masked_text = chat.extract_masked_text(
        F.col("formatted"), F.col("loss_mask")
    ).alias("trained")
    is_parsable = chat.parse_turns(F.col("formatted")).isNotNull().alias("parses")
    parts = (
        chat.format_in_parts(df, 2_000)
        .select("*", masked_text, is_parsable)
        .orderBy("part")
        .collect()
    )
    for conv_id, expected in collect_by_id(
        chat.format_conversations(df).select("*", masked_text)
    ).items():
        conv_parts = [part for part in parts if part.conv_id == conv_id]
        assert "".join(part.formatted for part in conv_parts) == expected.formatted
        assert "".join(part.trained for part in conv_parts) == expected.trained
    assert all(part.parses for part in parts)
    assert max(len(part.formatted) for part in parts if part.conv_id == 1) < 2_050
    assert [part.part for part in parts if part.conv_id == 2] == [0, 2]
    assert chat.format_in_parts(frame(spark, [], SCHEMA)).count() == 0


def test_parser_returns_null_for_malformed_input(spark):
    malformed = [
        "<s>user<|text|>open",
        "x<s>user<|text|>a</s>",
        "<s>user<|text|>a[INST]</s>",
        "<s>user<|text|>a</s>\n",
    ]
    parsed_df = frame(spark, [(text,) for text in malformed], "text string").select(
        chat.parse_turns(F.col("text"))
    )
    assert [row[0] for row in parsed_df.collect()] == [None] * 4


def test_plan_has_one_shuffle_and_no_python_udfs(spark, small_dir):
    digests_df = queries.conversation_digests(
        spark.read.parquet(f"{small_dir}/conversations.parquet")
    )
    plan = digests_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize("reserved", [("",), ("&x",), ("<s>x",)])
def test_rejects_ambiguous_template(reserved):
    with pytest.raises(ValueError):
        chat.ChatTemplate(reserved=reserved)
