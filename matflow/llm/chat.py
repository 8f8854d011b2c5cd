"""Render conversations as training text, with round-trip validation of every turn.

A turn that contains a control string could terminate early or inject another role. To prevent this, each
turn is rendered, parsed back and compared with its source, using stricter escaping until the two match.
Ordinary text passes on the first attempt and is left unchanged. All logic uses Spark SQL expressions.

    conversation := turn*
    turn         := turn_start content text_start content turn_end
    content      := any characters among which no control string begins
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matflow.operators.ranking import with_running_total

# Characters are escaped as numeric character references, such as `&#60;` for `<`.
_ESCAPE_CHARACTERS = "&#0123456789;"


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters for a turn's role and text, plus the tokenizer's other special tokens."""

    turn_start: str = "<s>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = (
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "<unk>",
        "<|endoftext|>",
    )

    def __post_init__(self) -> None:
        if any(control[:1] in _ESCAPE_CHARACTERS for control in self.controls):
            raise ValueError(
                f"A control string may not be empty or begin with one of {_ESCAPE_CHARACTERS}"
            )
        if any(
            control.startswith(prefix)
            for control, prefix in permutations(self.controls, 2)
        ):
            raise ValueError("No control string may begin with another one.")

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.text_start, self.turn_end, *self.reserved)

    @property
    def openers(self) -> str:
        """The distinct first characters of the control strings."""
        return "".join(sorted({control[0] for control in self.controls}))


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
) -> DataFrame:
    """Render `conv_id, turn, role, text` rows as `conv_id, formatted, loss_mask, n_escaped`.

    `loss_mask` has one span per `trained_role` text, excluding delimiters. Each span has a zero-based `start`
    and a `length` in code points of `formatted`, and `byte_start` and `byte_length` in UTF-8 bytes.
    `n_escaped` counts the turns that needed escaping to round-trip.

    Turns are ordered by `turn`, nulls last, with ties broken by role and text. Duplicate rows become duplicate
    turns. A null role or text is treated as empty, and rows with a null `conv_id` form one conversation. Other
    columns are ignored, and empty input returns no rows. Turns are validated before the shuffle, but each
    conversation is aggregated into a single value that must fit in memory; `format_in_parts` has no such limit.
    """
    return _assemble_conversations(
        _render_turns(turns, template), ["conv_id"], template, trained_role
    )


def format_in_parts(
    turns: DataFrame,
    part_chars: int = 1_000_000,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
) -> DataFrame:
    """Render conversations of any size like `format_conversations`, with one row per `conv_id, part`.

    The rendered conversation is divided into ranges of `part_chars` code points, numbered from 0, and each
    part holds the complete turns that start in its range. A part can therefore be parsed independently and has
    its own loss mask, and concatenating the parts in order gives the full text. Each task sorts and holds only
    its own portion of a conversation. Nulls and duplicates are handled as in `format_conversations`.
    """
    if part_chars < 1:
        raise ValueError("part_chars must be at least 1.")
    turn_length = F.length(_concat_turn(template))
    rendered = _render_turns(turns, template).withColumn(
        "order", F.struct(*_turn_sort_keys(template))
    )
    with_offsets = with_running_total(
        rendered, ["conv_id"], ["order"], turn_length
    ).withColumn("start", F.col("running") - turn_length)
    parts = with_offsets.withColumn("part", F.expr(f"start div {part_chars}"))
    return _assemble_conversations(parts, ["conv_id", "part"], template, trained_role)


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse rendered text into an array of unescaped `role, text` structs, or null if it is malformed."""
    openers = re.escape(template.openers)
    # Possessive quantifiers never backtrack, so matching takes linear time and constant stack space.
    content_pattern = f"((?:[^{openers}]++|(?!{'|'.join(map(re.escape, template.controls))})[{openers}])*+)"
    turn_pattern = content_pattern.join(
        map(re.escape, (template.turn_start, template.text_start, template.turn_end))
    )
    roles, texts = (
        F.regexp_extract_all(formatted, F.lit(turn_pattern), group) for group in (1, 2)
    )
    parsed_turns = F.zip_with(
        roles,
        texts,
        lambda role, text: F.struct(
            _unescape(role, template).alias("role"),
            _unescape(text, template).alias("text"),
        ),
    )
    return F.when(formatted.rlike(rf"\A(?:{turn_pattern})*+\z"), parsed_turns)


def extract_masked_text(
    formatted: Column, loss_mask: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the unescaped text of all loss mask spans, concatenated without a separator."""

    def extract_spans(encoded: Column) -> Column:
        return F.transform(
            loss_mask,
            lambda span: F.substring(
                encoded, span["byte_start"] + 1, span["byte_length"]
            ),
        )

    # Wrapping the text in a single-element array makes Spark encode it once instead of once per span.
    segments = F.transform(F.array(formatted.cast("binary")), extract_spans)[0]
    return F.array_join(
        F.transform(
            segments, lambda segment: _unescape(segment.cast("string"), template)
        ),
        "",
    )


def _render_turns(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    role, text = (
        F.make_valid_utf8(F.coalesce(name, F.lit(""))).alias(name)
        for name in ("role", "text")
    )
    sanitized = turns.select("conv_id", "turn", role, text)
    return sanitized.select(
        "conv_id", "turn", "role", F.inline(F.array(_render_round_trip_turn(template)))
    )


def _concat_turn(template: ChatTemplate) -> Column:
    return F.concat("head", "body", F.lit(template.turn_end))


def _turn_sort_keys(template: ChatTemplate) -> list[Column]:
    return [
        F.col("turn").isNull(),
        F.col("turn"),
        F.col("role"),
        _unescape(F.col("body"), template),
    ]


def _assemble_conversations(
    rendered: DataFrame, keys: list[str], template: ChatTemplate, trained_role: str
) -> DataFrame:
    """Concatenate each group's rendered turns and compute the loss mask for `trained_role`."""
    turn_window = Window.partitionBy(*keys).orderBy(*_turn_sort_keys(template))
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_turn = _concat_turn(template)

    def build_span_columns(
        length_fn: Callable[[Column], Column], prefix: str
    ) -> list[Column]:
        start = (
            F.sum(length_fn(full_turn)).over(cumulative_window)
            - length_fn(full_turn)
            + length_fn(F.col("head"))
        )
        return [
            start.alias(f"{prefix}start"),
            length_fn(F.col("body")).cast("long").alias(f"{prefix}length"),
        ]

    with_spans = rendered.withColumns(
        {
            "number": F.row_number().over(turn_window),
            "span": F.struct(
                *build_span_columns(F.length, ""),
                *build_span_columns(F.octet_length, "byte_"),
            ),
        }
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("number", full_turn.alias("whole")))
    )
    return with_spans.groupBy(*keys).agg(
        F.array_join(sorted_turns["whole"], "").alias("formatted"),
        F.sort_array(
            F.collect_list(F.when(F.col("role") == trained_role, F.col("span")))
        ).alias("loss_mask"),
        F.count_if("escaped").alias("n_escaped"),
    )


def _render_round_trip_turn(template: ChatTemplate) -> Column:
    """Return `head, body, escaped` for the first rendering that round-trips to the row's role and text.

    The first attempt escapes nothing, the second escapes control strings, and the third escapes every character
    that could start a control string or an escape sequence. Each is evaluated only if the earlier ones failed.
    """
    expected = F.array(F.struct("role", "text"))
    attempts = []
    for escape_targets in ((), template.controls, ("&", *template.openers)):
        role, body = (_escape(F.col(name), escape_targets) for name in ("role", "text"))
        head = F.concat(F.lit(template.turn_start), role, F.lit(template.text_start))
        round_trips = (
            parse_turns(F.concat(head, body, F.lit(template.turn_end)), template)
            == expected
        )
        rendered = F.struct(
            head.alias("head"),
            body.alias("body"),
            F.lit(bool(escape_targets)).alias("escaped"),
        )
        attempts.append(F.when(round_trips, rendered))
    return F.coalesce(
        *attempts, F.raise_error("The chat template cannot represent a turn.")
    )


def _escape(text: Column, targets: tuple[str, ...]) -> Column:
    for target in targets:
        text = F.replace(text, F.lit(target), F.lit(f"&#{ord(target[0])};{target[1:]}"))
    return text


def _unescape(text: Column, template: ChatTemplate) -> Column:
    for character in (*template.openers, "&"):
        text = F.replace(text, F.lit(f"&#{ord(character)};"), F.lit(character))
    return text
