"""Column expressions for matching, trimming and formatting strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points with the Unicode White_Space property.
_WHITE_SPACE_CODES = (
    *range(0x0009, 0x000E),
    0x0020,
    0x0085,
    0x00A0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))


def strip_whitespace(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's `trim` removes only plain spaces."""
    # Trimming by a character set is slow, so skip it for strings that start and end with visible ASCII.
    is_trimmed = text.between("!", "~") & text.substr(-1, 1).between("!", "~")
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def is_not_blank(text: Column) -> Column:
    """Return whether the text contains a non-whitespace character, or null for null input."""
    return strip_whitespace(text) != ""


def matches(text: Column, pattern: str) -> Column:
    """Return whether the Java regex matches anywhere in the text, ignoring case. Null input returns false."""
    return text.isNotNull() & text.rlike(f"(?iu){pattern}")


def format_plain_decimal(number: Column) -> Column:
    """Format a double as the shortest decimal string that round-trips, without an exponent: '3.0', '0.0005'."""
    text = number.cast("string")
    sign = F.when(number < 0, "-").otherwise("")
    return F.when(
        text.contains("E"), F.concat(sign, _format_shortest_decimal(F.abs(number)))
    ).otherwise(text)


def _format_shortest_decimal(magnitude: Column) -> Column:
    # Java can print more digits than needed, so use the lowest precision that round-trips.
    candidates = F.transform(
        F.lit(["%.14e", "%.15e", "%.16e"]),
        lambda fmt: F.call_function("format_string", fmt, magnitude),
    )
    lossless_candidates = F.filter(
        candidates, lambda text: text.cast("double") == magnitude
    )
    return F.get(F.transform(lossless_candidates, _expand_scientific_notation), 0)


def _expand_scientific_notation(scientific: Column) -> Column:
    digits = F.regexp_replace(scientific, r"\.|0*e.*", "")
    n_integer_digits = F.substring_index(scientific, "e", -1).cast("int") + 1
    return (
        F.when(
            n_integer_digits <= 0,
            F.concat(F.lit("0."), F.repeat(F.lit("0"), -n_integer_digits), digits),
        )
        .when(
            n_integer_digits >= F.length(digits),
            F.concat(F.rpad(digits, n_integer_digits, "0"), F.lit(".0")),
        )
        .otherwise(F.overlay(digits, F.lit("."), n_integer_digits + 1, 0))
    )
