import random
import re
import struct
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal

from pyspark.sql import functions as F

from matflow.functions.parsing import (
    parse_compact_date,
    pad_key,
    normalize_product_key,
    parse_signed_number,
)
from matflow.functions.text import (
    WHITE_SPACE,
    matches,
    format_plain_decimal,
    strip_whitespace,
)
from tests.builders import table


def apply_column_function(spark, func, inputs, data_type="string") -> dict:
    df = table(spark, [(value,) for value in inputs], f"value {data_type}")
    return dict(df.select("value", func(F.col("value"))).collect())


def test_parse_signed_number(spark):
    valid_cases = {
        "123.45-": "-123.45",
        " 1,234.50 ": "1234.5",
        "\t5-\N{NO-BREAK SPACE}": "-5",
        "5--": "-5",
        "-5": "-5",
        "-5-": "5",
        "+.5": "0.5",
        "1.234,56": "1.23456",
        "1e3": "1000",
        "1E-3-": "-0.001",
        "0.0000005-": "-0.000001",
        "0.00000049": "0",
        "1e-99999999": "0",
        "0e99": "0",
        "999999999999999999.999999": "999999999999999999.999999",
    }
    invalid_inputs = [
        "",
        "-",
        ".",
        ",",
        "abc",
        "1d",
        "inf",
        "NaN",
        "1e18",
        "5 -",
        "5-,",
        "1e2147483647",
        "1_0",
        None,
    ]
    expected = {
        text: Decimal(number) for text, number in valid_cases.items()
    } | dict.fromkeys(invalid_inputs)
    assert apply_column_function(spark, parse_signed_number, expected) == expected


def test_parse_signed_number_matches_reference_on_random_input(spark):
    def parse_reference(text: str) -> Decimal | None:
        text = text.strip(WHITE_SPACE)
        body = text.rstrip("-").replace(",", "")
        if (
            not re.fullmatch(r"[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?", body)
            or abs(float(body)) >= 1e18
        ):
            return None
        number = Decimal(body).quantize(
            Decimal("1e-6"), ROUND_HALF_UP, Context(prec=40)
        )
        return -number if text.endswith("-") else number

    rng = random.Random(1)
    alphabet = "0112599..,,--+e \N{NO-BREAK SPACE}\N{ARABIC-INDIC DIGIT FIVE}"
    inputs = {
        "".join(rng.choices(alphabet, k=rng.randint(1, 8))) for _ in range(20_000)
    }
    assert apply_column_function(spark, parse_signed_number, inputs) == {
        text: parse_reference(text) for text in inputs
    }


def test_pad_key_never_truncates(spark):
    expected = {
        " 42\t": "000000000042",
        "": "000000000000",
        "1234567890123": "1234567890123",
        None: None,
    }
    assert (
        apply_column_function(spark, lambda col: pad_key(col, 12), expected) == expected
    )


def test_normalize_product_key(spark):
    expected = {" 00700 ": "700", "000": "0", "071E8": "071E8", " ": "", None: None}
    assert apply_column_function(spark, normalize_product_key, expected) == expected


def test_parse_compact_date(spark):
    expected = {
        "20240229": date(2024, 2, 29),
        "00010101": date.min,
        "99991231": date.max,
    }
    expected |= dict.fromkeys(
        [
            "20230229",
            "00000000",
            "00000101",
            "",
            "2024-01-01",
            "2024011",
            "20240101\n",
            None,
        ]
    )
    assert apply_column_function(spark, parse_compact_date, expected) == expected


def test_strip_whitespace_removes_only_leading_and_trailing_unicode_whitespace(spark):
    expected = {f"{space}a{space}ñ{space}": f"a{space}ñ" for space in WHITE_SPACE} | {
        "~ ": "~",
        "~~": "~~",
    }
    assert apply_column_function(spark, strip_whitespace, expected) == expected


def test_matches_is_case_insensitive_for_non_ascii(spark):
    expected = {"LÁMINA PU": True, "XY30": True, "lamina": False, None: False}
    assert (
        apply_column_function(spark, lambda col: matches(col, "lámina|y3"), expected)
        == expected
    )


def test_format_plain_decimal_returns_shortest_string_without_exponent(spark):
    def format_reference(number: float) -> str:
        text = format(Decimal(repr(number)), "f")
        return text if "." in text else f"{text}.0"

    rng = random.Random(1)
    numbers = [
        0.0,
        3.0,
        0.0005,
        -0.0005,
        0.002,
        1e7,
        12345678.9,
        2e23,
        1e-300,
        0.1 + 0.2,
    ]
    numbers += [
        float(f"{rng.randint(1, 10**6)}e{rng.randint(-25, 25)}") for _ in range(2_000)
    ]
    numbers += [
        struct.unpack("f", struct.pack("f", rng.uniform(0, 20)))[0]
        for _ in range(2_000)
    ]
    numbers += [rng.random() * 10 ** rng.randint(-9, 9) for _ in range(2_000)]
    assert apply_column_function(spark, format_plain_decimal, numbers, "double") == {
        number: format_reference(number) for number in numbers
    }
