"""Parsers for the ERP's text formats: keys, numbers with a trailing minus and compact dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from matflow.functions.text import strip_whitespace

# Quantities and amounts use decimals so that sums do not depend on the order of addition.
MEASURE_TYPE = "decimal(24,6)"

# Group 1 captures the number without surrounding whitespace or trailing minus signs.
_NUMBER_BODY = r"(?U)^\s*+([-+0-9.,eE]*?)-*+\s*+\z"
_TRAILING_MINUS = r"(?U)-\s*+\z"

# Exponents the decimal cast cannot handle: it rejects '0e99', hangs on '1e-99999999' and fails on '1e2147483647'.
_EXTREME_ZERO = r"^[-+]?(?=\.?[0-9])(?:0*+\.?0*+[eE][-+]?[0-9]+|[0-9]*+\.?[0-9]*+[eE]-0*+[0-9]{5,})\z"
_EXTREME_EXPONENT = r"[eE]\+?0*+[0-9]{5,}"


def pad_key(text: Column, width: int) -> Column:
    """Strip whitespace and left-pad with zeros to `width`. Unlike plain `lpad`, longer keys are not truncated."""
    key = strip_whitespace(text)
    return F.lpad(key, F.greatest(F.length(key), F.lit(width)), "0")


def normalize_product_key(text: Column) -> Column:
    """Strip whitespace and remove leading zeros from all-digit keys. A cast would corrupt codes like '71E8'."""
    return F.regexp_replace(strip_whitespace(text), r"^0+(?=[0-9]+\z)", "")


def parse_signed_number(text: Column) -> Column:
    """Parse a string like '1,234.50-' as a decimal with scale 6, returning null if it is invalid.

    Commas are thousands separators, and a trailing minus negates the preceding number.
    """
    return F.coalesce(_parse_number_fast(text), _parse_number_fallback(text))


def _parse_number_fast(text: Column) -> Column:
    """Parse the common number format without a regular expression.

    Adding an explicit sign and exponent makes the cast reject anything but a plain number between them.
    """
    length = F.length(text)
    signed = F.when(
        text.endswith("-"), F.concat(F.lit("-"), F.left(text, length - 1))
    ).otherwise(F.concat(F.lit("+"), text))
    number = F.concat(F.replace(signed, F.lit(",")), F.lit("e0")).try_cast(MEASURE_TYPE)
    is_ascii = length == F.octet_length(text)
    return F.when(is_ascii, number)


def _parse_number_fallback(text: Column) -> Column:
    body = F.replace(F.regexp_extract(text, _NUMBER_BODY, 1), F.lit(","))
    sanitized = F.regexp_replace(
        F.regexp_replace(body, _EXTREME_ZERO, "0"), _EXTREME_EXPONENT, "e9999"
    )
    sign = F.when(text.rlike(_TRAILING_MINUS), -1).otherwise(1)
    return (sanitized.try_cast(MEASURE_TYPE) * sign).cast(MEASURE_TYPE)


def parse_compact_date(text: Column) -> Column:
    """Parse exactly eight digits as a valid yyyyMMdd date in year 1 or later, returning null for anything else."""
    iso_date = F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return F.when(text.rlike(r"^(?!0000)[0-9]{8}\z"), iso_date.try_cast("date"))
