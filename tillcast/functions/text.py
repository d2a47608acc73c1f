"""Strict parsers for text fields. Malformed input returns null instead of raising an error.

Spark's casts alone are too lenient: they accept `2026` and `2026-1-5 junk` as dates and `1d` as a number. A regex
therefore validates the format first, and the cast then validates the value.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    concat,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring_index,
    transform,
    trim,
    try_to_timestamp,
    unix_seconds,
    when,
)

from tillcast.functions.clock import from_epoch_seconds
from tillcast.functions.columns import ColumnOrName, column

_DATE_PATTERN = r"(?!0000)\d\d\d\d-\d\d-\d\d"
_HOUR_MINUTE_PATTERN = r"\d\d:\d\d"
_INTEGER_PATTERN = r"[+-]?+\d++"
_DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def parse_date(text: ColumnOrName) -> Column:
    """Parse a valid `yyyy-MM-dd` date, ignoring surrounding spaces."""
    return _cast_if_matches(trim(text), _DATE_PATTERN, "date")


def parse_timestamp(text: ColumnOrName, other_formats: Sequence[str] = ()) -> Column:
    """Parse `yyyy-MM-dd`, optionally followed by `T` or a space and `HH:mm` or `HH:mm:ss`, as `timestamp_ntz`.

    `other_formats` are fallback Spark datetime patterns, such as `dd/MM/yyyy HH:mm`. Formats are never inferred.
    """
    text = trim(text)
    iso = _cast_if_matches(
        text,
        rf"{_DATE_PATTERN}(?:[T ]{_HOUR_MINUTE_PATTERN}(?::\d\d)?+)?+",
        "timestamp_ntz",
    )
    utc_fallbacks = [
        try_to_timestamp(concat(text, lit(" Z")), lit(f"{fmt} X"))
        for fmt in other_formats
    ]
    return coalesce(
        iso, *[from_epoch_seconds(unix_seconds(instant)) for instant in utc_fallbacks]
    )


def parse_minute(text: ColumnOrName) -> Column:
    """Parse exactly `yyyy-MM-ddTHH:mm` as `timestamp_ntz`."""
    return _cast_if_matches(
        column(text), f"{_DATE_PATTERN}T{_HOUR_MINUTE_PATTERN}", "timestamp_ntz"
    )


def non_finite_to_null(col: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(col) < float("inf"), column(col))


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a finite double with optional sign, decimal point and exponent, ignoring surrounding spaces."""
    return non_finite_to_null(_cast_if_matches(trim(text), _DECIMAL_PATTERN, "double"))


def parse_whole(text: ColumnOrName) -> Column:
    """Parse a 64-bit integer, allowing the trailing `.0` that spreadsheet tools may add."""
    return _cast_if_matches(
        regexp_replace(trim(text), r"\.0\z", ""), _INTEGER_PATTERN, "long"
    )


def parse_amount(text: ColumnOrName) -> Column:
    """Parse a till amount in whole rupiah, stripping all `.` and `,` separators. Invalid amounts default to 0."""
    digits = replace(replace(text, lit(".")), lit(","))
    return coalesce(_cast_if_matches(digits, _INTEGER_PATTERN, "long"), lit(0))


def parse_flag(text: ColumnOrName) -> Column:
    """Return false for `false` (case-insensitive) and true for anything else, including blank and null."""
    return ~coalesce(column(text).rlike(r"(?i)\Afalse\z"), lit(False))


def empty_to_null(text: ColumnOrName) -> Column:
    return when(column(text) != "", column(text))


def split_fields(line: ColumnOrName, separator: str = ";") -> Column:
    """Split a line on separators outside double quotes, preserving the quotes in each field."""
    field_pattern = f'{separator}((?:[^{separator}"]++|"[^"]*+"?)*+)'
    return regexp_extract_all(concat(lit(separator), line), lit(field_pattern))


def parse_header_names(line: ColumnOrName, separator: str = ";") -> Column:
    """Parse lowercase column names, stripping quotes, padding and the BOM. An empty line returns an empty array."""
    fields = split_fields(
        empty_to_null(regexp_replace(line, r"\A\x{FEFF}", "")), separator
    )
    names = transform(
        fields, lambda name: lower(strip_whitespace(unquote(strip_whitespace(name))))
    )
    return coalesce(names, array())


def extract_field(line: ColumnOrName, position: ColumnOrName) -> Column:
    """Return the unquoted field at a 1-based position, or empty or null if the position is 0 or the field is missing.

    Nearly all lines have no quotes, so a fast path extracts their field as a substring without splitting the line.
    """
    line, position = column(line), column(position)
    prefix = call_function(
        "substring_index", concat(line, lit(";")), lit(";"), position
    )
    parsed_field = unquote(get(split_fields(line), position - 1))
    return when(line.contains('"'), parsed_field).otherwise(
        trim(substring_index(prefix, ";", -1))
    )


def unquote(field: ColumnOrName) -> Column:
    """Strip surrounding spaces and enclosing quotes, and unescape doubled quotes."""
    inner = regexp_replace(trim(field), r'(?s)\A"(.*)"\z', "$1")
    return trim(replace(inner, lit('""'), lit('"')))


def strip_whitespace(text: ColumnOrName) -> Column:
    """Like `trim`, but also strip tabs and all other Unicode whitespace."""
    return regexp_replace(text, r"(?U)\A\s+|\s+\z", "")
