"""Strict parsing of strings into numbers, dates and timestamps.

A plain cast accepts padding, exponents and partial dates. The source stores do not, so each type
has exactly one accepted format, and anything else parses to null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from estate_analytics.entities import AMOUNT, DATE, FLAG, ID, INTEGER, TEXT, TIME

_INTEGER_PATTERN = r"-?[0-9]+"
_UNSIGNED_AMOUNT_PATTERN = r"[0-9]+(?:\.[0-9]+)?"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_PATTERNS_BY_TYPE = {
    ID: _INTEGER_PATTERN,
    INTEGER: _INTEGER_PATTERN,
    AMOUNT: f"-?{_UNSIGNED_AMOUNT_PATTERN}",
    FLAG: "true|false",
    DATE: _DATE_PATTERN,
    TIME: _DATE_PATTERN + r"T[0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def _as_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def _matches_pattern(text: Column | str, pattern: str) -> Column:
    return _as_column(text).rlike(rf"\A(?:{pattern})\z")


def parse(text: Column | str, data_type: DataType) -> Column:
    """Parse the text as ``data_type``, returning null if it is malformed or out of range."""
    text = _as_column(text)
    if data_type == TEXT:
        return text
    return F.when(
        _matches_pattern(text, _PATTERNS_BY_TYPE[data_type]), text.try_cast(data_type)
    )


def parse_sql(text: str, data_type: DataType) -> str:
    """Return the Spark SQL equivalent of ``parse``, for use in view definitions."""
    if data_type == TEXT:
        return text
    matches_format = rf"{text} RLIKE r'\A(?:{_PATTERNS_BY_TYPE[data_type]})\z'"
    return f"CASE WHEN {matches_format} THEN try_cast({text} AS {data_type.simpleString()}) END"


def parse_date(text: Column | str) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null if it is invalid."""
    return parse(text, DATE)


def parse_timestamp(text: Column | str) -> Column:
    """Parse a strict ``yyyy-MM-ddTHH:mm:ss`` naive timestamp, returning null if it is invalid."""
    return parse(text, TIME)


def is_unsigned_amount(text: Column | str) -> Column:
    """Check whether the text is digits with an optional fraction. Even ``-0`` is rejected."""
    return _matches_pattern(text, _UNSIGNED_AMOUNT_PATTERN)
