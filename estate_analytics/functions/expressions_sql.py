"""DuckDB equivalents of the shared expressions, for the reference SQL in report tests."""

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def _cast_if_matches(expr: str, pattern: str, sql_type: str) -> str:
    return f"if(regexp_full_match({expr}, '{pattern}'), try_cast({expr} as {sql_type}), null)"


def parse_integer_sql(expr: str, sql_type: str = "bigint") -> str:
    """Return SQL that parses digits with an optional minus sign as an integer, or gives null."""
    return _cast_if_matches(expr, "-?[0-9]+", sql_type)


def amount(expr: str) -> str:
    """Return SQL that parses a possibly negative decimal, rounded to cents, or gives null."""
    return _cast_if_matches(expr, r"-?[0-9]+(\.[0-9]+)?", "decimal(12, 2)")


def parse_date_sql(expr: str) -> str:
    """Return SQL that parses a valid ``yyyy-MM-dd`` date, or gives null."""
    return f"if({expr} like '0000%', null, {_cast_if_matches(expr, _DATE_PATTERN, 'date')})"


def parse_timestamp_sql(expr: str) -> str:
    """Return SQL that parses a valid ``yyyy-MM-ddTHH:mm:ss`` timestamp, or gives null."""
    return f"if({expr} like '0000%', null, {_cast_if_matches(expr, _DATE_PATTERN + _TIME_PATTERN, 'timestamp')})"


def mean(expr: str) -> str:
    """Return SQL for the unrounded mean, computed from the exact sum."""
    return f"sum({expr})::double / count({expr})"


def rounded_mean(expr: str) -> str:
    """Return SQL for the mean to two decimals, rounded half away from zero in integer math."""
    total_cents = f"sum(({expr}::decimal(18, 2) * 100)::hugeint)"
    count = f"nullif(count({expr}), 0)"
    mean_cents = (
        f"sign({total_cents}) * ((2 * abs({total_cents}) + {count}) // (2 * {count}))"
    )
    return f"(({mean_cents})::bigint * 0.01)::decimal(12, 2)"


MEAN_BUDGET = rounded_mean("max_budget")
MEAN_RATING = rounded_mean("rating")
