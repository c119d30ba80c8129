"""DuckDB SQL for parsing landed JSON."""

from pyspark.sql.types import DataType

from estate_analytics.entities import AMOUNT, DATE, ID, INTEGER, TIME, Entity
from estate_analytics.functions.expressions_sql import (
    amount,
    parse_date_sql,
    parse_timestamp_sql,
    parse_integer_sql,
)

_JSON_PATHS = {"mongo_id": '$._id."$oid"', "comment_text": "$.comment"}

PAGES = """(
    select *, coalesce(len(elements) = len([e for e in elements if json_type(e) = 'OBJECT']), false)
                  as is_readable
    from (
        select *, if(json_type(parsed) = 'ARRAY', json_extract(parsed, '$[*]'), null) as elements
        from (select *, if(json_valid(body), body, null) as parsed from landed_files)
    )
)"""


def try_cast_sql(expr: str, data_type: DataType) -> str:
    """Return SQL that casts a string expression to ``data_type``, yielding null if malformed."""
    conversions = {
        ID: parse_integer_sql(expr),
        INTEGER: parse_integer_sql(expr, "int"),
        AMOUNT: amount(expr),
        DATE: parse_date_sql(expr),
        TIME: parse_timestamp_sql(expr),
    }
    return conversions.get(data_type, expr)


def field(column: str) -> str:
    """Return SQL that extracts a column's raw text from ``element``."""
    return f"json_extract_string(element, '{_JSON_PATHS.get(column, '$.' + column)}')"


def objects(channel: str) -> str:
    """Return a subquery of each ``element`` and its ``position`` in the channel's readable files."""
    return f"""(
        select entity, file_id, fetched_at, unnest(elements) as element,
               generate_subscripts(elements, 1)::int as position
        from {PAGES} where is_readable and channel = '{channel}'
    )"""


def versions(entity: Entity) -> str:
    """Return a subquery of all typed record versions of the entity that have a non-null key."""
    columns = [
        f'{try_cast_sql(field(name), data_type)} as "{name}"'
        for name, data_type in entity.columns.items()
    ]
    return f"""(
        select {", ".join(columns)}, fetched_at, file_id, position, element
        from {objects("gateway")} where entity = '{entity.name}' and {entity.key} is not null
    )"""


def latest_records_sql(entity: Entity, condition: str = "true") -> str:
    """Return a query for the latest record per key, filtered by ``condition`` after deduplication."""
    return f"""
    select * exclude (fetched_at, file_id, position, element) from {versions(entity)}
    qualify {condition} and 1 = row_number() over (
        partition by {entity.key} order by fetched_at desc, file_id desc, position desc
    )
    """
