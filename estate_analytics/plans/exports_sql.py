"""DuckDB reference queries for the export jobs that write multiple directories."""

from estate_analytics.entities import DOCUMENT_STORE
from estate_analytics.functions.expressions_sql import (
    parse_date_sql,
    parse_timestamp_sql,
)
from estate_analytics.reports import documents_sql

_RANKINGS = {
    "filter_by_specific_reason": None,
    "comments_with_low_rating": None,
    "only_bad_reviews": "mongo_id",
    "top_rated_properties": "rating desc, mongo_id",
    "recent_price_changes": f"{parse_date_sql('modification_date')} desc, mongo_id",
    "recent_insights": f"{parse_timestamp_sql('listed.timestamp')} desc, mongo_id",
}


def _listed(report_name: str, order_by: str | None) -> str:
    position = f"row_number() over (order by {order_by})" if order_by else "null"
    return f"""
    select '{report_name}' as report, mongo_id, ({position})::int as position
    from ({getattr(documents_sql, report_name.upper())}) listed
    """


DOCUMENT_LISTS_EXPORT = " union all ".join(
    _listed(*entry) for entry in _RANKINGS.items()
)

COLLECTIONS_EXPORT = " union all ".join(
    f"select '{entity.name}' as collection, count() as documents from {entity.name}"
    for entity in DOCUMENT_STORE
)
