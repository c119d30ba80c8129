"""DuckDB reference SQL for the data quality audits."""

from estate_analytics.entities import (
    DEMAND_STORE,
    DOCUMENT_STORE,
    FEEDBACK,
    REQUESTS,
    Entity,
)
from estate_analytics.functions.expressions_sql import parse_date_sql
from estate_analytics.reports.joined_sql import LISTING_CHANGES

_LINKS = (
    ("property_history", "oracle_id", "real_estate"),
    ("property_reviews", "oracle_id", "real_estate"),
    ("site_activity_logs", "oracle_id", "customers"),
    ("real_estate", "city_id", "cities"),
    ("real_estate", "property_type_id", "property_types"),
    ("real_estate", "owner_id", "owners"),
)


def _violations_sql(entity: Entity) -> str:
    key = entity.key
    duplicate_keys = f"select {key} from {entity.name} group by all having count() > 1"
    checks = [
        ("null_key", key, f"{key} is null"),
        ("duplicate_key", key, f"{key} in ({duplicate_keys})"),
    ]
    for field, max_length in entity.max_lengths.items():
        checks.append(("too_long", field, f"length({field}) > {max_length}"))
    for field, (low, high) in entity.ranges.items():
        checks.append(
            (f"{field}_range", field, f"{field} not between {low} and {high}")
        )
    if link := entity.foreign_key:
        parent_keys = (
            f"select {link.target.key} as k from {link.target.name} where k is not null"
        )
        is_orphan = (
            f"{link.column} is not null and {link.column} not in ({parent_keys})"
        )
        checks.append(("foreign_key", link.column, is_orphan))
    return " union all ".join(f"""
        select '{entity.name}' as entity, '{rule}' as rule, '{field}' as field, count() as records
        from {entity.name} where {condition}
        """ for rule, field, condition in checks)


DEMAND_STORE_AUDIT = " union all ".join(map(_violations_sql, DEMAND_STORE))

CROSS_STORE_LINK_AUDIT = " union all ".join(f"""
    select '{table}.{column}' as link, count() as total_rows,
           count() - count({table}.{column}) as null_rows,
           count({table}.{column}) filter (target.id is null) as orphan_rows,
           count(distinct {table}.{column}) filter (target.id is null) as orphan_keys
    from {table} left join {target} target on {table}.{column} = target.id
    """ for table, column, target in _LINKS)

PRICE_HISTORY_AUDIT = f"""
with steps as (
    select listing.id, price, previous_price, new_price,
           row_number() over in_time as step, lag(new_price) over in_time as expected
    from {LISTING_CHANGES}
    where previous_price is not null and new_price is not null
      and {parse_date_sql("modification_date")} is not null
    window in_time as (partition by listing.id order by modification_date, mongo_id)
)
select id as property_id, count() as changes,
       count() filter (previous_price <> expected) as chain_breaks,
       arg_min(previous_price, step) as first_price, arg_max(new_price, step) as last_price,
       last_price = price as matches_current
from steps group by id, price
"""


def _duplicate_imports_sql(entity: Entity) -> str:
    value_cols = ", ".join(f'"{name}"' for name in list(entity.columns)[1:])
    return f"""
    select '{entity.name}' as entity, {entity.key}::varchar as duplicate_id,
           (min({entity.key}) over (partition by {value_cols}))::varchar as original_id,
           count() over (partition by {value_cols}) as group_size
    from (select distinct * from {entity.name}) qualify duplicate_id <> original_id
    """


DOUBLE_IMPORT_AUDIT = " union all ".join(
    map(_duplicate_imports_sql, (REQUESTS, FEEDBACK, *DOCUMENT_STORE))
)
