"""DuckDB reference query for the SCD Type 2 customer dimension."""

from estate_analytics.entities import CUSTOMERS
from estate_analytics.sources.json_pages_sql import versions

_ATTRIBUTES = ", ".join(list(CUSTOMERS.columns)[1:])
_FETCH_ORDER_WINDOW = "(partition by id order by fetched_at nulls first)"

DIM_CUSTOMERS_HISTORY = f"""
with states as (
    select id, {_ATTRIBUTES}, null::timestamp as fetched_at from customers
    union all
    select id, {_ATTRIBUTES}, fetched_at from {versions(CUSTOMERS)}
    qualify row_number() over (partition by id, fetched_at order by file_id desc, position desc) = 1
),
changes as (
    select * from states
    qualify lag(row({_ATTRIBUTES})) over {_FETCH_ORDER_WINDOW} is distinct from row({_ATTRIBUTES})
)
select id as customer_id, (row_number() over {_FETCH_ORDER_WINDOW})::int as version, {_ATTRIBUTES},
       fetched_at as valid_from, lead(fetched_at) over {_FETCH_ORDER_WINDOW} as valid_to
from changes
"""
