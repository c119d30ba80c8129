"""DuckDB SQL for demand per price period, using a range join between periods and requests."""

from estate_analytics.functions.expressions_sql import parse_date_sql

PRICE_PERIOD_DEMAND = f"""
with changes as (
    select mongo_id, listing.id, new_price, city_name, type_name,
           {parse_date_sql("modification_date")} as first_day
    from property_history join real_estate listing on oracle_id = listing.id
    left join cities on city_id = cities.id
    left join property_types on property_type_id = property_types.id
    where new_price is not null and first_day is not null
),
periods as (
    select *, least(lead(first_day) over in_time - 1, date '2025-06-30') as last_day
    from changes window in_time as (partition by id order by first_day, mongo_id)
    qualify first_day <= last_day
)
select id as property_id, first_day, last_day, new_price as price,
       count(request_id) as open_requests,
       count() filter (max_budget >= new_price) as affordable_requests
from periods left join property_requests
    on preferred_city = city_name and property_type = type_name
    and request_date <= last_day and request_date + 29 >= first_day
group by all
"""
