"""DuckDB reference query for month-end asking prices."""

from estate_analytics.functions.expressions_sql import rounded_mean, parse_date_sql

MONTH_END_ASKING_PRICES = f"""
with months as (
    select id, city_id, price, last_day(unnest(generate_series(
        date_trunc('month', listed_date)::timestamp, timestamp '2025-06-01', interval 1 month
    ))) as month_end
    from real_estate
),
changes as (
    select *, {parse_date_sql("modification_date")} as day from property_history
    where day is not null and previous_price is not null and new_price is not null
),
valued as (
    select city_id, month_end,
           coalesce(last(new_price order by day, mongo_id) filter (day <= month_end),
                    first(previous_price order by day, mongo_id), price) as value,
           bool_or(last_day(day) = month_end) as was_repriced
    from months left join changes on oracle_id = id group by id, city_id, price, month_end
)
select city_id, month_end, count() as listings,
       {rounded_mean("if(value > 0, value, null)")} as avg_price,
       count() filter (was_repriced) as repriced_listings
from valued group by all
"""
