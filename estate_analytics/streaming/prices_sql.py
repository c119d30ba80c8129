"""DuckDB reference SQL for the final output of the price streams."""

from estate_analytics.functions.expressions_sql import parse_date_sql
from estate_analytics.reports.joined_sql import LISTINGS_WITH_CITY_AND_TYPE

STREAM_LATEST_LISTING_PRICE = f"""
select oracle_id as property_id, new_price as latest_price, day as modification_date, reason,
       count() over (partition by oracle_id) as changes
from (select *, {parse_date_sql("modification_date")} as day from property_history)
where oracle_id is not null and new_price is not null and day is not null
qualify row_number() over (partition by oracle_id order by day desc, mongo_id desc) = 1
"""

STREAM_PRICE_DROP_ALERTS = f"""
select mongo_id, listing.id as property_id, previous_price, new_price, count() as reached_requests
from {LISTINGS_WITH_CITY_AND_TYPE}
join property_history on oracle_id = listing.id
join property_requests on preferred_city = city_name and property_type = type_name
where is_available and request_status = 'Active'
  and new_price > 0 and max_budget >= new_price and max_budget < previous_price
group by all
"""
