"""The market reports in DuckDB SQL, implemented as plain joins over all candidate rows."""

from estate_analytics.functions.expressions_sql import rounded_mean, parse_timestamp_sql
from estate_analytics.reports.joined_sql import LISTINGS_WITH_CITY_AND_TYPE

LISTING_VS_MARKET_PRICE = f"""
with snapshots as (
    select *, {parse_timestamp_sql('"timestamp"')} as taken from market_insights where average_price > 0
)
select listing.id as property_id, city_name, price, mongo_id as snapshot_id,
       average_price as market_price,
       (price * 100)::bigint / (average_price * 100)::bigint as price_ratio
from real_estate listing
left join cities on city_id = cities.id
left join snapshots on city = city_name and taken::date <= listed_date
qualify row_number() over (partition by listing.id order by taken desc, mongo_id desc) = 1
"""

CITY_SUPPLY_DEMAND = f"""
with sides as (
    select preferred_city as city, property_type, request_id,
           if(max_budget > 0, max_budget, null) as budget
    from property_requests where request_status = 'Active'
    union all by name
    select city_name as city, type_name as property_type, listing.id as listing_id,
           if(price > 0, price, null) as asked
    from {LISTINGS_WITH_CITY_AND_TYPE} where is_available
)
select city, property_type, count(request_id) as active_requests,
       count(listing_id) as available_listings, {rounded_mean("budget")} as avg_budget,
       {rounded_mean("asked")} as avg_price,
       count(request_id) / nullif(count(listing_id), 0) as requests_per_listing
from sides where city is not null and property_type is not null group by all
"""

REQUEST_LISTING_MATCHES = f"""
select request_id,
       (row_number() over (partition by request_id order by price, listing.id))::int as match_rank,
       listing.id as property_id, price, house_size
from {LISTINGS_WITH_CITY_AND_TYPE}
join property_requests on preferred_city = city_name and property_type = type_name
where request_status = 'Active' and is_available and price > 0 and price <= max_budget
  and (min_surface is null or house_size >= min_surface)
qualify match_rank <= 3
"""
