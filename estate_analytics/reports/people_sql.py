"""DuckDB SQL equivalents of the customer and owner reports."""

from estate_analytics.functions.expressions_sql import MEAN_RATING, parse_timestamp_sql
from estate_analytics.reports.joined_sql import (
    DISTINCT_EVENTS,
    LISTING_CHANGES,
    LISTING_REVIEWS,
    REQUEST_FEEDBACK,
)

_EVENT_TIME = parse_timestamp_sql('"timestamp"')
_REQUESTS_FOR_CUSTOMER = "property_requests where customer_id = customers.id"
_FEEDBACK_FOR_CUSTOMER = f"{REQUEST_FEEDBACK} where customer_id = customers.id"
_EVENTS_FOR_CUSTOMER = f"{DISTINCT_EVENTS} where oracle_id = customers.id"
_OWNER_FILTER = "where owner_id = owners.id"

CUSTOMER_OVERVIEW = f"""
select id as customer_id, full_name,
       (select count() from {_REQUESTS_FOR_CUSTOMER}) as total_requests,
       (select max(request_date) from {_REQUESTS_FOR_CUSTOMER}) as last_request_date,
       (select count() from {_FEEDBACK_FOR_CUSTOMER}) as feedback_count,
       (select {MEAN_RATING} from {_FEEDBACK_FOR_CUSTOMER}) as avg_rating,
       (select count() from {_EVENTS_FOR_CUSTOMER}) as site_events,
       (select max({_EVENT_TIME}) from {_EVENTS_FOR_CUSTOMER}) as last_seen
from customers
"""

OWNER_PORTFOLIO = f"""
select id as owner_id, full_name,
       (select count() from real_estate {_OWNER_FILTER}) as listings,
       (select coalesce(sum(price), 0)::decimal(22, 2) from real_estate {_OWNER_FILTER} and is_available)
           as available_value,
       (select count() from {LISTING_CHANGES} {_OWNER_FILTER} and new_price < previous_price)
           as price_drops,
       (select count() from {LISTING_REVIEWS} {_OWNER_FILTER}) as total_reviews,
       (select {MEAN_RATING} from {LISTING_REVIEWS} {_OWNER_FILTER}) as avg_rating
from owners
"""

ENQUIRY_TO_REQUEST_CONVERSION = f"""
with asked as (
    select customers.id, city, {_EVENT_TIME}::date as day
    from {DISTINCT_EVENTS} join customers on oracle_id = customers.id where action = 'ask_agent'
), outcomes as (
    select *, exists (
        select 1 from property_requests
        where customer_id = asked.id and request_date between day and day + 7
    ) as has_converted
    from asked where day is not null
)
select strftime(day, '%Y-%m') as enquiry_month, city, count() as enquiries,
       count() filter (has_converted) as converted, converted / enquiries as conversion_rate
from outcomes group by all
"""
