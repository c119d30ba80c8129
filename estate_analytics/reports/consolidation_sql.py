"""DuckDB reference SQL for the consolidation views."""

from estate_analytics.functions.expressions_sql import MEAN_BUDGET
from estate_analytics.reports.joined_sql import (
    CUSTOMER_ACTIVITY,
    CUSTOMER_REQUESTS,
    LISTING_CHANGES,
    LISTING_REVIEWS,
    REQUEST_FEEDBACK,
)

VIEW_CONSOLIDARE_CUSTOMERS_REQUESTS = f"""
select full_name, email, city, property_type, request_date, request_status from {CUSTOMER_REQUESTS}
"""

VIEW_CONSOLIDARE_REQUESTS_CITIES = f"""
select city, property_type, request_date, request_status from {CUSTOMER_REQUESTS}
"""

VIEW_CONSOLIDARE_REQUESTS_FEEDBACK = f"""
select request_id, property_type, request_date, rating, comments from {REQUEST_FEEDBACK}
"""

REQUEST_BUDGET_SUMMARY_VIEW = f"""
select country, city, count() as total_requests, {MEAN_BUDGET} as avg_max_budget
from {CUSTOMER_REQUESTS} where max_budget >= 0 group by all
"""

CUSTOMER_REQUEST_SUMMARY_VIEW = f"""
select full_name, count() as total_requests,
       string_agg(distinct preferred_city, ', ' order by preferred_city)
           filter (preferred_city <> '') as cities_requested
from {CUSTOMER_REQUESTS} group by all
"""

LATEST_REQUESTS_BY_CUSTOMER_VIEW = f"""
select full_name, request_date, preferred_city, property_type, max_budget
from {CUSTOMER_REQUESTS}
qualify request_date = max(request_date) over (partition by customer_id)
"""

PROPERTY_PRICE_EVOLUTION_VIEW = f"""
select listing.id as property_id, price as current_price, city_id, previous_price, new_price,
       modification_date, reason
from {LISTING_CHANGES} order by listing.id, modification_date, mongo_id
"""

PROPERTY_PRICE_CHANGES_VIEW = (
    f"select * exclude (city_id) from ({PROPERTY_PRICE_EVOLUTION_VIEW})"
)

PROPERTY_REVIEW_ANALYSIS_VIEW = f"""
select listing.id as property_id, price, city_id, rating, review_date, reviewer, comment_text
from {LISTING_REVIEWS}
"""

SITE_ACTIVITY_MONITORING_VIEW = f"""
select full_name, action, "timestamp", ip_address from {CUSTOMER_ACTIVITY}
"""
