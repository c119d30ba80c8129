"""DuckDB SQL equivalents of the fact and dimension tables."""

from estate_analytics.functions.expressions_sql import (
    MEAN_BUDGET,
    MEAN_RATING,
    parse_date_sql,
)
from estate_analytics.reports.joined_sql import (
    CUSTOMER_REQUESTS,
    LISTING_CHANGES,
    LISTINGS_WITH_CITY_AND_TYPE,
    REQUEST_FEEDBACK,
    REQUESTS_WITH_OPTIONAL_FEEDBACK,
)

_DEMAND = f"count() as total_requests, {MEAN_BUDGET} as avg_budget"

PROPERTY_PRICE_FACT = f"""
select listing.id as property_id, price as current_price, previous_price, new_price,
       {parse_date_sql("modification_date")} as modification_date, city_id
from {LISTING_CHANGES}
"""

PROPERTY_REQUESTS_FACT = f"""
select request_id, customer_id, max_budget, min_surface, rating from {REQUESTS_WITH_OPTIONAL_FEEDBACK}
"""

VIEW_FACT_REQUESTS_FEEDBACK = f"""
select request_id, property_type, request_date, count(feedback.id) as feedback_count,
       {MEAN_RATING} as avg_rating
from {REQUESTS_WITH_OPTIONAL_FEEDBACK} group by all
"""

VIEW_FACT_BUDGET_REQUESTS = f"""
select request_id, property_type, preferred_city, {_DEMAND} from property_requests group by all
"""

DIM_CUSTOMERS_ENRICHED = "select id as customer_id, * exclude (id) from customers"

DIM_PROPERTIES_EXTENDED = f"""
select listing.id as property_id, listing.* exclude (id, city_id, property_type_id, owner_id),
       city_name, state, type_name
from {LISTINGS_WITH_CITY_AND_TYPE}
"""

DIM_FEEDBACK_RATING = f"""
select feedback.id as feedback_id, feedback.* exclude (id), customer_id, preferred_city
from {REQUEST_FEEDBACK}
"""

VIEW_DIM_CITY = f"select city, {_DEMAND} from {CUSTOMER_REQUESTS} group by all"

VIEW_DIM_PROPERTY_TYPE = (
    f"select property_type, {_DEMAND} from property_requests group by all"
)
