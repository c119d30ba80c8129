"""The demand reports in DuckDB SQL."""

from estate_analytics.functions.expressions_sql import (
    MEAN_BUDGET,
    MEAN_RATING,
    rounded_mean,
)
from estate_analytics.reports.joined_sql import (
    CUSTOMER_FEEDBACK,
    CUSTOMER_REQUESTS,
    REQUESTS_WITH_OPTIONAL_FEEDBACK,
)

_UNANSWERED = f"{CUSTOMER_REQUESTS} anti join request_feedback using (request_id)"
_MEAN_SURFACE = rounded_mean("min_surface")

CUSTOMER_COUNT = "select count(id) as count from customers"

CUSTOMERS_PER_CITY = "select city, count(id) as nr_clienti from customers group by all"

V_RECENT_CUSTOMERS = (
    "select * from customers where registration_date >= date '2025-05-31'"
)

CUSTOMERS_WITHOUT_REQUESTS = """
select full_name, email from customers anti join property_requests on customer_id = id
"""

RECENT_REQUESTS = f"""
select request_id, full_name, property_type, request_date
from {CUSTOMER_REQUESTS} where request_date >= date '2025-06-15'
"""

REQUESTS_WITHOUT_FEEDBACK = (
    f"select request_id, full_name, property_type from {_UNANSWERED}"
)

V_CLOSED_REQUESTS_NO_FEEDBACK = f"""
select request_id, property_type, full_name, request_status
from {_UNANSWERED} where request_status = 'Closed'
"""

REQUESTS_PER_PROPERTY_TYPE = """
select property_type, count() as total_requests from property_requests group by all
"""

V_PROPERTY_SUMMARY = f"""
select property_type, count() as num_requests, {MEAN_BUDGET} as avg_budget,
       {_MEAN_SURFACE} as avg_surface
from property_requests group by all
"""

V_SURFACE_BY_TYPE = f"""
select property_type,
       if(min_surface <= 80, if(min_surface < 50, 'Mică', 'Medie'), 'Mare') as surface_group,
       count() as total_requests, {_MEAN_SURFACE} as avg_surface
from property_requests group by all
"""

V_TOP_CITIES_BY_REQUESTS = """
select preferred_city, count() as total_requests from property_requests
group by all order by total_requests desc, preferred_city
"""

POPULAR_TYPES_PER_CITY = """
select preferred_city, property_type, count() as total_requests from property_requests
group by all order by preferred_city, total_requests desc, property_type nulls first
"""

AVG_BUDGET_PER_CITY = f"""
select preferred_city, {MEAN_BUDGET} as avg_budget from property_requests group by all
"""

HIGH_BUDGET_CITIES = f"{AVG_BUDGET_PER_CITY} having sum(max_budget - 80000) > 0"

BUDGET_RANK_PER_CITY = """
select request_id, preferred_city, max_budget, rank() over dearest_first as budget_rank
from property_requests
window dearest_first as (partition by preferred_city order by max_budget desc nulls first)
"""

V_REQUEST_FEEDBACK_SUMMARY = f"""
select full_name, city as customer_city, request_id, property_type, max_budget, request_date,
       feedback_date, rating, comments
from {CUSTOMER_REQUESTS} left join request_feedback using (request_id)
"""

REQUEST_FEEDBACK_PREVIEW = f"""
{V_REQUEST_FEEDBACK_SUMMARY}
order by request_id, feedback_date nulls first, rating nulls first, comments nulls first limit 10
"""

V_RECENT_FEEDBACK = f"""
select feedback.id, full_name, property_type, rating, feedback_date
from {CUSTOMER_FEEDBACK} where feedback_date >= date '2025-06-10'
"""

V_NEGATIVE_FEEDBACK_CLIENTS = f"""
select full_name, email, rating, comments from {CUSTOMER_FEEDBACK} where rating <= 2
"""

LOW_RATING_FEEDBACK = f"select * exclude (email) from ({V_NEGATIVE_FEEDBACK_CLIENTS})"

V_HIGH_BUDGET_POSITIVE_FEEDBACK = f"""
select request_id, full_name, max_budget, rating
from {CUSTOMER_FEEDBACK} where max_budget > 90000 and rating >= 4
"""

V_CITY_STATS = f"""
select preferred_city, count() as total_requests, {MEAN_BUDGET} as avg_budget,
       count(feedback.id) as feedback_count, {MEAN_RATING} as avg_rating
from {REQUESTS_WITH_OPTIONAL_FEEDBACK} group by all
"""

AVG_RATING_PER_CITY = f"""
select city, {MEAN_RATING} as avg_rating from {CUSTOMER_FEEDBACK} group by all
"""

HIGH_RATING_CITIES = f"{AVG_RATING_PER_CITY} having sum(rating::bigint - 4) > 0"
