"""DuckDB SQL equivalents of the OLAP summary, rollup and cube reports."""

from estate_analytics.functions.expressions_sql import (
    MEAN_BUDGET,
    MEAN_RATING,
    parse_date_sql,
)
from estate_analytics.reports.joined_sql import (
    CUSTOMER_ACTIVITY,
    CUSTOMER_FEEDBACK,
    CUSTOMER_REQUESTS,
    LISTING_REVIEWS,
    REQUEST_FEEDBACK,
    REQUESTS_WITH_OPTIONAL_FEEDBACK,
)

_DEMAND = f"count() as total_requests, {MEAN_BUDGET} as avg_budget"
_VALID_DEMAND = f"""count() as total_requests, {MEAN_BUDGET} as avg_max_budget
    from {CUSTOMER_REQUESTS} where max_budget >= 0"""
_FEEDBACK = f"count(feedback.id) as feedback_count, {MEAN_RATING} as avg_rating"
_REVIEWS = f"{MEAN_RATING} as avg_rating, count() as total_reviews"
_NO_EMPTY_TOTAL = "having count() > 0"

VIEW_ANALITIC_OLAP_BUDGET_PER_CITY = f"""
select preferred_city, {_DEMAND} from property_requests group by all
"""

VIEW_ROLLUP_CITY_PROPERTY_TYPE = f"""
select preferred_city, property_type, {_DEMAND}
from property_requests group by rollup (1, 2) {_NO_EMPTY_TOTAL}
"""

BUSY_CITY_TYPE_ROLLUP = f"""
select * exclude (avg_budget) from ({VIEW_ROLLUP_CITY_PROPERTY_TYPE}) where total_requests > 3
"""

REQUEST_STATUS_GROUPING_SETS = f"""
select preferred_city, request_status, count() as total_requests
from property_requests group by rollup (1, 2) {_NO_EMPTY_TOTAL}
"""

HIGH_BUDGET_STATUS_CUBE = f"""
select preferred_city, request_status, count() as nr, {MEAN_BUDGET} as avg_budget
from property_requests where max_budget > 60000 group by cube (1, 2) {_NO_EMPTY_TOTAL}
"""

OLAP_REQUEST_SUMMARY_VIEW = f"""
select country, city, {_VALID_DEMAND} group by rollup (1, 2) {_NO_EMPTY_TOTAL}
"""

OLAP_PROPERTY_TYPE_CITY_CUBE_VIEW = f"""
select property_type, city, {_VALID_DEMAND} group by cube (1, 2) {_NO_EMPTY_TOTAL}
"""

VIEW_ANALITIC_OLAP_RATING_PER_PROPERTY_TYPE = f"""
select property_type, {_FEEDBACK} from {REQUEST_FEEDBACK} group by all
"""

OLAP_FEEDBACK_BY_CITY_VIEW = f"""
select preferred_city, {MEAN_RATING} as avg_rating, count() as total_feedbacks
from {REQUEST_FEEDBACK} group by rollup (1) {_NO_EMPTY_TOTAL}
"""

FEEDBACK_GROUPING_SETS = f"""
select preferred_city, property_type, {_FEEDBACK}
from {REQUESTS_WITH_OPTIONAL_FEEDBACK} group by rollup (1, 2) {_NO_EMPTY_TOTAL}
"""

VIEW_STATUS_RATING_PER_CITY = f"""
select preferred_city, request_status, {_FEEDBACK}
from {REQUESTS_WITH_OPTIONAL_FEEDBACK} group by cube (1, 2) {_NO_EMPTY_TOTAL}
"""

VIEW_CUBE_CITY_RATING = f"""
select city, rating, count() as total_feedback, {MEAN_RATING} as avg_rating
from {CUSTOMER_FEEDBACK} group by cube (1, 2) {_NO_EMPTY_TOTAL}
"""

OLAP_REVIEW_SUMMARY_VIEW = f"""
select listing.id as property_id, price, city_id, {_REVIEWS} from {LISTING_REVIEWS} group by all
"""

OLAP_REVIEW_SUMMARY_ROLLUP_VIEW = f"""
select city_id, listing.id as property_id, {_REVIEWS}
from {LISTING_REVIEWS} group by rollup (1, 2) {_NO_EMPTY_TOTAL}
"""

OLAP_MONTHLY_CITY_REVIEWS_VIEW = f"""
select city_name, strftime({parse_date_sql("review_date")}, '%Y-%m') as review_month, {_REVIEWS}
from {LISTING_REVIEWS} join cities on city_id = cities.id
group by rollup (1, 2) {_NO_EMPTY_TOTAL} order by 1, 2, total_reviews
"""

OLAP_USER_ACTIVITY_SUMMARY_VIEW = f"""
select action, city, count() as total_actions
from {CUSTOMER_ACTIVITY} group by rollup (1, 2) {_NO_EMPTY_TOTAL}
"""
