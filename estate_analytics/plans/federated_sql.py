"""DuckDB SQL equivalents of the jobs that build reports from gateway pages."""

from estate_analytics.entities import CUSTOMERS, REQUESTS, REVIEWS
from estate_analytics.reports import olap_sql
from estate_analytics.sources.json_pages_sql import field, latest_records_sql

_IS_UNSIGNED_BUDGET = f"{field('max_budget')} not like '-%'"

FEDERATED_REQUEST_ROLLUP = f"""
with customers as ({latest_records_sql(CUSTOMERS)}),
     property_requests as ({latest_records_sql(REQUESTS, _IS_UNSIGNED_BUDGET)})
{olap_sql.OLAP_REQUEST_SUMMARY_VIEW}
"""

FEDERATED_MONTHLY_CITY_REVIEWS = f"""
with property_reviews as (
    select * replace (review_date::varchar as review_date) from ({latest_records_sql(REVIEWS)})
)
{olap_sql.OLAP_MONTHLY_CITY_REVIEWS_VIEW}
"""
