"""DuckDB SQL equivalents of the source views."""

from estate_analytics import entities
from estate_analytics.sources.json_pages_sql import latest_records_sql, versions

CITIES_VIEW = "select * from cities"
OWNERS_VIEW = "select * from owners"
PROPERTY_TYPES_VIEW = "select * from property_types"
REAL_ESTATE_VIEW = "select * from real_estate"

CUSTOMERS_ON_PAGES = latest_records_sql(entities.CUSTOMERS)
REQUESTS_ON_PAGES = latest_records_sql(entities.REQUESTS)
FEEDBACK_ON_PAGES = latest_records_sql(entities.FEEDBACK)
PRICE_CHANGES_ON_PAGES = latest_records_sql(entities.PRICE_HISTORY)
MARKET_SNAPSHOTS_ON_PAGES = latest_records_sql(entities.MARKET_INSIGHTS)
REVIEWS_ON_PAGES = latest_records_sql(entities.REVIEWS)
SITE_EVENTS_ON_PAGES = latest_records_sql(entities.ACTIVITY)

REQUEST_VERSIONS = f"select * exclude (element) from {versions(entities.REQUESTS)}"

NUMBERED_PRICE_CHANGES = """
select *, row_number() over (order by mongo_id) as change_number from property_history
"""
