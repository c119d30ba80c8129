"""Shared FROM clause fragments for the DuckDB SQL reports."""

CUSTOMER_REQUESTS = "property_requests join customers on customer_id = customers.id"
CUSTOMER_FEEDBACK = (
    f"{CUSTOMER_REQUESTS} join request_feedback feedback using (request_id)"
)
REQUEST_FEEDBACK = "property_requests join request_feedback feedback using (request_id)"
REQUESTS_WITH_OPTIONAL_FEEDBACK = """property_requests
    left join request_feedback feedback using (request_id)"""
LISTING_CHANGES = "property_history join real_estate listing on oracle_id = listing.id"
LISTING_REVIEWS = "property_reviews join real_estate listing on oracle_id = listing.id"
CUSTOMER_ACTIVITY = "site_activity_logs join customers on oracle_id = customers.id"
LISTINGS_WITH_CITY_AND_TYPE = """real_estate listing
    join cities on city_id = cities.id
    join property_types on property_type_id = property_types.id"""
DISTINCT_EVENTS = "(select distinct * from site_activity_logs)"
