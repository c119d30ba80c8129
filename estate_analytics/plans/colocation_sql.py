"""DuckDB reference query for the join of the bucketed tables."""

COLOCATED_DEMAND_TABLES = """
select request.*, id as feedback_id, feedback_date, rating, comments
from property_requests request join request_feedback using (request_id)
"""
