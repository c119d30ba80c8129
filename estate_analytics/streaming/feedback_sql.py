"""DuckDB reference SQL for the final output of the feedback stream."""

STREAM_REQUEST_FEEDBACK_MATCH = """
select request.request_id, request_date, id as feedback_id, rating,
       (feedback_date - request_date)::int as days_to_feedback
from property_requests request
left join request_feedback feedback
    on feedback.request_id = request.request_id and feedback_date - request_date between 0 and 30
where request_date is not null
qualify row_number() over (partition by request.request_id order by feedback_date, id) = 1
"""
