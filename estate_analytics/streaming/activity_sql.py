"""DuckDB SQL equivalents of the final tables produced by the activity streams."""

from estate_analytics.entities import ACTIVITY
from estate_analytics.functions.expressions_sql import parse_timestamp_sql
from estate_analytics.reports.joined_sql import DISTINCT_EVENTS
from estate_analytics.sources.json_pages_sql import latest_records_sql

_TIME = parse_timestamp_sql('"timestamp"')
TIMED_EVENTS = (
    f"(select *, {_TIME} as moment from {DISTINCT_EVENTS} where moment is not null)"
)

STREAM_GATEWAY_ACTIVITY_INGEST = latest_records_sql(ACTIVITY)

STREAM_HOURLY_ACTIVITY_BY_CITY = f"""
select date_trunc('hour', moment) as hour_start, action, city, count() as total_actions
from {TIMED_EVENTS} left join customers on oracle_id = customers.id group by all
"""

SESSIONIZED_EVENTS = f"""(
    select *, count() filter (silence > 1800) over (partition by user_id order by moment) as visit
    from (
        select *, date_diff('second', lag(moment) over in_time, moment) as silence
        from {TIMED_EVENTS} where user_id is not null
        window in_time as (partition by user_id order by moment)
    )
)"""

STREAM_USER_SESSIONS = f"""
select user_id, min(moment) as session_start, max(moment) as session_end, count() as actions,
       count() filter (action = 'ask_agent') as enquiries
from {SESSIONIZED_EVENTS} group by user_id, visit
"""
