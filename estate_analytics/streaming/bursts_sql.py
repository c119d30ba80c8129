"""DuckDB reference SQL for the final output of the burst stream."""

from estate_analytics.streaming.activity_sql import TIMED_EVENTS

STREAM_ADDRESS_BURSTS = f"""
select ip_address, window_start, window_start + interval 10 minutes as window_end,
       count() as total_actions
from (
    select ip_address, date_trunc('minute', moment) - to_minutes(unnest(range(10))) as window_start
    from {TIMED_EVENTS} where ip_address <> ''
)
group by all having total_actions >= 10
"""
