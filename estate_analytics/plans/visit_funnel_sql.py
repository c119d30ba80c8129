"""DuckDB reference SQL for the visit funnel, which pattern-matches each visit's action sequence."""

from estate_analytics.streaming.activity_sql import SESSIONIZED_EVENTS

SITE_VISIT_FUNNEL = f"""
with visits as (
    select min(moment)::date as visit_day, string_agg(
        list_position(['search', 'open_listing', 'save_listing', 'ask_agent'], action)
        order by moment, mongo_id
    ) as trail
    from {SESSIONIZED_EVENTS} group by user_id, visit
)
select visit_day, count() as visits,
       count() filter (trail like '%1%') as searched,
       count() filter (trail like '%1%2%') as opened,
       count() filter (trail like '%1%2%3%') as saved,
       count() filter (trail like '%1%2%3%4%') as asked
from visits group by visit_day
"""
