"""DuckDB reference queries for the JSON dump jobs."""

from estate_analytics.functions.expressions_sql import amount
from estate_analytics.sources.json_pages_sql import field, objects

_NUMBERED_DOCUMENTS = f"""(
    select *, row_number() over (partition by entity order by file_id, position) as oracle_id
    from {objects("dump")}
)"""

COLLECTION_DUMP_LOAD = f"""
select entity, file_id, position, oracle_id,
       case entity when 'market_insights' then {field("city")}
                   when 'site_activity_logs' then {field("user_id")}
                   else {field("property_id")} end as subject,
       lower(lpad(hex(file_id), 16, '0') || lpad(hex(position), 8, '0')) as mongo_id
from {_NUMBERED_DOCUMENTS}
where entity in ('property_history', 'property_reviews', 'market_insights', 'site_activity_logs')
"""

PRICE_DUMP_TOP_INCREASES = f"""
select oracle_id, {field("property_id")} as property_id,
       {amount(field("new_price"))} - {amount(field("previous_price"))} as diff
from {_NUMBERED_DOCUMENTS} where entity = 'property_history' and diff is not null
order by diff desc, oracle_id limit 5
"""
