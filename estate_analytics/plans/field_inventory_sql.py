"""DuckDB SQL equivalent of the landed JSON field inventory."""

from estate_analytics.sources.json_pages_sql import objects

LANDED_FIELD_INVENTORY = f"""
with recursive walk as (
    select *, '$' as path from (
        select 'gateway' as channel, * from {objects("gateway")}
        union all select 'dump', * from {objects("dump")}
    )
    union all
    select * replace (
        unnest(json_extract(element, '$.*') || json_extract(element, '$[*]')) as element,
        path || coalesce('.' || unnest(json_keys(element)), '[*]') as path
    )
    from walk
)
select channel, entity, path,
       case coalesce(json_type(element), 'NULL')
           when 'OBJECT' then 'object' when 'ARRAY' then 'array' when 'VARCHAR' then 'string'
           when 'BOOLEAN' then 'boolean' when 'NULL' then 'null' else 'number'
       end as json_type,
       count(distinct (file_id, position)) as records, min(fetched_at) as first_seen,
       max(fetched_at) as last_seen, first(file_id order by fetched_at, file_id) as first_file_id
from walk where path <> '$' group by all
"""
