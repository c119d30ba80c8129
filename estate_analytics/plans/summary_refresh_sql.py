"""The request summary after each delivery, fully recomputed in DuckDB SQL."""

from estate_analytics.entities import CUSTOMERS, REQUESTS, Entity
from estate_analytics.functions.expressions_sql import MEAN_BUDGET
from estate_analytics.sources.json_pages_sql import versions


def _state_per_delivery_sql(entity: Entity) -> str:
    return f"""(
        from (from {entity.name} union all by name from {versions(entity)})
        join deliveries on coalesce(fetched_at::date, '-infinity') <= day
        qualify 1 = row_number() over (
            partition by delivery, {entity.key}
            order by fetched_at desc nulls last, file_id desc, position desc
        )
    )"""


def request_summary_sql(delivery: int, customers: str, requests: str) -> str:
    """Build the summary query over two tables or subqueries, labeled with the given delivery."""
    return f"""
    select {delivery} as delivery,
           ['city', 'country', 'all'][1 + grouping(country) + grouping(city)] as level,
           country, city, count() as total_requests, {MEAN_BUDGET} as avg_max_budget
    from {requests} request join {customers} customer on customer_id = id
    where max_budget >= 0
    group by rollup (country, city) having count() > 0
    """


REQUEST_SUMMARY_SYNC = request_summary_sql(0, CUSTOMERS.name, REQUESTS.name)

REQUEST_SUMMARY_INCREMENTAL_REFRESH = f"""
with deliveries as (
    select day, (row_number() over (order by day) - 1)::int as delivery from (
        select '-infinity'::date as day
        union select fetched_at::date from landed_files
        where channel = 'gateway' and entity in ('customers', 'property_requests')
    )
)
select delivery, ['city', 'country', 'all'][1 + grouping(country) + grouping(city)] as level,
       country, city, count() as total_requests, {MEAN_BUDGET} as avg_max_budget
from (
    select request.delivery, country, city, max_budget
    from {_state_per_delivery_sql(REQUESTS)} request join {_state_per_delivery_sql(CUSTOMERS)} customer
        on customer_id = id and request.delivery = customer.delivery
    where max_budget >= 0
)
group by delivery, rollup (country, city)
"""
