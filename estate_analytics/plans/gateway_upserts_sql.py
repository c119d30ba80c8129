"""DuckDB SQL equivalents of the gateway upsert results."""

from estate_analytics import entities
from estate_analytics.sources.json_pages_sql import latest_records_sql


def _row_changed_condition(entity: entities.Entity) -> str:
    return " or ".join(
        f"page.{name} is distinct from stored.{name}" for name in entity.columns
    )


GATEWAY_CUSTOMERS_UPSERT = f"""
with page as ({latest_records_sql(entities.CUSTOMERS)})
select page.*, case when stored.id is null then 'inserted'
                    when {_row_changed_condition(entities.CUSTOMERS)} then 'updated'
                    else 'unchanged' end as outcome
from page left join customers stored on page.id = stored.id
union all
select *, 'unchanged' from customers anti join page using (id)
"""

GATEWAY_REQUESTS_UPSERT = f"""
select page.*, if(stored.request_id is null, 'inserted', 'updated') as outcome,
       stored.request_status as previous_status
from ({latest_records_sql(entities.REQUESTS)}) page
left join property_requests stored on page.request_id = stored.request_id
where {_row_changed_condition(entities.REQUESTS)}
"""
