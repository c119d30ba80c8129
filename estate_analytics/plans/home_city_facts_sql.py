"""DuckDB SQL for request aggregates by home city as of the request date."""

from estate_analytics.functions.expressions_sql import MEAN_BUDGET
from estate_analytics.plans.customer_history_sql import DIM_CUSTOMERS_HISTORY

FACTS_BY_HOME_CITY_AT_THE_TIME = f"""
with history as ({DIM_CUSTOMERS_HISTORY}),
facts as (
    select max_budget, if(move.id is null, valid.city, previous_city) as city,
           present.city as present_city
    from (select *, request_date + time '23:59:59' as moment from property_requests) request
    join history present on present.customer_id = request.customer_id and present.valid_to is null
    left join history valid on valid.customer_id = request.customer_id
        and moment >= coalesce(valid.valid_from, '-infinity')
        and moment < coalesce(valid.valid_to, 'infinity')
    left join customer_moves move
        on move.customer_id = request.customer_id and move_date > request_date
    qualify row_number() over (partition by request_id order by move_date, move.id) = 1
)
select city, count() as total_requests, count() filter (city <> present_city) as moved_requests,
       {MEAN_BUDGET} as avg_budget
from facts group by city
"""
