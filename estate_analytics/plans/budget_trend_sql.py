"""DuckDB reference query for the moving median budget, computed by sorting each window frame."""

MOVING_MEDIAN_BUDGET = """
with used as (from property_requests where max_budget > 0 and request_date is not null),
frames as (
    select days.*, count() as n, list(max_budget::decimal(18, 2) order by max_budget) as budgets
    from (select distinct preferred_city, request_date from used) days
    join used on used.preferred_city is not distinct from days.preferred_city
        and used.request_date between days.request_date - 89 and days.request_date
    group by all
)
select preferred_city, request_date, n as period_requests,
       ((budgets[(n + 1) // 2] + budgets[n // 2 + 1]) * 0.5)::decimal(13, 3) as median_budget
from frames
"""
