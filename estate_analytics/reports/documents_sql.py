"""The document reports in DuckDB SQL."""

from estate_analytics.functions.expressions_sql import (
    mean,
    parse_date_sql,
    parse_timestamp_sql,
)
from estate_analytics.reports.joined_sql import DISTINCT_EVENTS

_TIME = parse_timestamp_sql('"timestamp"')
_TIMED_SNAPSHOTS = (
    f"market_insights snapshot where city is not null and {_TIME} is not null"
)
_IS_LATEST = (
    f"row_number() over (partition by city order by {_TIME} desc, mongo_id desc) = 1"
)


def _price_bracket(price: str) -> str:
    return f"['Low', 'Medium', 'High'][1 + ({price} >= 200000)::int + ({price} >= 400000)::int]"


ONLY_PRICE_DROPS = "select * from property_history where new_price < previous_price"

FILTER_BY_SPECIFIC_REASON = "select * from property_history where reason = 'renovation'"

RECENT_PRICE_CHANGES = f"""
select * from property_history order by {parse_date_sql("modification_date")} desc, mongo_id limit 6
"""

TOP_PRICE_INCREASES = """
select mongo_id, property_id, new_price - previous_price as diff
from property_history where diff is not null order by diff desc, mongo_id limit 5
"""

COUNT_BY_REASON = """
select reason, count() as count from property_history
group by all order by count desc, reason nulls first
"""

AVERAGE_DIFF_BY_PRICE_BRACKET = f"""
select {_price_bracket("previous_price")} as bracket, {mean("new_price - previous_price")} as avg_diff
from property_history group by all
"""

AVERAGE_RATING_PER_PROPERTY = f"""
select property_id, {mean("rating")} as avg_rating, count() as total_reviews
from property_reviews group by all
"""

REVIEW_COUNT_PER_PROPERTY = """
select property_id, count() as total_reviews from property_reviews group by all
"""

RATING_DISTRIBUTION = """
select rating, count() as count from property_reviews group by all order by rating nulls first
"""

COMMENTS_WITH_LOW_RATING = """
select mongo_id, property_id, rating from property_reviews where rating <= 2
"""

ONLY_BAD_REVIEWS = (
    "select * from property_reviews where rating <= 2 order by mongo_id limit 5"
)

TOP_RATED_PROPERTIES = (
    "select * from property_reviews order by rating desc, mongo_id limit 6"
)

AVG_PRICE_PER_CITY = f"""
select city, {mean("average_price")} as avg_price from market_insights
group by all order by avg_price desc, city nulls first
"""

PRICE_RANGE_CLASSIFICATION = f"""
select {_price_bracket("average_price")} as bracket, {mean("average_price")} as avg_price
from market_insights group by all
"""

RECENT_INSIGHTS = (
    f"select * from market_insights order by {_TIME} desc, mongo_id limit 6"
)

SORT_BY_LISTINGS = f"""
select *, (select count() from real_estate join cities on city_id = cities.id
           where city_name = snapshot.city) as listings
from {_TIMED_SNAPSHOTS} qualify {_IS_LATEST} order by listings desc, mongo_id limit 6
"""

TOP_MARKETS_BY_GROWTH = f"""
select * exclude (first_price),
       ((average_price - first_price) * 100)::bigint / (first_price * 100)::bigint as growth
from (
    select *,
           first_value(average_price) over (partition by city order by {_TIME}, mongo_id)
               as first_price
    from {_TIMED_SNAPSHOTS} and average_price > 0 qualify {_IS_LATEST}
)
order by growth desc, mongo_id limit 6
"""

ACTIVITY_BY_DAY = f"""
select {_TIME}::date as day, count() as count from {DISTINCT_EVENTS} group by all order by day nulls first
"""

MOST_ACTIVE_USERS = f"""
select user_id, count() as actions from {DISTINCT_EVENTS} where user_id is not null
group by all order by actions desc, user_id limit 6
"""

LAST_ACTIONS = (
    f"select * from {DISTINCT_EVENTS} order by {_TIME} desc, mongo_id limit 10"
)

RECENT_LOGINS = f"select * from {DISTINCT_EVENTS} where action = 'login' order by {_TIME} desc, mongo_id"
