"""Spark SQL definitions of the published reports, since a catalog can only store views as SQL.

Each query returns the same rows as the report of the same name and, like it, pre-aggregates large
tables before joining. ``$name`` is a placeholder for one of the eleven tables, and ``$today`` for
the reference date.

Row-level joins are salted as in the reports. For each entry in ``LINKS``, ``$link`` is a
placeholder for its hot key hashes, whose rows are spread across ``$salts`` salt buckets.
"""

from __future__ import annotations

# Source table and foreign key column of each salted join.
LINKS = {
    "request_customer": ("property_requests", "customer_id"),
    "feedback_request": ("request_feedback", "request_id"),
    "listing_city": ("real_estate", "city_id"),
    "listing_type": ("real_estate", "property_type_id"),
    "change_listing": ("property_history", "oracle_id"),
    "review_listing": ("property_reviews", "oracle_id"),
    "event_customer": ("site_activity_logs", "oracle_id"),
}


def _salted_join(
    link: str, row_id: str, table: str, alias: str, key: str = "id"
) -> str:
    def salt_count(column: str) -> str:
        return f"if(xxhash64({column}) IN (${link}), $salts, 1)"

    _, column = LINKS[link]
    return f"""
        JOIN (SELECT *, explode(sequence(0, {salt_count(key)} - 1)) AS part FROM {table}) {alias}
        ON {column} = {alias}.{key} AND {alias}.part = pmod(hash({row_id}), {salt_count(column)})"""


def _with_feedback(requests: str, *, keep_all: bool = False) -> str:
    renamed_requests = (
        f"(SELECT request_id AS id, * EXCEPT (request_id) FROM {requests})"
    )
    join_clause = _salted_join(
        "feedback_request", "feedback.id", renamed_requests, "request"
    )
    union_unmatched = f"""
        UNION ALL SELECT NULL, request_id, NULL, NULL, NULL, * EXCEPT (request_id) FROM {requests}
        ANTI JOIN (SELECT DISTINCT request_id FROM $request_feedback) USING (request_id)"""
    return f"""(
        SELECT feedback.*, request.* EXCEPT (id, part) FROM $request_feedback feedback {join_clause}
        {union_unmatched if keep_all else ""}
    ) feedback"""


def _rounded_ratio(total: str, count: str) -> str:
    return f"CAST(round(try_divide(CAST({total} AS DECIMAL(24, 2)), {count}), 2) AS DECIMAL(12, 2))"


def _mean(value: str) -> str:
    return _rounded_ratio(f"sum({value})", f"count({value})")


def _pre_aggregate(keys: str, measure: str, relation: str) -> str:
    return f"""(
        SELECT {keys}, count(*) AS n, sum({measure}) AS total, count({measure}) AS known
        FROM {relation} GROUP BY ALL
    )"""


def _reaggregate(keys: str, partial_aggs: str) -> str:
    return f"""(
        SELECT {keys}, sum(n) AS n, sum(total) AS total, sum(known) AS known
        FROM {partial_aggs} GROUP BY ALL
    )"""


def _parse_date(text: str) -> str:
    date_pattern = r"r'\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z'"
    return f"if({text} RLIKE {date_pattern}, try_cast({text} AS DATE), NULL)"


_ROW_COUNT = "coalesce(sum(n), 0)"
_MEAN = _rounded_ratio("sum(total)", "sum(known)")
_DEMAND_METRICS = f"count(*) AS total_requests, {_mean('max_budget')} AS avg_budget"
_WEIGHT = "coalesce(n, 1)"
_WEIGHTED_BUDGET = _rounded_ratio(
    f"sum(max_budget * {_WEIGHT})", f"sum(nvl2(max_budget, {_WEIGHT}, NULL))"
)

_JOIN_CUSTOMER = "JOIN $customers customer ON customer_id = customer.id"
_JOIN_LISTING = "JOIN $real_estate listing ON oracle_id = listing.id"
_REQUESTS_WITH_CUSTOMERS = f"""(
    SELECT request.*, full_name, email, city FROM $property_requests request
    {_salted_join("request_customer", "request_id", "$customers", "customer")}
)"""
_PRICE_CHANGES_WITH_LISTINGS = "$property_history" + _salted_join(
    "change_listing", "mongo_id", "$real_estate", "listing"
)
_VALID_REQUESTS = "$property_requests WHERE max_budget >= 0"
_JOIN_RATINGS = f"JOIN {_pre_aggregate('request_id', 'rating', '$request_feedback')} USING (request_id)"
_RATED_REQUESTS = f"$property_requests {_JOIN_RATINGS}"
_REQUESTS_WITH_OPTIONAL_RATINGS = f"$property_requests LEFT {_JOIN_RATINGS}"
_BUDGETS_BY_HOME_CITY = _reaggregate(
    "country, city",
    f"{_pre_aggregate('customer_id', 'max_budget', _VALID_REQUESTS)} {_JOIN_CUSTOMER}",
)
_BUDGETS_BY_CUSTOMER_AND_TYPE = _pre_aggregate(
    "customer_id, property_type", "max_budget", _VALID_REQUESTS
)
_FEEDBACK_BY_RATING = _pre_aggregate(
    "request_id, rating", "rating", "$request_feedback"
)
_CUSTOMER_RATINGS = _reaggregate(
    "customer_id, rating",
    f"$property_requests JOIN {_FEEDBACK_BY_RATING} USING (request_id)",
)
_REVIEWED_LISTINGS = (
    f"{_pre_aggregate('oracle_id', 'rating', '$property_reviews')} {_JOIN_LISTING}"
)
_REVIEW_MONTH = f"left(CAST({_parse_date('review_date')} AS STRING), 7) AS review_month"
_MONTHLY_REVIEWS = _pre_aggregate(
    f"oracle_id, {_REVIEW_MONTH}", "rating", "$property_reviews"
)
_CITY_REVIEWS = _reaggregate(
    "city_id, review_month", f"{_MONTHLY_REVIEWS} {_JOIN_LISTING}"
)

DEFINITIONS = {
    "v_request_feedback_summary": f"""
        SELECT full_name, city AS customer_city, request_id, property_type, max_budget,
               request_date, feedback_date, rating, comments
        FROM {_with_feedback(_REQUESTS_WITH_CUSTOMERS, keep_all=True)}""",
    "v_city_stats": f"""
        SELECT preferred_city, sum({_WEIGHT}) AS total_requests, {_WEIGHTED_BUDGET} AS avg_budget,
               {_ROW_COUNT} AS feedback_count, {_MEAN} AS avg_rating
        FROM {_REQUESTS_WITH_OPTIONAL_RATINGS} GROUP BY preferred_city""",
    "v_negative_feedback_clients": f"""
        SELECT full_name, email, rating, comments
        FROM {_with_feedback(_REQUESTS_WITH_CUSTOMERS)} WHERE rating <= 2""",
    "v_property_summary": f"""
        SELECT property_type, count(*) AS num_requests, {_mean("max_budget")} AS avg_budget,
               {_mean("min_surface")} AS avg_surface
        FROM $property_requests GROUP BY property_type""",
    "v_closed_requests_no_feedback": f"""
        SELECT request_id, property_type, full_name, request_status
        FROM {_REQUESTS_WITH_CUSTOMERS}
        ANTI JOIN (SELECT DISTINCT request_id FROM $request_feedback) USING (request_id)
        WHERE request_status = 'Closed'""",
    "v_top_cities_by_requests": """
        SELECT preferred_city, count(*) AS total_requests FROM $property_requests
        GROUP BY preferred_city ORDER BY total_requests DESC, preferred_city NULLS LAST""",
    "v_high_budget_positive_feedback": f"""
        SELECT request_id, full_name, max_budget, rating
        FROM {_with_feedback(_REQUESTS_WITH_CUSTOMERS)} WHERE max_budget > 90000 AND rating >= 4""",
    "v_surface_by_type": f"""
        SELECT property_type,
               if(min_surface <= 80, if(min_surface < 50, 'Mică', 'Medie'), 'Mare')
                   AS surface_group,
               count(*) AS total_requests, {_mean("min_surface")} AS avg_surface
        FROM $property_requests GROUP BY ALL""",
    "v_recent_customers": """
        SELECT * FROM $customers WHERE registration_date >= date_sub($today, 30)""",
    "v_recent_feedback": f"""
        SELECT feedback.id, full_name, property_type, rating, feedback_date
        FROM {_with_feedback(_REQUESTS_WITH_CUSTOMERS)} WHERE feedback_date >= date_sub($today, 20)""",
    "view_fact_requests_feedback": f"""
        SELECT request_id, property_type, request_date, coalesce(n, 0) AS feedback_count,
               {_rounded_ratio("total", "known")} AS avg_rating
        FROM {_REQUESTS_WITH_OPTIONAL_RATINGS}""",
    "view_fact_budget_requests": """
        SELECT request_id, property_type, preferred_city, 1L AS total_requests,
               max_budget AS avg_budget
        FROM $property_requests""",
    "view_dim_city": f"""
        SELECT city, {_ROW_COUNT} AS total_requests, {_MEAN} AS avg_budget
        FROM {_pre_aggregate("customer_id", "max_budget", "$property_requests")} {_JOIN_CUSTOMER}
        GROUP BY city""",
    "view_dim_property_type": f"""
        SELECT property_type, {_DEMAND_METRICS} FROM $property_requests GROUP BY property_type""",
    "view_consolidare_customers_requests": f"""
        SELECT full_name, email, city, property_type, request_date, request_status
        FROM {_REQUESTS_WITH_CUSTOMERS}""",
    "view_consolidare_requests_feedback": f"""
        SELECT request_id, property_type, request_date, rating, comments
        FROM {_with_feedback("$property_requests")}""",
    "view_consolidare_requests_cities": f"""
        SELECT city, property_type, request_date, request_status FROM {_REQUESTS_WITH_CUSTOMERS}""",
    "view_analitic_olap_budget_per_city": f"""
        SELECT preferred_city, {_DEMAND_METRICS} FROM $property_requests GROUP BY preferred_city""",
    "view_analitic_olap_rating_per_property_type": f"""
        SELECT property_type, {_ROW_COUNT} AS feedback_count, {_MEAN} AS avg_rating
        FROM {_RATED_REQUESTS} GROUP BY property_type""",
    "view_cube_city_rating": f"""
        SELECT city, rating, {_ROW_COUNT} AS total_feedback, {_MEAN} AS avg_rating
        FROM {_reaggregate("city, rating", _CUSTOMER_RATINGS + _JOIN_CUSTOMER)}
        GROUP BY CUBE (city, rating)""",
    "view_rollup_city_property_type": f"""
        SELECT preferred_city, property_type, {_ROW_COUNT} AS total_requests, {_MEAN} AS avg_budget
        FROM {_pre_aggregate("preferred_city, property_type", "max_budget", "$property_requests")}
        GROUP BY ROLLUP (preferred_city, property_type)""",
    "view_status_rating_per_city": f"""
        SELECT preferred_city, request_status, {_ROW_COUNT} AS feedback_count, {_MEAN} AS avg_rating
        FROM {_reaggregate("preferred_city, request_status", _REQUESTS_WITH_OPTIONAL_RATINGS)}
        GROUP BY CUBE (preferred_city, request_status)""",
    "property_price_fact": f"""
        SELECT listing.id AS property_id, price AS current_price, previous_price, new_price,
               {_parse_date("modification_date")} AS modification_date, city_id
        FROM {_PRICE_CHANGES_WITH_LISTINGS}""",
    "property_requests_fact": f"""
        SELECT request_id, customer_id, max_budget, min_surface, rating
        FROM {_with_feedback("$property_requests", keep_all=True)}""",
    "dim_properties_extended": f"""
        SELECT listing.id AS property_id, price, beds, baths, house_size, listed_date,
               is_available, city_name, state, type_name
        FROM $real_estate listing
        {_salted_join("listing_city", "listing.id", "$cities", "place")}
        {_salted_join("listing_type", "listing.id", "$property_types", "kind")}""",
    "dim_customers_enriched": """
        SELECT id AS customer_id, * EXCEPT (id) FROM $customers""",
    "dim_feedback_rating": f"""
        SELECT feedback.id AS feedback_id, request_id, feedback_date, rating, comments,
               customer_id, preferred_city
        FROM {_with_feedback("$property_requests")}""",
    "request_budget_summary_view": f"""
        SELECT country, city, n AS total_requests, {_rounded_ratio("total", "known")} AS avg_max_budget
        FROM {_BUDGETS_BY_HOME_CITY}""",
    "customer_request_summary_view": f"""
        WITH wishes AS (
            SELECT customer_id, nullif(preferred_city, '') AS wanted, count(*) AS n
            FROM $property_requests GROUP BY customer_id, preferred_city
        )
        SELECT full_name, sum(n) AS total_requests,
               listagg(wanted, ', ') WITHIN GROUP (ORDER BY wanted) AS cities_requested
        FROM (SELECT full_name, wanted, sum(n) AS n FROM wishes {_JOIN_CUSTOMER} GROUP BY ALL)
        GROUP BY full_name""",
    "latest_requests_by_customer_view": f"""
        WITH latest_days AS (
            SELECT customer_id, max(request_date) AS last_day
            FROM $property_requests GROUP BY customer_id
        ),
        named_days AS (SELECT id, full_name, last_day FROM latest_days {_JOIN_CUSTOMER})
        SELECT full_name, request_date, preferred_city, property_type, max_budget
        FROM $property_requests
        {_salted_join("request_customer", "request_id", "named_days", "latest")}
        AND request_date = last_day""",
    "property_price_changes_view": f"""
        SELECT listing.id AS property_id, price AS current_price, previous_price, new_price,
               modification_date, reason
        FROM {_PRICE_CHANGES_WITH_LISTINGS}""",
    "property_price_evolution_view": f"""
        SELECT listing.id AS property_id, price AS current_price, city_id, previous_price,
               new_price, modification_date, reason
        FROM {_PRICE_CHANGES_WITH_LISTINGS}
        ORDER BY listing.id, modification_date NULLS LAST, mongo_id""",
    "property_review_analysis_view": f"""
        SELECT listing.id AS property_id, price, city_id, rating, review_date, reviewer,
               comment_text
        FROM $property_reviews
        {_salted_join("review_listing", "mongo_id", "$real_estate", "listing")}""",
    "site_activity_monitoring_view": f"""
        SELECT full_name, action, `timestamp`, ip_address
        FROM $site_activity_logs
        {_salted_join("event_customer", "mongo_id", "$customers", "customer")}""",
    "olap_request_summary_view": f"""
        SELECT country, city, {_ROW_COUNT} AS total_requests, {_MEAN} AS avg_max_budget
        FROM {_BUDGETS_BY_HOME_CITY} GROUP BY ROLLUP (country, city)""",
    "olap_review_summary_view": f"""
        SELECT listing.id AS property_id, price, city_id,
               {_rounded_ratio("total", "known")} AS avg_rating, n AS total_reviews
        FROM {_REVIEWED_LISTINGS}""",
    "olap_review_summary_rollup_view": f"""
        SELECT city_id, oracle_id AS property_id, {_MEAN} AS avg_rating, {_ROW_COUNT} AS total_reviews
        FROM {_REVIEWED_LISTINGS} GROUP BY ROLLUP (city_id, oracle_id)""",
    "olap_monthly_city_reviews_view": f"""
        SELECT city_name, review_month, {_MEAN} AS avg_rating, {_ROW_COUNT} AS total_reviews
        FROM {_CITY_REVIEWS} JOIN $cities ON city_id = id
        GROUP BY ROLLUP (city_name, review_month)
        ORDER BY city_name NULLS LAST, review_month NULLS LAST, total_reviews""",
    "olap_property_type_city_cube_view": f"""
        SELECT property_type, city, {_ROW_COUNT} AS total_requests, {_MEAN} AS avg_max_budget
        FROM {_reaggregate("property_type, city", _BUDGETS_BY_CUSTOMER_AND_TYPE + _JOIN_CUSTOMER)}
        GROUP BY CUBE (property_type, city)""",
    "olap_user_activity_summary_view": """
        SELECT action, city, sum(n) AS total_actions
        FROM (SELECT oracle_id, action, count(*) AS n FROM $site_activity_logs GROUP BY ALL)
        JOIN $customers ON oracle_id = id GROUP BY ROLLUP (action, city)""",
    "olap_feedback_by_city_view": f"""
        SELECT preferred_city, {_MEAN} AS avg_rating, {_ROW_COUNT} AS total_feedbacks
        FROM {_reaggregate("preferred_city", _RATED_REQUESTS)} GROUP BY ROLLUP (preferred_city)""",
}
