"""DuckDB SQL for the row counts of each view layer."""

from types import ModuleType

from estate_analytics.entities import DEMAND_STORE, DOCUMENT_STORE, LISTING_STORE
from estate_analytics.reports import consolidation_sql, demand_sql, olap_sql, star_sql


def _row_counts_sql(views_by_module: dict[ModuleType, str]) -> str:
    return " union all ".join(
        f"select '{name}' as view_name, count() as row_count from ({getattr(module, name.upper())})"
        for module, view_names in views_by_module.items()
        for name in view_names.split()
    )


DEMAND_REPORT_VIEWS_PUBLISH = _row_counts_sql(
    {
        demand_sql: """v_request_feedback_summary v_city_stats v_negative_feedback_clients
            v_property_summary v_recent_customers v_closed_requests_no_feedback
            v_top_cities_by_requests v_high_budget_positive_feedback v_recent_feedback
            v_surface_by_type""",
    }
)

DEMAND_ROLAP_BUILD = _row_counts_sql(
    {
        consolidation_sql: """view_consolidare_customers_requests view_consolidare_requests_feedback
            view_consolidare_requests_cities""",
        star_sql: """view_fact_requests_feedback view_fact_budget_requests view_dim_city
            view_dim_property_type""",
        olap_sql: """view_analitic_olap_budget_per_city view_analitic_olap_rating_per_property_type
            view_cube_city_rating view_rollup_city_property_type view_status_rating_per_city""",
    }
)

SOURCE_VIEWS_PUBLISH = " union all ".join(
    f"select '{entity.view_name}' as view_name, count() as row_count from {entity.name}"
    for entity in (*DEMAND_STORE, *LISTING_STORE, *DOCUMENT_STORE)
)

FEDERATED_VIEWS_REFRESH = _row_counts_sql(
    {
        consolidation_sql: """request_budget_summary_view customer_request_summary_view
            latest_requests_by_customer_view property_price_changes_view
            property_price_evolution_view property_review_analysis_view
            site_activity_monitoring_view""",
        star_sql: """property_price_fact property_requests_fact dim_properties_extended
            dim_customers_enriched dim_feedback_rating""",
        olap_sql: """olap_request_summary_view olap_review_summary_view
            olap_review_summary_rollup_view olap_monthly_city_reviews_view
            olap_property_type_city_cube_view olap_user_activity_summary_view
            olap_feedback_by_city_view""",
    }
)
