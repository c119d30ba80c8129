"""Publish the reports as layers of SQL views.

Each job creates or replaces views named after its reports and returns their row counts.
Facts and dimensions are materialized as tables first, and their views read those tables. The other
views read the source directly; run ``REFRESH TABLE <view>`` to pick up newly arrived files.
All of these views are session-scoped. For shared views, see ``view_catalog``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from estate_analytics.entities import (
    DEMAND_STORE,
    DOCUMENT_STORE,
    LISTING_STORE,
    Entity,
)
from estate_analytics.functions.calendar import REPORTING_DATE
from estate_analytics.reports import consolidation, demand, olap, star
from estate_analytics.session import run_in_parallel
from estate_analytics.sinks.views import count_view_rows, drop_views, register_views
from estate_analytics.sinks.warehouse import Output, Warehouse
from estate_analytics.sources.tables import Source, check_schemas, read_table

Report = Callable[..., DataFrame]

DEMAND_REPORTS = (
    demand.v_request_feedback_summary,
    demand.v_city_stats,
    demand.v_negative_feedback_clients,
    demand.v_property_summary,
    demand.v_closed_requests_no_feedback,
    demand.v_top_cities_by_requests,
    demand.v_high_budget_positive_feedback,
    demand.v_surface_by_type,
)
DATED_DEMAND_REPORTS = (demand.v_recent_customers, demand.v_recent_feedback)

DEMAND_STAR = (
    star.view_fact_requests_feedback,
    star.view_fact_budget_requests,
    star.view_dim_city,
    star.view_dim_property_type,
)
DEMAND_ANALYSES = (
    consolidation.view_consolidare_customers_requests,
    consolidation.view_consolidare_requests_feedback,
    consolidation.view_consolidare_requests_cities,
    olap.view_analitic_olap_budget_per_city,
    olap.view_analitic_olap_rating_per_property_type,
    olap.view_cube_city_rating,
    olap.view_rollup_city_property_type,
    olap.view_status_rating_per_city,
)

FEDERATED_SOURCES = (*DEMAND_STORE, *LISTING_STORE, *DOCUMENT_STORE)
FEDERATED_STAR = (
    star.property_price_fact,
    star.property_requests_fact,
    star.dim_properties_extended,
    star.dim_customers_enriched,
    star.dim_feedback_rating,
)
FEDERATED_ANALYSES = (
    consolidation.request_budget_summary_view,
    consolidation.customer_request_summary_view,
    consolidation.latest_requests_by_customer_view,
    consolidation.property_price_changes_view,
    consolidation.property_price_evolution_view,
    consolidation.property_review_analysis_view,
    consolidation.site_activity_monitoring_view,
    olap.olap_request_summary_view,
    olap.olap_review_summary_view,
    olap.olap_review_summary_rollup_view,
    olap.olap_monthly_city_reviews_view,
    olap.olap_property_type_city_cube_view,
    olap.olap_user_activity_summary_view,
    olap.olap_feedback_by_city_view,
)


def demand_report_views_publish(
    spark: SparkSession, source: Source, *, today: date | None = REPORTING_DATE
) -> DataFrame:
    """Publish the demand store's ten report views."""
    tables = _open(spark, source, DEMAND_STORE)
    views = {
        **_build_reports(spark, tables, DEMAND_REPORTS),
        **_build_reports(spark, tables, DATED_DEMAND_REPORTS, today=today),
    }
    register_views(views)
    return count_view_rows(spark, views)


def drop_demand_report_views(spark: SparkSession) -> None:
    """Drop the demand store's ten report views."""
    drop_views(
        spark, (report.__name__ for report in (*DEMAND_REPORTS, *DATED_DEMAND_REPORTS))
    )


def demand_rolap_build(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Build the demand store's consolidation, fact, dimension and OLAP views."""
    tables = _open(spark, source, DEMAND_STORE)
    return _publish_layers(spark, tables, output, DEMAND_STAR, DEMAND_ANALYSES)


def source_views_publish(spark: SparkSession, source: Source) -> DataFrame:
    """Validate the three stores' schemas, then publish a view for each of their eleven tables."""
    _publish_sources(spark, source)
    return count_view_rows(spark, (entity.view_name for entity in FEDERATED_SOURCES))


def federated_views_refresh(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Validate the three stores' schemas, then refresh the source views and 19 downstream views."""
    tables = _publish_sources(spark, source)
    return _publish_layers(spark, tables, output, FEDERATED_STAR, FEDERATED_ANALYSES)


def _publish_sources(spark: SparkSession, source: Source) -> dict[str, DataFrame]:
    check_schemas(spark, source, FEDERATED_SOURCES)
    tables = _open(spark, source, FEDERATED_SOURCES)
    register_views(
        {entity.view_name: tables[entity.name] for entity in FEDERATED_SOURCES}
    )
    return tables


def _publish_layers(
    spark: SparkSession,
    source: Source,
    output: Output,
    stored: Sequence[Report],
    computed: Sequence[Report],
) -> DataFrame:
    views = Warehouse.at(spark, output).replace_all(
        _build_reports(spark, source, stored)
    )
    views.update(_build_reports(spark, source, computed))
    register_views(views)
    return count_view_rows(spark, views)


def _open(
    spark: SparkSession, source: Source, entities: Iterable[Entity]
) -> dict[str, DataFrame]:
    """Load each table once and share it across views to avoid repeated file listing."""
    return {entity.name: read_table(spark, source, entity) for entity in entities}


def _build_reports(
    spark: SparkSession, source: Source, reports: Sequence[Report], **options: object
) -> dict[str, DataFrame]:
    """Build reports in parallel, since each may first scan large tables for skewed keys."""
    views = run_in_parallel(
        spark, [partial(report, spark, source, **options) for report in reports]
    )
    return {report.__name__: view for report, view in zip(reports, views, strict=True)}
