"""Export the document reports as JSON, one directory per report.

Each job overwrites its export and returns the data read back from it. Any ``options`` are passed
through to the report in ``reports.documents``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estate_analytics.entities import DOCUMENT_ID, DOCUMENT_STORE, INTEGER, Entity
from estate_analytics.functions.measures import count_rows
from estate_analytics.operators.joins import union_all
from estate_analytics.reports import documents
from estate_analytics.session import run_in_parallel
from estate_analytics.sinks.documents import export_documents
from estate_analytics.sinks.warehouse import Output, Warehouse
from estate_analytics.sources.tables import Source, read_table

Report = Callable[..., DataFrame]
Ranking = Callable[[], list[Column]]

# Reports that list documents, mapped to their sort order (top-N lists) or None (unranked).
DOCUMENT_LISTS: dict[Report, Ranking | None] = {
    documents.filter_by_specific_reason: None,
    documents.comments_with_low_rating: None,
    documents.only_bad_reviews: documents.by_id,
    documents.top_rated_properties: documents.best_rated_first,
    documents.recent_price_changes: documents.latest_change_first,
    documents.recent_insights: documents.newest_first,
}


def _export_report(
    spark: SparkSession,
    source: Source,
    output: Output,
    report: Report,
    key: str = DOCUMENT_ID,
    **options: object,
) -> DataFrame:
    warehouse = Warehouse.at(spark, output)
    return export_documents(
        report(spark, source, **options), warehouse, report.__name__, key
    )


def collections_export(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Export all four collections unmodified, and return the document count of each export."""
    warehouse = Warehouse.at(spark, output)

    def export_collection(entity: Entity) -> DataFrame:
        exported = export_documents(
            read_table(spark, source, entity), warehouse, entity.name
        )
        return exported.agg(
            F.lit(entity.name).alias("collection"), count_rows("documents")
        )

    export_tasks = [partial(export_collection, entity) for entity in DOCUMENT_STORE]
    return union_all(run_in_parallel(spark, export_tasks))


def document_lists_export(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Export the six document lists, and return each document's report and position."""
    output_path = Warehouse.at(spark, output).path

    def export_list(report: Report, ranking: Ranking | None) -> DataFrame:
        # Ranked lists have only five or six documents, so an unpartitioned window is safe.
        position = (
            F.row_number().over(Window.orderBy(ranking())) if ranking else F.lit(None)
        )
        return _export_report(spark, source, output_path, report).select(
            F.lit(report.__name__).alias("report"),
            DOCUMENT_ID,
            position.cast(INTEGER).alias("position"),
        )

    export_tasks = [
        partial(export_list, report, ranking)
        for report, ranking in DOCUMENT_LISTS.items()
    ]
    return union_all(run_in_parallel(spark, export_tasks))


def export_price_drops(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Export all price changes that lowered the price."""
    return _export_report(spark, source, output, documents.only_price_drops)


def export_reason_counts(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Export the number of price changes per reason, most common first."""
    return _export_report(spark, source, output, documents.count_by_reason, "reason")


def export_bracket_changes(
    spark: SparkSession, source: Source, output: Output = None, **options: object
) -> DataFrame:
    """Export the mean price change of cheap, medium and expensive listings."""
    report = documents.average_diff_by_price_bracket
    return _export_report(spark, source, output, report, "bracket", **options)


def export_property_ratings(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Export each property's mean rating (highest first) and review count as separate exports."""
    warehouse = Warehouse.at(spark, output)
    report = documents.average_rating_per_property(spark, source)
    ratings = warehouse.replace("property_ratings", report)
    avg_ratings = ratings.drop("total_reviews").orderBy(
        F.desc("avg_rating"), "property_id"
    )
    review_counts = ratings.drop("avg_rating")
    export_documents(
        avg_ratings, warehouse, "average_rating_per_property", "property_id"
    )
    export_documents(
        review_counts, warehouse, "review_count_per_property", "property_id"
    )
    return ratings


def export_rating_distribution(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Export the number of reviews per rating, in ascending order."""
    return _export_report(
        spark, source, output, documents.rating_distribution, "rating"
    )


def export_daily_activity(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Export the number of site events per day, in ascending order."""
    return _export_report(spark, source, output, documents.activity_by_day, "day")


def export_most_active_users(
    spark: SparkSession, source: Source, output: Output = None, **options: object
) -> DataFrame:
    """Export the users with the most site events."""
    return _export_report(
        spark, source, output, documents.most_active_users, "user_id", **options
    )


def export_last_actions(
    spark: SparkSession, source: Source, output: Output = None, **options: object
) -> DataFrame:
    """Export the most recent site events."""
    return _export_report(spark, source, output, documents.last_actions, **options)


def export_recent_logins(
    spark: SparkSession, source: Source, output: Output = None, **options: object
) -> DataFrame:
    """Export all logins, newest first."""
    exported = _export_report(spark, source, output, documents.recent_logins, **options)
    return exported.orderBy(documents.newest_first())


def export_city_prices(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Export each market's mean price, highest first."""
    return _export_report(spark, source, output, documents.avg_price_per_city, "city")


def export_price_ranges(
    spark: SparkSession, source: Source, output: Output = None, **options: object
) -> DataFrame:
    """Export the mean price of market snapshots in the low, medium and high price brackets."""
    report = documents.price_range_classification
    return _export_report(spark, source, output, report, "bracket", **options)


def export_largest_markets(
    spark: SparkSession, source: Source, output: Output = None, **options: object
) -> DataFrame:
    """Export the latest snapshot of the markets with the most listings."""
    return _export_report(spark, source, output, documents.sort_by_listings, **options)


def export_growing_markets(
    spark: SparkSession, source: Source, output: Output = None, **options: object
) -> DataFrame:
    """Export the latest snapshot of the markets with the highest price growth."""
    return _export_report(
        spark, source, output, documents.top_markets_by_growth, **options
    )
