"""Fuzzy-match free-text cities in requests to the city names in the listing store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estate_analytics.functions.measures import count_rows
from estate_analytics.operators.edit_distance import join_by_edit_distance
from estate_analytics.operators.joins import lookup
from estate_analytics.plans.spellings import normal_form
from estate_analytics.sinks.scratch import ScratchDir
from estate_analytics.sinks.warehouse import Output, Warehouse
from estate_analytics.sources.linked import LinkedTables
from estate_analytics.sources.tables import Source


def preferred_city_resolution(
    spark: SparkSession, source: Source, output: Output = None, *, max_edits: int = 2
) -> DataFrame:
    """Rank known cities by edit distance to each requested city, and attach the best match.

    Case, whitespace and Unicode form are normalized before comparing, and blank values never match.
    Ties are broken by city name in code point order. An unmatched spelling keeps one row with null
    match columns. Writes the matches to ``city_matches``, and every request with its best match to
    ``requests_with_known_city``.
    """
    tables = LinkedTables(spark, source)
    warehouse = Warehouse.at(spark, output)
    requested_cities = (
        tables.requests.groupBy("preferred_city")
        .agg(count_rows("total_requests"))
        .dropna()
    )
    known_cities = tables.cities.select("city_name").distinct().dropna()
    rank_window = Window.partitionBy("preferred_city").orderBy("distance", "city_name")
    rank = F.when(F.col("distance").isNotNull(), F.row_number().over(rank_window))
    with ScratchDir(spark) as scratch:
        requested_cities = scratch.keep(
            requested_cities.withColumn("text", normal_form("preferred_city"))
        )
        known_cities = scratch.keep(
            known_cities.withColumn("name", normal_form("city_name"))
        )
        pairs = join_by_edit_distance(
            requested_cities.filter("text <> ''"),
            known_cities.filter("name <> ''"),
            max_edits,
        )
        candidates = lookup(scratch.keep(pairs), known_cities, ["name"], row_id="text")
        matches = lookup(
            requested_cities, candidates, ["text"], "left", row_id="preferred_city"
        ).select(
            "preferred_city",
            "city_name",
            "distance",
            rank.alias("match_rank"),
            "total_requests",
        )
        matches = warehouse.replace("city_matches", matches)
    best_matches = matches.filter(F.col("match_rank") == 1).drop(
        "match_rank", "total_requests"
    )
    resolved = lookup(
        tables.requests, best_matches, ["preferred_city"], "left", row_id="request_id"
    )
    warehouse.replace("requests_with_known_city", resolved)
    return matches
