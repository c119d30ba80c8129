"""Central definition of the join keys between tables."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from estate_analytics import entities
from estate_analytics.sources.tables import Source, read_table


@dataclass(frozen=True)
class LinkedTables:
    """Source tables with consistently named join keys, so reports can join by column name.

    Documents join to the other stores on ``oracle_id``, which identifies a listing in price changes
    and reviews, and a customer in site activity. A document's own property UUID is not a join key.
    """

    spark: SparkSession
    source: Source

    def _read(self, entity: entities.Entity, **renames: str) -> DataFrame:
        df = read_table(self.spark, self.source, entity)
        return df.toDF(*[renames.get(name, name) for name in entity.columns])

    @cached_property
    def customers(self) -> DataFrame:
        return self._read(entities.CUSTOMERS, id="customer_id")

    @cached_property
    def requests(self) -> DataFrame:
        return self._read(entities.REQUESTS)

    @cached_property
    def feedback(self) -> DataFrame:
        return self._read(entities.FEEDBACK, id="feedback_id")

    @cached_property
    def cities(self) -> DataFrame:
        return self._read(entities.CITIES, id="city_id")

    @cached_property
    def owners(self) -> DataFrame:
        return self._read(entities.OWNERS, id="owner_id")

    @cached_property
    def property_types(self) -> DataFrame:
        return self._read(entities.PROPERTY_TYPES, id="property_type_id")

    @cached_property
    def listings(self) -> DataFrame:
        return self._read(entities.LISTINGS, id="property_id")

    @cached_property
    def price_changes(self) -> DataFrame:
        return self._read(
            entities.PRICE_HISTORY, property_id="uuid", oracle_id="property_id"
        )

    @cached_property
    def reviews(self) -> DataFrame:
        return self._read(entities.REVIEWS, property_id="uuid", oracle_id="property_id")

    @cached_property
    def market_snapshots(self) -> DataFrame:
        return self._read(entities.MARKET_INSIGHTS, city="city_name")

    @cached_property
    def activity(self) -> DataFrame:
        return self._read(entities.ACTIVITY, oracle_id="customer_id")
