"""Schemas and constraints for the agency's tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
INTEGER = IntegerType()
AMOUNT = DecimalType(12, 2)
TEXT = StringType()
FLAG = BooleanType()
DATE = DateType()
TIME = TimestampNTZType()

DOCUMENT_ID = "mongo_id"
OBJECT_ID_FIELD = "$oid"
# JSON paths for columns that don't map to a document field of the same name.
DOCUMENT_PATHS = {DOCUMENT_ID: f"_id.{OBJECT_ID_FIELD}", "comment_text": "comment"}


def build_schema(columns: Mapping[str, DataType]) -> StructType:
    """Build a Spark schema in which all the given columns are nullable."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True, eq=False)
class Entity:
    """A table definition. The first column is the primary key."""

    name: str
    columns: Mapping[str, DataType]
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    ranges: Mapping[str, tuple[int, int]] = field(default_factory=dict)
    foreign_key: ForeignKey | None = None

    @property
    def key(self) -> str:
        """The name of the primary key column."""
        return next(iter(self.columns))

    @property
    def is_collection(self) -> bool:
        """Whether the entity is a collection in the document store."""
        return self.key == DOCUMENT_ID

    @property
    def view_name(self) -> str:
        """The name of the view that analysts query in the federated layer."""
        return (
            f"{self.name}_view_mongodb" if self.is_collection else f"{self.name}_view"
        )

    @property
    def schema(self) -> StructType:
        """The source schema. Collections store dates and timestamps as strings."""
        string_encoded_types = (DATE, TIME) if self.is_collection else ()
        return build_schema(
            {
                name: TEXT if data_type in string_encoded_types else data_type
                for name, data_type in self.columns.items()
            }
        )


@dataclass(frozen=True)
class ForeignKey:
    """A column that references the primary key of another table."""

    column: str
    target: Entity


CUSTOMERS = Entity(
    "customers",
    {
        "id": ID,
        "customer_code": TEXT,
        "full_name": TEXT,
        "email": TEXT,
        "phone": TEXT,
        "registration_date": DATE,
        "country": TEXT,
        "city": TEXT,
    },
    max_lengths={
        "customer_code": 10,
        "full_name": 100,
        "email": 100,
        "phone": 20,
        "country": 50,
        "city": 50,
    },
)
REQUESTS = Entity(
    "property_requests",
    {
        "request_id": ID,
        "customer_id": ID,
        "request_date": DATE,
        "property_type": TEXT,
        "max_budget": AMOUNT,
        "min_surface": INTEGER,
        "preferred_city": TEXT,
        "request_status": TEXT,
    },
    max_lengths={"property_type": 50, "preferred_city": 50, "request_status": 20},
    foreign_key=ForeignKey("customer_id", CUSTOMERS),
)
FEEDBACK = Entity(
    "request_feedback",
    {
        "id": ID,
        "request_id": ID,
        "feedback_date": DATE,
        "rating": INTEGER,
        "comments": TEXT,
    },
    ranges={"rating": (1, 5)},
    foreign_key=ForeignKey("request_id", REQUESTS),
)

CITIES = Entity(
    "cities", {"id": ID, "city_name": TEXT, "state": TEXT, "zip_code": TEXT}
)
OWNERS = Entity(
    "owners",
    {"id": ID, "full_name": TEXT, "email": TEXT, "phone": TEXT, "created_at": DATE},
)
PROPERTY_TYPES = Entity(
    "property_types", {"id": ID, "type_name": TEXT, "description": TEXT}
)
LISTINGS = Entity(
    "real_estate",
    {
        "id": ID,
        "price": AMOUNT,
        "beds": INTEGER,
        "baths": INTEGER,
        "house_size": AMOUNT,
        "listed_date": DATE,
        "is_available": FLAG,
        "city_id": ID,
        "property_type_id": ID,
        "owner_id": ID,
    },
)

PRICE_HISTORY = Entity(
    "property_history",
    {
        "mongo_id": TEXT,
        "property_id": TEXT,
        "oracle_id": ID,
        "previous_price": AMOUNT,
        "new_price": AMOUNT,
        "modification_date": DATE,
        "reason": TEXT,
    },
)
REVIEWS = Entity(
    "property_reviews",
    {
        "mongo_id": TEXT,
        "property_id": TEXT,
        "oracle_id": ID,
        "review_date": DATE,
        "rating": INTEGER,
        "reviewer": TEXT,
        "comment_text": TEXT,
    },
)
MARKET_INSIGHTS = Entity(
    "market_insights",
    {
        "mongo_id": TEXT,
        "oracle_id": ID,
        "city": TEXT,
        "average_price": AMOUNT,
        "average_surface": AMOUNT,
        "timestamp": TIME,
        "trend": TEXT,
    },
)
ACTIVITY = Entity(
    "site_activity_logs",
    {
        "mongo_id": TEXT,
        "user_id": TEXT,
        "oracle_id": ID,
        "action": TEXT,
        "timestamp": TIME,
        "ip_address": TEXT,
    },
)

# History of customers' previous home locations. Not part of any of the three stores.
CUSTOMER_MOVES = Entity(
    "customer_moves",
    {
        "id": ID,
        "customer_id": ID,
        "move_date": DATE,
        "previous_country": TEXT,
        "previous_city": TEXT,
    },
)
LANDED_FILES = Entity(
    "landed_files",
    {"file_id": ID, "channel": TEXT, "entity": TEXT, "fetched_at": TIME, "body": TEXT},
)

# Listed in load order: parent tables must be loaded before their child tables.
DEMAND_STORE = (CUSTOMERS, REQUESTS, FEEDBACK)
LISTING_STORE = (CITIES, OWNERS, PROPERTY_TYPES, LISTINGS)
DOCUMENT_STORE = (PRICE_HISTORY, REVIEWS, MARKET_INSIGHTS, ACTIVITY)
ENTITIES = {
    entity.name: entity
    for entity in (
        *DEMAND_STORE,
        *LISTING_STORE,
        *DOCUMENT_STORE,
        CUSTOMER_MOVES,
        LANDED_FILES,
    )
}

# Values of request_status and action that report logic depends on.
ACTIVE_STATUS = "Active"
ENQUIRY_ACTION = "ask_agent"
