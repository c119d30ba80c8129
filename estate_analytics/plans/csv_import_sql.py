"""DuckDB reference queries for the CSV imports."""

from estate_analytics.entities import (
    CUSTOMERS,
    DEMAND_STORE,
    FEEDBACK,
    REQUESTS,
    Entity,
)
from estate_analytics.plans.rules_sql import well_formed_records_sql
from estate_analytics.reports.demand_sql import CUSTOMERS_PER_CITY
from estate_analytics.reports.olap_sql import VIEW_CUBE_CITY_RATING
from estate_analytics.sources.csv_records_sql import RECORDS


def _loaded_table_cte(entity: Entity) -> str:
    has_parent = "true"
    if foreign_key := entity.foreign_key:
        parent_keys = f"select {foreign_key.target.key} from {foreign_key.target.name}"
        has_parent = (
            f"({foreign_key.column} is null or {foreign_key.column} in ({parent_keys}))"
        )
    return f"""{entity.name} as (
        select {", ".join(entity.columns)} from {well_formed_records_sql(entity)}
        where not (null_key or bad_value or too_long or rating_range) and {has_parent}
        qualify count() over (partition by {entity.key}) = 1
    )"""


def _with_loaded_tables(*entities: Entity) -> str:
    """Build a WITH clause that shadows each entity's table with the rows loaded from its files."""
    return f"with records as materialized {RECORDS}, {', '.join(map(_loaded_table_cte, entities))}"


def loaded_table_sql(entity: Entity) -> str:
    """Build a query for the entity's loaded rows, validating foreign keys against stored tables."""
    return f"{_with_loaded_tables(entity)} select * from {entity.name}"


CUSTOMERS_CSV_IMPORT = f"{_with_loaded_tables(CUSTOMERS)} {CUSTOMERS_PER_CITY}"
REQUESTS_CSV_IMPORT = loaded_table_sql(REQUESTS)
FEEDBACK_CSV_IMPORT = loaded_table_sql(FEEDBACK)
DEMAND_STORE_REBUILD = f"{_with_loaded_tables(*DEMAND_STORE)} {VIEW_CUBE_CITY_RATING}"
