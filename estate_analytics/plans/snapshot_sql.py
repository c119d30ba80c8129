"""Snapshot metrics for each store's tables, in DuckDB SQL."""

from estate_analytics.entities import DEMAND_STORE, LISTING_STORE, Entity


def _table_metrics_sql(entity: Entity) -> str:
    null_count = " + ".join(
        f"count() filter ({name} is null)" for name in entity.columns
    )
    return f"""
    select '{entity.name}' as table_name, count() as row_count, min({entity.key}) as min_id,
           max({entity.key}) as max_id, {null_count} as null_cells
    from {entity.name}
    """


LISTING_STORE_SNAPSHOT = " union all ".join(map(_table_metrics_sql, LISTING_STORE))
DEMAND_STORE_SNAPSHOT = " union all ".join(map(_table_metrics_sql, DEMAND_STORE))
