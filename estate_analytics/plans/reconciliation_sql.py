"""DuckDB SQL that diffs the demand tables against their CSV imports using full outer joins."""

from estate_analytics.entities import DEMAND_STORE, Entity
from estate_analytics.plans.csv_import_sql import loaded_table_sql


def _differences(entity: Entity) -> str:
    key, *value_columns = entity.columns
    changed_columns_sql = ", ".join(
        f"if(a.{name} is distinct from b.{name}, '{name}', null)"
        for name in value_columns
    )
    return f"""
    select '{entity.name}' as entity, coalesce(a.{key}, b.{key}) as record_id,
           if(a.{key} is null, 'added', if(b.{key} is null, 'removed', 'changed')) as outcome,
           if(outcome = 'changed', concat_ws(',', {changed_columns_sql}), null) as changed_columns
    from {entity.name} a full join ({loaded_table_sql(entity)}) b on a.{key} = b.{key}
    where changed_columns is distinct from ''
    """


STORE_CONTENT_RECONCILIATION = "union all".join(map(_differences, DEMAND_STORE))
