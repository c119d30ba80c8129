"""The demand store's constraint checks in DuckDB SQL."""

from estate_analytics.entities import DEMAND_STORE, TEXT, Entity
from estate_analytics.sources.csv_records_sql import RECORDS
from estate_analytics.sources.json_pages_sql import try_cast_sql


def well_formed_records_sql(entity: Entity) -> str:
    """Build a subquery of ``records`` with the right field count, typed and flagged per rule."""
    raw_fields = {
        name: f"fields[{index}]" for index, name in enumerate(entity.columns, 1)
    }
    casts = [
        f"{try_cast_sql(raw_fields[name], dtype)} as {name}"
        for name, dtype in entity.columns.items()
    ]
    rules = {
        "null_key": [f"{raw_fields[entity.key]} is null"],
        "bad_value": [
            f"({raw_fields[name]} is not null and {name} is null)"
            for name, dtype in entity.columns.items()
            if dtype != TEXT
        ],
        "too_long": [
            f"length({name}) > {max_len}"
            for name, max_len in entity.max_lengths.items()
        ],
        "rating_range": (
            ["rating not between 1 and 5"] if "rating" in entity.columns else []
        ),
    }
    flags = [
        f"({' or '.join(['false', *rules[rule]])}) is true as {rule}" for rule in rules
    ]
    return f"""(
        select *, {", ".join(flags)} from (
            select fields, {", ".join(casts)} from records
            where entity = '{entity.name}' and len(fields) = {len(entity.columns)}
        )
    )"""


def _violations_sql(entity: Entity) -> str:
    well_formed = well_formed_records_sql(entity)
    key = entity.key
    from_clauses = {
        "field_count": f"records where entity = '{entity.name}'"
        f" and len(fields) <> {len(entity.columns)}",
        "null_key": f"{well_formed} where null_key",
        "bad_value": f"{well_formed} where bad_value",
        "too_long": f"{well_formed} where too_long",
        "rating_range": f"{well_formed} where rating_range",
        "duplicate_key": f"{well_formed} qualify count({key}) over (partition by {key}) > 1",
    }
    if fk := entity.foreign_key:
        from_clauses[
            "foreign_key"
        ] = f"""{well_formed} child anti join {well_formed_records_sql(fk.target)} parent
            on child.{fk.column} = parent.{fk.target.key} where {fk.column} is not null"""
    return " union all ".join(
        f"select '{entity.name}' as entity, '{rule}' as rule, fields[1] as record_key from {clause}"
        for rule, clause in from_clauses.items()
    )


CONSTRAINT_VIOLATIONS = f"""
with records as materialized {RECORDS}
select entity, rule, record_key, count() as records
from ({" union all ".join(_violations_sql(entity) for entity in DEMAND_STORE)}) group by all
"""
