"""DuckDB reference query for the records retained after removing duplicate imports."""

from estate_analytics.entities import DOCUMENT_STORE, FEEDBACK, REQUESTS, Entity


def _non_key_columns(entity: Entity) -> str:
    return ", ".join(f'"{name}"' for name in list(entity.columns)[1:])


def _deduplicate_sql(
    entity: Entity, relation: str, request_id_expr: str = "null::bigint"
) -> str:
    return f"""
    select '{entity.name}' as entity, min({entity.key})::varchar as record_id,
           count(distinct {entity.key}) - 1 as removed_copies, {request_id_expr} as request_id
    from {relation} group by {_non_key_columns(entity)}
    """


_REMAPPED_FEEDBACK = f"""(
    select * replace (coalesce(original, request_id) as request_id)
    from request_feedback left join (
        select request_id, min(request_id) over (partition by {_non_key_columns(REQUESTS)}) as original
        from property_requests
    ) using (request_id)
)"""

DOUBLE_IMPORT_REMOVAL = "union all".join(
    [
        _deduplicate_sql(FEEDBACK, _REMAPPED_FEEDBACK, "request_id"),
        *(
            _deduplicate_sql(entity, entity.name)
            for entity in (REQUESTS, *DOCUMENT_STORE)
        ),
    ]
)
