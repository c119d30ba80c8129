"""DuckDB SQL equivalent of the link backfill report."""

_LISTING_LINKS = """(
    select property_id as uuid, oracle_id from property_history
    union select property_id, oracle_id from property_reviews
)"""
_CUSTOMER_LINKS = "(select distinct user_id as uuid, oracle_id from site_activity_logs)"


def _link_outcomes_sql(
    collection: str, uuid_col: str, links_sql: str, target_table: str
) -> str:
    return f"""
    select '{collection}' as entity, mongo_id,
           case count(known.id) when 0 then 'unmatched' when 1 then 'linked' else 'ambiguous' end
               as outcome,
           if(count(known.id) = 1, min(known.id), null) as oracle_id
    from (select distinct mongo_id, {uuid_col} as uuid from {collection} where oracle_id is null)
    left join (select uuid, id from {links_sql} join {target_table} on oracle_id = id where uuid <> '') known
        using (uuid)
    group by mongo_id
    """


DOCUMENT_LINK_BACKFILL = " union all ".join(
    [
        _link_outcomes_sql(
            "property_history", "property_id", _LISTING_LINKS, "real_estate"
        ),
        _link_outcomes_sql(
            "property_reviews", "property_id", _LISTING_LINKS, "real_estate"
        ),
        _link_outcomes_sql(
            "site_activity_logs", "user_id", _CUSTOMER_LINKS, "customers"
        ),
    ]
)
