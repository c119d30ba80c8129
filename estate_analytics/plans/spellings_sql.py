"""The spelling variants report in DuckDB SQL."""


def normal_form(expr: str) -> str:
    """Build SQL that normalizes a string to lowercase NFC, collapsing and trimming whitespace."""
    return rf"nfc_normalize(lower(trim(regexp_replace({expr}, '[\pZ\t-\r\x85]+', ' ', 'g'), ' ')))"


SPELLING_VARIANTS = f"""
with names(kind, spelling) as (
    select 'city', city from customers
    union all select 'city', preferred_city from property_requests
    union all select 'city', city_name from cities
    union all select 'city', city from market_insights
    union all select 'property_type', property_type from property_requests
    union all select 'property_type', type_name from property_types
    union all select 'request_status', request_status from property_requests
),
spellings as (
    select kind, spelling, {normal_form("spelling")} as normal_form, count() as occurrences
    from names where spelling is not null group by all
)
select *, first(spelling) over (variants order by occurrences desc, spelling) as usual_spelling
from spellings window variants as (partition by kind, normal_form)
qualify count() over variants > 1
"""
