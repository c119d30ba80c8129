"""DuckDB reference query for city matching, computing the edit distance of every pair."""

from estate_analytics.plans.spellings_sql import normal_form


def _to_single_byte_chars(expr: str) -> str:
    """Map each code point in a pair to a single-byte character, as DuckDB counts edits in bytes."""
    encoded_chars = (
        f"[chr(list_position(alphabet, letter)) for letter in string_split({expr}, '')]"
    )
    return f"array_to_string({encoded_chars}, '')"


PREFERRED_CITY_RESOLUTION = f"""
with typed as (
    select preferred_city, {normal_form("preferred_city")} as text, count() as total_requests
    from property_requests where preferred_city is not null group by all
),
pairs as (
    select *, list_distinct(string_split(text || name, '')) as alphabet
    from typed, (select distinct city_name, {normal_form("city_name")} as name from cities)
    where text <> '' and name <> ''
),
matches as (
    select preferred_city, city_name,
           levenshtein({_to_single_byte_chars("text")}, {_to_single_byte_chars("name")})::int as distance
    from pairs
)
select preferred_city, city_name, distance,
       if(distance is null, null, row_number() over nearest_first)::int as match_rank,
       total_requests
from typed left join (from matches where distance <= 2) using (preferred_city)
window nearest_first as (partition by preferred_city order by distance, city_name)
"""
