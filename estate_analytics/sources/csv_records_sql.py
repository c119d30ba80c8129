"""DuckDB SQL for parsing landed CSV files."""

# Splitting on quotes yields alternating unquoted and quoted segments. Delimiters in unquoted
# segments become control characters. An empty unquoted segment between two quoted ones is an
# escaped (doubled) quote.
RECORDS = """(
    with pieces as (
        select entity, string_split(body, '"') as pieces from landed_files where channel = 'csv'
    ), marked as (
        select entity, array_to_string(list_transform(pieces, lambda piece, i: case
            when i % 2 = 0 then chr(29) || piece
            when piece = '' and i not in (1, len(pieces)) then '"'
            else regexp_replace(replace(piece, ',', chr(31)), '\\r?\\n', chr(30), 'g')
        end), '') as text
        from pieces
    ), lines as (
        select entity,
               unnest([part for part in string_split(text, chr(30)) if part <> ''][2:]) as line
        from marked
    )
    select distinct entity,
           [nullif(replace(f, chr(29), ''), '') for f in string_split(line, chr(31))] as fields
    from lines
)"""
