"""Parse landed JSON arrays (gateway pages or dumps) into rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from estate_analytics.entities import (
    DOCUMENT_PATHS,
    ID,
    INTEGER,
    TEXT,
    TIME,
    Entity,
    build_schema,
)
from estate_analytics.functions.parsing import parse, parse_sql
from estate_analytics.operators.picking import latest_per_key

# Sort order for deduplication: the last version of a record in this order is kept.
DELIVERY_ORDER = {"fetched_at": TIME, "file_id": ID, "position": INTEGER}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_JSON_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_NEXT_NUMBER_PATTERN = rf'\G((?:[^"0-9-]++|{_JSON_STRING_PATTERN})*+)({_JSON_NUMBER_PATTERN})(?=\s*+[,\]}}])'
_QUOTED_ID_PATTERN = r'"_id"\s*+:\s*+"(?=[\s{\\])'


def parse_pages(
    files_df: DataFrame,
    object_schema: StructType | None = None,
    verbatim: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Parse each file's ``body`` into ``status``, ``objects`` and ``records`` (the object count).

    The status is ``missing`` for a null body, ``ok`` or ``empty`` if the body is exactly one
    complete array of objects, and ``invalid`` otherwise. Each element has an ``object`` struct with
    the string fields in ``object_schema``. If any object on a page matches the ``verbatim``
    predicate, every element on that page also has a ``record``: equivalent JSON text that preserves
    unknown fields, types and numeric precision.
    """
    element_schema = object_schema or build_schema({"seal": TEXT})
    quoted_body = _quote_numbers(F.lit(""))
    if "_id" in element_schema.names:
        # Read as text, an object and a string containing its JSON look the same, so prefix the string.
        quoted_body = F.regexp_replace(quoted_body, _QUOTED_ID_PATTERN, "$0text:")
    # from_json accepts a bare object and ignores trailing text. To detect both, parse the body as the
    # first of two arrays: it is valid only if a sentinel array holding its checksum comes next.
    sentinel_field = element_schema.names[0]
    checksum = F.xxhash64("body").cast("string")
    wrapped_body = F.concat(
        F.lit("["),
        quoted_body,
        F.lit(f',[{{"{sentinel_field}":"'),
        checksum,
        F.lit('"}]]'),
    )

    arrays = F.col("_arrays")
    objects = F.get(arrays, 0)
    has_sentinel = (F.size(arrays) == 2) & (
        F.get(F.get(arrays, 1), 0)[sentinel_field] == checksum
    )
    is_valid = has_sentinel & F.forall(objects, F.isnotnull)
    status = (
        F.when(F.col("body").isNull(), "missing")
        .when(is_valid, F.when(F.size(objects) > 0, "ok").otherwise("empty"))
        .otherwise("invalid")
    )
    raw_records = (
        F.when(F.exists(objects, verbatim), _extract_raw_elements())
        if verbatim
        else F.lit(None)
    )
    raw_records = F.coalesce(raw_records.cast(ArrayType(TEXT)), F.array())
    elements = F.arrays_zip(objects.alias("object"), raw_records.alias("record"))
    return (
        files_df.withColumn(
            "_arrays",
            F.from_json(
                wrapped_body, ArrayType(ArrayType(element_schema)), _STRICT_JSON_OPTIONS
            ),
        )
        .withColumns({"status": status, "objects": F.when(is_valid, elements)})
        .withColumn(
            "records", F.coalesce(F.array_size("objects"), F.lit(0)).cast("long")
        )
        .drop("_arrays", "body")
    )


def _quote_numbers(marker: Column) -> Column:
    """Quote the numbers in ``body`` so ``from_json`` does not round-trip them through a double."""
    replacement = F.concat(F.lit('$1"'), marker, F.lit("$2"), marker, F.lit('"'))
    return F.regexp_replace("body", F.lit(_NEXT_NUMBER_PATTERN), replacement)


def _extract_raw_elements() -> Column:
    """Return the JSON text of each element in ``body``, preserving number literals.

    Temporary quotes are marked for removal with the body's checksum, which it cannot contain.
    """
    marker = F.concat(F.lit("n"), F.hex(F.xxhash64("body")), F.lit("n"))
    quote = F.lit('"')
    elements = F.from_json(
        _quote_numbers(marker), ArrayType(TEXT), _STRICT_JSON_OPTIONS
    )
    # The parser re-serializes each element without line breaks, so newline is a safe delimiter.
    lines = F.array_join(elements, "\n")
    return F.split(
        F.replace(F.replace(lines, F.concat(quote, marker)), F.concat(marker, quote)),
        "\n",
    )


def build_object_schema(
    columns: Iterable[str], paths: Mapping[str, str] = DOCUMENT_PATHS
) -> StructType:
    """Build the columns' JSON schema, using strings so one bad value cannot invalidate a page."""
    return build_schema({paths.get(name, name).split(".")[0]: TEXT for name in columns})


def explode_pages(pages_df: DataFrame) -> DataFrame:
    """Return one row per ``object`` with its 1-based ``position``, or a null row if a page has none."""
    page_columns = [name for name in pages_df.columns if name != "objects"]
    exploded_df = pages_df.select(
        *page_columns, F.posexplode_outer("objects").alias("position", "element")
    )
    return exploded_df.select(
        *page_columns, (F.col("position") + 1).alias("position"), "element.*"
    )


def field_text(
    column: str, paths: Mapping[str, str] = DOCUMENT_PATHS, holder: Column | None = None
) -> Column:
    """Extract a column's raw text from the ``holder`` struct, which defaults to ``object``."""
    field, *nested_path = paths.get(column, column).split(".")
    text = (F.col("object") if holder is None else holder)[field]
    return (
        F.get_json_object(text, "$." + ".".join(nested_path)) if nested_path else text
    )


def parse_json_table(
    files_df: DataFrame,
    columns: Mapping[str, DataType],
    paths: Mapping[str, str] = DOCUMENT_PATHS,
    verbatim: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Explode the files into one row per object and add the given typed columns.

    Each column is read from the field of the same name unless ``paths`` maps it to a dotted path.
    Missing and malformed values become null.
    """
    objects_df = explode_pages(
        parse_pages(files_df, build_object_schema(columns, paths), verbatim)
    )
    return objects_df.withColumns(
        {
            name: parse(field_text(name, paths), data_type)
            for name, data_type in columns.items()
        }
    )


def record_object_sql(columns: Iterable[str]) -> str:
    """Return Spark SQL that parses ``record``, which must be valid JSON, into an ``object`` struct."""
    quoted = f"""regexp_replace(record, r'{_NEXT_NUMBER_PATTERN}', '$1"$2"')"""
    prefixed = f"regexp_replace({quoted}, r'{_QUOTED_ID_PATTERN}', '$0text:')"
    schema_ddl = ", ".join(
        f"`{name}` string" for name in build_object_schema(columns).names
    )
    # The generator blocks predicate pushdown, which would make Spark parse the record again.
    return f"explode(array(from_json({prefixed}, '{schema_ddl}'))) AS object"


def record_columns_sql(columns: Mapping[str, DataType]) -> list[str]:
    """Return Spark SQL for the typed columns of an ``object``, matching ``parse_json_table``."""

    def field_text_sql(column: str) -> str:
        field, _, nested_path = DOCUMENT_PATHS.get(column, column).partition(".")
        return (
            f"get_json_object(object.{field}, '$.{nested_path}')"
            if nested_path
            else f"object.`{field}`"
        )

    return [
        f"{parse_sql(field_text_sql(name), data_type)} AS `{name}`"
        for name, data_type in columns.items()
    ]


def page_error_reason() -> Column:
    """Return the error reason for a missing or invalid page, or null for a valid one."""
    status = F.col("status")
    return F.when(status.isin("missing", "invalid"), F.concat(status, F.lit("_body")))


def parse_deliveries(
    files_df: DataFrame, entity: Entity, **extra_columns: Column
) -> DataFrame:
    """Parse the entity's pages into valid and rejected records in a single pass.

    Valid records have a key and typed columns. Unreadable pages and objects without a key have a
    ``fault``; the latter also keep their JSON in ``record``. ``extra_columns`` may use ``field_text``.
    """

    def has_null_key(holder: Column) -> Column:
        return parse(
            field_text(entity.key, holder=holder), entity.columns[entity.key]
        ).isNull()

    is_missing_key = F.col("position").isNotNull() & F.col(entity.key).isNull()
    return parse_json_table(files_df, entity.columns, verbatim=has_null_key).select(
        *entity.columns,
        *[value.alias(name) for name, value in extra_columns.items()],
        *DELIVERY_ORDER,
        F.when(is_missing_key, "no_key").otherwise(page_error_reason()).alias("fault"),
        F.when(is_missing_key, F.col("record")).alias("record"),
    )


def get_latest_records(parsed_df: DataFrame, entity: Entity) -> DataFrame:
    """Return the latest record for each key, including its lineage columns."""
    valid_df = parsed_df.filter(F.col(entity.key).isNotNull()).drop("fault", "record")
    return latest_per_key(valid_df, [entity.key], list(DELIVERY_ORDER))


def parse_latest_records(files_df: DataFrame, entity: Entity) -> DataFrame:
    """Parse the entity's pages and return the latest record for each key, discarding rejects."""
    versions_df = parse_json_table(files_df, entity.columns).select(
        *entity.columns, *DELIVERY_ORDER
    )
    return get_latest_records(versions_df, entity).select(*entity.columns)


def get_rejected_records(parsed_df: DataFrame) -> DataFrame:
    """Return the records to quarantine, with their rejection reason."""
    rejected_df = parsed_df.filter(F.col("fault").isNotNull())
    return rejected_df.select(
        "file_id", "position", F.col("fault").alias("reason"), "record"
    )
