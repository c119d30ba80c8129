"""Per-row, breadth-first traversal of JSON values with arbitrary schemas."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximum nesting depth accepted by Spark's JSON parser.
_MAX_DEPTH = 1_000
_JSON_TYPES = {
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "BOOLEAN": "boolean",
}
_NODE_ARRAY_TYPE = "array<struct<path: string, value: variant>>"


def extract_typed_paths(json_text: Column) -> Column:
    """Return the distinct ``path`` and ``json_type`` of all values nested in a JSON string.

    Paths start with ``$``, followed by ``.name`` for each field and ``[*]`` for each array element.
    """

    def visit_level(state: Column, _: Column) -> Column:
        children = F.flatten(F.transform(state.nodes, _get_child_nodes))
        typed_paths = F.array_union(
            state.found, F.transform(state.nodes, _encode_typed_path)
        )
        return F.when(
            F.size(state.nodes) > 0, _make_traversal_state(children, typed_paths)
        ).otherwise(state)

    def decode_typed_path(encoded: Column) -> Column:
        parts = F.split(encoded, " ", 2)
        return F.struct(parts[1].alias("path"), parts[0].alias("json_type"))

    # Each nesting level opens a bracket, so the bracket count is an upper bound on the depth.
    bracket_count = F.regexp_count(json_text, F.lit(r"[\[{]"))
    iterations = F.array_repeat(F.lit(0), F.least(bracket_count, F.lit(_MAX_DEPTH)))
    root = F.array(_make_node(F.lit("$"), F.parse_json(json_text)))
    initial_state = _make_traversal_state(
        F.flatten(F.transform(root, _get_child_nodes)), F.array().cast("array<string>")
    )
    return F.aggregate(
        iterations,
        initial_state,
        visit_level,
        lambda state: F.transform(state.found, decode_typed_path),
    )


def _make_traversal_state(nodes: Column, typed_paths: Column) -> Column:
    return F.struct(
        nodes.cast(_NODE_ARRAY_TYPE).alias("nodes"), typed_paths.alias("found")
    )


def _make_node(path: Column, value: Column) -> Column:
    return F.struct(path.alias("path"), value.alias("value"))


def _get_child_nodes(node: Column) -> Column:
    fields = F.map_entries(F.try_variant_get(node.value, "$", "map<string, variant>"))
    elements = F.try_variant_get(node.value, "$", "array<variant>")
    return F.coalesce(
        F.transform(
            fields,
            lambda field: _make_node(
                F.concat_ws(".", node.path, field.key), field.value
            ),
        ),
        F.transform(
            elements,
            lambda element: _make_node(F.concat(node.path, F.lit("[*]")), element),
        ),
        F.array(),
    )


def _encode_typed_path(node: Column) -> Column:
    """Encode type and path as one string, as Spark deduplicates strings by hash but not structs."""
    variant_type = F.substring_index(F.schema_of_variant(node.value), "<", 1)
    json_types = F.map_from_arrays(
        F.lit([*_JSON_TYPES, "VOID"]), F.lit([*_JSON_TYPES.values(), "null"])
    )
    return F.concat_ws(
        " ", F.coalesce(json_types[variant_type], F.lit("number")), node.path
    )
