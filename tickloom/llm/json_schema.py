"""JSON Schema validation as column expressions over variants, covering the keywords used in tool definitions."""

import json
from collections.abc import Iterator, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    coalesce,
    concat,
    create_map,
    flatten,
    isnotnull,
    length,
    lit,
    map_contains_key,
    map_filter,
    map_keys,
    map_values,
    parse_json,
    struct,
    substring,
    to_json,
    transform,
    when,
)

from tickloom.functions.arrays import bind

_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}
_STRUCTURAL_KEYWORDS = {
    "type",
    "enum",
    "pattern",
    "properties",
    "required",
    "additionalProperties",
    "items",
}
# Maps each limit keyword to the JSON type it applies to and whether it is a lower bound.
_LIMIT_KEYWORDS = {
    "minimum": ("number", True),
    "maximum": ("number", False),
    "minLength": ("string", True),
    "maxLength": ("string", False),
    "minItems": ("array", True),
    "maxItems": ("array", False),
}
# Maps the first character of a JSON value to its type. Any other character starts a number.
_JSON_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def find_violations(
    value: Column,
    schema: Mapping,
    placeholder_pattern: str | None = None,
    path: str = "$",
) -> Column:
    """An array with an entry like ``$.days: maximum`` for each keyword that the variant ``value`` breaks.

    An absent value breaks nothing. Nor does a string that matches all of the pattern ``deferred``,
    which stands for a value not yet known. A keyword that cannot be checked is refused, not ignored.
    """
    if (
        unsupported := set(schema)
        - _ANNOTATION_KEYWORDS
        - _STRUCTURAL_KEYWORDS
        - set(_LIMIT_KEYWORDS)
    ):
        raise ValueError(
            f"{path} uses the unsupported schema keywords {sorted(unsupported)}"
        )

    def validate(node: Column) -> Column:
        node_violations = [
            when(is_violated, f"{path}{suffix}")
            for suffix, is_violated in _node_checks(node, schema)
        ]
        violations = concat(
            array(*node_violations).cast("array<string>"),
            *_nested_violations(node, schema, placeholder_pattern, path),
        )
        is_exempt = node.value.isNull()
        if placeholder_pattern:
            is_exempt |= coalesce(
                _cast_if_type(node, "string", "string").rlike(
                    rf"\A(?:{placeholder_pattern})\z"
                ),
                lit(False),
            )
        return when(is_exempt, array()).otherwise(
            array_distinct(F.filter(violations, isnotnull))
        )

    def with_json_type(variant: Column) -> Column:
        type_map = create_map(
            *(lit(part) for entry in _JSON_TYPE_BY_FIRST_CHAR.items() for part in entry)
        )
        json_type = coalesce(type_map[substring(to_json(variant), 1, 1)], lit("number"))
        return struct(variant.alias("value"), json_type.alias("kind"))

    return bind(bind(value, with_json_type), validate)


def _cast_if_type(node: Column, json_type: str, spark_type: str) -> Column:
    """Cast the value to ``spark_type`` if its JSON type is ``json_type``, otherwise return null."""
    return when(node.kind == json_type, node.value.try_cast(spark_type))


def _node_checks(node: Column, schema: Mapping) -> Iterator[tuple[str, Column]]:
    number = _cast_if_type(node, "number", "double")
    text = _cast_if_type(node, "string", "string")
    if "type" in schema:
        allowed_types = (
            [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        )
        is_allowed_integer = lit("integer" in allowed_types) & (number % 1).eqNullSafe(
            0
        )
        yield ": type", ~(node.kind.isin(allowed_types) | is_allowed_integer)
    if "enum" in schema:
        choices = [
            to_json(parse_json(lit(json.dumps(choice)))) for choice in schema["enum"]
        ]
        yield ": enum", ~to_json(node.value).isin(choices)
    if "pattern" in schema:
        yield ": pattern", ~text.rlike(schema["pattern"])
    measures = {
        "number": number,
        "string": length(text),
        "array": array_size(_cast_if_type(node, "array", "array<variant>")),
    }
    for keyword, (json_type, is_lower_bound) in _LIMIT_KEYWORDS.items():
        if keyword in schema:
            yield f": {keyword}", (
                measures[json_type] < schema[keyword]
                if is_lower_bound
                else measures[json_type] > schema[keyword]
            )
    for name in schema.get("required", ()):
        yield f".{name}: required", ~map_contains_key(
            _cast_if_type(node, "object", "map<string, variant>"), name
        )


def _nested_violations(
    node: Column, schema: Mapping, placeholder_pattern: str | None, path: str
) -> Iterator[Column]:
    def validate_elements(
        values: Column, subschema: Mapping, path_suffix: str
    ) -> Column:
        violations = transform(
            values,
            lambda element: find_violations(
                element, subschema, placeholder_pattern, path + path_suffix
            ),
        )
        return coalesce(flatten(violations), array())

    properties = _cast_if_type(node, "object", "map<string, variant>")
    property_schemas = schema.get("properties", {})
    for name, subschema in property_schemas.items():
        yield find_violations(
            properties[name], subschema, placeholder_pattern, f"{path}.{name}"
        )
    additional = map_filter(
        properties, lambda name, _: ~name.isin(list(property_schemas))
    )
    additional_schema = schema.get("additionalProperties", True)
    if additional_schema is False:
        messages = transform(
            map_keys(additional),
            lambda name: concat(lit(f"{path}."), name, lit(": not allowed")),
        )
        yield coalesce(messages, array())
    elif additional_schema is not True:
        yield validate_elements(map_values(additional), additional_schema, ".*")
    if "items" in schema:
        yield validate_elements(
            _cast_if_type(node, "array", "array<variant>"), schema["items"], "[]"
        )
