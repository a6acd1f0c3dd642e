"""Typed access to JSON. Each string is parsed once into a variant, and fields are extracted from that."""

from uuid import uuid4

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    btrim,
    concat,
    from_json,
    get,
    lit,
    replace,
    to_json,
    try_variant_get,
    when,
)

from tickloom.functions.arrays import bind
from tickloom.functions.text import strip

# Randomly generated per process so that it cannot collide with input data.
_END_SENTINEL = f'{{"end":"{uuid4().hex}"}}'

_DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"

# Accept strict JSON only, and lift the parser's 20-million-character limit on strings.
_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. For variants, Spark only supports this per session.

    Does not override a value that is already set on the session.
    """
    if spark.conf.get(_DUPLICATE_KEYS_SETTING, None) is None:
        spark.conf.set(_DUPLICATE_KEYS_SETTING, "true")


def parse_json_object(text: Column, data_type: str = "variant") -> Column:
    """Parse ``text`` as a variant or a map ``data_type``; return null unless it is exactly one complete JSON object.

    Spark's parser ignores anything after the first value. Parsing the text as the first element
    of an array that ends in a sentinel makes trailing content a parse failure.
    """
    parsed_array = from_json(
        concat(lit("["), text, lit(f",{_END_SENTINEL}]")),
        f"array<{data_type}>",
        _PARSER_OPTIONS,
    )
    document = bind(
        parsed_array,
        lambda elements: when(to_json(get(elements, 1)) == _END_SENTINEL, elements[0]),
    )
    return when(strip(text).startswith("{"), document)


def parse_json_with_schema(text: Column, schema: str) -> Column:
    """Parse JSON ``text`` of any size with an explicit ``schema``. Fields with a mismatched type become null."""
    return from_json(text, schema, _PARSER_OPTIONS)


def to_json_string(text: Column) -> Column:
    """Encode non-null ``text`` as a quoted and escaped JSON string."""
    return btrim(to_json(array(text)), lit("[]"))


def json_field(variant: Column, path: str, data_type: str = "variant") -> Column:
    """Extract the field at ``path`` as ``data_type``, or null if it is missing or cannot be cast."""
    return try_variant_get(variant, path, data_type)


def json_text(variant: Column, path: str) -> Column:
    """Extract the field at ``path`` as a string. Non-string values are serialized as JSON."""
    return json_field(variant, path, "string")


def json_number(variant: Column, path: str, data_type: str) -> Column:
    """Extract the field at ``path`` if it is a JSON number that fits ``data_type``. Strings and booleans become null."""
    return to_json(json_field(variant, path)).try_cast(data_type)


def json_amount(variant: Column, path: str, data_type: str) -> Column:
    """Parse a field formatted with thousands separators, such as "2,310.40", as a number."""
    return replace(json_text(variant, path), lit(",")).try_cast(data_type)
