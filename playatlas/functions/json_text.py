"""Strict and lossless JSON parsing.

Spark's parser stops after the first complete value, so it would accept ``[...] <cursor>`` from a failed crawl
as a valid array. To detect trailing content, each input is wrapped as the first member of an object whose only
other member has a random sentinel key.
"""

import uuid
from collections.abc import Sequence
from functools import reduce
from operator import getitem

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    concat,
    flatten,
    from_json,
    get,
    json_array_length,
    lit,
    map_keys,
    map_values,
    regexp_extract,
    regexp_replace,
    replace,
    to_json,
    transform,
    try_variant_get,
    when,
    zip_with,
)

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}

SENTINEL_KEY = f"seal_{uuid.uuid4().hex}"

# Matches a decimal field value that exceeds double precision. A quote that follows a letter must be a closing quote,
# so the match is never inside a string.
LONG_DECIMAL_PATTERN = r'(?<=[A-Za-z]")(\s*:\s*)(-?[0-9]+\.[0-9]{15,})(?=\s*[,}])'


def _wrap_with_sentinel(text: Column) -> Column:
    return concat(
        lit('{"members":{"document":'),
        text,
        lit(f',"{SENTINEL_KEY}":null}},"{SENTINEL_KEY}":true}}'),
    )


def _parses_to_sentinel(text: Column) -> Column:
    return from_json(
        _wrap_with_sentinel(text), f"{SENTINEL_KEY} boolean", STRICT_JSON_OPTIONS
    )[SENTINEL_KEY].isNotNull()


def is_json(text: Column) -> Column:
    """Check whether the entire text is a single JSON value of any type, without materializing the value.

    Input such as ``1, "a": 2`` is valid inside the wrapper object, so it is also checked inside an array.
    """
    return _parses_to_sentinel(text) & _parses_to_sentinel(
        concat(lit("["), text, lit("]"))
    )


def is_json_array(text: Column) -> Column:
    """Check whether the entire text is a single JSON array."""
    return text.rlike(r"\A\s*\[") & is_json(text)


def parse_document(text: Column, schema: str) -> Column:
    """Parse JSON once with the given schema. Inspect the result with ``get_document`` and ``fits_shape``."""
    return from_json(
        _wrap_with_sentinel(text),
        f"members map<string, {schema}>, misfit string",
        STRICT_JSON_OPTIONS,
    )


def get_document(parsed: Column) -> Column:
    """Extract the document from a ``parse_document`` result. It may be only partially parsed."""
    return get(map_values(parsed["members"]), 0)


def fits_shape(parsed: Column) -> Column:
    """Check whether the entire input was a single JSON value that conformed to the schema."""
    return (
        map_keys(parsed["members"]).eqNullSafe(lit(["document", SENTINEL_KEY]))
        & parsed["misfit"].isNull()
    )


def parse_document_strict(text: Column, schema: str) -> Column:
    """Parse JSON, returning null unless it conforms to the schema. Higher-order functions avoid parsing it twice."""
    parsed = array(parse_document(text, schema))
    return get(
        flatten(
            transform(
                F.filter(parsed, fits_shape), lambda valid: map_values(valid["members"])
            )
        ),
        0,
    )


def json_array_size(text: Column) -> Column:
    """Return the array length, or null unless the entire text is one JSON array. Arrays of objects take one pass."""
    object_count = array_size(
        parse_document_strict(text, f"array<struct<{SENTINEL_KEY}: boolean>>")
    )
    return coalesce(object_count, when(is_json(text), json_array_length(text))).cast(
        "bigint"
    )


def parse_object(text: Column, schema: str) -> Column:
    """Parse a JSON object into a struct. Fields that don't match the schema are null."""
    return from_json(text, schema, STRICT_JSON_OPTIONS)


def nested_array_schema(path: Sequence[str], element_schema: str) -> str:
    """Build the DDL schema for a document with an array at the given key path."""
    return reduce(
        lambda schema, key: f"struct<{key}: {schema}>",
        reversed(path),
        f"array<{element_schema}>",
    )


def get_nested_field(document: Column, path: Sequence[str]) -> Column:
    """Return the field at the given key path in a parsed document."""
    return reduce(getitem, path, document)


def quote_long_decimals(text: Column) -> Column:
    """Quote high-precision decimals. Spark rounds unquoted ones when it reads an object or array as a string."""
    return regexp_replace(text, LONG_DECIMAL_PATTERN, '$1"$2"')


def json_array_elements(text: Column, path: Sequence[str]) -> Column:
    """Extract array elements from a valid document as full-precision JSON strings. Only objects start with ``{``.

    Elements are parsed as variants, falling back to strings for documents with duplicate keys, which variants reject.
    The fallback unquotes string elements, so they can be mistaken for objects. To distinguish them, a copy is parsed
    with a space after every opening brace: objects are reserialized without these spaces, while strings keep them.
    """

    def parse_as_strings(document: Column) -> Column:
        return get_nested_field(
            parse_object(document, nested_array_schema(path, "string")), path
        )

    def restore_quotes(element: Column, padded: Column) -> Column:
        quoted = regexp_extract(to_json(array(element)), r"(?s)\A\[(.*)\]\z", 1)
        return when(
            element.rlike(r"\A\s*\{") & ~padded.rlike(r'\A\{["}]'), quoted
        ).otherwise(element)

    variants = get_nested_field(
        parse_document_strict(text, nested_array_schema(path, "variant")), path
    )
    padded_text = replace(
        regexp_replace(text, "u007[bB]", "u0020"), lit("{"), lit("{ ")
    )
    fallback = zip_with(
        parse_as_strings(quote_long_decimals(text)),
        parse_as_strings(padded_text),
        restore_quotes,
    )
    return coalesce(transform(variants, lambda element: to_json(element)), fallback)


def variant_as_string(variant: Column, path: str = "$") -> Column:
    """Extract a variant value as an unquoted string, or null if it is missing or a JSON null."""
    return try_variant_get(variant, path, "string")


def as_boolean(text: Column) -> Column:
    """Parse a JSON boolean literal, returning null for any other value."""
    return when(text.isin("true", "false"), text == "true")
