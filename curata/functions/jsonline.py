"""Parsing raw JSON Lines text into typed fields with JSON's own rules.

A line is parsed once into a VARIANT with ``try_parse_json``; the helpers below
then tell apart an absent key, a JSON null, a string and any other JSON value,
which the audit and ingestion rules treat differently.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from curata.functions.text import JSON_SPACE_CLASS

# A JSON object text: optional JSON white space, '{' ... '}', optional JSON white space.
_OBJECT_SHAPE = f"(?s)^{JSON_SPACE_CLASS}*\\{{.*\\}}{JSON_SPACE_CLASS}*$"


def parse(line: Column) -> Column:
    """VARIANT of the line, or null when it is not exactly one JSON value.

    ``try_parse_json`` ignores what follows a complete value.  Inside brackets, other text after the
    first value makes an invalid array or a longer one, unless it closes the bracket itself.  A line
    with such a bracket must also be valid inside braces, which that text cannot close.  Where the
    first closing brace ends the line, nothing can follow a value and the line is parsed as it is.
    """
    plain = F.instr(line, "}") == F.length(F.rtrim(line))
    only = F.try_parse_json(F.concat(F.lit("["), line, F.lit("]")))
    member = F.try_parse_json(F.concat(F.lit('{"line":'), line, F.lit("}")))
    whole = F.variant_get(only, "$[1]", "variant").isNull() & ((F.instr(line, "]") == 0) | member.isNotNull())
    return F.when(plain, F.try_parse_json(line)).when(whole, F.variant_get(only, "$[0]", "variant"))


def is_object(line: Column, parsed: Column) -> Column:
    """True when the whole line is one JSON object.  parsed: the line's value from ``parse``."""
    return F.coalesce(parsed.isNotNull() & F.regexp_like(line, F.lit(_OBJECT_SHAPE)), F.lit(False))


def _path(key: str) -> str:
    return f"$.{key}"


def field(parsed: Column, key: str) -> Column:
    """VARIANT value under ``key``; SQL null when the key is absent."""
    return F.variant_get(parsed, _path(key), "variant")


def field_type(parsed: Column, key: str) -> Column:
    """'ABSENT', 'NULL', 'STRING', or another JSON type name for the value under ``key``."""
    value = field(parsed, key)
    return (F.when(value.isNull(), F.lit("ABSENT"))
            .when(F.is_variant_null(value), F.lit("NULL"))
            .otherwise(F.schema_of_variant(value)))


def string_field(parsed: Column, key: str) -> Column:
    """The JSON string under ``key``; null when absent, null or not a string."""
    value = field(parsed, key)
    return F.when(F.schema_of_variant(value) == F.lit("STRING"),
                  F.variant_get(parsed, _path(key), "string"))


def text_field(line: Column, parsed: Column, key: str) -> Column:
    """A string as is; another value as compact JSON text, with its key order and digits as
    written in ``line``; absent or null as null."""
    value = field(parsed, key)
    return (F.when(value.isNull() | F.is_variant_null(value), F.lit(None).cast("string"))
            .when(F.schema_of_variant(value) == F.lit("STRING"),
                  F.variant_get(parsed, _path(key), "string"))
            .otherwise(F.get_json_object(line, _path(key))))


def string_array_field(parsed: Column, key: str) -> Column:
    """The string elements of a JSON array under ``key`` (others dropped); null if not an array."""
    value = field(parsed, key)
    as_array = F.try_variant_get(parsed, _path(key), "array<variant>")
    return F.when(
        F.schema_of_variant(value).startswith("ARRAY"),
        F.filter(F.transform(as_array,
                             lambda e: F.when(F.schema_of_variant(e) == F.lit("STRING"),
                                              F.variant_get(e, "$", "string"))),
                 lambda s: s.isNotNull()))
