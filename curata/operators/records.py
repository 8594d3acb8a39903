"""Landed JSON Lines records: parse once, classify, and expose typed fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.functions import jsonline as J
from curata.functions.text import is_unicode_blank

QA_FIELDS = ["question", "answer", "context"]


def parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``blank`` (only Unicode white space), ``is_object`` and the parsed VARIANT ``v``."""
    line = F.col(line_col)
    with_v = lines.withColumn("v", J.parse(line))
    return with_v.withColumns({
        "blank": F.coalesce(is_unicode_blank(line), F.lit(True)),
        "is_object": J.is_object(line, F.col("v")),
    })


def with_field_types(parsed: DataFrame, fields: list[str]) -> DataFrame:
    """Add ``<field>_type``: ABSENT, NULL, STRING or another JSON type, null for non-objects."""
    v = F.col("v")
    return parsed.withColumns({
        f"{k}_type": F.when(F.col("is_object"), J.field_type(v, k)) for k in fields})


def with_string_fields(parsed: DataFrame, fields: list[str], suffix: str = "") -> DataFrame:
    """Add each field as a string when it is a JSON string, else null."""
    v = F.col("v")
    return parsed.withColumns({
        f"{k}{suffix}": F.when(F.col("is_object"), J.string_field(v, k)) for k in fields})


def with_text_fields(parsed: DataFrame, fields: list[str]) -> DataFrame:
    """Add each field as text: strings unchanged, other values as compact JSON, null when absent."""
    v = F.col("v")
    return parsed.withColumns({k: F.when(F.col("is_object"), J.text_field(F.col("line"), v, k)) for k in fields})


def object_lines(lines: DataFrame) -> DataFrame:
    """Only the lines that are JSON objects, with their VARIANT ``v``."""
    return parse_lines(lines).filter(F.col("is_object"))
