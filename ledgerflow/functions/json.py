"""Strict reading of JSON objects from log values and response bodies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_object(text: Column, fields: str, **options: str) -> Column:
    """The declared ``fields`` of a text that is exactly one JSON object, else
    null.  A field of another type is null by itself; declare it ``variant``
    to tell its type.  Text after the object and single quotes aren't JSON."""
    # Inside an array, the parser reads on to the end of the text.
    whole = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<struct<{fields}>>",
                        {"allowSingleQuotes": "false"} | options)
    ends = text.rlike(r"\}\s*$")
    # A lambda's variable, unlike a repeated expression, is parsed once.
    return F.transform(F.array(whole), lambda objects: F.when((F.size(objects) == 1) & ends, objects[0]))[0]


def _typed(value: Column, types: str, as_type: str) -> Column:
    return F.when(F.schema_of_variant(value).rlike(f"^({types})"), F.try_variant_get(value, "$", as_type))


def json_string(value: Column) -> Column:
    """A variant's text; null when it is anything but a JSON string."""
    return _typed(value, "STRING", "string")


def json_number(value: Column) -> Column:
    """A variant's number as a double; null for a number given as text."""
    return _typed(value, "BIGINT|DECIMAL|DOUBLE|FLOAT", "double")


def json_integer(value: Column) -> Column:
    """A variant's whole number; null for fractions and text."""
    return _typed(value, "BIGINT", "bigint")
