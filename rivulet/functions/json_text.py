"""Strict reading of JSON objects held in text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_object(value: Column, fields: str) -> Column:
    """The named fields of a text that is exactly one JSON object; null for any other text.

    ``fields`` lists names and types as in ``a variant, b string``. The text is
    read as an array's first element, before an element that holds the text's hash. Only
    if exactly these two are found did the text neither end the array early nor
    add elements to it. A ``variant`` field keeps its JSON type.
    """
    mark = F.xxhash64(value).cast("string")
    parsed = F.from_json(F.concat(F.lit("["), value, F.lit(',{"_end":"'), mark, F.lit('"}]')), f"array<struct<{fields}, _end string>>", STRICT_OPTIONS)
    return F.when((F.size(parsed) == 2) & (parsed[1]["_end"] == mark), parsed[0])


def json_string(field: Column) -> Column:
    """A variant's text if it is a JSON string, else null."""
    return F.when(F.schema_of_variant(field) == "STRING", F.try_variant_get(field, "$", "string"))


def json_scalar_text(field: Column) -> Column:
    """The text of a variant that holds a JSON string, number or boolean."""
    return F.try_variant_get(field, "$", "string")
