"""Scalar column expressions: dates, arithmetic, arrays, structs and JSON."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?$"


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def age_in_years(year_col, as_of=None) -> Column:
    """Difference of calendar years between ``as_of`` (default: today) and a birth year."""
    ref = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    return F.year(ref) - _c(year_col)


def parse_timestamp(col) -> Column:
    """ISO-8601 date-time with optional fraction and optional ``Z`` (UTC); null otherwise."""
    c = _c(col)
    utc_text = F.concat(F.regexp_replace(c, "Z$", ""), F.lit("+00:00"))
    return F.when(c.rlike(ISO_PATTERN), F.try_to_timestamp(utc_text, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX")))


def utc_year(ts) -> Column:
    """Calendar year of an instant in UTC, whatever the session time zone."""
    days = F.floor(F.unix_seconds(_c(ts)) / 86400).cast("int")
    return F.year(F.date_add(F.lit("1970-01-01").cast("date"), days))


def safe_divide(a, b) -> Column:
    """``a / b``, null when ``b`` is zero or null (never an error under ANSI mode)."""
    return F.try_divide(_c(a), _c(b))


def build_array(*cols) -> Column:
    """Pack scalars, dense vectors and arrays into one flat ``array<double>``."""
    from pyspark.ml.functions import vector_to_array
    parts = []
    for c in cols:
        if isinstance(c, tuple) and c[0] == "vector":
            parts.append(vector_to_array(_c(c[1])))
        elif isinstance(c, tuple) and c[0] == "array":
            parts.append(_c(c[1]).cast("array<double>"))
        else:
            parts.append(F.array(_c(c).cast("double")))
    return F.concat(*parts)


def extract_fields(struct_col: str | Column, field: str | None = None) -> Column:
    """One field of a struct, or that field across an array of structs; without ``field``, all fields of a named struct as columns."""
    if field is None:
        return F.col(f"{struct_col}.*")
    return _c(struct_col).getField(field)


def json_field(col, path: str) -> Column:
    """One field of a JSON string by JSON path, as text (null when absent or invalid)."""
    return F.get_json_object(_c(col), path)
