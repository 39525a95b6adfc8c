"""Review dumps: JSON lines parsed into typed rows with a record-quality status.

A review dump is a text file with one JSON object per line. Lines can be
cut off, blank, not JSON at all, or miss the fields a job needs. Every line
gets exactly one status:

- ``INVALID_JSON``: the line is not a JSON object (blank lines included);
- ``MISSING_VALUE``: it is an object, but ``asin`` is missing or null, or
  ``overall`` is missing, null, or neither a number nor a string holding a
  decimal number;
- ``CORRECT``: everything else.

Only the fields a job needs are parsed (a partial schema), with Spark's JSON
reader in strict mode: single quotes and NaN literals are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.functions.json_text import json_object, json_scalar_text, json_string

CORRECT = "CORRECT"
MISSING_VALUE = "MISSING_VALUE"
INVALID_JSON = "INVALID_JSON"
STATUSES = (INVALID_JSON, MISSING_VALUE, CORRECT)

# Optional surrounding white space, then a decimal number (JSON numbers may
# carry an exponent).
DECIMAL_TEXT = r"^[ \t\n\r]*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\r]*$"

REVIEW_FIELDS = ("reviewerID", "asin", "reviewerName", "helpful", "reviewText",
                 "overall", "summary", "unixReviewTime", "reviewTime")

TYPED_REVIEW_SCHEMA = T.StructType([
    T.StructField("reviewerID", T.StringType()),
    T.StructField("asin", T.StringType()),
    T.StructField("reviewerName", T.StringType()),
    T.StructField("helpful", T.ArrayType(T.IntegerType())),
    T.StructField("reviewText", T.StringType()),
    T.StructField("overall", T.DoubleType()),
    T.StructField("summary", T.StringType()),
    T.StructField("unixReviewTime", T.LongType()),
    T.StructField("reviewTime", T.StringType()),
])


def numeric_value(raw: Column) -> Column:
    """A JSON number, or a string holding a decimal number, as a double."""
    number = F.regexp_extract(raw, DECIMAL_TEXT, 1)
    return F.when(raw.rlike(DECIMAL_TEXT), number.try_cast("double"))


def parse_review_lines(lines: DataFrame, fields=("asin", "overall"),
                       value_col: str = "value", keep_value: bool = False) -> DataFrame:
    """Parse the needed fields of each line and attach its status.

    Returns the requested fields (``overall`` as a double named ``rating``
    when requested, with the raw text dropped) and ``status``. With
    ``keep_value`` the original line is kept as ``value``.
    """
    fields = list(dict.fromkeys(list(fields) + ["asin", "overall"]))
    parsed = json_object(F.col(value_col), ", ".join(f"{f} variant" for f in fields))
    df = lines.select(F.col(value_col).alias("value"), parsed.alias("j"))
    rating = numeric_value(json_scalar_text(F.col("j.overall")))
    status = (F.when(F.col("j").isNull(), F.lit(INVALID_JSON))
              .when(json_string(F.col("j.asin")).isNull() | rating.isNull(), F.lit(MISSING_VALUE))
              .otherwise(F.lit(CORRECT)))
    typed = {"helpful": "array<int>", "unixReviewTime": "bigint"}
    cols = [(F.when(F.schema_of_variant(f"j.{f}").isin("BIGINT", "ARRAY<BIGINT>", "ARRAY<VOID>"), F.try_variant_get(F.col(f"j.{f}"), "$", typed[f]))
             if f in typed else json_string(F.col(f"j.{f}"))).alias(f) for f in fields if f != "overall"]
    cols.append(rating.alias("rating"))
    cols.append(status.alias("status"))
    if keep_value:
        cols.insert(0, F.col("value"))
    return df.select(*cols)


def correct_ratings(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """``(asin, rating)`` of every CORRECT line; repeated lines stay repeated."""
    parsed = parse_review_lines(lines, ("asin", "overall"), value_col)
    return parsed.where(F.col("status") == CORRECT).select("asin", "rating")


def status_counts_exprs(status: Column | str = "status") -> list[Column]:
    """Aggregate expressions counting each status, for ``observe`` or ``agg``."""
    s = F.col(status) if isinstance(status, str) else status
    return [F.count(F.when(s == name, 1)).alias(name) for name in STATUSES]


def typed_reviews(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Typed review rows for every line, plus ``status`` and the raw ``value``.

    ``helpful`` becomes an int list, ``unixReviewTime`` a long and ``overall``
    a double (a numeric string such as "4.0" becomes 4.0). One parse per line.
    """
    parsed = parse_review_lines(lines, REVIEW_FIELDS, value_col, keep_value=True)
    return parsed.select(
        "value",
        "reviewerID", "asin", "reviewerName",
        "helpful",
        "reviewText",
        F.col("rating").alias("overall"),
        "summary",
        "unixReviewTime",
        "reviewTime",
        "status",
    )
