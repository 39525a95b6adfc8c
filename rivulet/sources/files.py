"""File sources and sinks: Parquet tables, text lines, CSV and delimited text."""

from __future__ import annotations

import os
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_table(spark: SparkSession, data_dir: str, name: str, columns=None) -> DataFrame:
    """Read the Parquet table ``<data_dir>/<name>.parquet``.

    Pass ``columns`` to prune at the scan; Catalyst prunes further on its own.
    """
    df = spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
    return df.select(*columns) if columns else df


def from_local(spark: SparkSession, data, schema=None) -> DataFrame:
    """A table from local rows, tuples or a pandas frame (Arrow transfer for pandas)."""
    return spark.createDataFrame(data, schema)


def read_lines(spark: SparkSession, paths, with_file: bool = False) -> DataFrame:
    """One row per line of a file, folder or glob (local, HDFS or S3 URI).

    Column ``value``; with ``with_file`` also the source file path.
    """
    df = spark.read.text(paths)
    if with_file:
        df = df.withColumn("file", F.col("_metadata.file_path"))
    return df


def read_csv(spark: SparkSession, path, schema, null_value: str = "",
             mode: str = "PERMISSIVE", header: bool = False, sep: str = ",") -> DataFrame:
    """Typed CSV with a declared schema (no inference pass).

    With ``mode="DROPMALFORMED"`` Spark only validates the columns a query
    reads, so rows are validated here against the whole schema instead:
    every row is parsed as text and each field converted with ``try_cast``;
    a row is malformed when a non-empty field fails to convert or fields are
    missing. Columns beyond the schema are ignored.
    """
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    if mode.upper() != "DROPMALFORMED":
        return spark.read.csv(path, schema=schema, nullValue=null_value,
                              header=header, sep=sep, mode=mode)
    # Every field as text plus the corrupt-record slot (wrong field counts);
    # headers are skipped per file by the reader itself.
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields]
                               + [T.StructField("_corrupt", T.StringType())])
    raw = spark.read.csv(path, schema=text_schema, nullValue=null_value, header=header, sep=sep,
                         mode="PERMISSIVE", columnNameOfCorruptRecord="_corrupt")
    # The reader also calls a line corrupt when it has more fields than the schema.
    enough = F.size(F.split("_corrupt", re.escape(sep), -1) if sep != "," else csv_fields(F.col("_corrupt"))) >= len(schema.fields)
    typed, ok = [], F.col("_corrupt").isNull() | enough
    for f in schema.fields:
        value = F.col(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name).try_cast(f.dataType)
        ok = ok & (F.col(f.name).isNull() | value.isNotNull())
        typed.append(value.alias(f.name))
    return raw.where(ok).select(*typed)


def read_csv_inferred(spark: SparkSession, path, sep: str = ",") -> DataFrame:
    """CSV with names from the header and inferred types (costs a second scan)."""
    return spark.read.csv(path, header=True, inferSchema=True, sep=sep)


def parse_delimited(lines: DataFrame, schema, sep: str = ",", null_tokens=("",),
                    drop_malformed: bool = False, value_col: str = "value") -> DataFrame:
    """Split text lines at ``sep`` and convert each field to the schema type.

    Fields equal to one of ``null_tokens`` become null. A field that fails to
    convert becomes null, or drops the whole row with ``drop_malformed``.
    """
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    parts = F.split(F.col(value_col), re.escape(sep), -1)
    n = len(schema.fields)
    raw_cols, typed_cols, bad = [], [], []
    for i, field in enumerate(schema.fields):
        raw = F.get(parts, F.lit(i))  # null where the line has too few fields
        raw = F.when(raw.isin(*null_tokens), F.lit(None)).otherwise(raw)
        typed = raw if isinstance(field.dataType, T.StringType) else raw.try_cast(field.dataType)
        raw_cols.append(raw)
        typed_cols.append(typed.alias(field.name))
        bad.append(raw.isNotNull() & typed.isNull())
    df = lines.select(*typed_cols, F.size(parts).alias("_n"), *[b.alias(f"_b{i}") for i, b in enumerate(bad)])
    if drop_malformed:
        cond = F.col("_n") == n
        for i in range(n):
            cond = cond & ~F.col(f"_b{i}")
        df = df.where(cond)
    return df.select(*[f.name for f in schema.fields])


#: A comma and the field after it: quoted, plain, or empty.
CSV_FIELD = r',(?:"(?:[^"]++|"")*+"(?=,|\z)|[^",][^,]*+|(?=,|\z))'


def csv_fields(line: Column) -> Column:
    """The fields of a CSV line as texts without their quotes; null for a null line or a faulty quote."""
    marked = F.concat(F.lit(","), line)
    found = F.regexp_extract_all(marked, F.lit(CSV_FIELD), F.lit(0))

    def plain(field: Column) -> Column:
        text = F.substring(field, 2, 2**31 - 1)
        inner = F.regexp_replace(text, r'^"|"\z', "")
        return F.when(text.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(text)

    return F.when(F.length(F.array_join(found, "")) == F.length(marked), F.transform(found, plain))


def parse_csv_lines(lines: DataFrame, schema, null_tokens=("",), value_col: str = "value") -> DataFrame:
    """Typed rows from the lines of CSV files whose leading columns are those of ``schema``.

    Further columns are ignored, and fields equal to one of ``null_tokens`` give
    null. A line is dropped when fields are missing, a quote isn't closed or a
    field can't be read as its type. Times without a zone are UTC.
    """
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    split = lines.select(csv_fields(F.col(value_col)).alias("f")).where(F.size("f") >= len(schema.fields))
    texts = split.select(*[F.when(~F.get("f", F.lit(i)).isin(*null_tokens), F.get("f", F.lit(i))).alias(f.name)
                           for i, f in enumerate(schema.fields)])
    ok, typed = F.lit(True), []
    for f in schema.fields:
        text = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            value = text
        elif isinstance(f.dataType, T.TimestampType):
            value = F.when(text.rlike(r"^\d{4}-\d\d-\d\d[ T]\d"), F.concat(text, F.lit("+00:00")).try_cast(f.dataType))
        else:
            value = text.try_cast(f.dataType)
        ok = ok & (text.isNull() | value.isNotNull())
        typed.append(value.alias(f.name))
    return texts.where(ok).select(*typed)


def write_csv(df: DataFrame, path: str, single_file: bool = False, null_value: str = "",
              header: bool = False, mode: str = "overwrite") -> None:
    """CSV that reads back with the same schema; one file only on request."""
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).csv(path, header=header, nullValue=null_value)


def write_text(df: DataFrame, path: str, style: str = "tab", sep: str = "\t",
               mode: str = "overwrite") -> None:
    """Write rows as text lines.

    Styles: ``raw`` (a single string column), ``tab`` (fields joined by
    ``sep``), ``tuple`` (``(k,v)`` as Python prints a pair).
    """
    cols = [F.col(c).cast("string") for c in df.columns]
    if style == "raw":
        line = cols[0]
    elif style == "tab":
        line = F.concat_ws(sep, *[F.coalesce(c, F.lit("null")) for c in cols])
    elif style == "tuple":
        line = F.concat(F.lit("("), F.concat_ws(",", *[F.coalesce(c, F.lit("None")) for c in cols]), F.lit(")"))
    else:
        raise ValueError(f"unknown style {style!r}")
    df.select(line.alias("value")).write.mode(mode).text(path)
