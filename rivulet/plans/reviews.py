"""Review-dump jobs over the ``review_lines`` table and plain text lines.

Each function takes ``(spark, data_dir)``, reads the named Parquet tables in
``data_dir`` and returns a lazy DataFrame. ``run_*`` functions also write
their outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import reviews as R
from rivulet.sources.files import read_table
from rivulet.sources.reviews import CORRECT, typed_reviews


def review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "review_lines", ["value"])


def avg_rating_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean star rating per product over all valid review lines."""
    return R.avg_rating_by_product(review_lines(spark, data_dir))


def run_avg_rating_by_product(spark: SparkSession, data_dir: str, output_path: str) -> dict:
    """Write ``asin<TAB>mean`` lines and return the record-quality side totals."""
    return R.run_avg_rating_job(review_lines(spark, data_dir), output_path)


def review_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.record_quality_counts(review_lines(spark, data_dir))


def rating_interval_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rating_interval_counts(review_lines(spark, data_dir))


def rating_interval_counts_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating histogram in the original counter layout: (3,4] is counted under '3'."""
    return R.rating_interval_counts(review_lines(spark, data_dir), merge_3_4=True)


def review_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that are not CORRECT, with their status: what ingestion sets aside."""
    from rivulet.sources.reviews import parse_review_lines
    parsed = parse_review_lines(review_lines(spark, data_dir), ("asin", "overall"), keep_value=True)
    return parsed.where(F.col("status") != CORRECT).select("value", "status")


def rating_counts_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rating_counts_sorted(review_lines(spark, data_dir))


def max_rating_and_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.max_rating_and_count(review_lines(spark, data_dir))


def avg_rating_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.avg_rating_overall(review_lines(spark, data_dir))


def filter_reviews_by_rating(spark: SparkSession, data_dir: str, threshold: float = 5.0) -> DataFrame:
    return R.filter_by_rating(review_lines(spark, data_dir), threshold)


def run_filter_reviews_by_rating(spark: SparkSession, data_dir: str, output_path: str,
                                 threshold: float = 5.0) -> None:
    """Write the kept lines unchanged as text."""
    filter_reviews_by_rating(spark, data_dir, threshold).write.mode("overwrite").text(output_path)


def review_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.review_word_count(review_lines(spark, data_dir))


def run_review_word_count(spark: SparkSession, data_dir: str, output_path: str) -> None:
    """Write ``word<TAB>count`` lines, most frequent first."""
    counts = review_word_count(spark, data_dir)
    counts.select(F.concat_ws("\t", "word", F.col("count").cast("string"))).write.mode("overwrite").text(output_path)


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classic word count over the lines of the ``socket_lines`` text."""
    return R.word_count(read_table(spark, data_dir, "socket_lines", ["value"]))


def run_word_count(lines: DataFrame, output_path: str) -> None:
    """Write ``word<TAB>count`` lines for a DataFrame of text lines."""
    counts = R.word_count(lines)
    counts.select(F.concat_ws("\t", "word", F.col("count").cast("string"))).write.mode("overwrite").text(output_path)


def word_mapper(line):
    """Mapper script: emit (word, 1) for every white-space separated word of a line."""
    for w in (line or "").split():
        yield w, 1


def sum_reducer(key, values):
    """Reducer script: add up a word's values (associative, so it also combines)."""
    return sum(values)


def script_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word count with caller-supplied mapper and reducer functions run on the workers."""
    from rivulet.operators.udfs import map_then_reduce
    lines = read_table(spark, data_dir, "socket_lines", ["value"])
    out = map_then_reduce(lines, word_mapper, sum_reducer)
    return out.select(F.col("key").alias("word"), F.col("value").alias("count"))


INGEST_COLUMNS = ["reviewerID", "asin", "reviewerName", "helpful", "reviewText",
                  "overall", "summary", "unixReviewTime", "reviewTime"]


def ingest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed review rows of every CORRECT line (declared schema, no inference)."""
    typed = typed_reviews(review_lines(spark, data_dir))
    return typed.where(F.col("status") == CORRECT).select(*INGEST_COLUMNS)


def run_ingest_reviews(lines: DataFrame, table_path: str, quarantine_path: str,
                       fail_fast: bool = False) -> None:
    """Write typed rows as Parquet and non-CORRECT lines with their status as a quarantine table.

    With ``fail_fast`` the job stops at the first line that is not CORRECT:
    the check is an expression evaluated inside the write, so no extra pass
    over the input is needed.
    """
    typed = typed_reviews(lines)
    if fail_fast:
        typed = typed.withColumn(
            "status",
            F.when(F.col("status") == CORRECT, F.col("status"))
            .otherwise(F.raise_error(F.concat(F.lit("bad review line ("), F.col("status"),
                                              F.lit("): "), F.substring("value", 1, 200)))))
    # Two passes over the input instead of caching it: the quarantine pass
    # parses only two fields, and nothing the size of the input is held.
    typed.where(F.col("status") == CORRECT).select(*INGEST_COLUMNS).write.mode("overwrite").parquet(table_path)
    if not fail_fast:
        from rivulet.sources.reviews import parse_review_lines
        status = parse_review_lines(lines, ("asin", "overall"), keep_value=True)
        (status.where(F.col("status") != CORRECT).select("value", "status")
         .write.mode("overwrite").parquet(quarantine_path))


def sample_review_lines(spark: SparkSession, data_dir: str, fraction: float = 0.1,
                        seed: int = 42) -> DataFrame:
    """Bernoulli sample of the lines without replacement."""
    return review_lines(spark, data_dir).sample(withReplacement=False, fraction=fraction, seed=seed)


# ---------------------------------------------------------------------------
# DuckDB SQL stating what the review jobs return, used by tests.
# Tables are views named after the inputs (``review_lines``, ``socket_lines``).

# Status, product and numeric rating of every review line.
REVIEW_STATUS_SQL = r"""
WITH v AS (SELECT value, json_valid(value) AS ok FROM review_lines),
p AS (
  SELECT value, json_type(value) = 'OBJECT' AS obj,
         json_type(value, '$.asin') AS asin_t, value ->> '$.asin' AS asin,
         json_type(value, '$.overall') AS o_t, value ->> '$.overall' AS o_raw
  FROM v WHERE ok),
q AS (
  SELECT *, CASE
      WHEN NOT obj THEN NULL
      WHEN o_t IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN CAST(o_raw AS DOUBLE)
      WHEN o_t = 'VARCHAR' AND regexp_full_match(o_raw, '[ \t\n\r]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r]*')
        THEN CAST(regexp_extract(o_raw, '([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)', 1) AS DOUBLE)
    END AS rating
  FROM p)
SELECT value, 'INVALID_JSON' AS status, CAST(NULL AS VARCHAR) AS asin, CAST(NULL AS DOUBLE) AS rating, false AS obj
FROM v WHERE NOT ok
UNION ALL
SELECT value,
       CASE WHEN NOT obj THEN 'INVALID_JSON'
            WHEN asin_t = 'VARCHAR' AND rating IS NOT NULL THEN 'CORRECT'
            ELSE 'MISSING_VALUE' END AS status,
       asin, rating, obj
FROM q
"""

AVG_RATING_BY_PRODUCT_SQL = f"""
WITH s AS ({REVIEW_STATUS_SQL})
SELECT asin, avg(rating) AS avg_rating FROM s WHERE status = 'CORRECT' GROUP BY asin
"""

REVIEW_QUALITY_COUNTS_SQL = f"""
WITH s AS ({REVIEW_STATUS_SQL}),
k AS (SELECT * FROM (VALUES ('INVALID_JSON'), ('MISSING_VALUE'), ('CORRECT')) t(status))
SELECT k.status, count(s.value) AS count FROM k LEFT JOIN s ON s.status = k.status GROUP BY k.status
"""

RATING_INTERVAL_COUNTS_SQL = f"""
WITH s AS ({REVIEW_STATUS_SQL}),
c AS (SELECT CASE WHEN rating <= 1 THEN '1' WHEN rating <= 2 THEN '2' WHEN rating <= 3 THEN '3'
                  WHEN rating <= 4 THEN '4' ELSE '5' END AS bucket
      FROM s WHERE status = 'CORRECT'),
k AS (SELECT * FROM (VALUES ('1'), ('2'), ('3'), ('4'), ('5')) t(bucket))
SELECT k.bucket, count(c.bucket) AS count FROM k LEFT JOIN c ON c.bucket = k.bucket GROUP BY k.bucket
"""

RATING_INTERVAL_COUNTS_MERGED_SQL = f"""
WITH s AS ({REVIEW_STATUS_SQL}),
c AS (SELECT CASE WHEN rating <= 1 THEN '1' WHEN rating <= 2 THEN '2' WHEN rating <= 4 THEN '3' ELSE '5' END AS bucket
      FROM s WHERE status = 'CORRECT'),
k AS (SELECT * FROM (VALUES ('1'), ('2'), ('3'), ('5')) t(bucket))
SELECT k.bucket, count(c.bucket) AS count FROM k LEFT JOIN c ON c.bucket = k.bucket GROUP BY k.bucket
"""

REVIEW_QUARANTINE_SQL = f"""
WITH s AS ({REVIEW_STATUS_SQL})
SELECT value, status FROM s WHERE status <> 'CORRECT'
"""

RATING_COUNTS_SORTED_SQL = f"""
WITH s AS ({REVIEW_STATUS_SQL})
SELECT asin, rating, count(*) AS count FROM s WHERE status = 'CORRECT'
GROUP BY asin, rating ORDER BY asin, rating
"""

MAX_RATING_AND_COUNT_SQL = f"""
WITH s AS ({REVIEW_STATUS_SQL})
SELECT asin, max(rating) AS max_rating, count(*) AS count FROM s WHERE status = 'CORRECT' GROUP BY asin
"""

# Rating of every JSON object line, with or without a product id.
_OBJECT_RATINGS_SQL = f"""
WITH s AS ({REVIEW_STATUS_SQL})
SELECT value, rating FROM s WHERE obj AND rating IS NOT NULL
"""

AVG_RATING_OVERALL_SQL = f"""
WITH r AS ({_OBJECT_RATINGS_SQL})
SELECT avg(rating) AS avg_rating, count(rating) AS count FROM r
"""

FILTER_REVIEWS_BY_RATING_SQL = f"""
WITH r AS ({_OBJECT_RATINGS_SQL})
SELECT value FROM r WHERE rating >= 5.0
"""

# Word runs: anything but Unicode White_Space and U+001C..U+001F.
WORD_REGEX_SQL = r"[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"

WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_extract_all(value, '{WORD_REGEX_SQL}')) AS word FROM socket_lines)
GROUP BY word
"""

SCRIPT_WORD_COUNT_SQL = WORD_COUNT_SQL

REVIEW_WORD_COUNT_SQL = f"""
WITH v AS (SELECT value FROM review_lines WHERE json_valid(value)),
t AS (SELECT value ->> '$.reviewText' AS text FROM v
      WHERE json_type(value) = 'OBJECT' AND json_type(value, '$.reviewText') = 'VARCHAR')
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_extract_all(text, '{WORD_REGEX_SQL}')) AS word FROM t)
GROUP BY word ORDER BY count DESC, word
"""

INGEST_REVIEWS_SQL = f"""
WITH s AS ({REVIEW_STATUS_SQL})
SELECT CASE WHEN json_type(value, '$.reviewerID') = 'VARCHAR' THEN value ->> '$.reviewerID' END AS reviewerID,
       asin,
       CASE WHEN json_type(value, '$.reviewerName') = 'VARCHAR' THEN value ->> '$.reviewerName' END AS reviewerName,
       CASE WHEN json_type(value, '$.helpful') = 'ARRAY' THEN CAST(json_extract(value, '$.helpful') AS INTEGER[]) END AS helpful,
       CASE WHEN json_type(value, '$.reviewText') = 'VARCHAR' THEN value ->> '$.reviewText' END AS reviewText,
       rating AS overall,
       CASE WHEN json_type(value, '$.summary') = 'VARCHAR' THEN value ->> '$.summary' END AS summary,
       CASE WHEN json_type(value, '$.unixReviewTime') IN ('UBIGINT', 'BIGINT') THEN CAST(value ->> '$.unixReviewTime' AS BIGINT) END AS unixReviewTime,
       CASE WHEN json_type(value, '$.reviewTime') = 'VARCHAR' THEN value ->> '$.reviewTime' END AS reviewTime
FROM s WHERE status = 'CORRECT'
"""
