"""Review analytics: DuckDB SQL on the shared tables, and known answers."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from rivulet.operators import reviews as R
from rivulet.plans import reviews as P
from rivulet.sources.reviews import parse_review_lines, typed_reviews
from tests.compare import assert_same

CASES = [
    (P.avg_rating_by_product, P.AVG_RATING_BY_PRODUCT_SQL),
    (P.review_quality_counts, P.REVIEW_QUALITY_COUNTS_SQL),
    (P.rating_interval_counts, P.RATING_INTERVAL_COUNTS_SQL),
    (P.rating_counts_sorted, P.RATING_COUNTS_SORTED_SQL),
    (P.max_rating_and_count, P.MAX_RATING_AND_COUNT_SQL),
    (P.avg_rating_overall, P.AVG_RATING_OVERALL_SQL),
    (P.filter_reviews_by_rating, P.FILTER_REVIEWS_BY_RATING_SQL),
    (P.word_count, P.WORD_COUNT_SQL),
    (P.review_word_count, P.REVIEW_WORD_COUNT_SQL),
    (P.ingest_reviews, P.INGEST_REVIEWS_SQL),
    (P.rating_interval_counts_merged, P.RATING_INTERVAL_COUNTS_MERGED_SQL),
    (P.review_quarantine, P.REVIEW_QUARANTINE_SQL),
    (P.script_word_count, P.SCRIPT_WORD_COUNT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb_sql(spark, data_root, job, sql, folder):
    d = os.path.join(data_root, folder)
    assert_same(job(spark, d), d, sql)


def _lines(spark, rows):
    return spark.createDataFrame([(r,) for r in rows], "value string")


def review(asin, overall, **kw):
    return json.dumps({"asin": asin, "overall": overall, **kw})


def test_known_averages_and_counts(spark):
    # Four products whose counts of ratings 1..5 are known, plus dirty lines.
    hist = {"0000000001": (2, 1, 1, 0, 1), "0000000002": (0, 1, 0, 1, 3),
            "0000000003": (0, 0, 3, 2, 3), "0000000004": (2, 1, 6, 27, 46)}
    rows = [review(a, float(star)) for a, h in hist.items() for star, n in enumerate(h, 1) for _ in range(n)]
    rows += ["", "   ", '{"asin": "0000000001"', review(None, 5.0), review("x", "five"), "[1, 2]"]
    lines = _lines(spark, rows).repartition(3)
    got = {r.asin: r.avg_rating for r in R.avg_rating_by_product(lines).collect()}
    assert got == pytest.approx({"0000000001": 2.4, "0000000002": 4.2, "0000000003": 4.0,
                                 "0000000004": 4.390243902439025})
    mx = {r.asin: (r.max_rating, r["count"]) for r in R.max_rating_and_count(lines).collect()}
    assert mx == {"0000000001": (5.0, 5), "0000000002": (5.0, 5), "0000000003": (5.0, 8),
                  "0000000004": (5.0, 82)}
    q = {r.status: r["count"] for r in R.record_quality_counts(lines).collect()}
    assert q == {"CORRECT": 100, "MISSING_VALUE": 2, "INVALID_JSON": 4}
    sorted_rows = [tuple(r) for r in R.rating_counts_sorted(lines, 2).collect()]
    assert sorted_rows[:4] == [("0000000001", 1.0, 2), ("0000000001", 2.0, 1),
                               ("0000000001", 3.0, 1), ("0000000001", 5.0, 1)]


def test_numeric_strings_and_integers_count(spark):
    lines = _lines(spark, [review("a", "4.0"), review("a", 5), review("a", " 3 "), review("a", ""),
                           review("a", None), review("a", True), "{'asin': 'a', 'overall': 1.0}"])
    got = R.avg_rating_by_product(lines).collect()
    assert [(r.asin, r.avg_rating) for r in got] == [("a", 4.0)]
    q = {r.status: r["count"] for r in R.record_quality_counts(lines).collect()}
    assert q == {"CORRECT": 3, "MISSING_VALUE": 3, "INVALID_JSON": 1}


def test_interval_buckets_zero_filled(spark):
    lines = _lines(spark, [review("a", 1.0), review("a", 3.5), review("a", 4.0), review("b", 4.5)])
    got = {r.bucket: r["count"] for r in R.rating_interval_counts(lines).collect()}
    assert got == {"1": 1, "2": 0, "3": 0, "4": 2, "5": 1}
    merged = {r.bucket: r["count"] for r in R.rating_interval_counts(lines, merge_3_4=True).collect()}
    assert merged == {"1": 1, "2": 0, "3": 2, "5": 1}


def test_word_count_known_answer(spark):
    got = {r.word: r["count"] for r in R.word_count(_lines(spark, ["a a b c d", "", None])).collect()}
    assert got == {"a": 2, "b": 1, "c": 1, "d": 1}


def test_tokenizer_modes(spark):
    lines = _lines(spark, ["a  b c\u001cd\te "])
    modes = {m: R.word_count(lines, mode=m) for m in ("whitespace", "single_space", "single_space_java", "ascii_whitespace")}
    ws = {r.word: r["count"] for r in modes["whitespace"].collect()}
    assert ws == {"a": 1, "b": 1, "c": 1, "d": 1, "e": 1}
    py = {r.word: r["count"] for r in modes["single_space"].collect()}
    assert py == {w: "a  b c\u001cd\te ".split(" ").count(w) for w in set("a  b c\u001cd\te ".split(" "))}
    java = {r.word: r["count"] for r in modes["single_space_java"].collect()}
    assert java == {"a": 1, "": 1, "b c\u001cd\te": 1}
    st = {r.word: r["count"] for r in modes["ascii_whitespace"].collect()}
    assert st == {"a": 1, "b c\u001cd": 1, "e": 1}


def test_flagship_job_writes_text_and_side_totals(spark, tmp_out):
    lines = _lines(spark, [review("p1", 5.0), review("p1", 2.0), "not json", review(None, 1.0)])
    out = os.path.join(tmp_out, "avg")
    totals = R.run_avg_rating_job(lines, out)
    assert totals == {"INVALID_JSON": 1, "MISSING_VALUE": 1, "CORRECT": 2}
    assert spark.read.text(out).collect()[0].value == "p1\t3.5"


def test_typed_ingest_and_quarantine(spark, tmp_out):
    rows = [json.dumps({"reviewerID": "r1", "asin": "a", "helpful": [1, 2], "overall": "4.0",
                        "reviewText": "line\nbreak é", "unixReviewTime": 1400000000}),
            "broken {"]
    lines = _lines(spark, rows)
    typed = typed_reviews(lines).where("status = 'CORRECT'").collect()
    assert typed[0].helpful == [1, 2] and typed[0].overall == 4.0 and typed[0].reviewText == "line\nbreak é"
    assert typed[0].unixReviewTime == 1400000000 and typed[0].reviewerName is None
    P.run_ingest_reviews(lines, os.path.join(tmp_out, "t"), os.path.join(tmp_out, "q"))
    assert spark.read.parquet(os.path.join(tmp_out, "q")).collect()[0].status == "INVALID_JSON"
    with pytest.raises(Exception):
        P.run_ingest_reviews(lines, os.path.join(tmp_out, "t2"), os.path.join(tmp_out, "q2"), fail_fast=True)


def test_sample_fraction_within_bounds(spark, sf001):
    n = P.review_lines(spark, sf001).count()
    k = P.sample_review_lines(spark, sf001).count()
    assert abs(k - 0.1 * n) <= 4 * (0.09 * n) ** 0.5 + 1


def test_script_word_count_equals_word_count(spark, sf001):
    a = {r.word: r["count"] for r in P.script_word_count(spark, sf001).collect()}
    b = {r.word: r["count"] for r in P.word_count(spark, sf001).collect()}
    assert a == b


def test_map_then_reduce_hot_key(spark):
    from rivulet.operators.udfs import map_then_reduce
    lines = spark.createDataFrame([("hot hot x",)] * 3000 + [(None,), ("",)], "value string").repartition(7)
    got = {r.key: r.value for r in map_then_reduce(lines, P.word_mapper, P.sum_reducer, salt_buckets=4).collect()}
    assert got == {"hot": 6000, "x": 3000}


def test_custom_aggregate_mean_parts(spark):
    from rivulet.operators.udfs import custom_aggregate
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 5.0)] * 10, "k string, v double").repartition(3)
    got = {r.k: r.acc for r in custom_aggregate(df, "k", "v", 0.0, lambda a, v: a + v, lambda a, b: a + b).collect()}
    assert got == {"a": 40.0, "b": 50.0}


def test_only_whole_objects_with_the_right_types_count(spark):
    lines = ['{"asin": "A", "overall": 4}', '{"asin": 123, "overall": 4}', '{"asin": "A", "overall": 4} trailing',
             '{"asin": "A", "overall": 4}, {"asin": "B", "overall": 2}', '{"asin": "A", "overall": {"x": 1}}', '[1]', '5', '', None,
             '{"asin": "A", "overall": "3.5", "helpful": "[1,2]", "reviewerName": 7, "unixReviewTime": "12"}',
             '{"asin": "A", "overall": 1, "helpful": [1, 2], "reviewerName": "n", "unixReviewTime": 12}']
    rows = typed_reviews(spark.createDataFrame([(v,) for v in lines], "value string")).collect()
    assert [r["status"] for r in rows] == ["CORRECT", "MISSING_VALUE", "INVALID_JSON", "INVALID_JSON", "MISSING_VALUE",
                                           *["INVALID_JSON"] * 4, "CORRECT", "CORRECT"]
    assert [(r["overall"], r["helpful"], r["reviewerName"], r["unixReviewTime"]) for r in rows[-2:]] == [
        (3.5, None, None, None), (1.0, [1, 2], "n", 12)]


def test_text_behind_an_object_makes_a_line_invalid(spark):
    good = '{"asin": "A", "overall": 5.0}'
    lines = [good, good + "] junk", good + "," + good, good + "]", "[" + good + "]", good + ',{"_end":"1"}', "", "]"]
    rows = parse_review_lines(spark.createDataFrame([(t,) for t in lines], "value string"), keep_value=True).collect()
    assert [r["status"] for r in rows] == ["CORRECT"] + ["INVALID_JSON"] * 7


def test_custom_aggregate_starts_each_group_afresh(spark):
    from rivulet.operators.udfs import custom_aggregate

    def add(acc, value):
        acc.append(value)
        return acc

    df = spark.createDataFrame([("a", 1), ("b", 2), ("a", 3)], "k string, v long").coalesce(1)
    rows = custom_aggregate(df, "k", "v", [], add, lambda a, b: [*a, *b], "array<long>").collect()
    assert {r.k: sorted(r.acc) for r in rows} == {"a": [1, 3], "b": [2]}
