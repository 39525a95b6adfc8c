"""Relational building blocks on small hand-made rows with nulls, repeats and ties."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from rivulet.functions import scalars as S
from rivulet.functions.text import pad_repeat
from rivulet.operators import relational as R
from rivulet.sources.files import read_csv


@pytest.fixture()
def persons(spark):
    # Made-up people with a missing grade and a missing city.
    rows = [(1, "Ann", "Oslo", 1990, 5, "F"), (2, "Bob", None, 1985, None, "M"), (3, "Cid", "Rome", 1990, 3, "M"),
            (4, "Dee", "Oslo", 2000, 5, "F"), (4, "Dee", "Oslo", 2000, 5, "F")]
    return spark.createDataFrame(rows, "Id int, Name string, City string, Year int, Grade int, Gender string")


@pytest.fixture()
def items(spark):
    return spark.createDataFrame([(1, "pen"), (1, "ink"), (3, "cup"), (9, "hat")], "Id int, Item string")


def test_projection_and_filters(persons):
    assert R.select_columns(persons, drop=["Name", "City", "Year", "Grade", "Gender"]).columns == ["Id"]
    assert R.rename_columns(persons, {"Id": "id"}).columns[0] == "id"
    assert R.filter_rows(persons, "Grade > 4").count() == 3
    assert R.filter_rows(persons, F.col("Grade") > 100).count() == 0
    assert {r.Name for r in R.filter_like(persons, "City", "OS").collect()} == {"Ann", "Dee"}
    assert R.filter_in(persons, "Id", [1, 3]).count() == 2
    assert R.drop_nulls(persons).count() == 4
    assert R.fill_nulls(persons, 0, ["Grade"]).where("Grade IS NULL").count() == 0
    assert R.replace_values(persons, {"Oslo": "OSL"}, ["City"]).where("City = 'OSL'").count() == 3


def test_joins_keep_the_right_rows(persons, items):
    assert R.join_inner(persons, items, "Id").count() == 3
    assert R.join_left(persons, items, "Id").where("Item IS NULL").count() == 3
    assert R.join_right(persons, items, "Id").where("Name IS NULL").count() == 1
    assert R.join_full(persons, items, "Id").count() == 7
    assert R.join_semi(persons, items, "Id").count() == 2
    assert R.join_anti(persons, items, "Id").count() == 3
    cg = {r.Id: (sorted(r.left_values), sorted(r.right_values)) for r in
          R.cogroup(persons, items, "Id", "Name", "Item").collect()}
    assert cg[9] == ([], ["hat"]) and cg[2] == (["Bob"], []) and cg[1] == (["Ann"], ["ink", "pen"])


def test_row_positions_hold_on_many_rows(spark):
    wide = spark.range(1_000_000).select("id", F.xxhash64("id").alias("k"), F.repeat(F.lit("x"), 60).alias("filler"))
    pairs = R.zip_rows(wide, wide.select(F.col("id").alias("other"), F.col("k").alias("k2")), "k", "k2")
    assert pairs.agg(F.count(F.lit(1)), F.count_if(F.col("id") != F.col("other"))).first() == (1_000_000, 0)


def test_zip_rows_by_order(spark):
    a = spark.createDataFrame([(i, f"a{i}") for i in range(50)], "x int, s string").repartition(4)
    b = spark.createDataFrame([(100 - i, f"b{i}") for i in range(50)], "y int, t string").repartition(3)
    z = {r.s: r.t for r in R.zip_rows(a, b, "x", F.desc("y")).collect()}
    assert len(z) == 50 and z["a0"] == "b0" and z["a49"] == "b49"


def test_aggregates(persons):
    g = R.global_aggregates(persons, "Grade").first()
    assert (g["count"], g["sum"], g["max"]) == (4, 18, 5)
    sc = {r.City: (r["sum"], r["count"]) for r in R.sum_count_by_key(persons, "City", "Grade").collect()}
    assert sc["Oslo"] == (15, 3) and sc[None] == (None, 0)
    dc = {r.column_name: r.distinct_count for r in R.distinct_counts(persons).collect()}
    assert dc == {"Id": 4, "Name": 4, "City": 2, "Year": 3, "Grade": 2, "Gender": 2}
    lists = {r.City: r["values"] for r in R.collect_by_key(persons, "City", "Name", order="Year").collect()}
    assert lists["Oslo"] == ["Ann", "Dee", "Dee"]
    cat = {r.City: r.value for r in R.concat_by_key(persons, "City", "Name", "-", ">", "Year").collect()}
    assert cat["Oslo"] == ">Ann-Dee-Dee"
    q = R.exact_quantile(persons.where("Grade IS NOT NULL"), "Grade").first().quantile
    assert q == 5
    shares = R.category_shares(persons, ["Gender"]).collect()
    assert sum(r.share for r in shares) == pytest.approx(1.0)


def test_windows_sorts_sets(spark, persons):
    top = R.top_n_per_group(persons, "Gender", F.desc("Grade"), 1)
    assert top.where("Gender = 'F'").count() == 3
    assert R.top_n_per_group(persons, "Gender", F.desc("Grade"), 1, ties=False).count() == 2
    assert [r.Id for r in R.top_k(persons, 2, F.desc("Id")).collect()] == [4, 4]
    a = spark.createDataFrame([(1,), (1,), (2,)], "x int")
    b = spark.createDataFrame([(2,), (3,)], "x int")
    assert R.union_all(a, b).count() == 5 and R.union_distinct(a, b).count() == 3
    assert [r.x for r in R.intersect_rows(a, b).collect()] == [2]
    assert [r.x for r in R.except_rows(a, b).collect()] == [1]
    prof = R.partition_profile(a.repartition(2)).collect()
    assert sum(r.rows for r in prof) == 3
    assert R.secondary_sort(persons, "Gender", "Year", 2).rdd.getNumPartitions() == 2


def test_seeded_samples_and_splits(spark):
    df = spark.range(1000).withColumnRenamed("id", "k")
    s1 = {r.k for r in R.sample_n(df, 50, 7, "k").collect()}
    s2 = {r.k for r in R.sample_n(df.repartition(5), 50, 7, "k").collect()}
    assert len(s1) == 50 and s1 == s2
    parts = R.split_dataset(df, [0.8, 0.2], 42, "k")
    ids = [set(r.k for r in p.collect()) for p in parts]
    assert not (ids[0] & ids[1]) and len(ids[0] | ids[1]) == 1000


def test_stop_words_and_ngrams(spark):
    from rivulet.functions.text import letter_tokens, ngrams, remove_stop_words
    df = spark.createDataFrame([("The cat and THE dog's bone",), ("a",)], "t string")
    out = df.select(ngrams(remove_stop_words(letter_tokens("t")), 2).alias("g")).collect()
    assert out[0].g == ["cat dog's", "dog's bone"] and out[1].g == []


def test_csv_drop_malformed_checks_whole_rows(spark, tmp_out):
    from rivulet.sources.files import write_csv
    # Made-up rows: one bad year, one row with a missing field, one with an empty grade.
    text = "Id,Name,Year,Grade\n1,Ann,1990,5\n2,Bob,nineteen,3\n3,Cid,1985\n4,Dee,2000,\n"
    path = os.path.join(tmp_out, "p.csv")
    with open(path, "w") as fh:
        fh.write(text)
    df = read_csv(spark, path, "Id int, Name string, Year int, Grade int", mode="DROPMALFORMED", header=True)
    assert sorted(tuple(r) for r in df.select("Id", "Grade").collect()) == [(1, 5), (4, None)]
    assert read_csv(spark, path, "Id int, Name string, Year int, Grade int", mode="DROPMALFORMED",
                    header=True).select("Id").count() == 2
    out = os.path.join(tmp_out, "o")
    write_csv(df, out, single_file=True, header=True)
    back = read_csv(spark, out, "Id int, Name string, Year int, Grade int", header=True)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_array_struct_json_helpers_and_text_styles(spark, tmp_out):
    from pyspark.ml.linalg import Vectors
    from rivulet.sources.files import write_text
    from pyspark.ml.linalg import VectorUDT
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("s", T.DoubleType()), T.StructField("v", VectorUDT()),
                           T.StructField("a", T.ArrayType(T.IntegerType())), T.StructField("j", T.StringType()),
                           T.StructField("st", T.StructType([T.StructField("k", T.StringType()),
                                                             T.StructField("n", T.IntegerType())]))])
    df = spark.createDataFrame([(1.0, Vectors.dense([2.0, 3.0]), [4, 5], '{"a": {"b": 7}}', ("x", 9))], schema)
    r = df.select(S.build_array("s", ("vector", "v"), ("array", "a")).alias("arr"),
                  S.json_field("j", "$.a.b").alias("jb"), S.extract_fields("st", "n").alias("n")).first()
    assert r.arr == [1.0, 2.0, 3.0, 4.0, 5.0] and r.jb == "7" and r.n == 9
    kv = spark.createDataFrame([("a", 1), ("b", None)], "k string, v int")
    for style, want in (("tab", ["a\t1", "b\tnull"]), ("tuple", ["(a,1)", "(b,None)"])):
        out = os.path.join(tmp_out, style)
        write_text(kv, out, style=style)
        assert sorted(x.value for x in spark.read.text(out).collect()) == want
    prof = R.partition_profile(spark.range(10).repartition(3)).collect()
    assert sum(x.rows for x in prof) == 10 and all(x.mean_rows == pytest.approx(10 / len(prof)) for x in prof)


def test_short_lines_give_nulls(spark):
    from rivulet.sources.files import parse_delimited
    rows = parse_delimited(spark.createDataFrame([("1,a",), ("2",)], "value string"), "n int, s string").collect()
    assert [tuple(r) for r in rows] == [(1, "a"), (2, None)]


def test_csv_with_more_columns_than_the_schema(spark, tmp_out):
    path = os.path.join(tmp_out, "wide.csv")
    with open(path, "w") as f:
        f.write('id,name,extra\n1,"a, b",x\n2,c\nbad,d,y\n3\n')
    got = read_csv(spark, path, "id int, name string", mode="DROPMALFORMED", header=True)
    assert sorted(map(tuple, got.collect())) == [(1, "a, b"), (2, "c")]


def test_all_fields_of_a_struct_become_columns(spark):
    df = spark.sql("SELECT 1 AS id, named_struct('a', 2, 'b', 'x') AS st")
    assert df.select("id", S.extract_fields("st")).first().asDict() == {"id": 1, "a": 2, "b": "x"}
