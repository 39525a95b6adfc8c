"""Plan shape and robustness: no Python in hot paths, pruned scans, no Cartesian
products, results independent of partitioning, empty and all-null inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rivulet.operators import geo
from rivulet.operators import reviews as R
from rivulet.plans import movies, reviews, trips


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


@pytest.mark.parametrize("job", [reviews.avg_rating_by_product, reviews.rating_counts_sorted,
                                 reviews.review_word_count, reviews.word_count, movies.most_rated_movies,
                                 movies.top_rated_per_user])
def test_hot_paths_stay_in_the_jvm(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(trips.departures_per_zone(spark, sf001))
    assert "ReadSchema: struct<start_station_latitude:double,start_station_longitude:double>" in plan
    assert "end_station" not in plan
    plan = _plan(movies.rating_value_counts(spark, sf001))
    assert "ReadSchema: struct<rating:double>" in plan


def test_polygon_join_has_no_cartesian_product(spark, sf001):
    plan = _plan(trips.station_zones(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_results_do_not_depend_on_partitioning(spark, sf001):
    lines = reviews.review_lines(spark, sf001)
    one = sorted(map(tuple, R.avg_rating_by_product(lines.coalesce(1)).collect()))
    many = sorted(map(tuple, R.avg_rating_by_product(lines.repartition(13)).collect()))
    assert len(one) == len(many)
    for a, b in zip(one, many):
        assert a[0] == b[0] and a[1] == pytest.approx(b[1], rel=1e-12)
    w1 = sorted(map(tuple, R.word_count(lines.coalesce(1)).collect()))
    w2 = sorted(map(tuple, R.word_count(lines.repartition(7)).collect()))
    assert w1 == w2


def test_empty_and_null_inputs(spark):
    empty = spark.createDataFrame([], "value string")
    nulls = spark.createDataFrame([(None,), (None,)], "value string")
    for df in (empty, nulls):
        assert R.avg_rating_by_product(df).count() == 0
        assert R.word_count(df).count() == 0
        q = {r.status: r["count"] for r in R.record_quality_counts(df).collect()}
        assert set(q) == {"CORRECT", "MISSING_VALUE", "INVALID_JSON"}
        assert R.avg_rating_overall(df).first().avg_rating is None
    pts = spark.createDataFrame([(1, None, None)], "id long, lng double, lat double")
    zones = spark.createDataFrame([], "location_id string, zone string, borough string, "
                                      "coordinates array<array<array<array<double>>>>")
    out = geo.point_in_polygon_join(pts, geo.outer_rings(zones)).collect()
    assert len(out) == 1 and out[0].location_id is None
