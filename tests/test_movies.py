"""Movie-rating jobs: DuckDB SQL on the shared tables, known answers, brute force."""

from __future__ import annotations

import os
import re

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rivulet.operators import recommend as C
from rivulet.plans import movies as P
from tests.compare import assert_same

CASES = [
    (P.most_rated_movies, P.MOST_RATED_MOVIES_SQL),
    (P.best_rated_movies, P.BEST_RATED_MOVIES_SQL),
    (P.worst_rated_movies, P.WORST_RATED_MOVIES_SQL),
    (P.user_history, P.USER_HISTORY_SQL),
    (P.cogroup_ratings_purchases, P.COGROUP_RATINGS_PURCHASES_SQL),
    (P.split_ratings, P.SPLIT_RATINGS_SQL),
    (P.item_similarity, P.ITEM_SIMILARITY_SQL),
    (P.recommend_items, P.RECOMMEND_ITEMS_SQL),
    (P.recommend_grouped, P.RECOMMEND_GROUPED_SQL),
    (P.recommender_rmse, P.RECOMMENDER_RMSE_SQL),
    (P.mean_rating_baseline, P.MEAN_RATING_BASELINE_SQL),
    (P.genre_counts, P.GENRE_COUNTS_SQL),
    (P.user_rating_stats, P.USER_RATING_STATS_SQL),
    (P.rating_value_counts, P.RATING_VALUE_COUNTS_SQL),
    (P.user_rating_lists, P.USER_RATING_LISTS_SQL),
    (P.top_rated_per_user, P.TOP_RATED_PER_USER_SQL),
    (P.ratings_missing_movies, P.RATINGS_MISSING_MOVIES_SQL),
    (P.movie_rating_coverage, P.MOVIE_RATING_COVERAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb_sql(spark, data_root, job, sql, folder):
    d = os.path.join(data_root, folder)
    assert_same(job(spark, d), d, sql, digits=8)


def _small(spark):
    # Items 1..3 rated by three users; user 2 rates all three.
    rows = [(1, 1, 5.0, 1), (1, 2, 4.0, 1), (2, 1, 5.0, 1), (2, 2, 5.0, 1), (2, 3, 2.0, 1),
            (3, 1, 2.0, 1), (3, 2, 2.0, 1), (3, 3, 5.0, 1)]
    return spark.createDataFrame(rows, "userId long, movieId long, rating double, timestamp long")


def test_known_similarities_and_prediction(spark):
    r = _small(spark)
    sims = {(x.p1, x.p2): x.sim for x in C.item_similarity(r).collect()}
    assert sims == pytest.approx({(1, 2): 0.994015, (1, 3): 0.505399, (2, 3): 0.553637}, abs=1e-6)
    held_out = r.where(~((F.col("userId") == 1) & (F.col("movieId") == 3)))
    recs = C.recommend_items(held_out, C.item_similarity(r), None).collect()
    assert [(x.user, x.item) for x in recs] == [(1, 3)]
    assert recs[0].rating_pred == pytest.approx(
        (0.505399 * 5 + 0.553637 * 4) / (0.505399 + 0.553637), abs=1e-5)


def test_heavy_user_path_matches_pair_path(spark, sf001):
    r = C.with_item_weights(P.reduced_ratings(spark, sf001))
    direct = C.pair_dot_products(r, heavy_threshold=10 ** 9).collect()
    blocked = C.pair_dot_products(r, heavy_threshold=5, block_size=7, users_per_task=3).collect()
    a = {(x.p1, x.p2): x.dot for x in direct}
    b = {(x.p1, x.p2): x.dot for x in blocked}
    assert a.keys() == b.keys()
    assert all(abs(a[k] - b[k]) < 1e-9 * max(1.0, abs(a[k])) for k in a)


def test_user_zero_is_ordinary_and_grouped_lists(spark):
    rows = [(0, 1, 5.0, 1), (0, 2, 4.0, 1), (1, 1, 4.0, 1), (1, 2, 4.0, 1), (1, 3, 3.0, 1), (2, 4, 1.0, 1)]
    r = spark.createDataFrame(rows, "userId long, movieId long, rating double, timestamp long")
    sims = C.item_similarity(r)
    recs = C.recommend_items(r, sims, 10)
    grouped = {x.user: [(y.item, y.rating_pred) for y in x.recommendations]
               for x in C.recommend_grouped(r, recs).collect()}
    assert set(grouped) == {0, 1, 2}
    assert [i for i, _ in grouped[0]] == [3]
    assert grouped[2] == []


def test_chosen_users_get_the_rows_of_all_recommendations(spark, odd_dir):
    chosen = {r.userId for r in spark.read.parquet(os.path.join(odd_dir, "user_items.parquet")).collect()}
    want = [(r.user, r.item) for r in P.recommend_items(spark, odd_dir).collect() if r.user in chosen]
    got = [(r.user, r.item) for r in P.recommend_for_chosen_users(spark, odd_dir).collect()]
    assert sorted(got) == sorted(want)
    users = spark.createDataFrame([(0,), (0,), (-5,)], "userId long")  # repeated and unknown ids
    lists = P.recommend_for_chosen_users(spark, odd_dir, users, grouped=True).collect()
    assert {r.user for r in lists} <= {0} and len(lists) <= 1


def test_compared_recommenders_agree_with_their_own_reports(spark, sf001):
    got = {r.model: r for r in P.compare_recommenders(spark, sf001).collect()}
    item, mean = P.recommender_rmse(spark, sf001).first(), P.mean_rating_baseline(spark, sf001).first()
    assert set(got) == {"mean", "item_based", "als"}
    assert got["item_based"].rmse == pytest.approx(item.rmse) == pytest.approx(got["item_based"].rmse_common)
    assert got["item_based"].n_predicted == item.n_predicted
    assert got["mean"].rmse == pytest.approx(mean.rmse)
    assert got["als"].n_predicted == got["mean"].n_predicted == item.n_test


def test_split_is_partition_independent(spark, sf001):
    a = P.split_ratings(spark, sf001)
    b = P.split_ratings(spark, sf001).repartition(7)
    assert sorted(a.collect()) == sorted(b.collect())
    sides = {x.side: x["count"] for x in a.groupBy("side").count().collect()}
    assert set(sides) == {"train", "test"}


def test_als_quality_bar(spark, sf001):
    pred = P.als_predict(spark, sf001)
    rmse = pred.agg(F.sqrt(F.avg((F.col("prediction") - F.col("rating")) ** 2))).first()[0]
    base = P.mean_rating_baseline(spark, sf001).first().rmse
    assert pred.where(F.isnan("prediction") | F.col("prediction").isNull()).count() == 0
    assert rmse < base


def test_als_recommend_shape(spark, sf001):
    recs = P.als_recommend(spark, sf001)
    per_user = recs.groupBy("userId").agg(F.count("*").alias("n"), F.min("rank").alias("lo"), F.max("rank").alias("hi"))
    n_movies = P.ratings(spark, sf001).select("movieId").distinct().count()
    assert per_user.where(F.col("n") != min(10, n_movies)).count() == 0


@pytest.fixture()
def long_ids(spark, sf001, tmp_out):
    """The ratings with ids of more than 32 bits."""
    for name in ("ratings", "movies"):
        table = spark.read.parquet(os.path.join(sf001, f"{name}.parquet"))
        for column in {"userId", "movieId"} & set(table.columns):
            table = table.withColumn(column, F.col(column) + F.lit(5 * 10 ** 9))
        table.write.parquet(os.path.join(tmp_out, f"{name}.parquet"))
    return tmp_out


def test_factorization_takes_long_ids(spark, long_ids):
    predicted = P.als_predict(spark, long_ids)
    test = P.split_ratings(spark, long_ids).where("side = 'test'")
    assert {(r.userId, r.movieId, r.rating) for r in predicted.collect()} == {(r.userId, r.movieId, r.rating) for r in test.collect()}
    rmse = predicted.agg(F.sqrt(F.avg((F.col("prediction") - F.col("rating")) ** 2))).first()[0]
    assert rmse < P.mean_rating_baseline(spark, long_ids).first().rmse


def test_factorization_recommends_to_long_ids(spark, long_ids):
    recs = P.als_recommend(spark, long_ids).collect()
    known = {(r.userId, r.movieId) for r in P.ratings(spark, long_ids).collect()}
    assert {r.userId for r in recs} == {u for u, _ in known} and {r.movieId for r in recs} <= {m for _, m in known}
    assert len({(r.userId, r["rank"]) for r in recs}) == len(recs) == 10 * len({u for u, _ in known})


def test_recommenders_are_compared_on_long_ids(spark, long_ids):
    got = {r.model: r for r in P.compare_recommenders(spark, long_ids).collect()}
    assert got["als"].n_predicted == got["als"].n_test > 0 and got["als"].rmse < got["mean"].rmse


def test_pairs_are_shuffled_packed_and_only_once(spark, monkeypatch):
    """One row per user and lower item travels, and ranking needs no second shuffle of pairs."""
    monkeypatch.setattr(C, "PAIRS_PER_TASK", 100)
    rows = [(u, i, 1.0 + (u * i) % 5, 1) for u in range(5) for i in range(20)]
    weighted = C.with_item_weights(spark.createDataFrame(rows, "userId long, movieId long, rating double, timestamp long"))
    plan = C.similar_items(weighted)._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning(p1")
    assert len(plan) == 2
    assert "Generate posexplode(p2s" in plan[0]


def test_tasks_send_a_bounded_number_of_pairs(spark, monkeypatch):
    """950 pairs are sent by 10 tasks, so that none has to move them to disk."""
    monkeypatch.setattr(C, "PAIRS_SENT_PER_TASK", 100)
    rows = [(u, i, 1.0 + (u * i) % 5, 1) for u in range(5) for i in range(20)]
    weighted = C.with_item_weights(spark.createDataFrame(rows, "userId long, movieId long, rating double, timestamp long"))
    plan = C.similar_items(weighted)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"hashpartitioning\(u#\d+L?, 10\)", plan)) == 1


def test_best_pairs_from_blocks_of_items(spark, monkeypatch):
    """Users send ratings by blocks of items, not pairs; the neighbours are those found among all pairs, ties included."""
    monkeypatch.setattr(C, "BLOCK_PAIRS_PER_TASK", 5000)
    rows = [(u, i * i, float((u * i) % 6), 1) for u in range(40) for i in range(60) if (u * 7 + i * 3) % 5 and (i != 7 or u == 3)]
    rows += [(u, 10 ** 12, float("nan"), 1) for u in (1, 2)]
    weighted = C.with_item_weights(spark.createDataFrame(rows, "userId long, movieId long, rating double, timestamp long"))
    for digits in (12, 1):
        sims = C.similar_items(weighted, 5, digits=digits)
        assert "FlatMapGroupsInArrow" in sims._jdf.queryExecution().executedPlan().toString()
        every = C.pair_dot_products(weighted).select("p1", "p2", F.round("dot", digits).alias("sim"))
        best = every.withColumn("rk", F.rank().over(Window.partitionBy("p1").orderBy(F.desc("sim")))).where("rk <= 5").drop("rk")
        got, want = (sorted((r.p1, r.p2, str(r.sim)) for r in t.collect()) for t in (sims, best))
        assert got == want and len(got) > 250


def test_scores_are_shuffled_packed_and_only_once(spark, monkeypatch):
    """Neighbours travel to the user as arrays; rated items are left out there, without a join."""
    monkeypatch.setattr(C, "PAIRS_PER_TASK", 100)
    rows = [(u, i, 1.0 + (u * i) % 5, 1) for u in range(5) for i in range(20) if (u + i) % 3]
    ratings = spark.createDataFrame(rows, "userId long, movieId long, rating double, timestamp long")
    sims = spark.createDataFrame([(i, i + 1, 0.5) for i in range(19)], "p1 long, p2 long, sim double")
    plan = C.recommend_items(ratings, sims)._jdf.queryExecution().executedPlan().toString()
    assert "LeftAnti" not in plan and plan.count("Exchange hashpartitioning(user") == 1


def test_scores_of_odd_ratings(spark, monkeypatch):
    """Repeated, missing and zero ratings and a missing user count as in a plain join, for all items and for the best."""
    monkeypatch.setattr(C, "PAIRS_PER_TASK", 300)
    rows = [(u or None, i, None if i == 5 else float((u + i) % 6)) for u in range(12) for i in range(30) if (u * 5 + i) % 4]
    ratings = spark.createDataFrame(rows + rows[:40] + [(77, 999, 5.0), (78, None, 4.0)], "userId long, movieId long, rating double")
    sims = spark.createDataFrame([(i, j, 1 / (1 + (i + j) % 3) - 0.4) for i in range(30) for j in range(i + 1, 30, 4)], "p1 long, p2 long, sim double")
    rated = ratings.select(F.col("userId").alias("user"), F.col("movieId").alias("nbr"), "rating")
    sums = (rated.join(C.mirrored(sims), "nbr").groupBy("user", "item")
            .agg(F.sum("sim").alias("den"), F.coalesce(F.sum(F.col("sim") * F.col("rating")), F.lit(0.0)).alias("num")))
    known = {(r.user, r.nbr) for r in rated.collect()}
    want = {(r.user, r.item): (r.den, r.num) for r in sums.collect() if (r.user, r.item) not in known}
    got = {(r.user, r.item): (r.den, r.num) for r in C.neighbour_scores(ratings, sims).collect()}
    assert got.keys() == want.keys() and None in {u for u, _ in got}
    assert all(got[k] == pytest.approx(want[k]) for k in want)
    ranked = {}
    for (u, i), (den, num) in want.items():
        if den > 1e-12 and num > 1e-12:
            ranked.setdefault(u, []).append((-round(num / den, 9), i))
    best = {(u, i) for u, items in ranked.items() for _, i in sorted(items)[:3]}
    assert {(r.user, r.item) for r in C.recommend_items(ratings, sims, 3).collect()} == best


def test_neighbours_go_once_to_each_task(spark):
    """Two hundred users who rated the same items get their neighbours in one row per item, not one per rating."""
    ratings = spark.range(4000).selectExpr("id % 200 as userId", "id div 200 as movieId", "1.0D + id % 5 as rating")
    sims = spark.createDataFrame([(i, i + 20, 0.5) for i in range(20)], "p1 long, p2 long, sim double")
    scores = C.neighbour_scores(ratings, sims, top_n=10)
    assert scores.count() == 200 * 10
    assert "FlatMapGroupsInArrow" in scores._jdf.queryExecution().executedPlan().toString()


def test_long_histories_are_scored_in_parts(monkeypatch):
    table = pa.table({"nbr": [1, 2, 3], "users": [[7], [7, 8], [7]], "ratings": [[2.0], [3.0, 1.0], [4.0]],
                      "items": [[4, 5], [4, 3], [5, 2]], "sims": [[0.5, 1.0], [0.25, 1.0], [0.5, 1.0]]})
    whole = C._scores_of_users(table, None)
    monkeypatch.setattr(C, "RATINGS_AT_A_TIME", 1)
    assert C._scores_of_users(table, None) == whole
    assert whole.to_pylist() == [{"user": 7, "item": 4, "den": 0.75, "num": 1.75}, {"user": 7, "item": 5, "den": 1.5, "num": 4.0},
                                 {"user": 8, "item": 3, "den": 1.0, "num": 1.0}, {"user": 8, "item": 4, "den": 0.25, "num": 0.25}]


def test_tasks_send_a_bounded_number_of_neighbours(spark, monkeypatch):
    """100 ratings with room for 40 neighbours each are sent by 4 tasks; both sides of the join are dealt out once."""
    monkeypatch.setattr(C, "PAIRS_SENT_PER_TASK", 1000)
    rows = [(u, i, 1.0 + (u * i) % 5, 1) for u in range(5) for i in range(20)]
    ratings = spark.createDataFrame(rows, "userId long, movieId long, rating double, timestamp long")
    sims = spark.createDataFrame([(i, i + 1, 0.5) for i in range(19)], "p1 long, p2 long, sim double")
    plan = C.recommend_items(ratings, sims)._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"hashpartitioning\(nbr#\d+L?, (\d+)\)", plan) == ["4", "4"]
