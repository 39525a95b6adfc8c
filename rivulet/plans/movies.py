"""Movie-rating jobs over the ``ratings`` and ``movies`` tables.

Popularity reports, per-user views, a deterministic train/test split, the
item-based recommender with its hold-out error, and matrix factorization.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.hashing import hash_side
from rivulet.operators import recommend as C
from rivulet.operators.metrics import regression_metrics
from rivulet.operators.relational import cogroup, row_index
from rivulet.session import checkpoint_dir, store
from rivulet.sources.files import read_table

SPLIT_SEED = 42
TRAIN_FRACTION = 0.8


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


def movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies")


def movie_stats(r: DataFrame) -> DataFrame:
    """Per movie: number of rating rows and their mean."""
    return r.groupBy("movieId").agg(F.count(F.lit(1)).alias("movieCount"), F.avg("rating").alias("ratingMean"))


def _catalogued_stats(spark, data_dir):
    stats = movie_stats(ratings(spark, data_dir))
    return stats.join(movies(spark, data_dir).select("movieId", "title"), "movieId")


def _report(df: DataFrame) -> DataFrame:
    return df.select("movieId", "title", "movieCount", "ratingMean")


def most_rated_movies(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` movies with the most ratings (ties by smaller id), with mean and title."""
    s = _catalogued_stats(spark, data_dir)
    return _report(s.orderBy(F.desc("movieCount"), F.asc("movieId")).limit(k))


def best_rated_movies(spark: SparkSession, data_dir: str, k: int = 10, min_count: int = 100) -> DataFrame:
    """Highest mean rating among movies with more than ``min_count`` ratings."""
    s = _catalogued_stats(spark, data_dir).where(F.col("movieCount") > min_count)
    return _report(s.orderBy(F.desc("ratingMean"), F.desc("movieCount"), F.asc("movieId")).limit(k))


def worst_rated_movies(spark: SparkSession, data_dir: str, k: int = 10, min_count: int = 50) -> DataFrame:
    """Lowest mean rating among movies with more than ``min_count`` ratings."""
    s = _catalogued_stats(spark, data_dir).where(F.col("movieCount") > min_count)
    return _report(s.orderBy(F.asc("ratingMean"), F.desc("movieCount"), F.asc("movieId")).limit(k))


def user_history(spark: SparkSession, data_dir: str, user: int = 1) -> DataFrame:
    """One user's rated movies with titles, best rated first."""
    r = ratings(spark, data_dir).where(F.col("userId") == user)
    return (r.join(movies(spark, data_dir), "movieId")
            .select("userId", "movieId", "title", "genres", "rating", "timestamp")
            .orderBy(F.desc("rating"), F.asc("movieId"), F.asc("timestamp")))


def reduced_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (userId, movieId): the latest rating, ties by the larger rating."""
    return C.latest_rating_per_pair(ratings(spark, data_dir))


def weighted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reduced ratings prepared for the item-based recommender, stored once."""
    return C.with_item_weights(reduced_ratings(spark, data_dir))


def split_ratings(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED,
                  fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Deterministic train/test split by a seeded hash of ``seed:userId:movieId``."""
    r = reduced_ratings(spark, data_dir)
    return r.select("userId", "movieId", "rating", "timestamp",
                    hash_side(seed, fraction, "userId", "movieId").alias("side"))


def _sides(spark, data_dir, stored=False):
    """Train and test rows; ``stored`` writes the split once for jobs that read it several times."""
    s = split_ratings(spark, data_dir)
    if stored:
        s = store(s, "rating-split")
    train = s.where(F.col("side") == "train").drop("side")
    test = s.where(F.col("side") == "test").drop("side")
    return train, test


def item_similarity(spark: SparkSession, data_dir: str, top_n: int = 20) -> DataFrame:
    """Cosine item similarities, top ``top_n`` neighbours (ties kept) per lower item id."""
    return C.similar_items(weighted_ratings(spark, data_dir), top_n)


def recommend_items(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Each user's ``top_n`` best predicted unrated movies."""
    r = weighted_ratings(spark, data_dir)
    return C.recommend_items(r, C.similar_items(r), top_n)


def recommend_grouped(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """The recommendations as one ordered list per known user."""
    r = weighted_ratings(spark, data_dir)
    return C.recommend_grouped(r, C.recommend_items(r, C.similar_items(r), top_n))


def recommend_for_chosen_users(spark: SparkSession, data_dir: str, users: DataFrame | None = None, top_n: int = 10,
                               grouped: bool = False) -> DataFrame:
    """Recommendations for the users in column ``userId`` of a table, by default everyone who bought something.

    ``grouped`` gives one ordered list per chosen user instead of one row per movie.
    """
    if users is None:
        users = read_table(spark, data_dir, "user_items", ["userId"])
    r = weighted_ratings(spark, data_dir)
    recs = C.recommend_items(r, C.similar_items(r), top_n, users=users)
    return C.recommend_grouped(r, recs, users=users) if grouped else recs


def _item_predictions(train: DataFrame, test: DataFrame) -> DataFrame:
    """``(userId, movieId, item_based)`` for the test pairs that the item-based model predicts."""
    r = C.with_item_weights(train)
    p = C.predict_pairs(r, C.similar_items(r), test)
    return p.select(F.col("user").alias("userId"), F.col("item").alias("movieId"), F.col("prediction").alias("item_based"))


def recommender_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out RMSE and coverage of the item-based recommender."""
    train, test = _sides(spark, data_dir, stored=True)
    scored = test.join(_item_predictions(train, test), ["userId", "movieId"], "left")
    e = F.col("item_based") - F.col("rating")
    agg = scored.agg(F.count(F.lit(1)).alias("n_test"), F.count("item_based").alias("n_predicted"),
                     F.avg(e * e).alias("mse"))
    return agg.select("n_test", "n_predicted",
                      (F.col("n_predicted") / F.col("n_test")).alias("coverage"),
                      F.sqrt("mse").alias("rmse"))


def _train_mean(train: DataFrame) -> float:
    return train.agg(F.avg("rating")).first()[0]


def mean_rating_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of predicting the train mean rating for every test row."""
    train, test = _sides(spark, data_dir)
    m = _train_mean(train)
    met = regression_metrics(test, "rating", F.lit(m))
    return met.select(F.lit(m).cast("double").alias("train_mean"), "mse", "rmse", "mae", "r2")


def _als(rank=10, max_iter=10, reg=0.1, seed=123):
    from pyspark.ml.recommendation import ALS
    return ALS(rank=rank, maxIter=max_iter, regParam=reg, seed=seed, userCol="userNo", itemCol="movieNo",
               ratingCol="rating", coldStartStrategy="nan", nonnegative=False)


def _with_numbers(r: DataFrame) -> DataFrame:
    """Ratings with ``userNo`` and ``movieNo``, ids of 32 bits as ALS needs them.

    Ids that fit stay as they are. If one does not, all ids of its column are numbered in order.
    """
    for column, number in (("userId", "userNo"), ("movieId", "movieNo")):
        low, high = r.agg(F.min(column), F.max(column)).first()
        if low is None or (low >= -2 ** 31 and high < 2 ** 31):
            r = r.withColumn(number, F.col(column))
        else:
            r = r.join(row_index(r.select(column).distinct(), column).withColumnRenamed("_idx", number), column, "left")
    return r


def _als_predictions(train: DataFrame, test: DataFrame, mean: float) -> DataFrame:
    """The test rows with an ALS ``prediction``; unseen ids get the mean."""
    checkpoint_dir(train.sparkSession)
    both = store(_with_numbers(train.withColumn("known", F.lit(True)).unionByName(test.withColumn("known", F.lit(False)))), "numbered-ratings")
    scored = _als().fit(both.where("known")).transform(both.where("not known")).drop("known", "userNo", "movieNo")
    return scored.withColumn("prediction", F.coalesce(F.nanvl(F.col("prediction").cast("double"), F.lit(mean)), F.lit(mean)))


def als_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """ALS predictions for the test side; unseen ids fall back to the train mean."""
    train, test = _sides(spark, data_dir, stored=True)
    return _als_predictions(train, test, _train_mean(train)).select("userId", "movieId", "rating", "prediction")


def compare_recommenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out errors of the mean, the item-based model and ALS, to decide which one to use.

    ``rmse`` covers the rows that a model predicts, ``rmse_common`` only those
    that the item-based model predicts, so that all are judged on equal rows.
    """
    train, test = _sides(spark, data_dir, stored=True)
    mean = _train_mean(train)
    scored = (_als_predictions(train, test, mean)
              .join(_item_predictions(train, test), ["userId", "movieId"], "left"))
    common = F.col("item_based").isNotNull()
    models = {"mean": F.lit(mean), "item_based": F.col("item_based"), "als": F.col("prediction")}
    rows = []
    for name, prediction in models.items():
        error = F.pow(prediction - F.col("rating"), F.lit(2))
        rows.append(F.struct(F.lit(name).alias("model"), F.count(F.lit(1)).alias("n_test"),
                             F.count(prediction).alias("n_predicted"), F.sqrt(F.avg(error)).alias("rmse"),
                             F.sqrt(F.avg(F.when(common, error))).alias("rmse_common")))
    return scored.agg(F.array(*rows).alias("m")).select(F.inline("m"))


def als_recommend(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Top ``n`` movies per user from ALS fitted on all reduced ratings, with titles."""
    checkpoint_dir(spark)
    r = store(_with_numbers(reduced_ratings(spark, data_dir)), "numbered-ratings")
    model = _als().fit(r)
    recs = model.recommendForAllUsers(n)
    flat = recs.select("userNo", F.posexplode("recommendations").alias("pos", "rec"))
    out = flat.select("userNo", (F.col("pos") + 1).cast("int").alias("rank"), F.col("rec.movieNo").alias("movieNo"),
                      F.col("rec.rating").cast("double").alias("score"))
    out = (out.join(r.select("userNo", "userId").distinct(), "userNo")
           .join(r.select("movieNo", "movieId").distinct(), "movieNo"))
    return out.join(movies(spark, data_dir).select("movieId", "title"), "movieId", "left").select(
        "userId", "rank", "movieId", "score", "title")


def genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue movies per genre (a genre listed twice for a movie counts once)."""
    m = movies(spark, data_dir)
    g = m.select(F.explode(F.array_distinct(F.split("genres", r"\|", -1))).alias("genre"))
    return g.groupBy("genre").agg(F.count(F.lit(1)).alias("movies"))


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return (ratings(spark, data_dir).groupBy("userId")
            .agg(F.count(F.lit(1)).alias("n"), F.min("rating").alias("min_rating"),
                 F.max("rating").alias("max_rating"), F.avg("rating").alias("mean_rating")))


def rating_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings(spark, data_dir).groupBy("rating").agg(F.count(F.lit(1)).alias("count"))


def user_rating_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's movie ids in time order (then movie, then rating), duplicates kept."""
    r = ratings(spark, data_dir)
    lst = F.sort_array(F.collect_list(F.struct("timestamp", "movieId", "rating")))
    return r.groupBy("userId").agg(lst.alias("l")).select("userId", F.col("l.movieId").alias("movies"))


def top_rated_per_user(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Each user's ``k`` best-rated movies with ties sharing a rank."""
    r = reduced_ratings(spark, data_dir)
    w = Window.partitionBy("userId").orderBy(F.desc("rating"))
    return (r.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k)
            .select("userId", "movieId", "rating", F.col("rank").cast("int").alias("rank")))


def ratings_missing_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings(spark, data_dir).join(movies(spark, data_dir).select("movieId"), "movieId", "left_anti").select(
        "userId", "movieId", "rating", "timestamp")


def movie_rating_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every movie id from either table with its rating count and catalogue flag."""
    counts = ratings(spark, data_dir).groupBy("movieId").agg(F.count(F.lit(1)).alias("n"))
    m = movies(spark, data_dir).select("movieId", "title", F.lit(True).alias("in_catalog"))
    full = m.join(counts, "movieId", "full")
    return full.select("movieId", "title", F.coalesce("n", F.lit(0)).alias("n_ratings"),
                       F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"))


# ---------------------------------------------------------------------------
# DuckDB SQL over views ``ratings`` and ``movies``.

_STATS_SQL = """
WITH c AS (SELECT movieId, count(*) AS movieCount, avg(rating) AS ratingMean FROM ratings GROUP BY movieId)
SELECT c.movieId, m.title, c.movieCount, c.ratingMean FROM c JOIN movies m ON m.movieId = c.movieId
"""

MOST_RATED_MOVIES_SQL = f"SELECT * FROM ({_STATS_SQL}) ORDER BY movieCount DESC, movieId LIMIT 10"
BEST_RATED_MOVIES_SQL = (f"SELECT * FROM ({_STATS_SQL}) WHERE movieCount > 100 "
                         "ORDER BY ratingMean DESC, movieCount DESC, movieId LIMIT 10")
WORST_RATED_MOVIES_SQL = (f"SELECT * FROM ({_STATS_SQL}) WHERE movieCount > 50 "
                          "ORDER BY ratingMean, movieCount DESC, movieId LIMIT 10")

USER_HISTORY_SQL = """
SELECT r.userId, r.movieId, m.title, m.genres, r.rating, r.timestamp
FROM ratings r JOIN movies m ON m.movieId = r.movieId WHERE r.userId = 1
ORDER BY r.rating DESC, r.movieId, r.timestamp
"""

# Latest rating per (user, movie), ties by the larger rating.
REDUCED_RATINGS_SQL = """
SELECT userId, movieId, rating, timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY userId, movieId ORDER BY timestamp DESC, rating DESC) AS rn
  FROM ratings) WHERE rn = 1
"""

SPLIT_RATINGS_SQL = f"""
SELECT userId, movieId, rating, timestamp,
       CASE WHEN CAST(('0x' || substr(md5('42:' || userId || ':' || movieId), 1, 8)) AS UBIGINT)
                 < 0.8 * 4294967296 THEN 'train' ELSE 'test' END AS side
FROM ({REDUCED_RATINGS_SQL})
"""


def _similarity_sql(source: str) -> str:
    return f"""
WITH r AS ({source}),
n AS (SELECT movieId, sqrt(sum(rating * rating)) AS norm FROM r GROUP BY movieId),
d AS (SELECT a.movieId AS p1, b.movieId AS p2, sum(a.rating * b.rating) AS dot
      FROM r a JOIN r b ON a.userId = b.userId AND a.movieId < b.movieId GROUP BY 1, 2),
s AS (SELECT p1, p2, round(dot / (n1.norm * n2.norm), 12) AS sim
      FROM d JOIN n n1 ON n1.movieId = d.p1 JOIN n n2 ON n2.movieId = d.p2)
SELECT p1, p2, sim FROM (SELECT *, rank() OVER (PARTITION BY p1 ORDER BY sim DESC) AS rk FROM s) WHERE rk <= 20
"""


ITEM_SIMILARITY_SQL = _similarity_sql(REDUCED_RATINGS_SQL)

_PREDICTIONS_SQL = f"""
WITH r AS ({REDUCED_RATINGS_SQL}),
k AS ({ITEM_SIMILARITY_SQL}),
m AS (SELECT p1 AS item, p2 AS nbr, sim FROM k UNION ALL SELECT p2, p1, sim FROM k),
s AS (SELECT r.userId AS "user", m.item, sum(m.sim) AS den, sum(m.sim * r.rating) AS num
      FROM r JOIN m ON m.nbr = r.movieId GROUP BY 1, 2),
p AS (SELECT s."user", s.item, num / den AS rating_pred FROM s
      WHERE den > 0 AND NOT EXISTS (SELECT 1 FROM r WHERE r.userId = s."user" AND r.movieId = s.item))
SELECT "user", item, rating_pred FROM p WHERE rating_pred > 0
"""

RECOMMEND_ITEMS_SQL = f"""
SELECT "user", item, rating_pred FROM (
  SELECT *, row_number() OVER (PARTITION BY "user" ORDER BY round(rating_pred, 9) DESC, item) AS rn
  FROM ({_PREDICTIONS_SQL})) WHERE rn <= 10
"""

RECOMMEND_GROUPED_SQL = f"""
WITH rec AS ({RECOMMEND_ITEMS_SQL}),
u AS (SELECT DISTINCT userId AS "user" FROM ratings),
l AS (SELECT "user", list({{'item': item, 'rating_pred': rating_pred}} ORDER BY round(rating_pred, 9) DESC, item) AS recommendations
      FROM rec GROUP BY "user")
SELECT u."user", coalesce(l.recommendations, []) AS recommendations FROM u LEFT JOIN l ON l."user" = u."user"
"""

_SIDES_SQL = f"WITH sp AS ({SPLIT_RATINGS_SQL})"

RECOMMENDER_RMSE_SQL = f"""
{_SIDES_SQL},
train AS (SELECT userId, movieId, rating, timestamp FROM sp WHERE side = 'train'),
test AS (SELECT userId, movieId, rating FROM sp WHERE side = 'test'),
k AS ({_similarity_sql("SELECT * FROM train")}),
m AS (SELECT p1 AS item, p2 AS nbr, sim FROM k UNION ALL SELECT p2, p1, sim FROM k),
c AS (SELECT t.userId, t.movieId, sum(m.sim) AS den, sum(m.sim * tr.rating) AS num
      FROM test t JOIN m ON m.item = t.movieId JOIN train tr ON tr.userId = t.userId AND tr.movieId = m.nbr
      GROUP BY 1, 2),
p AS (SELECT t.rating, CASE WHEN c.den > 0 AND c.num / c.den > 0 THEN c.num / c.den END AS prediction
      FROM test t LEFT JOIN c ON c.userId = t.userId AND c.movieId = t.movieId)
SELECT count(*) AS n_test, count(prediction) AS n_predicted, count(prediction) / count(*) AS coverage,
       sqrt(avg((prediction - rating) * (prediction - rating))) AS rmse
FROM p
"""

MEAN_RATING_BASELINE_SQL = f"""
{_SIDES_SQL},
m AS (SELECT avg(rating) AS m FROM sp WHERE side = 'train'),
t AS (SELECT rating AS y, m FROM sp, m WHERE side = 'test'),
a AS (SELECT any_value(m) AS m, avg((y - m) * (y - m)) AS mse, avg(abs(y - m)) AS mae,
             sum((y - m) * (y - m)) AS sse, sum(y * y) - sum(y) * sum(y) / count(*) AS sst FROM t)
SELECT m AS train_mean, mse, sqrt(mse) AS rmse, mae, CASE WHEN sst > 0 THEN 1 - sse / sst END AS r2 FROM a
"""

GENRE_COUNTS_SQL = """
SELECT genre, count(*) AS movies FROM (
  SELECT DISTINCT movieId, unnest(string_split(genres, '|')) AS genre FROM movies)
GROUP BY genre
"""

USER_RATING_STATS_SQL = """
SELECT userId, count(*) AS n, min(rating) AS min_rating, max(rating) AS max_rating, avg(rating) AS mean_rating
FROM ratings GROUP BY userId
"""

RATING_VALUE_COUNTS_SQL = "SELECT rating, count(*) AS count FROM ratings GROUP BY rating"

USER_RATING_LISTS_SQL = """
SELECT userId, list(movieId ORDER BY timestamp, movieId, rating) AS movies FROM ratings GROUP BY userId
"""

TOP_RATED_PER_USER_SQL = f"""
SELECT userId, movieId, rating, CAST(rk AS INTEGER) AS rank FROM (
  SELECT *, rank() OVER (PARTITION BY userId ORDER BY rating DESC) AS rk FROM ({REDUCED_RATINGS_SQL}))
WHERE rk <= 3
"""

RATINGS_MISSING_MOVIES_SQL = """
SELECT userId, movieId, rating, timestamp FROM ratings r
WHERE NOT EXISTS (SELECT 1 FROM movies m WHERE m.movieId = r.movieId)
"""

MOVIE_RATING_COVERAGE_SQL = """
WITH c AS (SELECT movieId, count(*) AS n FROM ratings GROUP BY movieId)
SELECT coalesce(m.movieId, c.movieId) AS movieId, m.title, coalesce(c.n, 0) AS n_ratings,
       m.movieId IS NOT NULL AS in_catalog
FROM movies m FULL OUTER JOIN c ON c.movieId = m.movieId
"""


def cogroup_ratings_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each user, the movies they rated and the items they bought, both sorted, repeats kept."""
    both = cogroup(ratings(spark, data_dir), read_table(spark, data_dir, "user_items"), "userId", "movieId", "item")
    return both.select("userId", F.array_sort("left_values").alias("movie_ids"), F.array_sort("right_values").alias("items"))


COGROUP_RATINGS_PURCHASES_SQL = """
WITH r AS (SELECT userId, list(movieId ORDER BY movieId) AS movie_ids FROM ratings GROUP BY userId),
     b AS (SELECT userId, list(item ORDER BY item) AS items FROM user_items GROUP BY userId)
SELECT coalesce(r.userId, b.userId) AS userId, coalesce(movie_ids, []) AS movie_ids, coalesce(items, []) AS items
FROM r FULL JOIN b ON r.userId = b.userId
"""
