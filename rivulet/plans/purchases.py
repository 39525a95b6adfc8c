"""Retail purchase jobs over the ``purchases`` table: profiling, feature
encoding, a deterministic split, and regression models of the amount."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.hashing import TWO_POW_32, hash_below, seeded_hash
from rivulet.models import features as FX
from rivulet.models.elastic_net import cross_validate
from rivulet.models.scoring import linear_prediction
from rivulet.operators.metrics import regression_metrics
from rivulet.session import checkpoint_dir, scratch_path, store
from rivulet.sources.files import read_table

NUMERIC = ["Occupation", "Marital_Status", "Product_Category_1", "Product_Category_2", "Product_Category_3", "Purchase"]
SHARE_ATTRIBUTES = ["Gender", "Age", "City_Category", "Stay_In_Current_City_Years", "Marital_Status"]
INDEX_ATTRIBUTES = ["Gender", "Age", "City_Category", "Stay_In_Current_City_Years", "Product_ID"]
FEATURES = ["gender_code", "age_code", "Occupation", "city_code", "stay_code", "Marital_Status",
            "Product_Category_1", "cat2", "cat3"]

# Category codes of the purchase attributes.
GENDER_CODES = {"F": 1, "M": 0}
AGE_CODES = {"0-17": 0, "18-25": 1, "26-35": 2, "36-45": 3, "46-50": 4, "51-55": 5, "55+": 6}
CITY_CODES = {"A": 0, "B": 1, "C": 2}
STAY_CODES = {"0": 0, "1": 1, "2": 2, "3": 3, "4+": 5}

SPLIT_SEED = 12
TRAIN_FRACTION = 0.8

# Tree training settings that change speed, not the model: node ids are cached
# between levels, and more nodes are split per pass over the data.
TREE_SPEED = {"cacheNodeIds": True, "maxMemoryInMB": 1024, "checkpointInterval": 10}
# Most tree nodes that the driver holds at a time in a grid search, unless a single tree has more.
NODES_HELD = 800_000


def purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "purchases")


def purchase_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of all rows for each value of each customer attribute."""
    p = purchases(spark, data_dir)
    counts = FX.value_counts(p, SHARE_ATTRIBUTES)
    total = F.sum("count").over(Window.partitionBy("attribute"))
    return counts.select("attribute", "value", "count", (F.col("count") / total).alias("share"))


def purchase_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct non-null values of every column, in one pass over the table."""
    p = purchases(spark, data_dir)
    distinct = FX.attribute_values(p, p.columns).distinct()
    counts = distinct.groupBy(F.col("attribute").alias("column_name")).agg(F.count(F.lit(1)).alias("distinct_count"))
    names = p.sparkSession.createDataFrame([(c,) for c in p.columns], "column_name string")
    return names.join(counts, "column_name", "left").select(
        "column_name", F.coalesce("distinct_count", F.lit(0)).alias("distinct_count"))


def purchase_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, minimum and maximum of the numeric columns."""
    p = purchases(spark, data_dir)
    aggs = []
    for c in NUMERIC:
        x = F.col(c).cast("double")
        aggs.append(F.struct(F.lit(c).alias("column_name"), F.count(x).alias("count"), F.avg(x).alias("mean"),
                             F.stddev_samp(x).alias("stddev"), F.min(x).alias("min"), F.max(x).alias("max")))
    return p.agg(F.array(*aggs).alias("a")).select(F.explode("a").alias("s")).select("s.*")


def purchase_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric columns, over rows where both are set."""
    from rivulet.operators.relational import correlation_matrix
    return correlation_matrix(purchases(spark, data_dir), NUMERIC)


def encoded(p: DataFrame) -> DataFrame:
    """Numeric codes for the categorical attributes and filled product categories."""
    e = p.select(
        "User_ID", "Product_ID",
        FX.lookup_encode("Gender", GENDER_CODES).cast("int").alias("gender_code"),
        FX.lookup_encode("Age", AGE_CODES).cast("int").alias("age_code"),
        "Occupation",
        FX.lookup_encode("City_Category", CITY_CODES).cast("int").alias("city_code"),
        FX.lookup_encode("Stay_In_Current_City_Years", STAY_CODES).cast("int").alias("stay_code"),
        "Marital_Status", "Product_Category_1",
        F.coalesce("Product_Category_2", F.lit(0)).cast("int").alias("cat2"),
        F.coalesce("Product_Category_3", F.lit(0)).cast("int").alias("cat3"),
        "Purchase")
    return e.withColumn("features", F.array(*[F.col(c).cast("double") for c in FEATURES]))


def encode_purchase_features(spark: SparkSession, data_dir: str) -> DataFrame:
    e = encoded(purchases(spark, data_dir))
    return e.select("User_ID", "Product_ID", "gender_code", "age_code", "city_code", "stay_code", "cat2", "cat3",
                    "features", "Purchase")


def index_purchase_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-ranked index per categorical attribute (most frequent value gets 0)."""
    return FX.frequency_index(purchases(spark, data_dir), INDEX_ATTRIBUTES).select(
        "attribute", "value", "count", "index")


def purchase_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator vectors for city and age band from their frequency indexes."""
    p = purchases(spark, data_dir).select("City_Category", "Age")
    # Read back from files, the index has a known size: Spark broadcasts it unless it is large.
    idx = store(FX.frequency_index(p, ["City_Category", "Age"]), "category-index")
    out = FX.one_hot_from_index(p, "City_Category", idx.where(F.col("attribute") == "City_Category"), "city_vec")
    out = FX.one_hot_from_index(out, "Age", idx.where(F.col("attribute") == "Age"), "age_vec")
    return out.select("City_Category", "Age", "city_vec", "age_vec")


def standardize_purchase_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded features scaled to zero mean and unit sample deviation per position."""
    e = encoded(purchases(spark, data_dir))
    s = FX.standardize_array(e, "features", len(FEATURES), "scaled")
    return s.select("User_ID", "Product_ID", "Purchase", "scaled")


def _is_train() -> F.Column:
    return hash_below(SPLIT_SEED, TRAIN_FRACTION, "User_ID", "Product_ID")


def _sides(df: DataFrame):
    flagged = df.withColumn("_train", _is_train())
    return (flagged.where(F.col("_train")).drop("_train"), flagged.where(~F.col("_train")).drop("_train"))


def purchase_mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of predicting the train mean amount for every test row."""
    train, test = _sides(purchases(spark, data_dir))
    m = train.agg(F.avg("Purchase")).first()[0]
    met = regression_metrics(test, "Purchase", F.lit(m))
    return met.select(F.lit(m).cast("double").alias("train_mean"), "mse", "rmse", "mae", "r2")


def _ml_frame(df: DataFrame, col: str = "features") -> DataFrame:
    from pyspark.ml.functions import array_to_vector
    return df.withColumn("fv", array_to_vector(col)).withColumn("label", F.col("Purchase").cast("double"))


def purchase_linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinary least squares of the amount on the encoded features, with an intercept."""
    from pyspark.ml.regression import LinearRegression
    d = _ml_frame(encoded(purchases(spark, data_dir)))
    model = LinearRegression(featuresCol="fv", labelCol="label", regParam=0.0, solver="normal",
                             standardization=False).fit(d)
    rows = [("intercept", float(model.intercept))] + [(n, float(c)) for n, c in zip(FEATURES, model.coefficients)]
    return spark.createDataFrame(rows, "term string, coefficient double")


def _train_test(spark, data_dir, col="features"):
    e = encoded(purchases(spark, data_dir))
    train, test = _sides(e)
    return _ml_frame(train, col), _ml_frame(test, col)


def _predictions(model, test: DataFrame) -> DataFrame:
    return model.transform(test).select("User_ID", "Product_ID", "Purchase", F.col("prediction").cast("double"))


def _cross_validated(estimator, grid, evaluator, folds: int, seed: int = 7, parallelism: int = 4):
    from pyspark.ml.tuning import CrossValidator
    return CrossValidator(estimator=estimator, estimatorParamMaps=grid, evaluator=evaluator, numFolds=folds,
                          seed=seed, parallelism=parallelism)


def purchase_tree_regression(spark: SparkSession, data_dir: str, max_depth: int = 2) -> DataFrame:
    """A shallow variance-split regression tree; predictions for the test rows."""
    from pyspark.ml.regression import DecisionTreeRegressor
    train, test = _train_test(spark, data_dir)
    checkpoint_dir(spark)
    model = DecisionTreeRegressor(featuresCol="fv", labelCol="label", maxDepth=max_depth, impurity="variance",
                                  **TREE_SPEED).fit(train)
    return _predictions(model, test)


def _rmse_evaluator():
    from pyspark.ml.evaluation import RegressionEvaluator
    return RegressionEvaluator(labelCol="label", predictionCol="prediction", metricName="rmse")


def purchase_forest(spark: SparkSession, data_dir: str, trees: int = 10, max_depth: int = 10, seed: int = 12) -> DataFrame:
    """Random forest chosen by 4-fold cross-validation; importances and test error per feature."""
    checkpoint_dir(spark)
    from pyspark.ml.regression import RandomForestRegressor
    from pyspark.ml.tuning import ParamGridBuilder
    train, test = _train_test(spark, data_dir)
    rf = RandomForestRegressor(featuresCol="fv", labelCol="label", numTrees=trees, maxDepth=max_depth, seed=seed,
                               **TREE_SPEED)
    grid = ParamGridBuilder().addGrid(rf.numTrees, [trees]).build()
    best = _cross_validated(rf, grid, _rmse_evaluator(), 4).fit(train).bestModel
    met = regression_metrics(best.transform(test), "label", "prediction").first()
    imp = best.featureImportances.toArray()
    rows = [(n, float(v), float(met.rmse), float(met.r2) if met.r2 is not None else None) for n, v in zip(FEATURES, imp)]
    return spark.createDataFrame(rows, "feature string, importance double, test_rmse double, test_r2 double")


def purchase_boosted_trees(spark: SparkSession, data_dir: str, max_iter: int = 15, max_depth: int = 5,
                           step: float = 0.1) -> DataFrame:
    """Gradient-boosted trees chosen by 4-fold cross-validation; test-row predictions."""
    checkpoint_dir(spark)
    from pyspark.ml.regression import GBTRegressor
    from pyspark.ml.tuning import ParamGridBuilder
    train, test = _train_test(spark, data_dir)
    gbt = GBTRegressor(featuresCol="fv", labelCol="label", maxIter=max_iter, maxDepth=max_depth, stepSize=step,
                       seed=12, **TREE_SPEED)
    grid = ParamGridBuilder().addGrid(gbt.maxIter, [max_iter]).build()
    best = _cross_validated(gbt, grid, _rmse_evaluator(), 4).fit(train).bestModel
    return _predictions(best, test)


def fit_elastic_net_cv(spark: SparkSession, data_dir: str, regs=(0.1, 0.01), ratios=(0.0, 0.5, 1.0), folds: int = 5):
    """Cross-validate the elastic-net grid on MAE; returns (grid rows, best model, test rows).

    Folds are cut by a hash of the row's keys, so they do not depend on partitioning.
    """
    scaled = FX.standardize_array(encoded(purchases(spark, data_dir)), "features", len(FEATURES), "scaled")
    fold = F.floor(seeded_hash(SPLIT_SEED + 1, "User_ID", "Product_ID") * folds / F.lit(float(TWO_POW_32)))
    train, test = _sides(scaled.withColumn("fold", fold))
    columns = train.select(*[F.col("scaled")[i].alias(name) for i, name in enumerate(FEATURES)], "Purchase", "fold")
    grid = [(float(reg), float(ratio)) for reg in regs for ratio in ratios]
    errors, models = cross_validate(columns, FEATURES, "Purchase", "fold", grid)
    best = min(range(len(grid)), key=errors.__getitem__)
    return [(*candidate, error, i == best) for i, (candidate, error) in enumerate(zip(grid, errors, strict=True))], models[best], test


def purchase_elastic_net_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cross-validated MAE per elastic-net candidate, the best flagged."""
    rows, _, _ = fit_elastic_net_cv(spark, data_dir)
    return spark.createDataFrame(rows, "reg double, l1_ratio double, mean_mae double, best boolean")


def elastic_net_report(spark: SparkSession, data_dir: str) -> dict:
    """The refitted best model's coefficients, intercept, objective history and test MAE."""
    _, model, test = fit_elastic_net_cv(spark, data_dir)
    mae = regression_metrics(test, "Purchase", linear_prediction(F.col("scaled"), model.coefficients, model.intercept)).first().mae
    return {"coefficients": model.coefficients.tolist(), "intercept": model.intercept,
            "objective_history": model.objective_history, "test_mae": float(mae)}


def _trees_at_once(rows: int, depth: int) -> int:
    """How many trees over so many rows fit into ``NODES_HELD``."""
    # Every leaf has a row of its own. Drawing with replacement leaves out a third of the rows.
    return max(1, NODES_HELD // min(2 ** (depth + 1), 1 + 4 * rows // 3))


def purchase_forest_grid_search(spark: SparkSession, data_dir: str, trees=(50, 100, 150, 200, 250),
                                depths=(5, 10, 15, 20), folds: int = 5) -> DataFrame:
    """Five-fold grid search of random forests scored by negated MAE, run in parallel on the cluster.

    A forest's prediction is the mean over its trees, so forests are grown a few
    trees at a time: what these predict for the fold left out is stored, and the trees are
    forgotten. Of the trees of one depth, the first n are the forest of n trees.
    """
    from pyspark.ml.regression import RandomForestRegressor
    train, _ = _train_test(spark, data_dir)
    train = store(train.select(F.monotonically_increasing_id().alias("row"), F.floor(F.rand(7) * folds).cast("int").alias("fold"),
                               "fv", "label"), "forest-folds").persist()
    predicted = scratch_path(spark, "forest-predictions")

    def grow(depth: int, fold: int, first: int, count: int) -> None:
        """Predictions of ``count`` trees of a forest, from tree ``first`` on, summed for every row of the fold."""
        forest = RandomForestRegressor(featuresCol="fv", labelCol="label", numTrees=count, maxDepth=depth, seed=12 + 7919 * first,
                                       featureSubsetStrategy="onethird", **TREE_SPEED)
        model = forest.fit(train.where(F.col("fold") != fold))
        (model.transform(train.where(F.col("fold") == fold))
         .select("row", "label", (F.col("prediction") * count).alias("total"))
         # Named in the path, the numbers are no part of the query, which Spark then compiles only once.
         .write.parquet(f"{predicted}/depth={depth}/fold={fold}/first={first}"))

    try:
        rows = train.count()
        for depth in depths:
            at_once = _trees_at_once(rows, depth)
            threads = min(8, at_once)
            parts = [(depth, fold, first, min(at_once // threads, end - first))
                     for begin, end in pairwise([0, *sorted(set(trees))]) for first in range(begin, end, at_once // threads)
                     for fold in range(folds)]
            with ThreadPoolExecutor(threads) as pool:
                list(pool.map(lambda part: grow(*part), parts))
    finally:
        train.unpersist()
    forests = [F.sum(F.when(F.col("first") < n, F.col("total"))) / n for n in trees]
    errors = (spark.read.parquet(predicted).groupBy("depth", "fold", "row", "label").agg(F.array(*forests).alias("p"))
              .groupBy("depth", "fold").agg(*[F.avg(F.abs(F.col("label") - F.col("p")[i])).alias(f"e{i}") for i in range(len(trees))])
              .groupBy("depth").agg(*[F.avg(f"e{i}").alias(f"e{i}") for i in range(len(trees))]).collect())
    error = {(n, e.depth): e[f"e{i}"] for e in errors for i, n in enumerate(trees)}
    best = min(((n, depth) for n in trees for depth in depths), key=error.__getitem__)
    return spark.createDataFrame([(n, depth, -error[n, depth], (n, depth) == best) for n in trees for depth in depths],
                                 "num_trees int, max_depth int, mean_score double, best boolean")


def polynomial_ridge_regression(spark: SparkSession, data_dir: str, degree: int = 10, reg: float = 0.001,
                                max_iter: int = 300) -> DataFrame:
    """Degree-10 polynomial of one feature (Product_Category_1) with light L2, terms standardized.

    Returns one row per coefficient (``x^1`` .. ``x^degree`` and the intercept)
    with the training RMSE and R² repeated on every row.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import PolynomialExpansion, StandardScaler, VectorAssembler
    from pyspark.ml.regression import LinearRegression
    p = purchases(spark, data_dir).select(F.col("Product_Category_1").cast("double").alias("x"),
                                          F.col("Purchase").cast("double").alias("label"))
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=["x"], outputCol="xv"),
        PolynomialExpansion(degree=degree, inputCol="xv", outputCol="poly"),
        StandardScaler(withMean=True, withStd=True, inputCol="poly", outputCol="fv"),
        LinearRegression(featuresCol="fv", labelCol="label", regParam=reg, elasticNetParam=0.0, maxIter=max_iter),
    ])
    model = pipe.fit(p)
    lr = model.stages[-1]
    met = regression_metrics(model.transform(p), "label", "prediction").first()
    rows = [(f"x^{i + 1}", float(c), float(met.rmse), met.r2) for i, c in enumerate(lr.coefficients)]
    rows.append(("intercept", float(lr.intercept), float(met.rmse), met.r2))
    return spark.createDataFrame(rows, "term string, coefficient double, train_rmse double, train_r2 double")


def score_with_fitted_model(spark: SparkSession, data_dir: str, coefficients=None, intercept: float = 0.0) -> DataFrame:
    """Apply a linear model fitted elsewhere to every row.

    ``coefficients`` has one number per encoded feature. Without them, the model
    is the least-squares fit of ``purchase_linear_regression``.
    """
    if coefficients is None:
        terms = {r.term: r.coefficient for r in purchase_linear_regression(spark, data_dir).collect()}
        coefficients, intercept = [terms[n] for n in FEATURES], terms["intercept"]
    e = encoded(purchases(spark, data_dir))
    return e.select("User_ID", "Product_ID", "Purchase",
                    linear_prediction(F.col("features"), coefficients, intercept).alias("prediction"))


# ---------------------------------------------------------------------------
# DuckDB SQL over the view ``purchases``.

def _union(parts):
    return "\nUNION ALL\n".join(parts)


PURCHASE_CATEGORY_SHARES_SQL = _union([
    f"""SELECT '{a}' AS attribute, CAST({a} AS VARCHAR) AS value, count(*) AS count,
       count(*) / sum(count(*)) OVER () AS share FROM purchases WHERE {a} IS NOT NULL GROUP BY {a}"""
    for a in SHARE_ATTRIBUTES])

_ALL_COLUMNS = ["User_ID", "Product_ID", "Gender", "Age", "Occupation", "City_Category", "Stay_In_Current_City_Years",
                "Marital_Status", "Product_Category_1", "Product_Category_2", "Product_Category_3", "Purchase"]

PURCHASE_DISTINCT_COUNTS_SQL = _union([
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS distinct_count FROM purchases" for c in _ALL_COLUMNS])

PURCHASE_DESCRIBE_SQL = _union([
    f"""SELECT '{c}' AS column_name, count({c}) AS count, avg({c}::DOUBLE) AS mean, stddev_samp({c}::DOUBLE) AS stddev,
       min({c})::DOUBLE AS min, max({c})::DOUBLE AS max FROM purchases""" for c in NUMERIC])

PURCHASE_CORRELATIONS_SQL = _union([
    f"""SELECT '{a}' AS x, '{b}' AS y,
       CASE WHEN count(*) >= 2 AND var_samp({a}::DOUBLE) > 0 AND var_samp({b}::DOUBLE) > 0
            THEN corr({a}::DOUBLE, {b}::DOUBLE) END AS corr
FROM purchases WHERE {a} IS NOT NULL AND {b} IS NOT NULL""" for a in NUMERIC for b in NUMERIC])


def _case(col, mapping):
    whens = " ".join(f"WHEN {col} = '{k}' THEN {v}" for k, v in mapping.items())
    return f"CAST(CASE {whens} END AS INTEGER)"


_ENCODED_SQL = f"""
SELECT User_ID, Product_ID, {_case('Gender', GENDER_CODES)} AS gender_code, {_case('Age', AGE_CODES)} AS age_code,
       {_case('City_Category', CITY_CODES)} AS city_code, {_case('Stay_In_Current_City_Years', STAY_CODES)} AS stay_code,
       CAST(coalesce(Product_Category_2, 0) AS INTEGER) AS cat2, CAST(coalesce(Product_Category_3, 0) AS INTEGER) AS cat3,
       Occupation, Marital_Status, Product_Category_1, Purchase
FROM purchases
"""

ENCODE_PURCHASE_FEATURES_SQL = f"""
SELECT User_ID, Product_ID, gender_code, age_code, city_code, stay_code, cat2, cat3,
       [gender_code::DOUBLE, age_code::DOUBLE, Occupation::DOUBLE, city_code::DOUBLE, stay_code::DOUBLE,
        Marital_Status::DOUBLE, Product_Category_1::DOUBLE, cat2::DOUBLE, cat3::DOUBLE] AS features, Purchase
FROM ({_ENCODED_SQL})
"""

INDEX_PURCHASE_CATEGORIES_SQL = f"""
SELECT attribute, value, count, CAST(row_number() OVER (PARTITION BY attribute ORDER BY count DESC, value) - 1 AS INTEGER) AS index
FROM ({_union([f"SELECT '{a}' AS attribute, CAST({a} AS VARCHAR) AS value, count(*) AS count FROM purchases WHERE {a} IS NOT NULL GROUP BY {a}" for a in INDEX_ATTRIBUTES])})
"""


def _one_hot_sql(col: str) -> str:
    return f"""(SELECT {col} AS v, list_transform(range(0, m - 1), lambda k: CASE WHEN k = i THEN 1.0 ELSE 0.0 END)::DOUBLE[] AS vec
   FROM (SELECT {col}, CAST(row_number() OVER (ORDER BY count(*) DESC, {col}) - 1 AS INTEGER) AS i, count(*) OVER () AS m
         FROM purchases GROUP BY {col}))"""


PURCHASE_ONE_HOT_SQL = f"""
SELECT p.City_Category, p.Age, c.vec AS city_vec, a.vec AS age_vec
FROM purchases p LEFT JOIN {_one_hot_sql('City_Category')} c ON c.v = p.City_Category
LEFT JOIN {_one_hot_sql('Age')} a ON a.v = p.Age
"""

STANDARDIZE_PURCHASE_FEATURES_SQL = f"""
WITH e AS ({ENCODE_PURCHASE_FEATURES_SQL}),
s AS (SELECT {", ".join(f"avg(features[{k + 1}]) AS m{k}, stddev_samp(features[{k + 1}]) AS s{k}" for k in range(9))} FROM e)
SELECT User_ID, Product_ID, Purchase,
       [{", ".join(f"CASE WHEN s{k} > 0 THEN (features[{k + 1}] - m{k}) / s{k} ELSE 0.0 END" for k in range(9))}] AS scaled
FROM e, s
"""

_SPLIT_SQL = """
SELECT *, CAST(('0x' || substr(md5('12:' || User_ID || ':' || Product_ID), 1, 8)) AS UBIGINT) < 0.8 * 4294967296 AS is_train
FROM purchases
"""

PURCHASE_MEAN_BASELINE_SQL = f"""
WITH sp AS ({_SPLIT_SQL}),
m AS (SELECT avg(Purchase) AS m FROM sp WHERE is_train),
t AS (SELECT Purchase::DOUBLE AS y, m FROM sp, m WHERE NOT is_train),
a AS (SELECT any_value(m) AS m, avg((y - m) * (y - m)) AS mse, avg(abs(y - m)) AS mae,
             sum((y - m) * (y - m)) AS sse, sum(y * y) - sum(y) * sum(y) / count(*) AS sst FROM t)
SELECT m AS train_mean, mse, sqrt(mse) AS rmse, mae, CASE WHEN sst > 0 THEN 1 - sse / sst END AS r2 FROM a
"""
