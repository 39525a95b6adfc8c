"""Relational building blocks: projections, filters, samples, joins,
aggregates, windows, sorts and set operations.

These are thin, declarative wrappers: Catalyst sees ordinary DataFrame
operations, so predicates reach the scan, unused columns are pruned and
aggregates combine map-side. Where the naive form would gather a whole key
into one task, the wrappers aggregate partially first or refuse unbounded
work instead.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.hashing import TWO_POW_32, seeded_hash
from rivulet.session import cut_lineage


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


# --- projections, filters and samples ---------------------------------------

def select_columns(df: DataFrame, keep=None, drop=None) -> DataFrame:
    """Keep the listed columns, or drop the listed ones."""
    out = df.select(*keep) if keep else df
    return out.drop(*drop) if drop else out


def rename_columns(df: DataFrame, names) -> DataFrame:
    """Rename by a mapping ``{old: new}`` or positionally with a list of new names."""
    if isinstance(names, dict):
        return df.withColumnsRenamed(names)
    return df.toDF(*names)


def derive_columns(df: DataFrame, exprs: dict) -> DataFrame:
    """Add or replace computed or constant columns; plain values become literals."""
    return df.withColumns({k: v if isinstance(v, Column) else F.lit(v) for k, v in exprs.items()})


def filter_rows(df: DataFrame, predicate) -> DataFrame:
    """Rows where the predicate (Column or SQL text) is true; null counts as false."""
    return df.where(F.expr(predicate) if isinstance(predicate, str) else predicate)


def filter_like(df: DataFrame, col: str, pattern: str, prefix: bool = False) -> DataFrame:
    """Case-insensitive substring (or prefix) match."""
    p = pattern.lower().replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_")
    return df.where(F.lower(_c(col)).like(f"{p}%" if prefix else f"%{p}%"))


def filter_in(df: DataFrame, col: str, values) -> DataFrame:
    """Rows whose value is in ``values`` (a list, or a DataFrame for long lists via a semi join)."""
    if isinstance(values, DataFrame):
        return df.join(values.select(F.col(values.columns[0]).alias(col)), col, "left_semi")
    return df.where(_c(col).isin(list(values)))


def replace_values(df: DataFrame, mapping: dict, subset=None) -> DataFrame:
    """Whole-value substitution."""
    return df.na.replace(mapping, subset=subset)


def drop_nulls(df: DataFrame, how: str = "any", subset=None) -> DataFrame:
    return df.na.drop(how=how, subset=subset)


def fill_nulls(df: DataFrame, values, subset=None) -> DataFrame:
    """Fill nulls (and NaN in floating columns) with one value or one per column."""
    return df.na.fill(values, subset=subset)


def explode_values(df: DataFrame, col: str, out: str | None = None, keep_empty: bool = False) -> DataFrame:
    """One row per element of an array column."""
    fn = F.explode_outer if keep_empty else F.explode
    return df.withColumn(out or col, fn(_c(col)))


def sample_fraction(df: DataFrame, fraction: float, replace: bool = False, seed: int = 42) -> DataFrame:
    """Bernoulli (or Poisson, with replacement) sample of about ``fraction`` of the rows."""
    return df.sample(withReplacement=replace, fraction=fraction, seed=seed)


def sample_n(df: DataFrame, n: int, seed: int, keys) -> DataFrame:
    """Exactly ``n`` rows (or all): the smallest seeded hashes of ``keys``, ties by the keys.

    A top-``n`` by a deterministic hash, so the sample does not depend on
    partitioning and Spark keeps only ``n`` candidates per task.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.orderBy(seeded_hash(seed, *keys), *keys).limit(n)


def split_dataset(df: DataFrame, weights, seed: int, keys):
    """Disjoint splits covering the input, by ranges of a seeded hash of ``keys``."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    total = float(sum(weights))
    h = seeded_hash(seed, *keys)
    bounds, acc = [], 0.0
    for w in weights:
        lo = acc
        acc += w / total
        bounds.append((lo, acc))
    parts = []
    for i, (lo, hi) in enumerate(bounds):
        cond = h >= F.lit(lo * TWO_POW_32)
        if i < len(bounds) - 1:
            cond = cond & (h < F.lit(hi * TWO_POW_32))
        parts.append(df.where(cond))
    return parts


def sql_query(spark, text: str, **views) -> DataFrame:
    """Run SQL over DataFrames registered as temporary views under the given names."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text)


# --- joins ---------------------------------------------------------------------

def join_inner(left: DataFrame, right: DataFrame, on) -> DataFrame:
    return left.join(right, on, "inner")


def join_left(left: DataFrame, right: DataFrame, on) -> DataFrame:
    return left.join(right, on, "left")


def join_right(left: DataFrame, right: DataFrame, on) -> DataFrame:
    return left.join(right, on, "right")


def join_full(left: DataFrame, right: DataFrame, on) -> DataFrame:
    return left.join(right, on, "full")


def join_semi(left: DataFrame, right: DataFrame, on) -> DataFrame:
    return left.join(right, on, "left_semi")


def join_anti(left: DataFrame, right: DataFrame, on) -> DataFrame:
    return left.join(right, on, "left_anti")


def join_on_keys(left: DataFrame, right: DataFrame, pairs, how: str = "inner") -> DataFrame:
    """Equi-join on several keys named differently on each side: ``[(left_col, right_col), ...]``."""
    cond = reduce(lambda a, b: a & b, [left[a] == right[b] for a, b in pairs])
    return left.join(right, cond, how)


def cogroup(left: DataFrame, right: DataFrame, key: str, left_value: str, right_value: str) -> DataFrame:
    """Each key of either side with both sides' value lists (``[]`` for a missing side).

    Null keys form one group and null values stay in the lists.
    """
    kinds = left.schema[left_value].dataType.simpleString(), right.schema[right_value].dataType.simpleString()
    both = left.select(key, F.struct(F.col(left_value).alias("v")).alias("l"), F.lit(None).cast(f"struct<v:{kinds[1]}>").alias("r")).union(
        right.select(key, F.lit(None).cast(f"struct<v:{kinds[0]}>"), F.struct(F.col(right_value).alias("v"))))
    return both.groupBy(key).agg(F.collect_list("l")["v"].alias("left_values"), F.collect_list("r")["v"].alias("right_values"))


def row_index(df: DataFrame, order) -> DataFrame:
    """Add a 0-based ``_idx`` in the given total order without a single-task window.

    Rows are range-partitioned and sorted; each partition numbers its rows
    locally and adds the row count of all earlier partitions (a table with
    one row per partition). The partitioned rows are stored once, because a
    second range partitioning of the same table may draw other borders.
    """
    order = [order] if isinstance(order, (str, Column)) else list(order)
    ranged = cut_lineage(df.repartitionByRange(*order).withColumn("_p", F.spark_partition_id()))
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_p").orderBy(*order)) - 1)
    counts = ranged.groupBy("_p").count()
    offsets = counts.withColumn("_off", F.coalesce(F.sum("count").over(
        Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).select("_p", "_off")
    return local.join(F.broadcast(offsets), "_p").withColumn("_idx", F.col("_local") + F.col("_off")).drop(
        "_p", "_local", "_off")


def zip_rows(left: DataFrame, right: DataFrame, order_left, order_right) -> DataFrame:
    """Pair the i-th row of each side under explicit orders (inner on position)."""
    return row_index(left, order_left).join(row_index(right, order_right), "_idx").drop("_idx")


# --- aggregations ------------------------------------------------------------

def global_aggregates(df: DataFrame, col: str) -> DataFrame:
    """Count, sum, mean, min and max of one column over the whole table."""
    return df.agg(F.count(col).alias("count"), F.sum(col).alias("sum"), F.avg(col).alias("mean"),
                  F.min(col).alias("min"), F.max(col).alias("max"))


def group_stats(df: DataFrame, keys, col: str) -> DataFrame:
    """Min, max, mean and count of ``col`` per key."""
    return df.groupBy(keys).agg(F.min(col).alias("min"), F.max(col).alias("max"), F.avg(col).alias("mean"),
                                F.count(col).alias("count"))


def sum_count_by_key(df: DataFrame, key, value: str) -> DataFrame:
    """Mergeable ``(sum, count)`` partials per key, and their mean."""
    return df.groupBy(key).agg(F.sum(value).alias("sum"), F.count(value).alias("count")).withColumn(
        "mean", F.col("sum") / F.col("count"))


def value_counts(df: DataFrame, cols) -> DataFrame:
    return df.groupBy(cols).agg(F.count(F.lit(1)).alias("count"))


def distinct_rows(df: DataFrame, cols=None) -> DataFrame:
    return (df.select(*cols) if cols else df).distinct()


def distinct_counts(df: DataFrame, cols=None) -> DataFrame:
    """Exact non-null distinct count of every column, as ``(column_name, distinct_count)``."""
    from rivulet.models.features import attribute_values
    cols = list(cols or df.columns)
    d = attribute_values(df, cols).distinct()
    return d.groupBy(F.col("attribute").alias("column_name")).agg(F.count(F.lit(1)).alias("distinct_count"))


def collect_by_key(df: DataFrame, key, value: str, order=None) -> DataFrame:
    """One list of values per key, duplicates kept, ordered by ``order`` (then value)."""
    parts = [F.col(o) for o in ([order] if isinstance(order, str) else (order or []))] + [F.col(value)]
    s = F.struct(*[p.alias(f"_k{i}") for i, p in enumerate(parts)])
    return df.groupBy(key).agg(F.sort_array(F.collect_list(s)).alias("_l")).select(
        key, F.col("_l").getField(f"_k{len(parts) - 1}").alias("values"))


def concat_by_key(df: DataFrame, key, value: str, sep: str = "", prefix: str = "", order=None) -> DataFrame:
    """String fold per key: ``prefix`` once per key, then the values in order, joined by ``sep``."""
    lists = collect_by_key(df, key, value, order)
    return lists.select(key, F.concat(F.lit(prefix), F.array_join(F.col("values").cast("array<string>"), sep))
                        .alias("value"))


def category_shares(df: DataFrame, cols) -> DataFrame:
    """``(attribute, value, count, share)`` of every value of every column."""
    from rivulet.models.features import value_counts as long_counts
    c = long_counts(df, cols)
    return c.withColumn("share", F.col("count") / F.sum("count").over(Window.partitionBy("attribute")))


def describe_columns(df: DataFrame, cols) -> DataFrame:
    """One typed row per column: count, mean, sample deviation, min, max (doubles)."""
    structs = [F.struct(F.lit(c).alias("column_name"), F.count(c).alias("count"), F.avg(c).alias("mean"),
                        F.stddev_samp(c).alias("stddev"), F.min(F.col(c).cast("double")).alias("min"),
                        F.max(F.col(c).cast("double")).alias("max")) for c in cols]
    return df.agg(F.array(*structs).alias("a")).select(F.explode("a").alias("s")).select("s.*")


def exact_quantile(df: DataFrame, col: str, p: float = 0.5) -> DataFrame:
    """The smallest value with at least a share ``p`` of rows at or below it (never interpolated)."""
    return df.agg(F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY `{col}`)").alias("quantile"))


def correlation_matrix(df: DataFrame, cols) -> DataFrame:
    """Pearson correlation of every ordered column pair over rows where both are finite numbers.

    One pass for the means and one for the co-moments of all pairs, which each
    task sums up as a matrix before the shuffle. Null when a pair has fewer than
    two rows or a zero variance.
    """
    from rivulet.operators.moments import co_moments, column_means
    cols = list(cols)
    spread_x, spread_y = (F.col(f"s{v}{v}") - F.col(f"s{v}") ** 2 / F.col("n") for v in "xy")
    both = F.col("sxy") - F.col("sx") * F.col("sy") / F.col("n")
    # What is left of a constant column is rounding.
    ok = (F.col("n") >= 2) & (spread_x > 1e-12 * F.col("sxx")) & (spread_y > 1e-12 * F.col("syy"))
    found = co_moments(df, cols, column_means(df, cols)).select(
        "x", "y", F.when(ok, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), both / F.sqrt(spread_x) / F.sqrt(spread_y)))).alias("corr"))
    names = df.sparkSession.createDataFrame([(i, j, a, b) for i, a in enumerate(cols) for j, b in enumerate(cols)],
                                            "i long, j long, name_x string, name_y string")
    return (names.join(found, (F.col("i") == F.col("x")) & (F.col("j") == F.col("y")), "left")
            .select(F.col("name_x").alias("x"), F.col("name_y").alias("y"), "corr"))


# --- windows, sorts, limits and layout ----------------------------------------

def top_n_per_group(df: DataFrame, keys, order, n: int, ties: bool = True) -> DataFrame:
    """Best ``n`` rows per group: ``rank`` keeps ties (may exceed ``n``), else exactly ``n``.

    The rank filter is pushed below the window shuffle (a group limit), so
    each task keeps only its own top rows of a group before shuffling.
    """
    order = [order] if isinstance(order, (str, Column)) else list(order)
    w = Window.partitionBy(keys).orderBy(*order)
    fn = F.rank() if ties else F.row_number()
    return df.withColumn("rank", fn.over(w)).where(F.col("rank") <= n)


def sort_rows(df: DataFrame, order) -> DataFrame:
    return df.orderBy(order)


def limit_rows(df: DataFrame, n: int, order=None) -> DataFrame:
    """First ``n`` rows, of a given order when one is passed."""
    return (df.orderBy(order) if order is not None else df).limit(n)


def top_k(df: DataFrame, k: int, order) -> DataFrame:
    """The ``k`` first rows of an order, selected per task before one small merge."""
    return df.orderBy(order).limit(k)


def secondary_sort(df: DataFrame, keys, order, n: int | None = None) -> DataFrame:
    """Bring each key's rows into one partition, sorted within the partition."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    out = df.repartition(n, *keys) if n else df.repartition(*keys)
    return out.sortWithinPartitions(*keys, *([order] if isinstance(order, (str, Column)) else order))


def redistribute(df: DataFrame, n: int, keys=None, shuffle: bool = True) -> DataFrame:
    """Change the partition count (``coalesce`` without shuffle) or hash-partition by keys."""
    if keys:
        return df.repartition(n, *([keys] if isinstance(keys, str) else keys))
    return df.repartition(n) if shuffle else df.coalesce(n)


def partition_profile(df: DataFrame) -> DataFrame:
    """Rows per partition, with the mean over partitions."""
    per = df.groupBy(F.spark_partition_id().alias("partition")).agg(F.count(F.lit(1)).alias("rows"))
    return per.withColumn("mean_rows", F.avg("rows").over(Window.partitionBy()))


# --- set operations ----------------------------------------------------------------

def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.union(b)


def union_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.union(b).distinct()


def intersect_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.intersect(b)


def except_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.subtract(b)
