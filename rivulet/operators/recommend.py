"""Item-based collaborative filtering and rating-prediction helpers.

Item similarity is the cosine of two items' rating vectors: the dot product
over users who rated both, divided by the norms over all of each item's
ratings; each rating is divided by its item's norm beforehand. Computing the dot products means summing ``r(u,i) * r(u,j)`` over
every user's pairs of rated items, which is quadratic in a user's history.
Pairs outnumber ratings many times, so they never travel as rows of their own.

Where only the best neighbours are asked for, items are cut into blocks by their ids. A task gets
every user's ratings in two of the blocks, sums their pairs and passes on the best
of each item. A rating is sent once per block, not once per item that its user rated.

Where all pairs are asked for, or histories are so short that blocks would be more to send, pairs
are sent packed, one row per user and lower item with arrays of the higher items:

- users with at most ``heavy_threshold`` ratings send the rest of their sorted
  history with each of their items;
- heavier users are cut into item blocks; every pair of blocks and share of
  the users becomes one group in which a dense block of the Gram matrix is
  accumulated with NumPy, so the work of one hot user is spread over all block pairs.

Either way the packed pairs are shuffled once, by the lower item. They are unpacked,
summed and ranked where they arrive, so the result is exact.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.session import cut_lineage


def latest_rating_per_pair(ratings: DataFrame, user: str = "userId", item: str = "movieId",
                           rating: str = "rating", ts: str = "timestamp") -> DataFrame:
    """One row per (user, item): the latest rating, ties broken by the larger rating.

    ``max(struct(ts, rating))`` is a mergeable aggregate, so Spark reduces
    duplicates inside each map task before the shuffle.
    """
    best = F.max(F.struct(F.col(ts).alias("t"), F.col(rating).alias("r"))).alias("best")
    return (ratings.groupBy(user, item).agg(best)
            .select(user, item, F.col("best.r").alias(rating), F.col("best.t").alias(ts)))


def with_item_weights(ratings: DataFrame, user: str = "userId", item: str = "movieId",
                      rating: str = "rating") -> DataFrame:
    """Ratings with ``weight`` (rating over the item's norm) and ``history`` (the user's number of ratings).

    The dot product of two items' weights is their cosine similarity, so pairs
    need no norms later. An item rated only 0 gets weight 0. The rows are stored
    once: forming pairs and predicting both read them several times.
    """
    norms = ratings.groupBy(item).agg(F.sqrt(F.sum(F.col(rating) * F.col(rating))).alias("_norm"))
    sizes = ratings.groupBy(user).agg(F.count(F.lit(1)).alias("history"))
    weight = F.coalesce(F.try_divide(F.col(rating), F.col("_norm")), F.lit(0.0)).alias("weight")
    joined = ratings.join(norms, item).join(sizes, user)
    return cut_lineage(joined.select(*ratings.columns, weight, "history"))


#: A lower item with its value, the higher items that it meets, and their values.
_PACKED_SCHEMA = "p1 long, v1 double, p2s array<long>, v2s array<double>"
#: Pairs that one task unpacks and sums; the number of tasks follows from it.
PAIRS_PER_TASK = 1_000_000
#: Packed pairs that one task sends, so that it holds them in memory; each takes 16 bytes.
PAIRS_SENT_PER_TASK = 4_000_000
#: Pairs that one task sums up when it gets two blocks of items, and ratings that it holds for that (about 65 bytes each).
BLOCK_PAIRS_PER_TASK, RATINGS_PER_TASK = 10_000_000, 2_000_000
#: A task that passes on only the best scores has room for so many times PAIRS_PER_TASK.
ROOM_FOR_BEST = 5
#: Ratings of a user whose neighbours are added up at a time.
RATINGS_AT_A_TIME = 10_000
#: Places of a prediction that count when predictions are ranked.
RANK_DIGITS = 9
#: Neighbours that an item has on average: 20 of its own, and it is one of the 20 of others.
NEIGHBOURS = 40


def _light_pairs(r: DataFrame, tasks: int) -> DataFrame:
    """Every item of a user with the items after it in the user's sorted history, made by ``tasks`` tasks."""
    h = (r.repartition(tasks, "u").groupBy("u").agg(F.sort_array(F.collect_list(F.struct("i", "r"))).alias("h"))
         .select(F.col("h.i").alias("ids"), F.col("h.r").alias("vals"), F.size("h").alias("n")))
    each = h.select("ids", "vals", "n", F.posexplode("ids").alias("pos", "p1")).where("pos < n - 1")
    rest = F.col("pos") + 2, F.col("n")
    return each.select("p1", F.col("vals")[F.col("pos")].alias("v1"), F.slice("ids", *rest).alias("p2s"),
                       F.slice("vals", *rest).alias("v2s"))


def _accumulate_block_pair(pdf: pd.DataFrame) -> pd.DataFrame:
    """Sum the outer products of all heavy users' block vectors for one block pair."""
    same_block = bool((pdf["bi"] == pdf["bj"]).iloc[0]) if len(pdf) else False
    ids_a = np.unique(np.concatenate([np.asarray(x, dtype=np.int64) for x in pdf["ia"]]))
    ids_b = np.unique(np.concatenate([np.asarray(x, dtype=np.int64) for x in pdf["ib"]]))
    gram = np.zeros((len(ids_a), len(ids_b)))
    met = np.zeros(gram.shape, dtype=bool)  # pairs with a common user count even if their product is 0
    for ia, va, ib, vb in zip(pdf["ia"], pdf["va"], pdf["ib"], pdf["vb"]):
        xa = np.searchsorted(ids_a, np.asarray(ia, dtype=np.int64))
        xb = np.searchsorted(ids_b, np.asarray(ib, dtype=np.int64))
        met[np.ix_(xa, xb)] = True
        gram[np.ix_(xa, xb)] += np.outer(np.asarray(va, dtype=float), np.asarray(vb, dtype=float))
    rows, cols = np.nonzero(met)
    p, q, d = ids_a[rows], ids_b[cols], gram[rows, cols]
    if same_block:
        keep = p < q
        p, q, d = p[keep], q[keep], d[keep]
    low, high = np.minimum(p, q), np.maximum(p, q)
    order = np.argsort(low, kind="stable")
    items, starts = np.unique(low[order], return_index=True)
    p2s, v2s = (pd.Series(np.split(x[order], starts[1:])[:len(items)], dtype=object) for x in (high, d))
    return pd.DataFrame({"p1": items, "v1": np.ones(len(items)), "p2s": p2s, "v2s": v2s})


def _heavy_pairs(r: DataFrame, n_users: int, n_items: int, block_size: int, users_per_task: int) -> DataFrame:
    """Dot products contributed by heavy users, accumulated per item-block pair and share of the users."""
    from rivulet.session import ship_package
    ship_package(r.sparkSession)
    blocked = r.withColumn("blk", F.pmod(F.xxhash64("i"), F.lit(math.ceil(n_items / block_size))))
    vec = (blocked.groupBy("u", "blk")
           .agg(F.sort_array(F.collect_list(F.struct("i", "r"))).alias("v"))
           .select("u", "blk", F.col("v.i").alias("ids"), F.col("v.r").alias("vals")))
    a, b = vec.alias("a"), vec.alias("b")
    block_pairs = a.join(b, (F.col("a.u") == F.col("b.u")) & (F.col("a.blk") <= F.col("b.blk"))).select(
        F.col("a.blk").alias("bi"), F.col("b.blk").alias("bj"),
        F.pmod(F.xxhash64("a.u"), F.lit(math.ceil(n_users / users_per_task))).alias("part"),
        F.col("a.ids").alias("ia"), F.col("a.vals").alias("va"),
        F.col("b.ids").alias("ib"), F.col("b.vals").alias("vb"))
    return block_pairs.groupBy("bi", "bj", "part").applyInPandas(_accumulate_block_pair, _PACKED_SCHEMA)


def _flat(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The lengths of all lists of a column, and their values in a row."""
    lists = lists.combine_chunks()
    return lists.value_lengths().to_numpy(), lists.flatten().to_numpy()


def _places(starts: np.ndarray, lengths: np.ndarray, lists: np.ndarray) -> np.ndarray:
    """Where the values of the chosen ``lists`` stand among the values of all lists."""
    n = lengths[lists]
    return np.repeat(starts[lists] - np.cumsum(n) + n, n) + np.arange(n.sum())


def _sums(ids: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct ``ids`` in order, and for each the sum of its ``values``."""
    distinct, which = np.unique(ids, return_inverse=True)
    return distinct, *(np.bincount(which, v) for v in values)


def _best_of_blocks(table: pa.Table, top_n: int, margin: float) -> pa.Table:
    """Each item of a lower block with the ``top_n`` items of a higher one that have the greatest dot products with it.

    Items that come within ``margin`` of these are kept too. A row has one user's
    ratings in both blocks. Lower items are summed one after the other, so memory
    holds the ratings of two blocks but never all their pairs.
    """
    (sizes, low), low_values = _flat(table["low"]), _flat(table["low_values"])[1]
    (lengths, high), high_values = _flat(table["high"]), _flat(table["high_values"])[1]
    starts = np.cumsum(lengths) - lengths
    order = np.argsort(low, kind="stable")
    owners, low_values = np.repeat(np.arange(len(sizes)), sizes)[order], low_values[order]
    items, firsts = np.unique(low[order], return_index=True)
    best, dots = [], []
    for item, users, values in zip(items, np.split(owners, firsts[1:]), np.split(low_values, firsts[1:]), strict=True):
        places = _places(starts, lengths, users)
        met, dot = _sums(high[places], np.repeat(values, lengths[users]) * high_values[places])
        met, dot = met[met > item], dot[met > item]
        if len(dot) > top_n:
            keep = ~(dot < np.partition(dot, -top_n)[-top_n] - margin)  # keeps NaN, the greatest value in Spark's order
            met, dot = met[keep], dot[keep]
        best.append(met)
        dots.append(dot)
    ends = np.cumsum([0, *map(len, best)])
    return pa.table({"p1": items, "v1": np.ones(len(items)), "p2s": pa.ListArray.from_arrays(ends, np.concatenate(best)),
                     "v2s": pa.ListArray.from_arrays(ends, np.concatenate(dots))})


def _best_pairs(r: DataFrame, tasks: int, blocks: int, top_n: int, margin: float) -> DataFrame:
    """The best pairs within every two blocks of items; blocks are ranges of ids with about equally many ratings."""
    from rivulet.session import ship_package
    ship_package(r.sparkSession)
    borders = r.agg(F.percentile_approx("i", [k / blocks for k in range(blocks)])).first()[0]
    block = F.size(F.filter(F.array(*map(F.lit, borders)), lambda b: b <= F.col("i")))
    parts = (r.repartition(tasks, "u").groupBy("u", block.alias("block")).agg(F.collect_list(F.struct("i", "r")).alias("rated"))
             .groupBy("u").agg(F.collect_list(F.struct("block", F.col("rated.i").alias("i"), F.col("rated.r").alias("r"))).alias("parts")))
    met = (parts.select("parts", F.explode("parts").alias("a"))
           .select("a", F.explode(F.filter("parts", lambda b: b["block"] >= F.col("a.block"))).alias("b")))
    a, b = F.col("a.block"), F.col("b.block")
    return (met.select((b * (b - 1) / 2 + a - 1).cast("int").alias("pair"), F.col("a.i").alias("low"), F.col("a.r").alias("low_values"),
                       F.col("b.i").alias("high"), F.col("b.r").alias("high_values"))
            .repartitionById(blocks * (blocks + 1) // 2, "pair").groupBy("pair")
            .applyInArrow(lambda table: _best_of_blocks(table, top_n, margin), _PACKED_SCHEMA))


def pair_dot_products(weighted: DataFrame, user: str = "userId", item: str = "movieId", value: str = "weight",
                      heavy_threshold: int = 1000, block_size: int = 2000, users_per_task: int = 500,
                      top_n: int | None = None, margin: float = 0.0) -> DataFrame:
    """``(p1, p2, dot)`` for every item pair with ``p1 < p2`` rated by a common user.

    Takes the rows of ``with_item_weights``. With ``top_n``, only pairs within
    ``margin`` of the ``top_n`` best of their ``p1`` are sure to be there. Then users
    can send blocks of ratings instead of pairs, if that is less.
    """
    r = weighted.select(F.col(user).alias("u"), F.col(item).alias("i"), F.col(value).cast("double").alias("r"), "history")
    n_pairs, n_ratings = r.agg(F.sum((F.col("history") - 1) / 2), F.count(F.lit(1))).first()
    n_pairs = n_pairs or 0
    senders = math.ceil(n_pairs / PAIRS_SENT_PER_TASK) or 1
    blocks = math.ceil(max(math.sqrt(2 * n_pairs / BLOCK_PAIRS_PER_TASK), 2 * n_ratings / RATINGS_PER_TASK)) or 1
    if top_n and n_ratings * (blocks + 1) < n_pairs:
        return _summed(_best_pairs(r.drop("history"), senders, blocks, top_n, margin), n_pairs)
    packed = _light_pairs(r.where(F.col("history") <= heavy_threshold).drop("history"), senders)
    heavy = r.where(F.col("history") > heavy_threshold).drop("history")
    n_users, n_items = heavy.agg(F.count_distinct("u"), F.count_distinct("i")).first()
    if n_users:
        packed = packed.unionByName(_heavy_pairs(heavy, n_users, n_items, block_size, users_per_task))
    return _summed(packed, n_pairs)


def _summed(packed: DataFrame, n_pairs: float) -> DataFrame:
    """Dot products from packed pairs, each item's in the task of the lower one."""
    pairs = packed.repartition(math.ceil(n_pairs / PAIRS_PER_TASK) or 1, "p1").select(
        "p1", "v1", "v2s", F.posexplode("p2s").alias("pos", "p2"))
    return pairs.groupBy("p1", "p2").agg(F.sum(F.col("v1") * F.col("v2s")[F.col("pos")]).alias("dot"))


def similar_items(weighted: DataFrame, top_n: int = 20, user: str = "userId", item: str = "movieId",
                  heavy_threshold: int = 1000, block_size: int = 2000, digits: int = 12) -> DataFrame:
    """``(p1, p2, sim)`` with ``p1 < p2``: cosine similarity, top ``top_n`` per p1 with ties.

    Takes the rows of ``with_item_weights``. ``sim`` is rounded to ``digits``
    places before ranking so that equal similarities tie reliably; ``rank`` keeps
    ties, so a p1 may keep more than ``top_n`` pairs. All pairs of a p1 are in
    one task already, so ranking needs no further shuffle.
    """
    dots = pair_dot_products(weighted, user, item, "weight", heavy_threshold, block_size,
                             top_n=top_n, margin=2 * 10.0 ** -digits)
    sims = dots.select("p1", "p2", F.round("dot", digits).alias("sim"))
    w = Window.partitionBy("p1").orderBy(F.desc("sim"))
    return sims.withColumn("rk", F.rank().over(w)).where(F.col("rk") <= top_n).select("p1", "p2", "sim")


def item_similarity(ratings: DataFrame, top_n: int = 20, user: str = "userId", item: str = "movieId",
                    rating: str = "rating", **limits) -> DataFrame:
    """``similar_items`` of plain ratings."""
    return similar_items(with_item_weights(ratings, user, item, rating), top_n, user, item, **limits)


def mirrored(sims: DataFrame) -> DataFrame:
    """Read kept pairs in both directions as ``(item, neighbour, sim)``."""
    ends = [F.struct(F.col(a).alias("item"), F.col(b).alias("nbr")) for a, b in (("p1", "p2"), ("p2", "p1"))]
    return sims.select(F.inline(F.array(*ends)), "sim")


def _scores_of_users(table: pa.Table, top_n: int | None) -> pa.Table:
    """Score the items near a user's rated ones, user by user; see ``neighbour_scores``.

    A row has one item with its neighbours and with the users of this task who rated it.
    """
    rated = table["nbr"].to_numpy()
    lengths, items = _flat(table["items"])
    sims = _flat(table["sims"])[1]
    starts = np.cumsum(lengths) - lengths
    sizes = table["users"].combine_chunks().value_lengths().to_numpy()
    users = table["users"].combine_chunks().flatten().dictionary_encode(null_encoding="encode")
    codes = users.indices.to_numpy()
    order = np.argsort(codes, kind="stable")
    rows, ratings = np.repeat(np.arange(len(sizes)), sizes)[order], _flat(table["ratings"])[1][order]
    firsts = np.unique(codes[order], return_index=True)[1]
    found = []
    for own, values in zip(np.split(rows, firsts[1:]), np.split(ratings, firsts[1:]), strict=True):
        parts = []
        for k in range(0, len(own), RATINGS_AT_A_TIME):
            some = own[k:k + RATINGS_AT_A_TIME]
            places = _places(starts, lengths, some)
            weights = np.repeat(values[k:k + RATINGS_AT_A_TIME], lengths[some])
            parts.append(_sums(items[places], sims[places], sims[places] * weights))
        near, den, num = parts[0] if len(parts) == 1 else _sums(*(np.concatenate(x) for x in zip(*parts, strict=True)))
        keep = np.flatnonzero(~np.isin(near, rated[own]))
        if top_n:
            keep = keep[~(den[keep] <= 0) & ~(num[keep] <= 0)]
            rank = np.nan_to_num(np.round(num[keep] / den[keep], RANK_DIGITS), nan=np.inf)  # NaN is the greatest value in Spark's order
            keep = keep[np.lexsort((near[keep], -rank))[:top_n]]
        found.append((near[keep], den[keep], num[keep]))
    near, den, num = (np.concatenate(x) for x in zip(*found, strict=True))
    user = users.dictionary.take(pa.array(np.repeat(np.arange(len(found)), [len(x[0]) for x in found])))
    return pa.table({"user": user, "item": near, "den": den, "num": num})


def neighbour_scores(ratings: DataFrame, sims: DataFrame, user: str = "userId", item: str = "movieId",
                     rating: str = "rating", top_n: int | None = None) -> DataFrame:
    """``(user, item, den, num)`` summed over each user's rated neighbours of each item that the user has not rated.

    With ``top_n``, only the items with the ``top_n`` greatest positive ``num / den`` of each user, ties by the smaller item.

    Users are dealt out to tasks. An item's neighbours go once to every task that has
    users who rated it, together with these users and their ratings, in one shuffle.
    All ratings of a user meet there, so rated items are known where the scores are summed.
    """
    from rivulet.session import ship_package
    ship_package(ratings.sparkSession)
    r = ratings.select(F.col(user).alias("user"), F.col(item).alias("nbr"), F.coalesce(F.col(rating).cast("double"), F.lit(0.0)).alias("r"))
    sent = r.count() * NEIGHBOURS
    senders = math.ceil(sent / PAIRS_SENT_PER_TASK) or 1
    tasks = math.ceil(sent / (PAIRS_PER_TASK * (ROOM_FOR_BEST if top_n else 1))) or 1
    near = mirrored(sims).repartition(senders, "nbr").groupBy("nbr").agg(F.collect_list(F.struct("item", "sim")).alias("near"))
    task = F.pmod(F.xxhash64("user"), F.lit(tasks)).cast("int").alias("task")
    raters = r.repartition(senders, "nbr").groupBy("nbr", task).agg(F.collect_list(F.struct("user", "r")).alias("raters"))
    return (raters.join(near, "nbr")
            .select("task", "nbr", F.col("raters.user").alias("users"), F.col("raters.r").alias("ratings"),
                    F.col("near.item").alias("items"), F.col("near.sim").alias("sims"))
            .repartitionById(tasks, "task").groupBy("task")
            .applyInArrow(lambda table: _scores_of_users(table, top_n), f"user {dict(r.dtypes)['user']}, item long, den double, num double"))


def recommend_items(ratings: DataFrame, sims: DataFrame, top_n: int | None = 10, user: str = "userId",
                    item: str = "movieId", rating: str = "rating", users: DataFrame | None = None) -> DataFrame:
    """``(user, item, rating_pred)``: ``sum(sim*r)/sum(sim)`` over rated neighbours.

    ``users`` (a table with the user column) asks for these users only; those
    without ratings get no row.

    Only items the user has not rated, and only positive denominators and
    predictions. With ``top_n`` each user keeps the best ``top_n`` predictions,
    ties broken by the smaller item; predictions equal to 9 places count as
    ties, so the order does not hinge on floating-point summation order.
    """
    if users is not None:
        ratings = ratings.join(users.select(user), user, "left_semi")
    scores = neighbour_scores(ratings, sims, user, item, rating, top_n)
    preds = (scores.where(F.col("den") > 0)
             .select("user", "item", (F.col("num") / F.col("den")).alias("rating_pred"))
             .where(F.col("rating_pred") > 0))
    if top_n is None:
        return preds
    w = Window.partitionBy("user").orderBy(F.desc(_rank_key()), F.asc("item"))
    return preds.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= top_n).drop("rn")


def _rank_key():
    """The rounded prediction, so that sums taken in a different order still tie."""
    return F.round(F.col("rating_pred"), RANK_DIGITS)


def recommend_grouped(ratings: DataFrame, recs: DataFrame, user: str = "userId",
                      users: DataFrame | None = None) -> DataFrame:
    """One ordered list per known user; ``[]`` for a user without candidates.

    ``users`` limits the lists to these users. Lists are bounded by the per-user cut of ``recs``.
    """
    lists = (recs.groupBy("user")
             .agg(F.sort_array(F.collect_list(F.struct((-_rank_key()).alias("k"), "item", "rating_pred")))
                  .alias("l"))
             .select("user", F.transform("l", lambda x: F.struct(x["item"].alias("item"),
                                                                   x["rating_pred"].alias("rating_pred")))
                     .alias("recommendations")))
    known = ratings if users is None else ratings.join(users.select(user), user, "left_semi")
    known = known.select(F.col(user).alias("user")).distinct()
    empty = F.array().cast("array<struct<item:bigint,rating_pred:double>>")
    return (known.join(lists, "user", "left")
            .select("user", F.coalesce("recommendations", empty).alias("recommendations")))


def predict_pairs(train: DataFrame, sims: DataFrame, pairs: DataFrame, user: str = "userId",
                  item: str = "movieId", rating: str = "rating") -> DataFrame:
    """Predict given ``(user, item)`` pairs from the user's train ratings; no per-user cut.

    Returns the pairs' columns plus ``prediction`` (null when the
    denominator or the prediction is not positive).
    """
    t = train.select(F.col(user).alias("user"), F.col(item).alias("nbr"), F.col(rating).alias("r"))
    p = pairs.select(F.col(user).alias("user"), F.col(item).alias("item")).distinct()
    contrib = (p.join(mirrored(sims), "item").join(t, ["user", "nbr"])
               .groupBy("user", "item")
               .agg(F.sum("sim").alias("den"), F.sum(F.col("sim") * F.col("r")).alias("num")))
    pred = F.when(F.col("den") > 0, F.col("num") / F.col("den"))
    return contrib.select("user", "item", F.when(pred > 0, pred).alias("prediction"))
