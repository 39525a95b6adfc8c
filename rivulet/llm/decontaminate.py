"""Find benchmark items that training documents contain.

Benchmark items form a BM25 index with block maxima. Every passage of every
document is a query: passages whose summed term bounds cannot reach the
threshold are skipped, the others are searched with the block-max WAND rule.
What is retrieved counts only if the passage repeats the item's question and
its answer.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import unused_names
from rivulet.session import ship_package, store
from rivulet.sources.files import read_table

#: Share of an item's own BM25 score that a passage must reach to be checked.
MIN_SCORE = 0.6
#: Words of a shingle, and the share of shingles that counts as overlap.
SHINGLE_WORDS, MIN_OVERLAP = 5, 0.8
#: Items per scan; larger benchmarks are searched in several scans, with the same word statistics.
INDEX_ITEMS = 20_000
#: Items of a posting block, and item ranges with bounds for whole passages.
BLOCK, RANGES = 64, 32

HITS = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"

SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n")


_TO_BLANK = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def find_words(text: str) -> list[bytes]:
    """Words of a text in lower case and UTF-8; ASCII punctuation separates them."""
    return text.lower().encode("utf-8", "surrogatepass").translate(_TO_BLANK).split()


def question_and_answer(text: str) -> tuple[list[bytes], list[bytes]]:
    """Words of an item without its last sentence, and of that sentence; the answer is empty if there is one only."""
    parts = [w for s in SENTENCE_END.split(text) if (w := find_words(s))]
    if not parts:
        return [], []
    return ([w for p in parts[:-1] for w in p], parts[-1]) if len(parts) > 1 else (parts[0], [])


def shingles(words: list[bytes], width: int = SHINGLE_WORDS) -> set[tuple[bytes, ...]]:
    """Distinct runs of ``width`` words, or the whole sequence if it is shorter."""
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def passage_step(words: int) -> int:
    """Half the length of the passages in which an item of so many words is looked for: 16, 64, 256 and so on."""
    step = 16
    while step < words:
        step *= 4
    return step


class Statistics(NamedTuple):
    """What BM25 needs to know of a whole benchmark: items with words, their mean length, and the items that hold each word."""
    items: int
    mean: float
    holders: dict[bytes, int]


class ItemIndex:
    """BM25 index over benchmark items of similar length; an item's weights are scaled to sum to 1."""

    def __init__(self, items: list[tuple[int, str]], whole: Statistics | None = None, k1: float = 1.2, b: float = 0.75):
        """``whole`` describes the benchmark that the ``items`` are a part of; by default they are all of it."""
        self.ids, self.parts, bags = [], [], []
        for item_id, text in sorted(items):
            question, answer = question_and_answer(text or "")
            if question:
                self.ids.append(item_id)
                self.parts.append((question, answer))
                bags.append(Counter(question + answer))
        n_items, mean, df = whole or (len(bags), sum(map(Counter.total, bags)) / max(len(bags), 1), Counter(w for bag in bags for w in bag))
        self.step = passage_step(max(map(Counter.total, bags), default=1))
        postings = defaultdict(list)
        for item, bag in enumerate(bags):
            norm = k1 * (1 - b + b * bag.total() / mean)
            weights = {w: math.log(1 + (n_items - df[w] + 0.5) / (df[w] + 0.5)) * n * (k1 + 1) / (n + norm)
                       for w, n in bag.items()}
            whole = sum(weights.values())
            for w, x in weights.items():
                postings[w].append((item, x / whole))
        self.term = {w: i + 1 for i, w in enumerate(postings)}
        self.lists = [[], *postings.values()]
        self.blocks = [[(p[min(i + BLOCK, len(p)) - 1][0], max(x for _, x in p[i:i + BLOCK]))
                        for i in range(0, len(p), BLOCK)] for p in self.lists]
        self.bound = np.array([max((x for _, x in blocks), default=0.0) for blocks in self.blocks])
        # Largest weight of each term in each of a few ranges of items: bounds for whole passages at once.
        self.width = width = max(1, -(-len(bags) // RANGES))
        self.ranges = np.zeros((len(self.lists), -(-len(bags) // width) or 1), np.float32)
        for t, p in enumerate(self.lists):
            for item, x in p:
                self.ranges[t, item // width] = max(self.ranges[t, item // width], x)

    def search(self, terms: list[int], least: float, begin: int = 0, end: int = 1 << 62) -> list[tuple[int, float]]:
        """Items from ``begin`` to ``end`` whose weights of the distinct ``terms`` sum to ``least`` or more (block-max WAND)."""
        found = []
        starts = ((t, bisect_left(self.lists[t], (begin,))) for t in terms)
        cursors = [[self.lists[t][at][0], at, t] for t, at in starts if at < len(self.lists[t]) and self.lists[t][at][0] < end]
        slack = least - 1e-9
        while cursors:
            cursors.sort()
            total, pivot = 0.0, -1
            for i, (_, _, t) in enumerate(cursors):
                total += self.bound[t]
                if total >= slack:
                    pivot = i
                    break
            if pivot < 0:
                break
            item = cursors[pivot][0]
            if item >= end:
                break
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == item:
                pivot += 1
            # The blocks that hold ``item`` bound its score, and that of all items up to the first block's end.
            total, block_end = 0.0, None
            for _, at, t in cursors[:pivot + 1]:
                k = at // BLOCK
                while k < len(self.blocks[t]) and self.blocks[t][k][0] < item:
                    k += 1
                if k < len(self.blocks[t]):
                    last, most = self.blocks[t][k]
                    total, block_end = total + most, last if block_end is None else min(block_end, last)
            if total >= slack:
                score = 0.0
                for _, at, t in cursors[:pivot + 1]:
                    p = self.lists[t]
                    while at < len(p) and p[at][0] < item:
                        at += 1
                    if at < len(p) and p[at][0] == item:
                        score += p[at][1]
                if score >= slack:
                    found.append((item, score))
                goal = item + 1
            else:
                goal = block_end + 1
                if pivot + 1 < len(cursors):
                    goal = min(goal, cursors[pivot + 1][0])
                goal = max(goal, item + 1)
            moved = []
            for cursor in cursors:
                item_now, at, t = cursor
                if item_now < goal:
                    p = self.lists[t]
                    while at < len(p) and p[at][0] < goal:
                        at += 1
                    if at == len(p):
                        continue
                    cursor = [p[at][0], at, t]
                moved.append(cursor)
            cursors = moved
        return found

    def hits(self, words: list[list[bytes]], least: float, overlap: float) -> dict[tuple[int, int], tuple[float, float, float]]:
        """For each (text, item) where a text, given by its words, holds the item: best score, question overlap and answer overlap."""
        best: dict[tuple[int, int], tuple[float, float, float]] = {}
        counts = np.fromiter(map(len, words), np.int64, len(words))
        terms = np.fromiter(map(self.term.get, chain.from_iterable(words), repeat(0)), np.int64, counts.sum())
        at = np.flatnonzero(terms)
        if not len(at):
            return best
        # Passages of two steps overlap by one step, so one of them holds any item whole.
        step = self.step
        passages = np.maximum(1, -(-counts // step) - 1)
        text_of = np.repeat(np.arange(len(words)), counts)[at]
        place = (at - (np.cumsum(counts) - counts)[text_of]) // step
        offset = (np.cumsum(passages) - passages)[text_of]
        both = np.concatenate([offset + np.minimum(place, passages[text_of] - 1), offset + np.maximum(place - 1, 0)])
        pairs = np.sort(both * len(self.lists) + np.concatenate([terms[at], terms[at]]))
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        passage_of, term_of = np.divmod(pairs, len(self.lists))
        first = np.flatnonzero(np.diff(passage_of, prepend=-1))
        last = np.append(first[1:], len(pairs))
        reachable = np.add.reduceat(self.ranges[term_of], first, axis=0) >= least - 1e-4
        owner = np.repeat(np.arange(len(words)), passages)
        begin_of = np.cumsum(passages) - passages
        for k in np.flatnonzero(reachable.any(axis=1)):
            here = term_of[first[k]:last[k]].tolist()
            retrieved = [found for r in np.flatnonzero(reachable[k]).tolist()
                         for found in self.search(here, least, r * self.width, (r + 1) * self.width)]
            if not retrieved:
                continue
            doc = int(owner[passage_of[first[k]]])
            begin = int(passage_of[first[k]] - begin_of[doc]) * step
            passage = words[doc][begin:begin + 2 * step]
            held, single, joined = shingles(passage), set(passage), b" %b " % b" ".join(passage)
            for item, score in retrieved:
                question, answer = self.parts[item]
                asked = shingles(question)
                same_question = (len(asked & held) / len(asked) if len(question) >= SHINGLE_WORDS
                                 else float(b" %b " % b" ".join(question) in joined))
                same_answer = len(single.intersection(answer)) / len(set(answer)) if answer else 1.0
                if same_question >= overlap and same_answer >= overlap:
                    best[doc, item] = max(best.get((doc, item), (0.0,)), (score, same_question, same_answer))
        return best


def build_indexes(items: list[tuple[int, str]], whole: Statistics | None = None) -> list[ItemIndex]:
    """An index for each class of lengths, so that no item's passages depend on how long others are."""
    by_step = defaultdict(list)
    for item in items:
        by_step[passage_step(len(find_words(item[1] or "")))].append(item)
    return [ItemIndex(part, whole) for _, part in sorted(by_step.items())]


def _find(indexes, least: float, overlap: float):
    def find(batches):
        for batch in batches:
            rows = []
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids, words = part.column(0).to_pylist(), [find_words(text) for text in part.column(1).to_pylist()]
                rows += [(ids[doc], index.ids[i], *found)
                         for index in indexes.value for (doc, i), found in index.hits(words, least, overlap).items()]
            columns = list(zip(*rows, strict=True)) if rows else [[]] * 5
            names = [c.split()[0] for c in HITS.split(", ")]
            types = [pa.int64()] * 2 + [pa.float64()] * 3
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)
    return find


def _item_words(texts: pa.Array) -> pa.Array:
    return pa.array([[w.decode() for w in find_words(t or "")] for t in texts.to_pylist()], pa.list_(pa.string()))


def _parts(benchmark: DataFrame, items_each: int) -> Iterator[tuple[list[tuple[int, str]], Statistics]]:
    """The benchmark in parts of about ``items_each`` items, each with the whole benchmark's statistics of its words."""
    items = benchmark.where("item_id is not null").select(F.col("item_id").cast("long"), "text").distinct()
    words = F.arrow_udf(_item_words, "array<string>")("text")
    count = items.count()
    parts = max(1, -(-count // items_each))
    items = store(items.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))).withColumn("words", words), "benchmark-items")
    filled = items.where(F.size("words") > 0)
    total, mean = filled.agg(F.count(F.lit(1)), F.avg(F.size("words"))).first()
    holders = filled.select("part", F.explode(F.array_distinct("words")).alias("word")).groupBy("word", "part").count()
    everywhere = holders.groupBy("word").agg(F.sum("count").alias("n"))
    for part in range(parts):
        own = holders.where(F.col("part") == part).select("word").join(everywhere, "word")
        yield ([tuple(r) for r in items.where(F.col("part") == part).select("item_id", "text").collect()],
               Statistics(total, mean or 1.0, {r["word"].encode(): r["n"] for r in own.collect()}))


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, least: float = MIN_SCORE, overlap: float = MIN_OVERLAP,
                         index_items: int = INDEX_ITEMS) -> DataFrame:
    """One row for each document of ``docs`` (doc_id, text) and item of ``benchmark`` (item_id, text) that it holds.

    An item's last sentence is its answer, the rest its question; case and
    punctuation are ignored. ``score`` is the best passage's share of the item's
    own BM25 score; the overlaps are the shares of the question's five-word
    shingles and of the answer's words that the passage holds. Null and empty
    texts hold nothing and items without words are never found. Repeated
    documents repeat their rows. Question and answer must stand within a passage
    whose length follows from the item's own. About ``index_items`` items at a time
    are sent to the executors, so a larger benchmark takes several scans; word
    frequencies are those of the whole benchmark.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.where(F.length("text") > 0).select(F.col("doc_id").cast("long"), "text")
    found = None
    for items, whole in _parts(benchmark, index_items):
        hits = texts.mapInArrow(_find(spark.sparkContext.broadcast(build_indexes(items, whole)), least, overlap), HITS)
        found = hits if found is None else found.union(hits)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; rows without doc_id are judged by their text too."""
    key, = unused_names(docs.columns, "text_key")
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    held = find_benchmark_items(keyed.select(F.col(key).alias("doc_id"), "text"), benchmark)
    return keyed.join(held.select(F.col("doc_id").alias(key)).distinct(), key, "left_anti").select(*docs.columns)


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items held by any document."""
    return find_benchmark_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
