"""Remove word sequences that an earlier document holds.

Texts are recompressed: runs of equal symbols and then pairs of neighbours get
one name each, twice over. A name depends only on the words it covers, so it is
the same in every document, and what is compressed inside a window depends only
on that window's words. Equal windows therefore hold equal inner symbols. One
Spark round finds the symbols that several documents share; a second names the
whole windows around them, and only these decide what is removed.

Names travel as packed arrays, one row per sender and receiver, and each sender
asks once per name, so a passage that millions of documents share costs one entry
per group of documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import mix64
from rivulet.session import ship_package
from rivulet.sources.files import read_table

WINDOW = 13
#: Characters of the documents that one task reads at once, and of the names that meet in one task.
GROUP_CHARS = 4 << 20
NO_ID = (1 << 63) - 1
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
NONE = np.uint64((1 << 64) - 1)


class Words:
    """Words of a group of documents in one row, with names for all stretches of them."""

    def __init__(self, texts: list[str | None]):
        self.words = [t.encode("utf-8", "surrogatepass").split() if t else [] for t in texts]
        self.counts = np.fromiter(map(len, self.words), np.int64, len(texts))
        self.ends = np.cumsum(self.counts)
        n = int(self.counts.sum())
        self.doc = np.repeat(np.arange(len(texts)), self.counts)
        digest = xxhash.xxh64_intdigest
        self.hash = np.fromiter((digest(w) for doc in self.words for w in doc), np.uint64, n)
        power = np.full(n + 1, BASE)
        power[0] = 1
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(self.hash * np.cumprod(power)[:n], out=self.sums[1:])
        power[1:] = BASE_INVERSE
        self.back = np.cumprod(power)

    def name(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """64-bit names of the word sequences from ``start`` to ``end``: equal for equal sequences."""
        return mix64((self.sums[end] - self.sums[start]) * self.back[start] + (end - start).astype(np.uint64))

    def windows(self, width: int) -> np.ndarray:
        """Starts of all windows of ``width`` words that lie in one document."""
        start = np.arange(max(len(self.hash) - width + 1, 0))
        return start[start + width <= self.ends[self.doc[start]]] if len(start) else start

    def _compress(self, starts: np.ndarray, names: np.ndarray) -> np.ndarray:
        """Starts of the symbols left after joining runs of equal names, then pairs."""
        doc = self.doc[starts]
        head = np.ones(len(starts), bool)
        head[1:] = (names[1:] != names[:-1]) | (doc[1:] != doc[:-1])
        starts, names, doc = starts[head], names[head], doc[head]
        side = (mix64(names) & np.uint64(1)).astype(bool)
        second = np.zeros(len(starts), bool)
        second[1:] = ~side[:-1] & side[1:] & (doc[1:] == doc[:-1])
        return starts[~second]

    def anchors(self, width: int) -> np.ndarray:
        """For each word, the least inner symbol of the window that starts there; ``NONE`` if it has none."""
        n = len(self.hash)
        least = np.full(n, NONE)
        if n < width:
            return least
        small = self._compress(np.arange(n), self.hash)
        small_end = np.append(small[1:], n)
        large = self._compress(small, self.name(small, small_end))
        # A symbol is certain within a window that also holds its neighbours and one word beyond either.
        at = np.searchsorted(small, large)
        after = np.searchsorted(small, np.append(large[1:], n))
        inner = (at > 0) & (after < len(small))
        low, high = small[at[inner] - 1] - 1, small_end[after[inner]] + 1
        fits = (low >= 0) & (high <= n) & (high - low <= width)
        low, high = low[fits], high[fits]
        same = self.doc[low] == self.doc[high - 1]
        low, high = low[same], high[same]
        name = self.name(low, high)
        for shift in range(width):
            use = (high - low + shift <= width) & (low >= shift)
            if not use.any():
                break
            low, high, name = low[use], high[use], name[use]
            least[low - shift] = np.minimum(least[low - shift], name)
        return least


def _pack(values: np.ndarray) -> bytes:
    """Bytes of 64-bit integers, most significant planes together, where they compress."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes()


def _unpack(data: bytes, kind=np.uint64) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).reshape(-1).view(kind)


def _deal(names: np.ndarray, receivers: int) -> np.ndarray:
    """Bounds of each receiver's part of the sorted ``names``."""
    limits = np.array([(i << 64) // receivers for i in range(1, receivers)], np.uint64)
    return np.concatenate([[0], np.searchsorted(names, limits), [len(names)]])


def _send(names: np.ndarray, ids: np.ndarray | None, receivers: int, sender: int) -> pa.Table:
    """One row per receiver: sorted distinct names as differences, and the ids that go with them."""
    bounds = _deal(names, receivers)
    rows = [(i, a, b) for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)) if b > a]
    return pa.table({
        "receiver": pa.array([r[0] for r in rows], pa.int64()), "sender": pa.array([sender] * len(rows), pa.int64()),
        "names": pa.array([_pack(np.diff(names[a:b], prepend=np.uint64(0))) for _, a, b in rows], pa.binary()),
        "ids": pa.array([b"" if ids is None else _pack(ids[a:b]) for _, a, b in rows], pa.binary())})


MESSAGE = "receiver long, sender long, names binary, ids binary"


def _received(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All names and ids of some messages, and the sender of each."""
    if not table.num_rows:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    names = [np.cumsum(_unpack(x), dtype=np.uint64) for x in table.column("names").to_pylist()]
    ids = [_unpack(x, np.int64) for x in table.column("ids").to_pylist() if x]
    senders = np.repeat(table.column("sender").to_numpy(), [len(x) for x in names])
    return np.concatenate(names), np.concatenate(ids) if ids else np.zeros(0, np.int64), senders


def _ids(table: pa.Table) -> np.ndarray:
    return table.column("doc_id").fill_null(NO_ID).to_numpy().astype(np.int64)


def _first_ids(names: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct names with their least id and greatest id, and each input's place among them."""
    order = np.argsort(names, kind="stable")
    ordered = names[order]
    head = np.ones(len(names), bool)
    head[1:] = ordered[1:] != ordered[:-1]
    place = np.empty(len(names), np.int64)
    place[order] = np.cumsum(head) - 1
    start = np.flatnonzero(head)
    if not len(start):
        return ordered, ids, ids, place
    return ordered[start], np.minimum.reduceat(ids[order], start), np.maximum.reduceat(ids[order], start), place


def _ask_symbols(width: int, groups: int):
    def ask(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        words = Words(table.column("text").to_pylist())
        least = words.anchors(width)[words.windows(width)]
        least = np.sort(least[least != NONE])
        return _send(least[np.diff(least, prepend=NONE) != 0], None, groups, key[0].as_py())
    return ask


def _find_shared(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """Tell each sender which of its names others have sent too."""
    names, _, senders = _received(table)
    ordered = np.sort(names)
    shared = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    place = np.minimum(np.searchsorted(shared, names), max(len(shared) - 1, 0))
    return _answer(names, None, senders, shared[place] == names if len(shared) else np.zeros(len(names), bool))


def _find_first(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """Tell each sender which of its names have a smaller id elsewhere, and that id."""
    names, ids, senders = _received(table)
    _, first, _, place = _first_ids(names, ids)
    least = first[place] if len(names) else ids
    return _answer(names, least, senders, least < ids)


def _answer(names, ids, senders, chosen) -> pa.Table:
    names, senders = names[chosen], senders[chosen]
    ids = None if ids is None else ids[chosen]
    order = np.argsort(senders, kind="stable")  # names of one sender are sorted already
    names, senders = names[order], senders[order]
    start = np.flatnonzero(np.diff(senders, prepend=-1))
    parts = list(zip(start, np.append(start[1:], len(names)), strict=True)) if len(names) else []
    return pa.table({
        "receiver": pa.array([int(senders[a]) for a, _ in parts], pa.int64()), "sender": pa.array([0] * len(parts), pa.int64()),
        "names": pa.array([_pack(np.diff(names[a:b], prepend=np.uint64(0))) for a, b in parts], pa.binary()),
        "ids": pa.array([b"" if ids is None else _pack(ids[order][a:b]) for a, b in parts], pa.binary())})


def _ask_windows(width: int, groups: int):
    def ask(key: tuple[pa.Scalar, ...], docs: pa.Table, shared: pa.Table) -> pa.Table:
        if not docs.num_rows:
            return _send(np.zeros(0, np.uint64), np.zeros(0, np.int64), groups, 0)
        words = Words(docs.column("text").to_pylist())
        starts = words.windows(width)
        anchor, ids = words.anchors(width)[starts], _ids(docs)[words.doc[starts]]
        known, first, last, place = _first_ids(anchor, ids)
        elsewhere = np.isin(known, _received(shared)[0]) if shared.num_rows else np.zeros(len(known), bool)
        wanted = (elsewhere | (first != last) | (known == NONE))[place] if len(starts) else np.zeros(0, bool)
        names, first, _, _ = _first_ids(words.name(starts[wanted], starts[wanted] + width), ids[wanted])
        return _send(names, first, groups, key[0].as_py())
    return ask


def _remove(width: int):
    def remove(key: tuple[pa.Scalar, ...], docs: pa.Table, earlier: pa.Table) -> pa.Table:
        if not docs.num_rows:
            return pa.table({"doc_id": pa.array([], pa.int64()), "n_words": pa.array([], pa.int64()),
                             "n_removed": pa.array([], pa.int64()), "kept": pa.array([], pa.string())})
        words = Words(docs.column("text").to_pylist())
        starts = words.windows(width)
        ids = _ids(docs)[words.doc[starts]]
        names, first, _, place = _first_ids(words.name(starts, starts + width), ids)
        if earlier.num_rows:
            known, least, _ = _received(earlier)
            at = np.searchsorted(names, known)
            first[at] = np.minimum(first[at], least)
        repeated = starts[first[place] < ids] if len(starts) else starts
        cover = np.zeros(len(words.hash) + 1, np.int64)
        cover[repeated] += 1
        np.subtract.at(cover, repeated + width, 1)
        gone = np.cumsum(cover)[:-1] > 0
        removed = np.bincount(words.doc, gone, len(words.words)).astype(np.int64)
        kept, end = [], 0
        for i, own in enumerate(words.words):
            begin, end = end, end + len(own)
            left = own if not removed[i] else [w for w, drop in zip(own, gone[begin:end].tolist(), strict=True) if not drop]
            kept.append(b" ".join(left).decode("utf-8", "surrogatepass"))
        return pa.table({"doc_id": docs.column("doc_id"), "n_words": pa.array(words.counts),
                         "n_removed": pa.array(removed), "kept": pa.array(kept, pa.string())})
    return remove


def drop_repeated_words(docs: DataFrame, width: int = WINDOW) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept`` for every row of ``docs`` (doc_id, text).

    A word goes if a window of ``width`` words over it also starts in a document
    with a smaller doc_id; windows are those of the input. ``kept`` joins the
    other words by single spaces. Null and empty texts have no words. Null ids
    count as larger than all others; rows with equal ids never affect each other.
    Sequences are told apart by 64-bit names.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    groups = 1 + (docs.agg(F.sum(F.length("text").cast("long"))).first()[0] or 0) // GROUP_CHARS
    docs = docs.withColumn("group", F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)))
    by_group = docs.groupBy("group")
    shared = (by_group.applyInArrow(_ask_symbols(width, groups), MESSAGE)
              .groupBy("receiver").applyInArrow(_find_shared, MESSAGE))
    earlier = (by_group.cogroup(shared.groupBy("receiver")).applyInArrow(_ask_windows(width, groups), MESSAGE)
               .groupBy("receiver").applyInArrow(_find_first, MESSAGE))
    return by_group.cogroup(earlier.groupBy("receiver")).applyInArrow(
        _remove(width), "doc_id long, n_words long, n_removed long, kept string")


def dedup_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 13-word sequences of earlier ones, as counts and a digest."""
    return drop_repeated_words(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
