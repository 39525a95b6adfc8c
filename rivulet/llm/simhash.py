"""Group documents whose SimHash fingerprints differ in few bits.

Distinct fingerprints are dealt to the leaves of a vantage-point tree. A
fingerprint belongs to one leaf and also visits every leaf whose region the
triangle inequality cannot rule out, so each close pair meets in some leaf. The
tree is fitted on a bounded sample; every fingerprint is placed in it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import mix64
from rivulet.llm.components import connected_components
from rivulet.session import ship_package, store
from rivulet.sources.files import read_table

SHINGLE_WORDS, MAX_BITS = 3, 2
#: Fingerprints that shape the tree, and the number that a leaf should hold.
TREE_SAMPLE, LEAF_ROWS = 50_000, 2_048

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles, as an unsigned integer; 0 without words."""
    words = text.encode("utf-8", "surrogatepass").translate(_LOWER).split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    starts = np.zeros(len(words) + 1, np.int64)
    np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1, out=starts[1:])
    span = min(width, len(words))
    begin, end = starts[:len(words) - span + 1].tolist(), (starts[span:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(begin, end, strict=True)), np.uint64, len(begin))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = np.ascontiguousarray(hashes[at:at + (1 << 16)])
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    set_bits = np.packbits(ones * 2 > len(hashes), bitorder="little")
    return int(set_bits.view(np.uint64)[0])


def fingerprint_column(text: Column, width: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of each text as a signed long."""
    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        out = np.zeros(len(texts), np.uint64)
        for at in range(0, len(texts), 256):
            values = texts.slice(at, 256).to_pylist()
            out[at:at + len(values)] = [fingerprint(v, width) for v in values]
        return pa.array(out.view(np.int64))
    return prints(text)


class VantageTree:
    """A binary tree over 64-bit fingerprints under the Hamming distance."""

    def __init__(self, sample: np.ndarray, leaf_size: int):
        self.nodes: list[tuple[int, int, int, int]] = []  # vantage point, radius, inner child, outer child
        self.leaves = 0
        self.root = self._grow(sample, max(leaf_size, 1))

    def _grow(self, points: np.ndarray, leaf_size: int) -> int:
        """Number of a node, or of a leaf as ``-1 - leaf``."""
        split = choose_split(points) if len(points) > leaf_size else None
        if split is None:
            self.leaves += 1
            return -self.leaves
        point, radius, inside = split
        at = len(self.nodes)
        self.nodes.append((0, 0, 0, 0))
        self.nodes[at] = (point, radius, self._grow(points[inside], leaf_size), self._grow(points[~inside], leaf_size))
        return at

    def place(self, points: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every visit of a leaf: index of the point, leaf, and whether the leaf is the point's own."""
        found = []
        todo = [(self.root, np.arange(len(points)), np.ones(len(points), bool))]
        while todo:
            node, index, own = todo.pop()
            if node < 0:
                found.append((index, np.full(len(index), -1 - node, np.int64), own))
                continue
            point, radius, inner, outer = self.nodes[node]
            distance = np.bitwise_count(points[index] ^ np.uint64(point)).astype(np.int64)
            inside = distance <= radius
            near, far = distance <= radius + reach, distance > radius - reach
            todo += [(inner, index[near], (own & inside)[near]), (outer, index[far], (own & ~inside)[far])]
        return tuple(np.concatenate(c) for c in zip(*found, strict=True))


def choose_split(points: np.ndarray) -> tuple[int, int, np.ndarray] | None:
    """Vantage point and radius that put the fewest points near the border; None if none separates."""
    best = None
    for point in points[np.argsort(mix64(points), kind="stable")[:16]]:
        distance = np.bitwise_count(points ^ point).astype(np.int64)
        counts = np.bincount(distance, minlength=65)
        inner = np.cumsum(counts)
        for radius in range(64):
            larger = max(inner[min(radius + MAX_BITS, 64)], len(points) - (inner[radius - MAX_BITS] if radius >= MAX_BITS else 0))
            if inner[radius] and inner[radius] < len(points) and (best is None or larger < best[0]):
                best = (larger, int(point), radius)
    if best is None or best[0] > 0.95 * len(points):
        return None
    return best[1], best[2], np.bitwise_count(points ^ np.uint64(best[1])) <= best[2]


def link_close(own: np.ndarray, visiting: np.ndarray, reach: int, leaf_size: int = LEAF_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all points within ``reach`` bits of a point of ``own``: one per linked point and leaf.

    Chains of links connect exactly what the close pairs connect, so a dense
    group gives a few links per member and not all its pairs.
    """
    points = np.concatenate([own, visiting])
    if len(own) > 2 * leaf_size and (split := choose_split(points)) is not None:
        point, radius, _ = split
        parts = []
        distance = [np.bitwise_count(x ^ np.uint64(point)).astype(np.int64) for x in (own, visiting)]
        for inside in (True, False):
            home = distance[0] <= radius if inside else distance[0] > radius
            near = [d <= radius + reach if inside else d > radius - reach for d in distance]
            parts.append(link_close(own[home], np.concatenate([own[near[0] & ~home], visiting[near[1]]]), reach, leaf_size))
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
    label = np.arange(len(points))
    step = max(1, (4 << 20) // max(len(points), 1))
    for at in range(0, len(own), step):
        close = np.bitwise_count(own[at:at + step, None] ^ points) <= reach
        for i in np.flatnonzero(close.sum(axis=1) > 1):
            joined = label[close[i]]
            if (joined != joined[0]).any():
                label[np.isin(label, joined)] = joined.min()
    linked = np.flatnonzero(label != np.arange(len(points)))
    return points[linked], points[label[linked]]


def _place_all(tree: VantageTree, reach: int):
    def visits(batches):
        for batch in batches:
            points = batch.column(0).to_numpy()
            for at in range(0, len(points), 20_000):
                part = points[at:at + 20_000]
                index, leaf, own = tree.place(part.view(np.uint64), reach)
                yield pa.record_batch([pa.array(leaf), pa.array(part[index]), pa.array(own)], ["leaf", "print", "own"])
    return visits


def _link_leaf(reach: int, leaf_size: int):
    def links(table: pa.Table) -> pa.Table:
        points = table.column("print").to_numpy().view(np.uint64)
        own = table.column("own").to_numpy()
        a, b = link_close(points[own], points[~own], reach, leaf_size)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})
    return links


def link_fingerprints(prints: DataFrame, reach: int = MAX_BITS, sample: int = TREE_SAMPLE, leaf_rows: int = LEAF_ROWS) -> DataFrame:
    """Edges (a, b) that connect all distinct values of ``print`` within ``reach`` bits."""
    n = prints.count()
    chosen = prints.orderBy(F.xxhash64("print"), "print").limit(sample).toPandas()["print"].to_numpy(np.int64)
    tree = VantageTree(chosen.view(np.uint64), -(-leaf_rows * len(chosen) // max(n, 1)))
    return (prints.mapInArrow(_place_all(tree, reach), "leaf long, print long, own boolean")
            .groupBy("leaf").applyInArrow(_link_leaf(reach, leaf_rows), "a long, b long"))


def with_groups(docs: DataFrame, width: int = SHINGLE_WORDS, reach: int = MAX_BITS, keep_text: bool = True) -> DataFrame:
    """Add ``_print`` (long), ``_root`` (a value per group) and ``_least_id`` (the group's smallest doc_id).

    Documents are in one group if a chain of fingerprints, each within
    ``reach`` bits of the next, connects them. Null, empty and blank texts have
    fingerprint 0. Null ids count as larger than all others.
    """
    ship_package(docs.sparkSession)
    marked = docs.withColumn("_print", fingerprint_column(F.col("text"), width))
    marked = store(marked if keep_text else marked.drop("text"), "fingerprints")
    prints = store(marked.groupBy(F.col("_print").alias("print")).agg(F.min("doc_id").alias("least_id")), "prints")
    roots = connected_components(link_fingerprints(prints.select("print"), reach))
    rooted = prints.join(roots, prints["print"] == roots["node"], "left").select(
        "print", "least_id", F.coalesce("root", "print").alias("root"))
    groups = rooted.join(rooted.groupBy("root").agg(F.min("least_id").alias("group_id")), "root").select(
        F.col("print").alias("_of"), F.col("root").alias("_root"), F.col("group_id").alias("_least_id"))
    return marked.join(groups, F.col("_print") == F.col("_of")).drop("_of")


def keep_first_of_groups(docs: DataFrame, width: int = SHINGLE_WORDS, reach: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest doc_id.

    Of rows that share that id, or of a group without ids, one row stays.
    """
    numbered = docs.withColumn("_row", F.monotonically_increasing_id())
    first = with_groups(numbered, width, reach).where(F.col("doc_id").eqNullSafe(F.col("_least_id")))
    rows = store(first, "first-of-groups")
    chosen = rows.groupBy("_root").agg(F.min("_row").alias("_row")).select("_row")
    return rows.join(chosen, "_row", "left_semi").select(*docs.columns)


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of every document: three-word shingles, at most two differing bits."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_groups(docs, keep_text=False).select(
        "doc_id", F.lower(F.lpad(F.hex("_print"), 16, "0")).alias("fingerprint"), F.col("_least_id").alias("component_id"))
