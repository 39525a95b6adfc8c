"""A Merkle manifest of a corpus: one root digest that fixes every document, and a proof for each.

Documents are the leaves of one tree per partition of the corpus (such as a
language); the roots of these trees are the leaves of a last tree. Nodes are
numbered so that children come before parents. A priority queue ordered by
these labels carries digests forward to parents, and in a sweep the other way
round it carries to every leaf the siblings that its proof needs.

One task holds the queue of a block of neighbouring nodes (2**LEVELS at most). What leaves a block is
written to shared storage as messages for the next round, so no task or driver
ever holds a tree, however many leaves it has.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData
from pyspark.sql.types import StructType

from rivulet.session import ship_package, store
from rivulet.sources.files import read_table

#: Levels of a tree that one task builds at a time, and children per node.
LEVELS, FAN_OUT = 12, 2
PROOF = "array<struct<before:string,after:string>>"


def digest(*columns: Column | str) -> Column:
    """SHA-256 (hex) of the columns' values: UTF-8 length, colon and value each, ``-`` for null."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


class Block:
    """Neighbouring nodes of a level and all nodes above them, up to ``levels`` higher."""

    def __init__(self, digests: list[str], levels: int):
        self.size = len(digests)
        self.parents: list[int] = []  # by label; the top nodes have none
        start, width = 0, len(digests)
        for _ in range(levels):
            self.parents += [start + width + i // FAN_OUT for i in range(width)]
            start, width = start + width, -(-width // FAN_OUT)
        self.nodes = start + width
        self.received: list[list[tuple[int, str]]] = []
        self._rise(digests)

    def _rise(self, digests: list[str]) -> None:
        """Process nodes by rising label; each sends its digest to its parent."""
        queue = [(label, label, found) for label, found in enumerate(digests)]
        heapify(queue)
        for label in range(self.nodes):
            inbox = []
            while queue and queue[0][0] == label:
                inbox.append(heappop(queue)[1:])
            found = inbox[0][1] if label < self.size else sha256("".join(d for _, d in inbox).encode()).hexdigest()
            self.received.append(inbox)
            if label < len(self.parents):
                heappush(queue, (self.parents[label], label, found))
        self.top = found

    def proofs(self, above: list[dict]) -> list[list[dict]]:
        """Process nodes by falling label; each tells its children the siblings on their way to the root."""
        queue = [(1 - self.nodes, (None, None))]
        found: list[list[dict]] = [[] for _ in range(self.size)]
        while queue:
            label, way = heappop(queue)
            if -label < self.size:
                while way[0] is not None:
                    found[-label].append(way[0])
                    way = way[1]
                found[-label] += above
                continue
            inbox = self.received[-label]
            for i, (child, _) in enumerate(inbox):
                step = {"before": "".join(d for _, d in inbox[:i]), "after": "".join(d for _, d in inbox[i + 1:])}
                heappush(queue, (-child, (step, way)))
        return found


def _sorted_block(nodes: pa.Table, level: int, levels: int) -> tuple[pa.Table, Block]:
    nodes = nodes.sort_by("pos")
    left = max(nodes.column("height")[0].as_py() - level, 0)
    return nodes, Block(nodes.column("digest").to_pylist(), min(left, levels))


def _rise(level: int, levels: int) -> Callable:
    def rise(key: tuple[pa.Scalar, ...], nodes: pa.Table) -> pa.Table:
        nodes, block = _sorted_block(nodes, level, levels)
        return pa.table({"tree": [key[0].as_py()], "pos": [key[1].as_py()], "height": nodes.column("height")[:1], "digest": [block.top]})
    return rise


def _fall(level: int, levels: int, schema: StructType) -> Callable:
    def fall(key: tuple[pa.Scalar, ...], nodes: pa.Table, above: pa.Table) -> pa.Table:
        nodes, block = _sorted_block(nodes, level, levels)
        same = {c: pa.array([above.column(c)[0].as_py()] * len(nodes), pa.string()) for c in ("subroot", "root")}
        kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
        new = same | {"proof": pa.array(block.proofs(above.column("proof")[0].as_py()), kind)}
        return pa.table({c: new[c] if c in new else nodes.column(c) for c in schema.names})
    return fall


def _place(leaves: DataFrame) -> DataFrame:
    """Number the leaves (tree, key, digest, row) of each tree by key and add the tree's height.

    Rows are sorted once across the cluster. Tasks number their own stretch;
    one small row per tree and task says how many leaves come before it.
    """
    ranged = store(leaves.repartitionByRange("tree", "key").sortWithinPartitions("tree", "key", "digest")
                   .withColumn("part", F.spark_partition_id()).withColumn("at", F.monotonically_increasing_id()), "manifest-leaves")
    tree = Window.partitionBy("tree")
    runs = (ranged.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
            .withColumn("before", F.sum("n").over(tree.orderBy("part")) - F.col("n")).withColumn("size", F.sum("n").over(tree)))
    height = sum((F.col("size") > FAN_OUT ** i).cast("int") for i in range(48))
    return ranged.join(runs, ["tree", "part"]).select(
        "tree", (F.col("at") - F.col("first") + F.col("before")).alias("pos"), height.alias("height"), "digest", "row")


def _blocks(nodes: DataFrame, levels: int) -> GroupedData:
    return nodes.groupBy("tree", F.expr(f"pos div {FAN_OUT ** levels}").alias("block"))


def _layers(leaves: DataFrame, levels: int) -> list[DataFrame]:
    """The leaves and the nodes every ``levels`` levels above them; the last layer holds one node per tree."""
    layers = [leaves]
    highest = leaves.agg(F.max("height")).first()[0] or 0
    for level in range(0, highest, levels):
        above = _blocks(layers[-1].drop("row"), levels).applyInArrow(_rise(level, levels), "tree string, pos long, height int, digest string")
        layers.append(store(above, "manifest-nodes"))
    return layers


def _prove(layers: list[DataFrame], tops: DataFrame, levels: int) -> DataFrame:
    """Leaves with the siblings up to the tops' own proofs; ``tops`` has tree, pos, subroot, root and proof."""
    for i in range(len(layers) - 2, -1, -1):
        schema = StructType(list(layers[i].schema)).add("subroot", "string").add("root", "string").add("proof", tops.schema["proof"].dataType)
        tops = _blocks(layers[i], levels).cogroup(tops.select("tree", "pos", "subroot", "root", "proof").groupBy("tree", "pos")).applyInArrow(
            _fall(i * levels, levels, schema), schema)
    return tops


def prove_rows(rows: DataFrame, tree: str, key: str, leaf: str, levels: int = LEVELS) -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``proof``: the way from each row's digest to the root.

    Rows with equal ``tree`` form one tree, ordered by ``key`` (nulls first), then by
    the digest in column ``leaf``. Every FAN_OUT neighbours, or fewer at the
    end, become the digest of their joined digests until one node remains.
    These subroots, ordered by tree (null first, then by UTF-8 bytes), form the
    last tree. A proof step holds the joined digests before and after the node;
    both are empty where a node has no sibling. Repeated rows are leaves of
    their own; an empty table gives an empty result. Columns that bear one of
    the three new names are replaced. A task builds blocks of ``levels`` levels.
    """
    ship_package(rows.sparkSession)
    columns = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    name = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))
    leaves = rows.select(name.alias("tree"), F.col(key).alias("key"), F.col(leaf).alias("digest"), F.struct(*columns).alias("row"))
    layers = _layers(_place(store(leaves, "manifest-rows")), levels)
    subroots = layers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest", F.struct(F.col("tree").alias("of")).alias("row"))
    last = _layers(_place(subroots), levels)
    top = last[-1].select("tree", "pos", F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"), F.array().cast(PROOF).alias("proof"),
                          *(["digest", "row"] if len(last) == 1 else []))
    above = _prove(last, top, levels).select(F.col("row.of").alias("tree"), F.lit(0).cast("long").alias("pos"), F.col("digest").alias("subroot"), "root", "proof")
    if len(layers) == 1:  # no tree has more than one leaf
        return layers[0].join(above.drop("pos"), "tree").select("row.*", "subroot", "root", "proof")
    return _prove(layers, above, levels).select("row.*", "subroot", "root", "proof")


def verify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prove every document, after adding 1 to ``n_chars`` wherever 7 divides the id's CRC-32.

    The changed documents show that proofs notice changes: ``folded_root`` follows from
    the present content and the original proof, ``verified`` tells whether it is the root.
    """
    docs = read_table(spark, data_dir, "documents")
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    now = F.when(changed, digest(*[F.col(c) + 1 if c == "n_chars" else c for c in fields]))
    proved = prove_rows(docs.select("doc_id", "lang", digest(*fields).alias("leaf"), now.alias("now")), "lang", "doc_id", "leaf")
    steps = F.transform("proof", lambda s: F.concat(s["before"], s["after"]))
    return (proved.withColumn("folded_root", fold(F.coalesce("now", "leaf"), F.col("proof")))
            .select("doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(steps, ""), 256).alias("proof_sha256"),
                    "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))
